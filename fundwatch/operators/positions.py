"""Watched-client position extracts and their side-by-side view.

Eight books share one shape: a watch-list filter on the client key, then a
projection with renames. One operator, driven by the ``EXTRACTS`` specs,
builds all eight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.operators.joins import semi_join_keys
from fundwatch.session import checkpoint_dir


@dataclass(frozen=True)
class Extract:
    """An extract: its source book, client key, and (book column, output name) pairs."""

    name: str
    book: str
    key: str
    columns: tuple[tuple[str, str], ...]

    @property
    def output_columns(self) -> list[str]:
        return [out for _, out in self.columns]


def _suffixed(key: str, cols: list[str], suffix: str) -> tuple[tuple[str, str], ...]:
    return ((key, key),) + tuple((c, c + suffix) for c in cols)


def _same(cols: list[str]) -> tuple[tuple[str, str], ...]:
    return tuple((c, c) for c in cols)


EQUITY = Extract("equity_positions", "equity_pos", "cod_cli", (
    ("cod_cli", "cod_cli"), ("idt_ativ", "idt_ativ_aot"), ("nome_cli", "nome_cli"),
    ("cod_isin", "cod_isin_aot"), ("tipo_merc", "tipo_merc_aot"), ("cod_neg", "cod_neg_aot"),
    ("qtde_tot", "qtde_tot_aot"), ("qtde_disp", "qtde_disp_aot")))
DIVIDENDS = Extract("dividend_positions", "dividend_pos", "cod_cli", _same(
    ["cod_cli", "cod_isin", "qtde_prov", "val_prov", "data_deb_subs", "data_aqui_titu"]))
FUTURES = Extract("futures_positions", "futures_pos", "cd_cliente", _same(
    ["cd_cliente", "nm_cliente", "cd_commod", "cd_serie", "dt_datmov", "qt_posatu",
     "vl_ajupos"]))
FUNDS = Extract("fund_positions", "fund_pos", "codigo", (
    ("codigo", "cd_cliente"), ("nm_cliente", "nm_cliente"), ("codigofundosinacor", "fundo"),
    ("nm_abreviado", "cd_fundo"), ("qtdcotas", "qtdcotas"), ("valoraplicacao", "valoraplicacao"),
    ("valorcorrigido", "valorcorrigido"), ("valorresgate", "valorresgate")))
COLLATERAL = Extract("collateral_summary", "collateral_pos", "cod_cli", _same(
    ["id", "cod_cli", "garantia_depositada", "garantia_requerida"]))
PLEDGED = Extract("collateral_detail", "pledged_asset", "cod", _same(
    ["id", "dataposicao", "cod", "tipo", "ativo", "datadeposito", "datavencimento",
     "codigonegociacao", "empresa", "quantidade", "valor"]))
LENT = Extract("lent_positions", "lent_pos", "cod_cli", _suffixed("cod_cli", [
    "cod_isin", "tipo_merc_btc", "tipo_merc", "qtde_acoe", "prec_med", "taxa_remu", "val_brut",
    "val_ir", "val_liq", "val_brut_doad"], "_btcdoad"))
BORROWED = Extract("borrowed_positions", "borrowed_pos", "cod_cli", _suffixed("cod_cli", [
    "cod_isin", "prec_med", "taxa_remu", "taxa_comi", "qtde_acoe_orig", "val_brut", "val_comi",
    "val_brut_doad", "val_liq", "val_emol_cblc"], "_btctoma"))

EXTRACTS = {e.name: e for e in (EQUITY, DIVIDENDS, FUTURES, FUNDS, COLLATERAL, PLEDGED, LENT,
                                BORROWED)}


def project(book: DataFrame, spec: Extract) -> DataFrame:
    """Rename a book's columns as its extract delivers them, without filtering."""
    return book.select(*[F.col(src).alias(out) for src, out in spec.columns])


def extract(book: DataFrame, spec: Extract, watchlist: DataFrame | None) -> DataFrame:
    """Rows of watched clients, columns renamed; repeated book rows stay.

    The watch list is deduplicated, so a client listed twice never repeats rows.
    """
    rows = book if watchlist is None else semi_join_keys(book, watchlist, spec.key, "client_id")
    return project(rows, spec)


UNIFIED_COLUMNS = (["cod_cli"] + BORROWED.output_columns[1:] + LENT.output_columns[1:]
                   + [c for c in EQUITY.output_columns if c != "cod_cli"])


# Output rows one task should produce when a client's rows multiply in a join.
ROWS_PER_TASK = 1_000_000
# Rows that a client's share of one book may bring to one block of the join.
BLOCK_ROWS = 100

UNIFIED_BOOKS = ("borrowed", "lent", "equity")


def _in_blocks(rows: DataFrame, book: str, counts: DataFrame, tasks: int, keys: list[str]) -> DataFrame:
    """``rows`` of one book, each in one block of its own book and copied to all of the others'.

    Keys without rows in the book get one row of nulls, so that inner joins keep them.
    """
    blocks = counts.select(*keys, f"{book}_rows", *[
        F.greatest(F.ceil(F.col(f"{b}_rows") / BLOCK_ROWS), F.lit(1)).cast("int").alias(f"{b}_block")
        for b in UNIFIED_BOOKS])
    own = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col(f"{book}_block"))
    placed = rows.join(blocks.drop(f"{book}_rows"), keys).withColumn(
        f"{book}_block", own.cast("int"))
    absent = (blocks.where(F.col(f"{book}_rows") == 0).drop(f"{book}_rows")
              .withColumn(f"{book}_block", F.explode(F.sequence(F.lit(0), F.col(f"{book}_block") - 1))))
    placed = placed.unionByName(absent, allowMissingColumns=True)
    for other in UNIFIED_BOOKS:
        if other != book:
            placed = placed.withColumn(
                f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_block") - 1)))
    # A set number of partitions: adaptive execution sizes them by input bytes and would merge
    # few rows into one task although they multiply into millions.
    return placed.repartition(tasks, *keys, *[f"{b}_block" for b in UNIFIED_BOOKS])


def _side_by_side(borrowed: DataFrame, lent: DataFrame, equities: DataFrame,
                  keys: list[str]) -> DataFrame:
    """The three books full outer joined on ``keys``, which are not null.

    Each book's rows of a key are cut into blocks of about ``BLOCK_ROWS``, and every combination of
    blocks is joined on its own, so a key whose rows multiply into millions is produced by many
    tasks, whichever book holds its rows, while the copied input stays about a hundredth of the
    output.
    """
    # Counts per key feed every side; materialise them once.
    checkpoint_dir(equities.sparkSession)
    counts = unified_fanout(borrowed, lent, equities, keys).checkpoint()
    total = counts.agg(F.sum("unified_rows")).first()[0] or 0
    # Several tasks per core, so that blocks falling unevenly into tasks still fill all cores.
    tasks = max(3 * equities.sparkSession.sparkContext.defaultParallelism,
                -(-total // ROWS_PER_TASK))
    b, s, e = (_in_blocks(df, book, counts, tasks, keys)
               for df, book in zip((borrowed, lent, equities), UNIFIED_BOOKS))
    placed = [*keys, *[f"{b}_block" for b in UNIFIED_BOOKS]]
    return e.join(b.join(s, placed), placed)


def unified_positions(borrowed: DataFrame, lent: DataFrame, equities: DataFrame) -> DataFrame:
    """Borrowed, lent and owned rows side by side, full outer joined on client only.

    A client with a, b and c rows yields max(a,1)*max(b,1)*max(c,1) rows, so
    sums over the result overcount. Client ids are never null.
    """
    return _side_by_side(borrowed, lent, equities, ["cod_cli"]).select(*UNIFIED_COLUMNS)


BY_ISIN_COLUMNS = (["cod_cli", "cod_isin"]
                   + [c for c in BORROWED.output_columns if c not in ("cod_cli",
                                                                      "cod_isin_btctoma")]
                   + [c for c in LENT.output_columns if c not in ("cod_cli", "cod_isin_btcdoad")]
                   + [c for c in EQUITY.output_columns if c not in ("cod_cli", "cod_isin_aot")])


def unified_positions_by_isin(borrowed: DataFrame, lent: DataFrame,
                              equities: DataFrame) -> DataFrame:
    """As :func:`unified_positions`, matched on client and ISIN; rows without either match none."""
    keys = ["cod_cli", "cod_isin"]
    books = [borrowed.withColumnRenamed("cod_isin_btctoma", "cod_isin"),
             lent.withColumnRenamed("cod_isin_btcdoad", "cod_isin"),
             equities.withColumnRenamed("cod_isin_aot", "cod_isin")]
    rows = _side_by_side(*[book.dropna(subset=keys) for book in books], keys).select(*BY_ISIN_COLUMNS)
    for book in books:
        rows = rows.unionByName(book.where("cod_cli IS NULL OR cod_isin IS NULL"),
                                allowMissingColumns=True)
    return rows


def _tagged_keys(df: DataFrame, key: str, tag: str) -> DataFrame:
    return df.select(F.col(key).alias("client_id"), F.lit(tag).alias("book"))


def unified_fanout(borrowed: DataFrame, lent: DataFrame, equities: DataFrame,
                   keys: list[str] | None = None) -> DataFrame:
    """Per client, or per ``keys``, rows in each of the three extracts and the unified row count.

    Computed from counts alone, before the cubic join runs; the sum of
    ``unified_rows`` equals the row count of :func:`unified_positions`.
    """
    keys = keys or ["cod_cli"]
    tags = [df.select(*keys, F.lit(book).alias("book"))
            for df, book in zip((borrowed, lent, equities), UNIFIED_BOOKS)]
    counts = reduce(DataFrame.unionByName, tags).groupBy(*keys).agg(
        *[F.count(F.when(F.col("book") == b, 1)).alias(f"{b}_rows") for b in UNIFIED_BOOKS])
    fan = (F.greatest("borrowed_rows", F.lit(1)) * F.greatest("lent_rows", F.lit(1))
           * F.greatest("equity_rows", F.lit(1)))
    return counts.withColumn("unified_rows", fan.cast("bigint"))


BOOK_COUNT_COLUMNS = (("equity_pos", "equity_rows"), ("dividend_pos", "dividend_rows"),
                      ("futures_pos", "futures_rows"), ("fund_pos", "fund_rows"),
                      ("collateral_pos", "collateral_rows"), ("pledged_asset", "pledged_rows"),
                      ("lent_pos", "lent_rows"), ("borrowed_pos", "borrowed_rows"))


def client_book_counts(books: dict[str, DataFrame], watchlist: DataFrame) -> DataFrame:
    """For every distinct watched client, its row count in each of the eight books (0 if none).

    The books' watched keys and the watch list itself are stacked and counted
    in one aggregation; the watch list's own rows carry the client into the
    result even when no book has it.
    """
    keys_by_book = {e.book: e.key for e in EXTRACTS.values()}
    stacked = watchlist.select("client_id", F.lit("watch").alias("book"))
    for book, _ in BOOK_COUNT_COLUMNS:
        watched = semi_join_keys(books[book], watchlist, keys_by_book[book], "client_id")
        stacked = stacked.unionByName(_tagged_keys(watched, keys_by_book[book], book))
    counts = stacked.groupBy("client_id").agg(
        *[F.count(F.when(F.col("book") == b, 1)).alias(n) for b, n in BOOK_COUNT_COLUMNS])
    return counts.select("client_id", *[n for _, n in BOOK_COUNT_COLUMNS])


def collateral_shortfall(summary: DataFrame) -> DataFrame:
    """Clients whose deposited collateral is below what is required of them."""
    sums = summary.groupBy("cod_cli").agg(
        F.coalesce(F.sum("garantia_depositada"), F.lit(0)).cast("decimal(30,2)").alias("deposited"),
        F.coalesce(F.sum("garantia_requerida"), F.lit(0)).cast("decimal(30,2)").alias("required"))
    return sums.where(F.col("deposited") < F.col("required")).select(
        "cod_cli", "deposited", "required",
        (F.col("required") - F.col("deposited")).cast("decimal(30,2)").alias("shortfall"))


def fund_holder_totals(fund_book: DataFrame) -> DataFrame:
    """Per fund code: distinct holders and total shares, invested and current values.

    Summed per (fund, client) first, so a fund with many rows is combined
    map-side, then per fund.
    """
    rows = fund_book.where(F.col("codigofundosinacor").isNotNull())
    per_holder = rows.groupBy("codigofundosinacor", "codigo").agg(
        F.sum("qtdcotas").alias("shares"), F.sum("valoraplicacao").alias("invested"),
        F.sum("valorcorrigido").alias("current"))
    per_fund = per_holder.groupBy("codigofundosinacor").agg(
        F.count(F.lit(1)).alias("holders"), F.sum("shares").alias("shares"),
        F.sum("invested").alias("invested"), F.sum("current").alias("current"))
    return per_fund.select(
        F.col("codigofundosinacor").alias("fund_code"), "holders",
        F.col("shares").cast("decimal(30,8)").alias("total_shares"),
        F.col("invested").cast("decimal(30,2)").alias("total_invested"),
        F.col("current").cast("decimal(30,2)").alias("total_current"))


def held_fund_valuation(fund_positions: DataFrame, latest: DataFrame) -> DataFrame:
    """Watched fund holdings valued at each fund's latest share price.

    ``latest`` holds one row per fund code (already remapped), a set bounded
    by the number of funds, joined to the holdings by code text.
    """
    prices = latest.select(F.col("fund_id").alias("fund_text"), "quote_date",
                           F.col("value").alias("quote_value"))
    held = fund_positions.withColumn("fund_text", F.col("fundo").cast("string"))
    joined = held.join(prices, "fund_text", "left")
    market = (F.col("qtdcotas").cast("double") * F.col("quote_value").cast("double"))
    return joined.select("cd_cliente", "fundo", "qtdcotas", "quote_date", "quote_value",
                         market.alias("market_value"))


# Per book: client key, instrument, quantity and amount of a ledger line.
LEDGER_BOOKS = {
    "equity": ("equity_pos", "cod_cli", "cod_isin", "qtde_tot", None),
    "dividend": ("dividend_pos", "cod_cli", "cod_isin", "qtde_prov", "val_prov"),
    "futures": ("futures_pos", "cd_cliente", "concat(cd_commod, cd_serie)", "qt_posatu",
                "vl_ajupos"),
    "fund": ("fund_pos", "codigo", "codigofundosinacor", "qtdcotas", "valorcorrigido"),
    "pledged": ("pledged_asset", "cod", "ativo", "quantidade", "valor"),
    "lent": ("lent_pos", "cod_cli", "cod_isin", "qtde_acoe", "val_brut"),
    "borrowed": ("borrowed_pos", "cod_cli", "cod_isin", "qtde_acoe_orig", "val_brut"),
}


def client_ledger(books: dict[str, DataFrame], watchlist: DataFrame) -> DataFrame:
    """One row per client, book and instrument, with exact sums and the number of book rows.

    The books are stacked and summed in one aggregation, which combines before the shuffle, so a
    client holding a large share of a book is reduced where it is read. Short positions stay
    negative.
    """
    lines = None
    for name, (book, client, instrument, quantity, amount) in LEDGER_BOOKS.items():
        part = books[book].select(
            F.col(client).alias("client_id"), F.lit(name).alias("book"),
            F.expr(instrument).cast("string").alias("instrument"),
            F.col(quantity).cast("decimal(28,8)").alias("quantity"),
            (F.col(amount) if amount else F.lit(None)).cast("decimal(28,2)").alias("amount"))
        lines = part if lines is None else lines.unionByName(part)
    sums = lines.groupBy("client_id", "book", "instrument").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("row_count"))
    watched = watchlist.select("client_id", F.lit(True).alias("watched")).distinct()
    return sums.join(watched, "client_id", "left").withColumn(
        "watched", F.coalesce("watched", F.lit(False)))
