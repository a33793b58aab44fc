"""Position jobs: the eight watched-client extracts, the unified view and book checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwatch.functions.cleaning import remap_codes
from fundwatch.operators import changes, collateral, statements
from fundwatch.operators import positions as pos
from fundwatch.operators import quotes as q
from fundwatch.operators.registry import DEFAULT_CODE_MAPPING
from fundwatch.plans.quotes import AS_OF
from fundwatch.plans.registry import LATEST_MAPPED_SQL
from fundwatch.sinks.writers import read_back, write_table
from fundwatch.sources.readers import Tables, bind
from fundwatch.sources.schemas import ALL_TABLES

# The column of each position book that holds the client.
CLIENT_KEYS = {spec.book: spec.key for spec in pos.EXTRACTS.values()}


def _extract(spark: SparkSession, root: str, spec: pos.Extract) -> DataFrame:
    t = Tables(spark, root)
    return pos.extract(t[spec.book], spec, t.watch_list)


def equity_positions(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients' equity, option and forward positions."""
    return _extract(spark, root, pos.EQUITY)


def dividend_positions(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients' provisioned dividends."""
    return _extract(spark, root, pos.DIVIDENDS)


def futures_positions(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients' futures positions."""
    return _extract(spark, root, pos.FUTURES)


def fund_positions(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients' fund holdings."""
    return _extract(spark, root, pos.FUNDS)


def collateral_summary(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients' collateral deposited and required."""
    return _extract(spark, root, pos.COLLATERAL)


def collateral_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each asset pledged by watched clients."""
    return _extract(spark, root, pos.PLEDGED)


def lent_positions(spark: SparkSession, root: str) -> DataFrame:
    """Securities lent by watched clients."""
    return _extract(spark, root, pos.LENT)


def borrowed_positions(spark: SparkSession, root: str) -> DataFrame:
    """Securities borrowed by watched clients."""
    return _extract(spark, root, pos.BORROWED)


def _lending_and_equity(t: Tables, watched: bool = True):
    w = t.watch_list if watched else None
    return (pos.extract(t.borrowed_pos, pos.BORROWED, w), pos.extract(t.lent_pos, pos.LENT, w),
            pos.extract(t.equity_pos, pos.EQUITY, w))


def unified_positions(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients' borrowed, lent and owned rows side by side, on client only."""
    return pos.unified_positions(*_lending_and_equity(Tables(spark, root)))


def unified_positions_all(spark: SparkSession, root: str) -> DataFrame:
    """The side-by-side view for every client, watched or not."""
    return pos.unified_positions(*_lending_and_equity(Tables(spark, root), watched=False))


def unified_positions_by_isin(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients' borrowed, lent and owned rows matched on client and ISIN."""
    return pos.unified_positions_by_isin(*_lending_and_equity(Tables(spark, root)))


def unified_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per watched client, the row counts the unified join will produce."""
    return pos.unified_fanout(*_lending_and_equity(Tables(spark, root)))


def client_book_counts(spark: SparkSession, root: str) -> DataFrame:
    """For every watched client, its row count in each of the eight books."""
    t = Tables(spark, root)
    return pos.client_book_counts({b: t[b] for b, _ in pos.BOOK_COUNT_COLUMNS}, t.watch_list)


def collateral_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Watched clients whose deposited collateral is below the required amount."""
    return pos.collateral_shortfall(_extract(spark, root, pos.COLLATERAL))


def fund_holder_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per fund code, holders and totals across the whole fund book."""
    return pos.fund_holder_totals(Tables(spark, root).fund_pos)


def client_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What each client owns, is owed, lends, borrows and pledges, one row per instrument."""
    t = Tables(spark, root)
    return pos.client_ledger({book: t[book] for book, *_ in pos.LEDGER_BOOKS.values()},
                             t.watch_list)


def held_fund_valuation(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Watched fund holdings valued at the latest share price of each fund."""
    t = Tables(spark, root)
    latest = remap_codes(q.latest_quotes(t.quote_feed, as_of), "fund_id", DEFAULT_CODE_MAPPING)
    return pos.held_fund_valuation(pos.extract(t.fund_pos, pos.FUNDS, t.watch_list), latest)


def holding_value_history(spark: SparkSession, root: str, as_of=AS_OF,
                          mapping: dict[str, str] | None = None) -> DataFrame:
    """Every value that each client's fund holdings had in the past month, by prices known then."""
    t = Tables(spark, root)
    known = statements.known_prices(t.quote_feed, *statements.period_of(as_of),
                                    DEFAULT_CODE_MAPPING if mapping is None else mapping)
    return statements.holding_values(known, t.fund_pos)


def collateral_allotment(spark: SparkSession, root: str) -> DataFrame:
    """Which pledged asset covers which required collateral, what is free and what is uncovered."""
    t = Tables(spark, root)
    return collateral.collateral_allotment(t.collateral_pos, t.pledged_asset)


def book_changes(earlier: dict[str, DataFrame], later: dict[str, DataFrame], out: str) -> DataFrame:
    """Per book and client, the rows added and removed between two deliveries of the books.

    Deliveries map each book's name to its table; both are bound to the declared schemas, so a missing
    or mistyped column fails. The changed rows themselves are written below ``out``, a table for each
    book, for review or for sending on.
    """
    counts = []
    for name, key in CLIENT_KEYS.items():
        before, after = (bind(books[name], ALL_TABLES[name]) for books in (earlier, later))
        path = write_table(changes.row_changes(before, after), f"{out}/{name}")
        found = read_back(before.sparkSession, path)
        counts.append(changes.change_counts(found, key).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


# Reference SQL, written per extract with ``IN`` subqueries and chained
# FULL JOINs with explicit key coalescing.
_WATCHED = "IN (SELECT client_id FROM watch_list)"

EQUITY_POSITIONS_SQL = f"""
SELECT cod_cli, idt_ativ AS idt_ativ_aot, nome_cli, cod_isin AS cod_isin_aot,
       tipo_merc AS tipo_merc_aot, cod_neg AS cod_neg_aot, qtde_tot AS qtde_tot_aot,
       qtde_disp AS qtde_disp_aot
FROM equity_pos WHERE cod_cli {_WATCHED}"""

DIVIDEND_POSITIONS_SQL = f"""
SELECT cod_cli, cod_isin, qtde_prov, val_prov, data_deb_subs, data_aqui_titu
FROM dividend_pos WHERE cod_cli {_WATCHED}"""

FUTURES_POSITIONS_SQL = f"""
SELECT cd_cliente, nm_cliente, cd_commod, cd_serie, dt_datmov, qt_posatu, vl_ajupos
FROM futures_pos WHERE cd_cliente {_WATCHED}"""

FUND_POSITIONS_SQL = f"""
SELECT codigo AS cd_cliente, nm_cliente, codigofundosinacor AS fundo, nm_abreviado AS cd_fundo,
       qtdcotas, valoraplicacao, valorcorrigido, valorresgate
FROM fund_pos WHERE codigo {_WATCHED}"""

COLLATERAL_SUMMARY_SQL = f"""
SELECT id, cod_cli, garantia_depositada, garantia_requerida
FROM collateral_pos WHERE cod_cli {_WATCHED}"""

COLLATERAL_DETAIL_SQL = f"""
SELECT id, dataposicao, cod, tipo, ativo, datadeposito, datavencimento, codigonegociacao,
       empresa, quantidade, valor
FROM pledged_asset WHERE cod {_WATCHED}"""

_LENT_COLS = """cod_isin AS cod_isin_btcdoad, tipo_merc_btc AS tipo_merc_btc_btcdoad,
       tipo_merc AS tipo_merc_btcdoad, qtde_acoe AS qtde_acoe_btcdoad,
       prec_med AS prec_med_btcdoad, taxa_remu AS taxa_remu_btcdoad,
       val_brut AS val_brut_btcdoad, val_ir AS val_ir_btcdoad, val_liq AS val_liq_btcdoad,
       val_brut_doad AS val_brut_doad_btcdoad"""

_BORROWED_COLS = """cod_isin AS cod_isin_btctoma, prec_med AS prec_med_btctoma,
       taxa_remu AS taxa_remu_btctoma, taxa_comi AS taxa_comi_btctoma,
       qtde_acoe_orig AS qtde_acoe_orig_btctoma, val_brut AS val_brut_btctoma,
       val_comi AS val_comi_btctoma, val_brut_doad AS val_brut_doad_btctoma,
       val_liq AS val_liq_btctoma, val_emol_cblc AS val_emol_cblc_btctoma"""

LENT_POSITIONS_SQL = f"SELECT cod_cli, {_LENT_COLS} FROM lent_pos WHERE cod_cli {_WATCHED}"
BORROWED_POSITIONS_SQL = (
    f"SELECT cod_cli, {_BORROWED_COLS} FROM borrowed_pos WHERE cod_cli {_WATCHED}")

_B_OUT = ("cod_isin_btctoma, prec_med_btctoma, taxa_remu_btctoma, taxa_comi_btctoma, "
          "qtde_acoe_orig_btctoma, val_brut_btctoma, val_comi_btctoma, val_brut_doad_btctoma, "
          "val_liq_btctoma, val_emol_cblc_btctoma")
_L_OUT = ("cod_isin_btcdoad, tipo_merc_btc_btcdoad, tipo_merc_btcdoad, qtde_acoe_btcdoad, "
          "prec_med_btcdoad, taxa_remu_btcdoad, val_brut_btcdoad, val_ir_btcdoad, "
          "val_liq_btcdoad, val_brut_doad_btcdoad")
_E_OUT = ("idt_ativ_aot, nome_cli, cod_isin_aot, tipo_merc_aot, cod_neg_aot, qtde_tot_aot, "
          "qtde_disp_aot")


def _unified_sql(where: str) -> str:
    return f"""
WITH b AS (SELECT cod_cli, {_BORROWED_COLS} FROM borrowed_pos {where}),
l AS (SELECT cod_cli, {_LENT_COLS} FROM lent_pos {where}),
e AS (SELECT cod_cli, idt_ativ AS idt_ativ_aot, nome_cli, cod_isin AS cod_isin_aot,
             tipo_merc AS tipo_merc_aot, cod_neg AS cod_neg_aot, qtde_tot AS qtde_tot_aot,
             qtde_disp AS qtde_disp_aot FROM equity_pos {where}),
bl AS (SELECT coalesce(b.cod_cli, l.cod_cli) AS k, b.*, l.* EXCLUDE (cod_cli)
       FROM b FULL JOIN l ON b.cod_cli = l.cod_cli)
SELECT coalesce(bl.k, e.cod_cli) AS cod_cli, {_B_OUT}, {_L_OUT}, {_E_OUT}
FROM bl FULL JOIN e ON bl.k = e.cod_cli"""


UNIFIED_POSITIONS_SQL = _unified_sql(f"WHERE cod_cli {_WATCHED}")
UNIFIED_POSITIONS_ALL_SQL = _unified_sql("")

UNIFIED_POSITIONS_BY_ISIN_SQL = f"""
WITH b AS (SELECT cod_cli, {_BORROWED_COLS} FROM borrowed_pos WHERE cod_cli {_WATCHED}),
l AS (SELECT cod_cli, {_LENT_COLS} FROM lent_pos WHERE cod_cli {_WATCHED}),
e AS (SELECT cod_cli, idt_ativ AS idt_ativ_aot, nome_cli, cod_isin AS cod_isin_aot,
             tipo_merc AS tipo_merc_aot, cod_neg AS cod_neg_aot, qtde_tot AS qtde_tot_aot,
             qtde_disp AS qtde_disp_aot FROM equity_pos WHERE cod_cli {_WATCHED}),
bl AS (SELECT coalesce(b.cod_cli, l.cod_cli) AS k,
              coalesce(b.cod_isin_btctoma, l.cod_isin_btcdoad) AS i, b.*, l.* EXCLUDE (cod_cli)
       FROM b FULL JOIN l ON b.cod_cli = l.cod_cli AND b.cod_isin_btctoma = l.cod_isin_btcdoad)
SELECT coalesce(bl.k, e.cod_cli) AS cod_cli, coalesce(bl.i, e.cod_isin_aot) AS cod_isin,
       prec_med_btctoma, taxa_remu_btctoma, taxa_comi_btctoma, qtde_acoe_orig_btctoma,
       val_brut_btctoma, val_comi_btctoma, val_brut_doad_btctoma, val_liq_btctoma,
       val_emol_cblc_btctoma, tipo_merc_btc_btcdoad, tipo_merc_btcdoad, qtde_acoe_btcdoad,
       prec_med_btcdoad, taxa_remu_btcdoad, val_brut_btcdoad, val_ir_btcdoad, val_liq_btcdoad,
       val_brut_doad_btcdoad, idt_ativ_aot, nome_cli, tipo_merc_aot, cod_neg_aot, qtde_tot_aot,
       qtde_disp_aot
FROM bl FULL JOIN e ON bl.k = e.cod_cli AND bl.i = e.cod_isin_aot"""

UNIFIED_FANOUT_SQL = f"""
WITH keys AS (
  SELECT cod_cli, 1 AS b, 0 AS l, 0 AS e FROM borrowed_pos WHERE cod_cli {_WATCHED}
  UNION ALL SELECT cod_cli, 0, 1, 0 FROM lent_pos WHERE cod_cli {_WATCHED}
  UNION ALL SELECT cod_cli, 0, 0, 1 FROM equity_pos WHERE cod_cli {_WATCHED}),
c AS (SELECT cod_cli, sum(b) AS borrowed_rows, sum(l) AS lent_rows, sum(e) AS equity_rows
      FROM keys GROUP BY cod_cli)
SELECT cod_cli, CAST(borrowed_rows AS BIGINT) AS borrowed_rows,
       CAST(lent_rows AS BIGINT) AS lent_rows, CAST(equity_rows AS BIGINT) AS equity_rows,
       CAST(greatest(borrowed_rows, 1) * greatest(lent_rows, 1) * greatest(equity_rows, 1)
            AS BIGINT) AS unified_rows
FROM c"""

CLIENT_BOOK_COUNTS_SQL = """
SELECT w.client_id,
  (SELECT count(*) FROM equity_pos x WHERE x.cod_cli = w.client_id) AS equity_rows,
  (SELECT count(*) FROM dividend_pos x WHERE x.cod_cli = w.client_id) AS dividend_rows,
  (SELECT count(*) FROM futures_pos x WHERE x.cd_cliente = w.client_id) AS futures_rows,
  (SELECT count(*) FROM fund_pos x WHERE x.codigo = w.client_id) AS fund_rows,
  (SELECT count(*) FROM collateral_pos x WHERE x.cod_cli = w.client_id) AS collateral_rows,
  (SELECT count(*) FROM pledged_asset x WHERE x.cod = w.client_id) AS pledged_rows,
  (SELECT count(*) FROM lent_pos x WHERE x.cod_cli = w.client_id) AS lent_rows,
  (SELECT count(*) FROM borrowed_pos x WHERE x.cod_cli = w.client_id) AS borrowed_rows
FROM (SELECT DISTINCT client_id FROM watch_list) w"""

COLLATERAL_SHORTFALL_SQL = f"""
WITH s AS (
  SELECT cod_cli, CAST(coalesce(sum(garantia_depositada), 0) AS DECIMAL(30,2)) AS deposited,
         CAST(coalesce(sum(garantia_requerida), 0) AS DECIMAL(30,2)) AS required
  FROM collateral_pos WHERE cod_cli {_WATCHED} GROUP BY cod_cli)
SELECT cod_cli, deposited, required, CAST(required - deposited AS DECIMAL(30,2)) AS shortfall
FROM s WHERE deposited < required"""

FUND_HOLDER_TOTALS_SQL = """
SELECT codigofundosinacor AS fund_code, count(DISTINCT codigo) AS holders,
       CAST(sum(qtdcotas) AS DECIMAL(30,8)) AS total_shares,
       CAST(sum(valoraplicacao) AS DECIMAL(30,2)) AS total_invested,
       CAST(sum(valorcorrigido) AS DECIMAL(30,2)) AS total_current
FROM fund_pos WHERE codigofundosinacor IS NOT NULL GROUP BY codigofundosinacor"""

HELD_FUND_VALUATION_SQL = f"""{LATEST_MAPPED_SQL}
SELECT f.codigo AS cd_cliente, f.codigofundosinacor AS fundo, f.qtdcotas, m.quote_date,
       m.value AS quote_value,
       CAST(f.qtdcotas AS DOUBLE) * CAST(m.value AS DOUBLE) AS market_value
FROM fund_pos f LEFT JOIN mapped m ON CAST(f.codigofundosinacor AS VARCHAR) = m.fund_id
WHERE f.codigo {_WATCHED}"""

CLIENT_LEDGER_SQL = """
WITH lines AS (
  SELECT cod_cli AS client_id, 'equity' AS book, cod_isin AS instrument, qtde_tot AS quantity,
         NULL AS amount FROM equity_pos
  UNION ALL SELECT cod_cli, 'dividend', cod_isin, qtde_prov, val_prov FROM dividend_pos
  UNION ALL SELECT cd_cliente, 'futures', cd_commod || cd_serie, qt_posatu, vl_ajupos
            FROM futures_pos
  UNION ALL SELECT codigo, 'fund', CAST(codigofundosinacor AS VARCHAR), qtdcotas, valorcorrigido
            FROM fund_pos
  UNION ALL SELECT cod, 'pledged', ativo, quantidade, valor FROM pledged_asset
  UNION ALL SELECT cod_cli, 'lent', cod_isin, qtde_acoe, val_brut FROM lent_pos
  UNION ALL SELECT cod_cli, 'borrowed', cod_isin, qtde_acoe_orig, val_brut FROM borrowed_pos)
SELECT client_id, book, instrument, CAST(sum(quantity) AS DECIMAL(38, 8)) AS quantity,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount, count(*) AS row_count,
       client_id IN (SELECT client_id FROM watch_list) AS watched
FROM lines GROUP BY client_id, book, instrument"""

# Every moment of the period at which a row arrives, and the price known then.
HOLDING_VALUE_HISTORY_SQL = """
WITH feed AS (
  SELECT CASE fund_id WHEN 9001 THEN '10007' ELSE CAST(fund_id AS VARCHAR) END AS fund_id,
         quote_date, value, received_at FROM quote_feed
  WHERE index_code = '@VCOTA' AND received_at < TIMESTAMPTZ '2024-06-29 00:00:00+00'),
moments AS (
  SELECT DISTINCT fund_id, greatest(received_at, TIMESTAMPTZ '2024-05-28 00:00:00+00') AS seen_at FROM feed),
seen AS (
  SELECT m.fund_id, m.seen_at, f.quote_date,
         first(f.value ORDER BY f.received_at DESC, f.value DESC NULLS LAST) AS value
  FROM moments m JOIN feed f ON f.fund_id = m.fund_id AND f.received_at <= m.seen_at
  GROUP BY ALL),
known AS (
  SELECT m.fund_id, m.seen_at, max(s.quote_date) AS quote_date, arg_max(s.value, s.quote_date) AS value
  FROM moments m LEFT JOIN seen s ON s.fund_id = m.fund_id AND s.seen_at = m.seen_at AND s.value IS NOT NULL
  GROUP BY ALL),
changed AS (
  SELECT fund_id, seen_at, quote_date, value FROM (
    SELECT *, lag(seen_at) OVER (PARTITION BY fund_id ORDER BY seen_at) AS prev_seen,
           lag(quote_date) OVER (PARTITION BY fund_id ORDER BY seen_at) AS prev_date,
           lag(value) OVER (PARTITION BY fund_id ORDER BY seen_at) AS prev_value FROM known)
  WHERE prev_seen IS NULL OR quote_date IS DISTINCT FROM prev_date OR value IS DISTINCT FROM prev_value),
spans AS (
  SELECT *, coalesce(lead(seen_at) OVER (PARTITION BY fund_id ORDER BY seen_at),
                     TIMESTAMPTZ '2024-06-29 00:00:00+00') AS until FROM changed),
held AS (
  SELECT codigo AS client_id, CAST(codigofundosinacor AS VARCHAR) AS fund_id,
         CAST(sum(qtdcotas) AS DECIMAL(30, 8)) AS shares FROM fund_pos GROUP BY ALL)
SELECT client_id, fund_id, seen_at AS known_from, until AS known_until, quote_date, value, shares,
       CAST(shares AS DOUBLE) * CAST(value AS DOUBLE) AS market_value
FROM spans JOIN held USING (fund_id) WHERE value IS NOT NULL"""

COLLATERAL_ALLOTMENT_SQL = """
WITH r AS (
  SELECT cod_cli AS client_id, id, garantia_requerida AS amount,
         sum(garantia_requerida) OVER (PARTITION BY cod_cli ORDER BY id) AS until
  FROM collateral_pos WHERE garantia_requerida > 0),
a AS (
  SELECT cod AS client_id, id, valor AS amount,
         sum(valor) OVER (PARTITION BY cod ORDER BY datadeposito, id) AS until
  FROM pledged_asset WHERE valor > 0),
shared AS (
  SELECT client_id, r.id AS requirement_id, a.id AS asset_id,
         least(r.until, a.until) - greatest(r.until - r.amount, a.until - a.amount) AS amount
  FROM r JOIN a USING (client_id))
SELECT client_id, requirement_id, asset_id, CAST(amount AS DECIMAL(30, 2)) AS amount
FROM shared WHERE amount > 0
UNION ALL
SELECT client_id, id, NULL, amount - coalesce((SELECT sum(amount) FROM shared s
                                               WHERE s.requirement_id = r.id AND s.amount > 0), 0) AS rest
FROM r WHERE rest > 0
UNION ALL
SELECT client_id, NULL, id, amount - coalesce((SELECT sum(amount) FROM shared s
                                               WHERE s.asset_id = a.id AND s.amount > 0), 0) AS rest
FROM a WHERE rest > 0"""
