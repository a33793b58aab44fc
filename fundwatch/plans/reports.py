"""Report jobs: the evening variation report, the morning position report, their
history, deliverables and messages.

A report reads its inputs once (one ``Tables`` instance, with the frames it
uses more than once persisted while it writes), writes every table it
delivers, and writes its manifest last. Reruns for the same as-of date
replace that run's output.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwatch.functions.dates import (as_date, display_date, next_business_day,
                                       previous_business_day, run_stamp, trailing_month)
from fundwatch.functions.labels import currency_label
from fundwatch.operators import positions as pos
from fundwatch.operators import quotes as q
from fundwatch.operators import registry as reg
from fundwatch.operators.feed import share_prices
from fundwatch.plans.positions import (BORROWED_POSITIONS_SQL, COLLATERAL_DETAIL_SQL,
                                       COLLATERAL_SUMMARY_SQL, DIVIDEND_POSITIONS_SQL,
                                       EQUITY_POSITIONS_SQL, FUND_POSITIONS_SQL,
                                       FUTURES_POSITIONS_SQL, LENT_POSITIONS_SQL,
                                       UNIFIED_POSITIONS_SQL)
from fundwatch.plans.quotes import AS_OF, CURRENT_FEED_SQL, DAILY_MOVERS_SQL, PCT, STALE_FUNDS_SQL
from fundwatch.plans.registry import (CURRENT_QUOTES_SQL, REGISTERED_MOVERS_SQL,
                                      REGISTERED_STALE_FUNDS_SQL, REGISTRY_SQL)
from fundwatch.session import job_output
from fundwatch.sinks import messages as msg
from fundwatch.sinks.writers import (MANIFEST, MANIFEST_SCHEMA, read_back, read_history,
                                     write_bundle, write_history, write_table)
from fundwatch.sources.readers import Tables

FRESH_DATES = 2
HISTORY_DATES = tuple(dt.date(2024, 6, d) for d in range(24, 29))
EVENING = dt.time(17, 0)


def run_id_for(as_of, at: dt.time = EVENING) -> str:
    """Run stamp of the report for ``as_of``: the next business day at ``at``."""
    return run_stamp(dt.datetime.combine(next_business_day(as_of), at))


def _write_manifest(spark: SparkSession, rows: list[tuple[str, int]], root: str) -> DataFrame:
    write_table(spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1), f"{root}/{MANIFEST}")
    return read_back(spark, f"{root}/{MANIFEST}", MANIFEST_SCHEMA)


def _written_count(spark: SparkSession, path: str) -> int:
    return read_back(spark, path).count()


class VariationTables:
    """The four tables of the evening report, built from one reading of the inputs."""

    def __init__(self, t: Tables, as_of, pct=PCT, fresh: int = FRESH_DATES, keep: bool = True):
        """With ``keep``, the inputs stay persisted until :meth:`release`."""
        start, end = trailing_month(as_of)
        self.prices = share_prices(t.quote_feed, start - dt.timedelta(days=1), end)
        self.registry = reg.fund_registry(t.fund_register, t.fund_account)
        if keep:
            self.prices = self.prices.persist(StorageLevel.MEMORY_AND_DISK)
            self.registry = self.registry.persist(StorageLevel.MEMORY_AND_DISK)
        self.daily_movers = q.daily_movers(self.prices, as_of, pct)
        self.stale_funds = q.stale_funds(q.latest_quotes(self.prices, as_of), fresh)
        self.registered_movers = reg.enrich(self.daily_movers, self.registry).select(
            "fund_id", "quote_date", "value", "prev_value", "change_label", "tax_id", "fund_name")
        self.registered_stale_funds = reg.enrich(self.stale_funds, self.registry).select(
            "fund_id", "quote_date", "tax_id", "fund_name")

    def release(self) -> None:
        self.prices.unpersist()
        self.registry.unpersist()


def variation_message(spark: SparkSession, movers: DataFrame, stale: DataFrame, as_of,
                      pct, run_id: str, template: str = msg.DEFAULT_TEMPLATE) -> DataFrame:
    """Lines (run_id, part_no, line_no, html) of the evening message, with every mover and
    stale fund, also those that the delivered tables lack for want of a registry row."""
    intro = (f"<p>On {display_date(as_of)} these funds' share prices differed by {pct}% or more "
             "from those of the calendar day before:</p>")
    count = stale.agg(F.count(F.lit(1)).alias("n"))
    note = ("<p>A fund that is listed here but not in the delivered tables has no match in the "
            "registry; look for it there under another code. Where the two differ, this message "
            "holds.</p>")
    shown = movers.select("fund_id", "quote_date", currency_label("value").alias("value"),
                          currency_label("prev_value").alias("prev_value"), "change_label")
    parts = (msg.literal_part(spark, 0, intro)
             .unionByName(msg.digest_part(msg.table_digest(shown, ["fund_id"]), 1))
             .unionByName(msg.value_part(count, 2, F.concat(
                 F.lit("<p>"), F.col("n").cast("string"),
                 F.lit(" funds have stale quotes: their latest quote in the month is older than "
                       "the two most recent quote dates.</p>"))))
             .unionByName(msg.digest_part(msg.table_digest(stale, ["quote_date", "fund_id"]), 3))
             .unionByName(msg.literal_part(spark, 4, note)))
    return msg.fill_template(parts, template).select(F.lit(run_id).alias("run_id"), "*")


def variation_report(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT,
                     fresh: int = FRESH_DATES, template: str = msg.DEFAULT_TEMPLATE,
                     run_date=None) -> DataFrame:
    """Evening job: movers and stale funds, with and without registry columns.

    Writes the registered tables as one deliverable, the un-joined tables,
    the run into the history, and the message; then the manifest of the
    four tables, which it returns. Given ``run_date``, the as-of date is its
    previous business day.
    """
    if run_date is not None:
        as_of = previous_business_day(run_date)
    out = job_output(spark, "variation_report", root)
    run_root = f"{out}/{as_date(as_of).isoformat()}"
    run_id = run_id_for(as_of)
    _write_manifest(spark, [], run_root)  # readers never pair an old manifest with new tables
    v = VariationTables(Tables(spark, root), as_of, pct, fresh)
    try:
        write_bundle({"registered_movers": v.registered_movers.orderBy("fund_id", "tax_id"),
                      "registered_stale_funds": v.registered_stale_funds.orderBy(
                          F.desc("quote_date"), "fund_id", "tax_id")},
                     f"{run_root}/deliverable")
        write_table(v.daily_movers.orderBy("fund_id"), f"{run_root}/daily_movers")
        write_table(v.stale_funds.orderBy(F.desc("quote_date"), "fund_id"),
                    f"{run_root}/stale_funds")
        for name in ("registered_movers", "registered_stale_funds"):
            write_history(getattr(v, name).withColumn("run_id", F.lit(run_id)),
                          f"{out}/history/{name}", runs=[run_id])
        message = variation_message(spark, read_back(spark, f"{run_root}/daily_movers"),
                                    read_back(spark, f"{run_root}/stale_funds"), as_of, pct, run_id,
                                    template)
        write_history(message, f"{out}/message_lines")
        stale_count = _written_count(spark, f"{run_root}/stale_funds")
        write_history(spark.createDataFrame(
            [(run_id, as_date(as_of), str(pct), display_date(as_of), stale_count)],
            "run_id string, as_of date, threshold string, as_of_text string, stale_count long"),
            f"{out}/messages")
        rows = [(n, _written_count(spark, p)) for n, p in (
            ("daily_movers", f"{run_root}/daily_movers"),
            ("stale_funds", f"{run_root}/stale_funds"),
            ("registered_movers", f"{run_root}/deliverable/registered_movers"),
            ("registered_stale_funds", f"{run_root}/deliverable/registered_stale_funds"))]
    finally:
        v.release()
    return _write_manifest(spark, rows, run_root)


POSITION_BUNDLE = ("unified_positions", "borrowed_positions", "lent_positions",
                   "equity_positions")
POSITION_SINGLES = ("current_quotes", "dividend_positions", "futures_positions",
                    "fund_positions", "collateral_summary", "collateral_detail")


def position_tables(t: Tables, as_of, mapping=None) -> dict[str, DataFrame]:
    """The ten tables of the morning report from one reading of the inputs."""
    w = t.watch_list
    ext = {name: pos.extract(t[spec.book], spec, w) for name, spec in pos.EXTRACTS.items()}
    for name in ("borrowed_positions", "lent_positions", "equity_positions"):
        ext[name] = ext[name].persist(StorageLevel.MEMORY_AND_DISK)
    # Newest quotes first, as the report lists them.
    tables = {"current_quotes": reg.current_quotes(
        q.latest_quotes(t.quote_feed, as_of), reg.fund_registry(t.fund_register, t.fund_account),
        mapping).orderBy(F.desc("last_update"), "tax_id")}
    tables.update(ext)
    tables["unified_positions"] = pos.unified_positions(
        ext["borrowed_positions"], ext["lent_positions"], ext["equity_positions"])
    return tables


def position_report(spark: SparkSession, root: str, as_of=AS_OF,
                    mapping: dict[str, str] | None = None, run_date=None) -> DataFrame:
    """Morning job: current quotes, the eight extracts and the unified view.

    The unified view and its three sources are one deliverable (a bundle
    with its own manifest); the other six tables are written beside it; the
    report manifest of all ten is written last and returned. Given
    ``run_date``, the as-of date is its previous business day.
    """
    if run_date is not None:
        as_of = previous_business_day(run_date)
    run_root = f"{job_output(spark, 'position_report', root)}/{as_date(as_of).isoformat()}"
    _write_manifest(spark, [], run_root)
    tables = position_tables(Tables(spark, root), as_of, mapping)
    try:
        bundle = write_bundle({n: tables[n] for n in POSITION_BUNDLE}, f"{run_root}/unified")
        rows = [(r.table_name, r.row_count) for r in bundle.collect()]
        for name in POSITION_SINGLES:
            write_table(tables[name], f"{run_root}/{name}")
            rows.append((name, _written_count(spark, f"{run_root}/{name}")))
    finally:
        for name in ("borrowed_positions", "lent_positions", "equity_positions"):
            tables[name].unpersist()
    return _write_manifest(spark, rows, run_root)


def report_history(spark: SparkSession, root: str, dates=HISTORY_DATES, pct=PCT) -> DataFrame:
    """Registered movers of each as-of date, kept in a history partitioned by run.

    All dates are computed in one pass; each run id is the next business
    day at 17:00. Writing replaces exactly these runs, also those that have no
    movers any more, and keeps the others. Returns the history rows of these runs.
    """
    t = Tables(spark, root)
    days = sorted(as_date(d) for d in dates)
    changes = q.quote_changes_between(t.quote_feed, days[0], days[-1])
    picked = changes.where(F.col("quote_date").isin(*days))
    movers = q.threshold_breaches(picked, pct)
    registry = reg.fund_registry(t.fund_register, t.fund_account)
    run_ids = F.create_map(*[x for d in days for x in (F.lit(d), F.lit(run_id_for(d)))])
    rows = reg.enrich(movers, registry).select(
        F.element_at(run_ids, F.col("quote_date")).alias("run_id"),
        F.col("quote_date").alias("as_of"), "fund_id", "quote_date", "value", "change_label",
        "tax_id", "fund_name")
    path = f"{job_output(spark, 'report_history', root)}/history"
    wanted = [run_id_for(d) for d in days]
    write_history(rows, path, runs=wanted)
    return read_history(spark, path, rows.schema).where(F.col("run_id").isin(wanted))


def sink_table(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Write the current quotes to a fixed folder, replacing its content, and read them back."""
    t = Tables(spark, root)
    df = reg.current_quotes(q.latest_quotes(t.quote_feed, as_of),
                            reg.fund_registry(t.fund_register, t.fund_account))
    path = f"{job_output(spark, 'sink_table', root)}/current_quotes"
    write_table(df, path)
    return read_back(spark, path, df.schema)


def sink_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the unified positions and its three extracts as one bundle; return its manifest."""
    t = Tables(spark, root)
    b = pos.extract(t.borrowed_pos, pos.BORROWED, t.watch_list)
    s = pos.extract(t.lent_pos, pos.LENT, t.watch_list)
    e = pos.extract(t.equity_pos, pos.EQUITY, t.watch_list)
    tables = {"unified_positions": pos.unified_positions(b, s, e), "borrowed_positions": b,
              "lent_positions": s, "equity_positions": e}
    return write_bundle(tables, f"{job_output(spark, 'sink_bundle', root)}/bundle")


def table_digest(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """HTML lines rendering the stale-fund list of the as-of date for a message body."""
    stale = q.stale_funds(q.latest_quotes(Tables(spark, root).quote_feed, as_of))
    return msg.table_digest(stale, ["quote_date", "fund_id"])


def report_messages(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT,
                    template: str = msg.DEFAULT_TEMPLATE) -> DataFrame:
    """Lines of each report's message: the evening's movers and stale funds, the morning's cover."""
    v = VariationTables(Tables(spark, root), as_of, pct, keep=False)
    evening = variation_message(spark, v.daily_movers, v.stale_funds, as_of, pct,
                                run_id_for(as_of), template).select(
        F.lit("variation_report").alias("report"), "run_id", F.lit(as_date(as_of)).alias("as_of"),
        "part_no", "line_no", "html")
    morning_id = run_stamp(dt.datetime.combine(next_business_day(as_of), dt.time(6, 55)))
    cover = ("<p>Attached: current fund quotes, fund positions, provisioned dividends, futures "
             "positions, collateral deposited and required, and the unified view of borrowed, "
             "lent and owned securities.</p>")
    morning = msg.fill_template(msg.literal_part(spark, 0, cover), template).select(
        F.lit("position_report").alias("report"), F.lit(morning_id).alias("run_id"),
        F.lit(as_date(as_of)).alias("as_of"), "part_no", "line_no", "html")
    return evening.unionByName(morning)


# Reference SQL: report manifests as counts of the tables' own reference SQL.
def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"


VARIATION_REPORT_SQL = "\nUNION ALL\n".join([
    _count("daily_movers", DAILY_MOVERS_SQL), _count("stale_funds", STALE_FUNDS_SQL),
    _count("registered_movers", REGISTERED_MOVERS_SQL),
    _count("registered_stale_funds", REGISTERED_STALE_FUNDS_SQL)])

POSITION_REPORT_SQL = "\nUNION ALL\n".join([
    _count("current_quotes", CURRENT_QUOTES_SQL),
    _count("dividend_positions", DIVIDEND_POSITIONS_SQL),
    _count("futures_positions", FUTURES_POSITIONS_SQL),
    _count("fund_positions", FUND_POSITIONS_SQL),
    _count("collateral_summary", COLLATERAL_SUMMARY_SQL),
    _count("collateral_detail", COLLATERAL_DETAIL_SQL),
    _count("unified_positions", UNIFIED_POSITIONS_SQL),
    _count("borrowed_positions", BORROWED_POSITIONS_SQL),
    _count("lent_positions", LENT_POSITIONS_SQL),
    _count("equity_positions", EQUITY_POSITIONS_SQL)])

SINK_BUNDLE_SQL = "\nUNION ALL\n".join([
    _count("unified_positions", UNIFIED_POSITIONS_SQL),
    _count("borrowed_positions", BORROWED_POSITIONS_SQL),
    _count("lent_positions", LENT_POSITIONS_SQL),
    _count("equity_positions", EQUITY_POSITIONS_SQL)])

SINK_TABLE_SQL = CURRENT_QUOTES_SQL

REPORT_HISTORY_SQL = f"""WITH {CURRENT_FEED_SQL}, {REGISTRY_SQL},
runs(as_of, run_id) AS (VALUES (DATE '2024-06-24', '25-06-2024_17-00'),
                               (DATE '2024-06-25', '26-06-2024_17-00'),
                               (DATE '2024-06-26', '27-06-2024_17-00'),
                               (DATE '2024-06-27', '28-06-2024_17-00'),
                               (DATE '2024-06-28', '01-07-2024_17-00'))
SELECT runs.run_id, runs.as_of, l.fund_id, l.quote_date, l.value, l.change_label,
       r.tax_id, r.fund_name
FROM labelled l JOIN runs ON l.quote_date = runs.as_of JOIN registry r ON l.fund_id = r.fund_id
WHERE abs(l.value - l.prev_value) * 100 >= l.value * 3"""

