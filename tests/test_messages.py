"""Report messages carry every row; sketches and quarantines keep small and odd cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fundwatch.operators.approx import approx_daily_fund_counts
from fundwatch.plans.reports import variation_message
from fundwatch.sinks.messages import table_digest
from fundwatch.sources.ingest import ingest_quotes
from fundwatch.sources.schemas import QUOTE_FEED

DAY = dt.date(2024, 6, 28)


def test_message_lists_every_mover_and_stale_fund(spark):
    movers = spark.createDataFrame(
        [(f"m{k:03}", DAY, Decimal("1.5"), Decimal("1"), "+33.3%") for k in range(300)],
        "fund_id string, quote_date date, value decimal(20,8), prev_value decimal(20,8), "
        "change_label string")
    stale = spark.createDataFrame([(f"s{k:03}", DAY) for k in range(300)],
                                  "fund_id string, quote_date date")
    rows = variation_message(spark, movers, stale, DAY, 3, "run").orderBy("part_no", "line_no").collect()
    text = "".join(r.html for r in rows)
    places = [text.index(f">{kind}{k:03}<") for kind in "ms" for k in range(300)]
    assert places == sorted(places)
    assert "300 funds have stale quotes" in text and "R$ 1.50000000" in text
    assert text.startswith("<html>") and text.endswith("</html>")


def test_digest_escapes_cells(spark):
    df = spark.createDataFrame([('a <b> & "c"',), (None,)], "name string")
    lines = [r.html for r in table_digest(df, ["name"]).orderBy("line_no").collect()]
    assert lines[1:3] == ['<tr><td align="center"></td></tr>',
                          '<tr><td align="center">a &lt;b&gt; &amp; &quot;c&quot;</td></tr>']


def test_small_days_are_estimated_within_five_percent(spark):
    feed = spark.range(20_000).selectExpr(
        "explode(sequence(1, 10 + cast(id % 11 as int))) AS k", "id").selectExpr(
        "xxhash64(id, k) AS fund_id", "'@VCOTA' AS index_code", "date_add(DATE'1970-01-01', "
        "cast(id as int)) AS quote_date", "1.0 AS value")
    assert approx_daily_fund_counts(feed).where("abs(funds_est - rows) > 0.05 * rows").isEmpty()


def test_quarantine_keeps_undated_rows_of_earlier_deliveries(spark, scratch_dir):
    for k in range(2):
        row = (k, "@VCOTA", None, Decimal("1"), dt.datetime(2024, 6, 28, 20))
        spark.createDataFrame([row], QUOTE_FEED.schema).write.parquet(f"{scratch_dir}/in{k}")
        ingest_quotes(spark, f"{scratch_dir}/in{k}", f"{scratch_dir}/out")
    kept = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert sorted(r.fund_id for r in kept.collect()) == [0, 1]
