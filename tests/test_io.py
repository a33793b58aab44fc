"""Readers, writers, keyed merges and streaming jobs: round trips, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fundwatch.operators import upsert
from fundwatch.plans import loading, reports
from fundwatch.plans import quotes as quotes_plans
from fundwatch.sources.readers import SchemaMismatch, read_table
from fundwatch.sources.schemas import ALL_TABLES, QUOTE_FEED
from tests.conftest import assert_same_rows, data_root


def test_missing_column_fails_at_load(spark, scratch_dir):
    src = pq.read_table(f"{data_root('sf0.001')}/fund_register.parquet").drop(["visible"])
    os.makedirs(f"{scratch_dir}/bad")
    pq.write_table(src, f"{scratch_dir}/bad/fund_register.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch_dir}/bad", "fund_register")


def test_mistyped_column_fails_at_load(spark, scratch_dir):
    src = pq.read_table(f"{data_root('sf0.001')}/watch_list.parquet")
    src = src.set_column(0, "client_id", pc.cast(src["client_id"], "string"))
    os.makedirs(f"{scratch_dir}/bad")
    pq.write_table(src, f"{scratch_dir}/bad/watch_list.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch_dir}/bad", "watch_list")


def test_positional_binding_renames(spark, scratch_dir):
    src = pq.read_table(f"{data_root('sf0.001')}/collateral_pos.parquet")
    src = src.rename_columns(["a", "b", "c", "d"])
    os.makedirs(f"{scratch_dir}/pos")
    pq.write_table(src, f"{scratch_dir}/pos/collateral_pos.parquet")
    df = read_table(spark, f"{scratch_dir}/pos", "collateral_pos")
    assert df.columns == ["id", "cod_cli", "garantia_depositada", "garantia_requerida"]
    assert df.count() == src.num_rows


def test_sink_table_rerun_replaces(spark):
    root = data_root("sf0.01")
    first = reports.sink_table(spark, root).count()
    second = reports.sink_table(spark, root).count()
    assert first == second > 0


def _feed_file(spark, folder, rows):
    """quote_feed in ``folder`` from (fund, date, price) rows, beside real registers."""
    feed = [(fund, "@VCOTA", dt.date.fromisoformat(day), Decimal(value),
             dt.datetime(2024, 6, 28, 20)) for fund, day, value in rows]
    spark.createDataFrame(feed, QUOTE_FEED.schema).write.mode("overwrite").parquet(
        f"{folder}/quote_feed.parquet")
    for name, table in (("fund_register", [("11", "ONE FUND", 1, 1)]), ("fund_account", [("11", 75)])):
        spark.createDataFrame(table, ALL_TABLES[name].schema).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")


def test_report_history_tags_runs(spark):
    rows = reports.report_history(spark, data_root("sf0.1")).collect()
    assert rows and all(r.run_id == reports.run_id_for(r.as_of) for r in rows)
    assert reports.run_id_for(reports.AS_OF) == "01-07-2024_17-00"


def _split_feed(root: str, folder: str, parts: int) -> list[str]:
    """Write the feed into ``parts`` files in arrival order, as deliveries would come."""
    table = pq.read_table(f"{root}/quote_feed.parquet").sort_by("received_at")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/quote_feed_{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _hide(names):
    for n in names:
        os.rename(n, n + ".pending")


def _release(names):
    for n in names:
        os.rename(n + ".pending", n)


def test_upsert_is_independent_of_batches_and_replay(spark, scratch_dir):
    root = data_root("sf0.01")
    feed = read_table(spark, root, "quote_feed")
    target = f"{scratch_dir}/current"
    late = feed.where(F.col("received_at") >= F.lit("2023-01-01").cast("timestamp"))
    early = feed.where(F.col("received_at") < F.lit("2023-01-01").cast("timestamp"))
    upsert.upsert_quotes(late, target)
    upsert.upsert_quotes(early, target)
    upsert.upsert_quotes(late, target)
    assert_same_rows(upsert.read_current(spark, target), loading.QUOTE_UPSERT_SQL, root)


@pytest.mark.parametrize("job", ["stream_quote_upsert", "stream_latest_quotes", "stream_movers",
                                 "stream_silence_alerts"])
def test_streams_read_a_feed_delivered_as_a_folder(spark, scratch_dir, job):
    root = data_root("sf0.001")
    feed = read_table(spark, root, "quote_feed")
    feed.repartition(3).write.parquet(f"{scratch_dir}/in/quote_feed.parquet")
    got = getattr(loading, job)(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert_same_rows(got, getattr(loading, f"{job.upper()}_SQL"), root)


def test_ingest_rerun_adds_no_rows(spark, scratch_dir):
    root = data_root("sf0.001")
    first = loading.quote_ingest(spark, root, scratch_dir).count()
    assert loading.quote_ingest(spark, root, scratch_dir).count() == first


def test_run_date_gives_previous_business_day(spark):
    root = data_root("sf0.01")
    by_run = {tuple(r) for r in quotes_plans.daily_movers(spark, root, run_date="2024-07-01")
              .collect()}
    by_date = {tuple(r) for r in quotes_plans.daily_movers(spark, root).collect()}
    assert by_run == by_date


@pytest.mark.parametrize("job", [loading.quote_ingest, loading.quote_upsert,
                                 loading.stream_quote_upsert, loading.stream_latest_quotes,
                                 loading.stream_movers])
def test_loading_answers_from_the_present_input(spark, scratch_dir, job):
    table = pq.read_table(f"{data_root('sf0.001')}/quote_feed.parquet")
    path = f"{scratch_dir}/quote_feed.parquet"
    pq.write_table(table.slice(0, 400), path)
    job(spark, scratch_dir).count()
    pq.write_table(table.slice(400, 50), path)
    funds = {str(f) for f in table.slice(400, 50)["fund_id"].to_pylist()}
    days = set(table.slice(400, 50)["quote_date"].to_pylist())
    rows = job(spark, scratch_dir).collect()
    assert len(rows) <= 50 and {str(r.fund_id) for r in rows} <= funds
    assert {r["as_of"] if "as_of" in r else r["quote_date"] for r in rows} <= days
