"""Keyed quote tables kept current by merging arriving rows.

The current quote table holds one row per (fund_id, index_code, quote_date),
the row the current-feed rule picks, partitioned by the month of
``quote_date``. A merge rewrites only the months a batch touches: late rows
and revisions reach back days to weeks, so a daily batch rewrites one or two
months, while monthly partitions stay large enough to avoid small files.
Because the rule is a maximum, the result depends neither on batch
boundaries nor on arrival order, and a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundwatch.functions.dates import trailing_month
from fundwatch.operators.feed import SHARE_PRICE, current_feed
from fundwatch.operators.quotes import changes_from_current, threshold_breaches
from fundwatch.session import checkpoint_dir
from fundwatch.sinks.writers import (finish_replacing, merge_partitions, replace_rows, try_read,
                                     write_partitions)
from fundwatch.sources.schemas import PRICE, QUOTE_FEED

LATEST_SCHEMA = T.StructType([T.StructField("fund_id", T.StringType(), True),
                              T.StructField("quote_date", T.DateType(), True),
                              T.StructField("value", PRICE, True)])

MOVERS_SCHEMA = T.StructType([T.StructField("fund_id", T.StringType(), True),
                              T.StructField("value", PRICE, True),
                              T.StructField("prev_value", PRICE, True),
                              T.StructField("change_label", T.StringType(), True),
                              T.StructField("as_of", T.DateType(), True)])


STORED_SCHEMA = T.StructType(QUOTE_FEED.schema.fields
                             + [T.StructField("quote_month", T.DateType(), True)])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("quote_month", F.trunc("quote_date", "month"))


def upsert_quotes(batch: DataFrame, path: str) -> DataFrame:
    """Merge ``batch`` into the current quote table at ``path``.

    Returns the merged rows of the months the batch touched.
    """
    merged = merge_partitions(_with_month(batch.select(*QUOTE_FEED.columns)), path,
                              "quote_month", lambda df: _with_month(current_feed(df)),
                              STORED_SCHEMA)
    return merged.select(*QUOTE_FEED.columns)


def read_current(spark: SparkSession, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The current quote table at ``path``, columns in declared order.

    With ``dates``, only quotes of those dates, from the months that hold them.
    """
    table = spark.read.schema(STORED_SCHEMA).parquet(path)
    if dates is not None:
        months = sorted({d.replace(day=1) for d in dates})
        table = table.where(F.col("quote_month").isin(months) & F.col("quote_date").isin(dates))
    return table.select(*QUOTE_FEED.columns)


def _latest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("fund_id").agg(F.max(F.struct("quote_date", "value")).alias("b"))
    return best.select("fund_id", F.col("b.quote_date").alias("quote_date"),
                       F.col("b.value").alias("value"))


def refresh_latest(batch: DataFrame, merged: DataFrame, current_path: str,
                   latest_path: str) -> DataFrame:
    """Bring the latest-price table up to date after ``batch`` was merged.

    Only funds in the batch can change. For each, the candidates are its
    merged rows on the touched dates and its previous latest row when that
    row's date was not touched (it is then unchanged). If the previous latest
    date was touched and no candidate reaches it (a revision nulled it), the
    fund's full history is rescanned; that is the only case that reads
    beyond the touched dates.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    series = F.col("index_code") == F.lit(SHARE_PRICE)
    funds = batch.where(series).select(F.col("fund_id").cast("string").alias("fund_id")).distinct()
    dates = merged.select("quote_date").distinct()
    prices = (merged.where(series & F.col("value").isNotNull())
              .select(F.col("fund_id").cast("string").alias("fund_id"), "quote_date", "value")
              .join(funds, "fund_id", "left_semi"))
    finish_replacing(spark, latest_path, LATEST_SCHEMA)
    old = try_read(spark, latest_path, LATEST_SCHEMA)
    if old is None:
        old = spark.createDataFrame([], LATEST_SCHEMA)
    old_touched = old.join(funds, "fund_id", "left_semi")
    still_valid = old_touched.join(dates, "quote_date", "left_anti")
    best = _latest(prices.unionByName(still_valid))
    displaced = old_touched.join(dates, "quote_date", "left_semi")
    lost = (displaced.alias("o").join(best.alias("b"), "fund_id", "left")
            .where(F.col("b.quote_date").isNull() | (F.col("b.quote_date") < F.col("o.quote_date")))
            .select("fund_id").checkpoint())
    if lost.isEmpty():
        return replace_rows(old.join(funds, "fund_id", "left_anti").unionByName(best), latest_path)
    history = (read_current(spark, current_path)
               .where(series & F.col("value").isNotNull())
               .select(F.col("fund_id").cast("string").alias("fund_id"), "quote_date", "value")
               .join(lost, "fund_id", "left_semi"))
    fresh = best.join(lost, "fund_id", "left_anti").unionByName(_latest(history))
    updated = old.join(funds, "fund_id", "left_anti").unionByName(fresh)
    return replace_rows(updated, latest_path)


def latest_in_window(latest: DataFrame, as_of, months: int = 1) -> DataFrame:
    """Rows of the latest-price table whose date lies in the trailing window of ``as_of``.

    The streaming latest table keeps every fund's newest price; readers
    apply the window, which gives the same rows as the batch latest quotes.
    """
    start, end = trailing_month(as_of, months)
    return latest.where(F.col("quote_date").between(F.lit(start), F.lit(end)))


def refresh_movers(batch: DataFrame, current_path: str, movers_path: str, pct=3) -> DataFrame:
    """Recompute the movers of every date that a merged batch could have changed.

    A quote on date d is compared with d - 1, so a batch touching d changes
    the movers of d and d + 1. Those dates, a list bounded by the calendar, and the days
    before them are read from the current quote table, which reads only their months, labelled, filtered by the
    threshold, and written with dynamic partition overwrite by ``as_of``.
    A date that had movers before and has none now gets one marker row with
    a null ``fund_id``, so its partition is rewritten rather than left
    stale; readers drop the marker. Dates without movers before or after are
    not written at all.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    day = dt.timedelta(days=1)
    touched = {r[0] for r in batch.select("quote_date").distinct().collect()} - {None}
    affected = sorted(touched | {d + day for d in touched})
    needed = sorted({*affected} | {d - day for d in affected})
    current = read_current(spark, current_path, needed).where(
        F.col("index_code") == F.lit(SHARE_PRICE))
    today = current.where(F.col("quote_date").isin(affected))
    movers = threshold_breaches(changes_from_current(today, current), pct)
    rows = movers.select("fund_id", "value", "prev_value", "change_label",
                         F.col("quote_date").alias("as_of"))
    rows = rows.checkpoint()
    old = try_read(spark, movers_path, MOVERS_SCHEMA)
    if old is None:
        cleared = spark.createDataFrame([], "as_of date")
    else:
        had = old.where(F.col("as_of").isin(affected)).select("as_of").distinct()
        cleared = had.join(rows.select("as_of").distinct(), "as_of", "left_anti")
    markers = cleared.select(
        F.lit(None).cast("string").alias("fund_id"), F.lit(None).cast(PRICE).alias("value"),
        F.lit(None).cast(PRICE).alias("prev_value"), F.lit(None).cast("string").alias(
            "change_label"), "as_of")
    out = rows.unionByName(markers).checkpoint()
    write_partitions(out, movers_path, "as_of")
    return out


def read_movers(spark: SparkSession, path: str) -> DataFrame:
    """The movers table without its marker rows, as (as_of, fund_id, value, prev_value, label)."""
    return (spark.read.schema(MOVERS_SCHEMA).parquet(path).where(F.col("fund_id").isNotNull())
            .select("as_of", "fund_id", "value", "prev_value", "change_label"))
