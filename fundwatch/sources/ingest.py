"""Ingest jobs: load deliveries under declared schemas, quarantine bad rows, curate.

Each job writes curated tables and a quarantine table with a reason per
rejected row, and returns a summary or the curated rows. Reruns over the
same deliveries leave the outputs unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundwatch.sinks.writers import merge_partitions, read_back, write_table
from fundwatch.sources.readers import bind, table_path
from fundwatch.sources.schemas import BOOKS, FUND_ACCOUNT, FUND_REGISTER, QUOTE_FEED, TableSpec


def received_date_utc(ts: str = "received_at"):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def quote_rejections(feed: DataFrame) -> DataFrame:
    """The feed with a ``reason`` column: null for usable rows, else why the row is rejected.

    A row is unusable when a key column or its arrival time is null, or when
    it is dated after the day it arrived. A null value is not a rejection.
    """
    reason = (F.when(F.col("fund_id").isNull(), F.lit("null fund_id"))
              .when(F.col("index_code").isNull(), F.lit("null index_code"))
              .when(F.col("quote_date").isNull(), F.lit("null quote_date"))
              .when(F.col("received_at").isNull(), F.lit("null received_at"))
              .when(F.col("quote_date") > received_date_utc(), F.lit("dated after arrival")))
    return feed.withColumn("reason", reason)


def ingest_quotes(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Curate delivered quote files at ``source`` into a history at ``out``.

    Accepted rows merge into ``out/quotes`` partitioned by ``quote_date``:
    exact repeats collapse, revisions stay as separate rows, and a rerun over
    the same files adds nothing. Rejected rows go to ``out/quarantine``,
    partitioned by reason, which is never null.
    Returns the curated history.
    """
    feed = bind(spark.read.parquet(source), QUOTE_FEED)
    checked = quote_rejections(feed)
    bad = checked.where(F.col("reason").isNotNull())
    merge_partitions(bad, f"{out}/quarantine", "reason", lambda df: df.distinct(),
                     _with_reason(QUOTE_FEED))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    merge_partitions(good, f"{out}/quotes", "quote_date", lambda df: df.distinct(),
                     QUOTE_FEED.schema)
    return read_back(spark, f"{out}/quotes", QUOTE_FEED.schema).select(*QUOTE_FEED.columns)


def _with_reason(spec: TableSpec) -> T.StructType:
    return T.StructType(spec.schema.fields + [T.StructField("reason", T.StringType(), True)])


def ingest_registry(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the fund register and the account register, binding columns by position.

    Rows without a tax id are quarantined with a reason. Writes both curated
    tables and both quarantines, then returns (table_name, row_count,
    rejected_count) as read back from what was written.
    """
    summary = []
    for spec in (FUND_REGISTER, FUND_ACCOUNT):
        df = bind(spark.read.parquet(table_path(root, spec)), spec)
        good = df.where(F.col("tax_id").isNotNull())
        bad = df.where(F.col("tax_id").isNull()).withColumn("reason", F.lit("null tax_id"))
        write_table(good, f"{out}/{spec.name}")
        write_table(bad, f"{out}/quarantine/{spec.name}")
        summary.append((spec.name, read_back(spark, f"{out}/{spec.name}").count(),
                        read_back(spark, f"{out}/quarantine/{spec.name}").count()))
    return spark.createDataFrame(
        summary, "table_name string, row_count bigint, rejected_count bigint")


def ingest_books(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the eight position books as one snapshot under ``out``.

    Each book is bound to its declared schema (the collateral books by
    position), written whole, and counted from what was written. Nothing is
    filtered or deduplicated; a rerun replaces the snapshot.
    """
    summary = []
    for spec in BOOKS:
        df = bind(spark.read.parquet(table_path(root, spec)), spec)
        write_table(df, f"{out}/{spec.name}")
        summary.append((spec.name, read_back(spark, f"{out}/{spec.name}").count()))
    return spark.createDataFrame(summary, "table_name string, row_count bigint")
