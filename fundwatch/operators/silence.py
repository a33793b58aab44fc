"""Funds that fall behind the others' share prices, tracked as quotes arrive.

A fund is silent while its newest quote date lies more than a given number of days before the newest
of all funds. Both dates only ever rise, so a silence can begin when the market's date rises or with a
fund's first rows, and end only with rows of the fund itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundwatch.operators.feed import share_prices
from fundwatch.sinks.writers import read_back, try_read
from fundwatch.sources.ingest import received_date_utc

SILENT_AFTER = 7

ALERTS = T.StructType([
    T.StructField("fund_id", T.StringType()), T.StructField("alerted_at", T.TimestampType()),
    T.StructField("last_quote", T.DateType()), T.StructField("ended_at", T.TimestampType())])
SPELLS = T.StructType([*ALERTS.fields, T.StructField("newest", T.DateType()),
                       T.StructField("latest", T.BooleanType()), T.StructField("changed", T.BooleanType())])

# Stands for the time of everything that earlier batches brought.
_BEFORE = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def first_arrivals(feed: DataFrame) -> DataFrame:
    """(fund_id, quote_date, at): when a fund's share price of a date first arrived.

    Null prices and rows dated after their arrival don't count. At most one row per fund and date is
    left before the shuffle, however often rows are repeated.
    """
    live = share_prices(feed).where(F.col("value").isNotNull() & (F.col("quote_date") <= received_date_utc()))
    return live.groupBy(F.col("fund_id").cast("string").alias("fund_id"), "quote_date").agg(
        F.min("received_at").alias("at"))


def market_reached(arrivals: DataFrame) -> DataFrame:
    """(day, reached_at) for every calendar day: when the newest date of all funds got that far.

    One row per calendar day, whatever the number of funds, so it is ordered in one task and may be
    broadcast.
    """
    dates = arrivals.groupBy("quote_date").agg(F.min("at").alias("at"))
    in_order = Window.orderBy("at", F.desc("quote_date"))
    before = F.max("quote_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    oldest = F.min("quote_date").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rises = dates.select("quote_date", "at", before.alias("before"), oldest.alias("oldest")).where(
        "before IS NULL OR quote_date > before")
    days = F.sequence(F.coalesce(F.date_add("before", 1), "oldest"), F.col("quote_date"))
    return rises.select(F.explode(days).alias("day"), F.col("at").alias("reached_at"))


def follow_silences(known: DataFrame, arrivals: DataFrame, days: int = SILENT_AFTER) -> DataFrame:
    """Carry every fund's state (``SPELLS``) on over new ``arrivals``.

    ``known`` holds each fund's latest spell. The result has one row per spell, silent
    (``alerted_at`` set) or not; ``latest`` marks the one that lasts and ``changed`` the silences that
    began or ended here.
    """
    market = known.agg(F.max("newest").alias("quote_date")).where("quote_date IS NOT NULL")
    reached = market_reached(arrivals.select("quote_date", "at").unionByName(
        market.withColumn("at", F.lit(_BEFORE))))
    earlier = known.select("fund_id", F.col("newest").alias("quote_date"), F.lit(_BEFORE).alias("at"),
                           "alerted_at", "last_quote")
    by_fund = Window.partitionBy("fund_id").orderBy("at", F.desc("quote_date"))
    newest_before = F.max("quote_date").over(by_fund.rowsBetween(Window.unboundedPreceding, -1))
    steps = (earlier.unionByName(arrivals, allowMissingColumns=True)
             .withColumn("before", newest_before).where("before IS NULL OR quote_date > before")
             .withColumn("until", F.lead("at").over(by_fund))
             .withColumn("day", F.date_add("quote_date", days + 1))
             .join(F.broadcast(reached), "day", "left"))
    # Without a reached day the market isn't that far ahead; greatest() alone would skip the null.
    fell = F.when(F.col("reached_at").isNotNull(), F.greatest("at", "reached_at"))
    fell = F.when(F.col("until").isNull() | (fell < F.col("until")), fell)
    steps = steps.withColumn("silent_from", F.coalesce("alerted_at", fell))
    # A fund that catches up only in part stays in the same silence.
    goes_on = F.coalesce(F.lag("silent_from").over(by_fund).isNotNull()
                         & (F.col("silent_from") == F.col("at")), F.lit(False))
    spell = F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(by_fund)
    spells = (steps.withColumn("goes_on", goes_on).withColumn("spell", spell)
              .groupBy("fund_id", "spell").agg(
                  F.min("silent_from").alias("alerted_at"),
                  F.min(F.coalesce("last_quote", "quote_date")).alias("last_quote"),
                  F.max("until").alias("last_until"), F.max("quote_date").alias("newest"),
                  F.bool_or(F.col("until").isNull()).alias("latest"),
                  F.bool_or(F.col("alerted_at").isNotNull()).alias("was_open")))
    silent = F.col("alerted_at").isNotNull()
    return spells.select(
        "fund_id", "alerted_at", F.when(silent, F.col("last_quote")).alias("last_quote"),
        F.when(~F.col("latest"), F.col("last_until")).alias("ended_at"), "newest", "latest",
        (silent & ~(F.col("was_open") & F.col("latest"))).alias("changed"))


def record_silences(batch: DataFrame, batch_id: int, out: str, days: int = SILENT_AFTER) -> None:
    """Take in one micro-batch: add the silences that it began or ended to the alerts under ``out``.

    The funds' state alternates between two folders and each batch has an alert folder of its own, so
    a batch that runs again after a failure starts from the same state and replaces what it had written.
    """
    spark = batch.sparkSession
    known = spark.createDataFrame([], SPELLS)
    if batch_id > 0:
        known = read_back(spark, f"{out}/state/{(batch_id - 1) % 2}", SPELLS).where("latest")
    state = f"{out}/state/{batch_id % 2}"
    follow_silences(known, first_arrivals(batch), days).write.mode("overwrite").parquet(state)
    changed = read_back(spark, state, SPELLS).where("changed").select(*ALERTS.fieldNames())
    if not changed.isEmpty():
        changed.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")


def read_silences(spark: SparkSession, out: str) -> DataFrame:
    """One row per fund and silence; ``ended_at`` is null while it lasts."""
    written = try_read(spark, f"{out}/alerts", ALERTS)
    if written is None:
        return spark.createDataFrame([], ALERTS)
    return (written.groupBy("fund_id", "alerted_at").agg(F.min("last_quote").alias("last_quote"),
                                                         F.max("ended_at").alias("ended_at"))
            .where("ended_at IS NULL OR ended_at > alerted_at"))
