"""What was known at any moment: fund prices by the time they arrived, and holdings valued at them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwatch.functions.cleaning import remap_codes
from fundwatch.functions.dates import trailing_month
from fundwatch.operators.feed import share_prices


def period_of(as_of, months: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """The trailing months up to the end of ``as_of``, from midnight to midnight UTC."""
    first, last = trailing_month(as_of, months)
    midnight = dt.time(tzinfo=dt.timezone.utc)
    return (dt.datetime.combine(first, midnight),
            dt.datetime.combine(last + dt.timedelta(days=1), midnight))


def known_prices(feed: DataFrame, start: dt.datetime, end: dt.datetime,
                 mapping: dict[str, str]) -> DataFrame:
    """(fund_id, known_from, known_until, quote_date, value): each fund's latest price as known then.

    Every delivered quote counts from its arrival until a later delivery for the same date replaces
    it. At any moment the known price is the one of the newest date that has a value. ``start`` is
    included, ``end`` isn't; times without a known price are left out.

    A moment is compared only with quotes from the newest date on that stayed in force throughout the
    period. So a fund's long history plays no part: about a month of moments meets a month of quotes.
    """
    start_at, end_at = F.lit(start), F.lit(end)
    rows = share_prices(feed).where(F.col("received_at") < end_at).withColumn(
        "fund_id", F.col("fund_id").cast("string"))
    rows = (remap_codes(rows, "fund_id", mapping).groupBy("fund_id", "quote_date", "received_at")
            .agg(F.max("value").alias("value")))
    replaced = F.lead("received_at").over(
        Window.partitionBy("fund_id", "quote_date").orderBy("received_at"))
    quotes = (rows.withColumn("until", F.coalesce(replaced, end_at))
              .where((F.col("until") > start_at) & F.col("value").isNotNull())
              .withColumn("since", F.greatest("received_at", start_at)).drop("received_at"))
    throughout = (F.col("since") == start_at) & (F.col("until") == end_at)
    oldest = quotes.where(throughout).groupBy("fund_id").agg(F.max("quote_date").alias("oldest"))
    quotes = quotes.join(oldest, "fund_id", "left").where(
        F.col("oldest").isNull() | (F.col("quote_date") >= F.col("oldest"))).drop("oldest")
    moments = quotes.select("fund_id", F.explode(F.array("since", "until")).alias("at")).where(
        F.col("at") < end_at).distinct()
    in_force = F.when((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until")),
                      F.struct("quote_date", "value"))
    known = moments.join(quotes, "fund_id").groupBy("fund_id", "at").agg(F.max(in_force).alias("price"))
    by_time = Window.partitionBy("fund_id").orderBy("at")
    changes = known.withColumn("before", F.lag("price").over(by_time)).where(
        ~F.col("price").eqNullSafe(F.col("before")))
    until = F.coalesce(F.lead("at").over(by_time), end_at)
    return changes.withColumn("until", until).where("price IS NOT NULL").select(
        "fund_id", F.col("at").alias("known_from"), F.col("until").alias("known_until"), "price.*")


def holding_values(known: DataFrame, fund_book: DataFrame) -> DataFrame:
    """Every client's shares of each fund, valued at every price known in turn."""
    held = (fund_book.where(F.col("codigofundosinacor").isNotNull())
            .groupBy(F.col("codigo").alias("client_id"),
                     F.col("codigofundosinacor").cast("string").alias("fund_id"))
            .agg(F.sum("qtdcotas").cast("decimal(30,8)").alias("shares")))
    value = F.col("shares").cast("double") * F.col("value").cast("double")
    return held.join(known, "fund_id").select(
        "client_id", "fund_id", "known_from", "known_until", "quote_date", "value", "shares",
        value.alias("market_value"))
