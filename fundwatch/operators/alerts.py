"""What follows from the evening alerts: readable lines, clients concerned, later corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwatch.functions.cleaning import remap_codes
from fundwatch.functions.dates import is_weekday
from fundwatch.functions.labels import breaches, currency_label
from fundwatch.operators.feed import share_prices, winning_row

# Hour (UTC) of the evening report, sent on the weekday after its as-of date.
REPORT_HOUR = 17


def message_lines(movers: DataFrame, stale: DataFrame, registry: DataFrame) -> DataFrame:
    """Every mover and stale fund with readable prices; ``in_sheets`` is false for funds that the
    delivered tables lack because no registry row has their code."""
    text = F.lit(None).cast("string")
    lines = movers.select(
        F.lit("movers").alias("section"), "fund_id", "quote_date",
        currency_label("value").alias("value_text"),
        currency_label("prev_value").alias("prev_text"), "change_label")
    lines = lines.unionByName(stale.select(
        F.lit("stale").alias("section"), "fund_id", "quote_date", text.alias("value_text"),
        text.alias("prev_text"), text.alias("change_label")))
    known = registry.select("fund_id", F.lit(True).alias("in_sheets")).distinct()
    return lines.join(known, "fund_id", "left").select(
        "section", "fund_id", "quote_date", "value_text", "prev_text", "change_label",
        F.coalesce("in_sheets", F.lit(False)).alias("in_sheets"))


def client_impact(movers: DataFrame, stale: DataFrame, latest: DataFrame, fund_book: DataFrame,
                  mapping: dict[str, str]) -> DataFrame:
    """Per alert, fund and client holding it: shares, their value, and what the move gained.

    Holdings are summed per client and fund before the join, so repeated book rows and clients
    with many rows are combined where they are read.
    """
    # A mover's latest quote is the one that moved.
    moved = movers.select(F.lit("mover").alias("alert"), "fund_id", "quote_date", "value",
                          (F.col("value") - F.col("prev_value")).cast("double").alias("move"))
    silent = latest.join(stale.select("fund_id"), "fund_id", "left_semi").select(
        F.lit("stale").alias("alert"), "fund_id", "quote_date", "value",
        F.lit(None).cast("double").alias("move"))
    alerts = remap_codes(moved.unionByName(silent), "fund_id", mapping)
    held = (fund_book.where(F.col("codigofundosinacor").isNotNull())
            .groupBy(F.col("codigofundosinacor").cast("string").alias("fund_id"),
                     F.col("codigo").alias("client_id"))
            .agg(F.sum("qtdcotas").cast("decimal(30,8)").alias("shares")))
    shares = F.col("shares").cast("double")
    return held.join(alerts, "fund_id").select(
        "alert", "fund_id", "client_id", "shares", "quote_date",
        (shares * F.col("value").cast("double")).alias("market_value"),
        (shares * F.col("move")).alias("gain"))


def _received_for(as_of: Column) -> Column:
    """Whether a row had arrived when the report for ``as_of`` was sent."""
    day = F.dayofweek(as_of)
    sent = F.date_add(as_of, F.when(day == 6, 3).when(day == 7, 2).otherwise(1))
    seconds = F.unix_date(sent).cast("bigint") * 86400 + REPORT_HOUR * 3600
    return F.unix_micros("received_at") <= seconds * 1_000_000


def alert_corrections(feed: DataFrame, pct=3) -> DataFrame:
    """Past mover alerts that late or revised quotes have proved missed, withdrawn or restated.

    One aggregation gives each quote as it stands now, as the report of its own date saw it, and
    as the next day's report saw it; one join to the previous day then yields both lists for
    every weekday at once.
    """
    date = F.col("quote_date")
    row = winning_row()
    quotes = share_prices(feed).groupBy("fund_id", "quote_date").agg(
        F.max(row)["value"].alias("value"),
        F.max(F.when(_received_for(date), row))["value"].alias("seen"),
        F.max(F.when(_received_for(F.date_add(date, 1)), row))["value"].alias("seen_next_day"))
    earlier = quotes.select("fund_id", F.date_add("quote_date", 1).alias("quote_date"),
                            F.col("value").alias("earlier"),
                            F.col("seen_next_day").alias("seen_earlier"))
    both = (quotes.where(is_weekday("quote_date")).join(earlier, ["fund_id", "quote_date"], "left")
            .withColumn("prev", F.coalesce("earlier", "value"))
            .withColumn("seen_prev", F.coalesce("seen_earlier", "seen")))
    now = F.coalesce(breaches("value", "prev", pct), F.lit(False))
    then = F.coalesce(breaches("seen", "seen_prev", pct), F.lit(False))
    differs = (F.col("value") != F.col("seen")) | (F.col("prev") != F.col("seen_prev"))
    correction = (F.when(now & ~then, "missed").when(then & ~now, "withdrawn")
                  .when(now & then & differs, "restated"))
    listed = both.select("*", now.alias("now"), then.alias("then"),
                         correction.alias("correction")).where("correction IS NOT NULL")
    return listed.select(
        date.alias("as_of"), F.col("fund_id").cast("string").alias("fund_id"), "correction",
        F.when(F.col("then"), F.col("seen")).alias("reported_value"),
        F.when(F.col("then"), F.col("seen_prev")).alias("reported_prev"),
        F.when(F.col("now"), F.col("value")).alias("current_value"),
        F.when(F.col("now"), F.col("prev")).alias("current_prev"))
