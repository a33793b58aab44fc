"""Month-end quotes and twelve-month returns, for every fund at once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.functions.cleaning import remap_codes
from fundwatch.functions.dates import is_weekday
from fundwatch.operators.feed import current_feed, share_prices

# A zero starting quote is replaced by this value before dividing.
ZERO_GUARD = Decimal("0.00001")


def of_funds(feed: DataFrame, fund_ids: list[str] | DataFrame | None,
             mapping: dict[str, str] | None = None) -> DataFrame:
    """Feed rows of the chosen fund codes: a list, a one-column DataFrame, or None for all.

    ``mapping`` leads from the code under which a fund is quoted to its registry code; choosing
    the latter selects both. A list is compared in the scan, a DataFrame joined.
    """
    if fund_ids is None:
        return feed
    quoted_as = {new: old for old, new in (mapping or {}).items()}
    if isinstance(fund_ids, DataFrame):
        ids = fund_ids.select(F.col(fund_ids.columns[0]).cast("string").alias("code"))
        ids = ids.unionByName(remap_codes(ids, "code", quoted_as))
        wanted = ids.select(F.expr("try_cast(code AS bigint)").alias("fund_id")).distinct()
        return feed.join(wanted, "fund_id", "left_semi")
    codes = {str(i) for i in fund_ids}
    codes |= {quoted_as[c] for c in codes if c in quoted_as}
    return feed.where(F.col("fund_id").isin(*sorted(int(c) for c in codes if c.isdecimal())))


def monthly_last_quotes(feed: DataFrame, min_year: int = 2020) -> DataFrame:
    """Per fund and calendar month since ``min_year``: the last quote of any day and
    the last quote of a weekday, each as a (quote_date, value) struct.

    One aggregation gives both, so month ends and their matches a year later
    come from the same pass over the feed.
    """
    cur = current_feed(share_prices(feed, dt.date(min_year, 1, 1), None))
    dated = F.struct("quote_date", "value")
    return cur.groupBy("fund_id", F.trunc("quote_date", "month").alias("month")).agg(
        F.max(dated).alias("last_any"),
        F.max(F.when(is_weekday("quote_date"), dated)).alias("last_weekday"))


def month_end_rows(monthly: DataFrame) -> DataFrame:
    """Months whose last quote falls on a weekday; a weekend last quote drops the month."""
    return monthly.where(is_weekday("last_any.quote_date")).select(
        "fund_id", "month", F.col("last_any.quote_date").alias("month_end"),
        F.col("last_any.value").alias("value"))


def month_end_quotes(feed: DataFrame, min_year: int = 2020) -> DataFrame:
    """Each fund's last quote of every month since ``min_year``, kept only on a weekday."""
    ends = month_end_rows(monthly_last_quotes(feed, min_year))
    return ends.select(F.col("fund_id").cast("string").alias("fund_id"), "month_end", "value")


def annual_returns(feed: DataFrame, min_year: int = 2020) -> DataFrame:
    """Return from each month-end quote to the last weekday quote of the same month a year later.

    The month ends are joined to the same monthly aggregate shifted back
    twelve months: one left equi-join on (fund, month) rather than a
    correlated lookup per row. An unfinished month counts.
    """
    monthly = monthly_last_quotes(feed, min_year)
    a = month_end_rows(monthly)
    b = monthly.select("fund_id", F.add_months("month", -12).alias("month"),
                       F.col("last_weekday.quote_date").alias("date_b"),
                       F.col("last_weekday.value").alias("value_b"))
    joined = a.join(b, ["fund_id", "month"], "left")
    value_a = F.when(F.col("value") == 0, F.lit(ZERO_GUARD)).otherwise(F.col("value"))
    value_a = value_a.cast("decimal(20,8)")
    before, after = value_a.cast("double"), F.col("value_b").cast("double")
    ret = (after - before) / before * 100
    return joined.select(F.col("fund_id").cast("string").alias("fund_id"),
                         F.col("month_end").alias("date_a"), "date_b",
                         value_a.alias("value_a"), "value_b", ret.alias("return_pct"))
