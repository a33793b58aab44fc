"""The current-feed rule over delivered quote rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTE_KEY = ["fund_id", "index_code", "quote_date"]

# The series holding fund share prices; compared as exact text.
SHARE_PRICE = "@VCOTA"


def winning_row() -> Column:
    """Ordering key of the current-feed rule: latest ``received_at``, then larger value.

    ``max`` over a struct compares field by field with nulls lowest, so a
    null value loses a tie against any number.
    """
    return F.struct("received_at", "value")


def current_feed(feed: DataFrame) -> DataFrame:
    """One row per (fund_id, index_code, quote_date): the row that counts.

    A revision replaces a key's value when it arrives later; exact repeats
    collapse. The aggregate combines map-side, so repeated copies of one key
    are reduced before the shuffle. Filters on the key columns applied before
    or after this call reach the Parquet scan.
    """
    won = feed.groupBy(*QUOTE_KEY).agg(F.max(winning_row()).alias("w"))
    return won.select(*QUOTE_KEY, F.col("w.value").alias("value"),
                      F.col("w.received_at").alias("received_at"))


def share_prices(feed: DataFrame, start=None, end=None,
                 index_code: str = SHARE_PRICE) -> DataFrame:
    """Raw feed rows of one series with ``quote_date`` in ``[start, end]`` (open when None)."""
    cond = F.col("index_code") == F.lit(index_code)
    if start is not None:
        cond = cond & (F.col("quote_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("quote_date") <= F.lit(end))
    return feed.where(cond)
