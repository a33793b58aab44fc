"""Approximate statistics over the full feed and books: distinct counts and quantiles.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge map-side, so one hot group never gathers its raw rows in
one task. Where groups are mostly small, an exact two-stage count is as
cheap and stays within the error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.operators.feed import SHARE_PRICE
from fundwatch.operators.quotes import quote_changes_between


def approx_daily_fund_counts(feed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per quote date: estimated distinct funds with a non-null share price, and exact rows.

    Rows are counted as delivered, repeats and revisions included. The sketches keep small sets
    exactly, so days with few funds are as safe as days with many.
    """
    rows = feed.where((F.col("index_code") == F.lit(SHARE_PRICE)) & F.col("value").isNotNull())
    return rows.groupBy("quote_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fund_id", F.lit(sketch_bits))).cast("double").alias("funds_est"),
        F.count(F.lit(1)).alias("rows"))


def approx_change_quantiles(feed: DataFrame, probabilities=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Per calendar month: exact count and approximate quantiles of |change_pct|.

    Changes are computed over the whole feed; rows with a zero quote have no
    percentage and are left out. ``accuracy`` bounds the rank error by
    1/accuracy of the month's rows.
    """
    changes = quote_changes_between(feed, None, None).where(F.col("change_pct").isNotNull())
    x = F.abs("change_pct")
    q = F.percentile_approx(x, list(probabilities), accuracy)
    per_month = changes.groupBy(F.trunc("quote_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{round(p * 100)}" for p in probabilities]
    return per_month.select("month", "n", *[F.col("q")[i].cast("double").alias(n)
                                            for i, n in enumerate(names)])


def approx_security_holders(equities_book: DataFrame) -> DataFrame:
    """Per ISIN: distinct holders, row count and total quantity.

    Most ISINs have few holders, where a HyperLogLog register collision
    already costs more than 5%, so holders are counted exactly in two
    aggregations: by (ISIN, client) first, which collapses each client's rows
    map-side, then by ISIN. Both stages combine before their shuffle, so a
    widely held ISIN never gathers its raw rows in one task.
    """
    pairs = equities_book.groupBy("cod_isin", "cod_cli").agg(
        F.count(F.lit(1)).alias("n"), F.sum("qtde_tot").alias("qty"))
    return pairs.groupBy("cod_isin").agg(
        F.count(F.lit(1)).cast("double").alias("holders_est"),
        F.sum("n").cast("bigint").alias("positions"),
        F.sum("qty").cast("bigint").alias("total_qty"))
