"""Funds whose prices move alike, to judge a missing quote by its peers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwatch.functions.dates import trailing_month
from fundwatch.operators.feed import current_feed, share_prices
from fundwatch.operators.quotes import latest_quotes, quote_changes_between, stale_funds

# Funds of either side that one task compares: two such blocks of a year's changes take a few megabytes.
BLOCK = 512


def daily_moves(feed: DataFrame, after: dt.date, end: dt.date) -> DataFrame:
    """(fund_id, days, changes): each fund's day-over-day changes dated after ``after``, up to ``end``.

    ``days`` counts from ``after``. Both prices of a change must be above 0.
    """
    moves = quote_changes_between(feed, after + dt.timedelta(days=1), end, require_previous=True)
    change = F.col("value").cast("double") / F.col("prev_value").cast("double") - 1
    return (moves.where("value > 0 AND prev_value > 0")
            .select("fund_id", F.struct(F.date_diff("quote_date", F.lit(after)).alias("day"),
                                        change.alias("change")).alias("move"))
            .groupBy("fund_id").agg(F.collect_list("move").alias("moves"))
            .select("fund_id", F.col("moves.day").alias("days"), F.col("moves.change").alias("changes")))


def correlations(own: np.ndarray, others: np.ndarray, shared: int) -> np.ndarray:
    """Pearson's correlation of ``own`` with each row of ``others`` over the days that both have.

    Days without a change are NaN. So is the result where fewer than ``shared`` days are common or
    where all of either fund's changes on them are equal.
    """
    found = np.full(len(others), np.nan)
    present = ~np.isnan(own)
    both = ~np.isnan(others[:, present])
    days = both.sum(axis=1)
    enough = np.flatnonzero(days >= max(shared, 1))
    both, days = both[enough], days[enough, None]
    sides = []
    for values in (np.broadcast_to(own[present], both.shape), others[enough][:, present]):
        varied = (np.where(both, values, -np.inf).max(axis=1, initial=-np.inf)
                  > np.where(both, values, np.inf).min(axis=1, initial=np.inf))
        values = np.where(both, values, 0)
        centred = np.where(both, values - values.sum(axis=1, keepdims=True) / days, 0)
        length = np.sqrt((centred ** 2).sum(axis=1))
        sides.append(centred / np.where(varied & (length > 0), length, np.nan)[:, None])
    found[enough] = (sides[0] * sides[1]).sum(axis=1)
    return found


def _closest(width: int, peers: int, shared: int):
    """The ``peers`` best candidates within a block for each of its stale funds."""

    def closest(block: pd.DataFrame) -> pd.DataFrame:
        moves = np.full((len(block), width), np.nan)
        for row, days, changes in zip(moves, block["days"], block["changes"]):
            row[np.asarray(days, int)] = changes
        stale = block["stale"].to_numpy(bool)
        codes = block["fund_id"].to_numpy()
        names, others = codes[~stale], moves[~stale]
        numbers = names.astype("int64")
        found = []
        for fund, own in zip(codes[stale], moves[stale]):
            score = correlations(own, others, shared)
            best = np.lexsort((numbers, -score))[:peers]  # NaN sorts last
            found += [(fund, names[k], score[k]) for k in best if not np.isnan(score[k])]
        return pd.DataFrame(found, columns=["fund_id", "peer_id", "correlation"])

    return closest


def stale_fund_peers(feed: DataFrame, as_of, peers: int = 5, shared: int = 100,
                     months: int = 12) -> DataFrame:
    """For each stale fund, the quoting funds that moved most like it, and the price each implies.

    Similarity is the correlation of daily changes in the trailing ``months`` over at least ``shared``
    common dates. The implied price moves the fund's last price as the peer's price has moved since
    that date; it is null where the peer had no price then, or a price of 0. Every stale fund is
    compared with every quoting one, block by block, and only each block's best leave it.
    """
    start, end = trailing_month(as_of, months)
    latest = latest_quotes(feed, as_of)
    stale = stale_funds(latest).select("fund_id", F.lit(True).alias("stale"))
    marked = latest.select("fund_id", "quote_date", "value").join(stale, "fund_id", "left").select(
        "fund_id", "quote_date", "value", F.coalesce("stale", F.lit(False)).alias("stale"))
    sizes = {r["stale"]: r["count"] for r in marked.groupBy("stale").count().collect()}
    blocks = {side: F.lit(-(-sizes.get(side, 1) // BLOCK)) for side in (True, False)}

    own = F.pmod(F.xxhash64("fund_id"), F.when(F.col("stale"), blocks[True]).otherwise(blocks[False]))
    facing = F.sequence(F.lit(0), F.when(F.col("stale"), blocks[False]).otherwise(blocks[True]) - 1)
    dealt = (daily_moves(feed, start, end).join(marked.select("fund_id", "stale"), "fund_id")
             .withColumn("own", own.cast("int")).withColumn("facing", F.explode(facing)))
    best = dealt.groupBy(
        F.when(F.col("stale"), F.col("own")).otherwise(F.col("facing")),
        F.when(F.col("stale"), F.col("facing")).otherwise(F.col("own"))).applyInPandas(
        _closest((end - start).days + 1, peers, shared),
        "fund_id string, peer_id string, correlation double")
    order = Window.partitionBy("fund_id").orderBy(F.desc("correlation"), F.col("peer_id").cast("long"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers)

    last = marked.where("stale").select("fund_id", F.col("quote_date").alias("last_quote"),
                                        F.col("value").cast("double").alias("last_value"))
    now = marked.where("NOT stale").select(F.col("fund_id").alias("peer_id"),
                                           F.col("value").cast("double").alias("peer_value"))
    month_start, _ = trailing_month(as_of)
    then = current_feed(share_prices(feed, month_start, end)).select(
        F.col("fund_id").cast("string").alias("peer_id"), F.col("quote_date").alias("last_quote"),
        F.nullif(F.col("value").cast("double"), F.lit(0.0)).alias("peer_then"))
    return (best.join(last, "fund_id").join(now, "peer_id").join(then, ["peer_id", "last_quote"], "left")
            .select("fund_id", "rank", "peer_id", "correlation", "last_quote",
                    (F.col("last_value") * F.col("peer_value") / F.col("peer_then"))
                    .alias("implied_value")))
