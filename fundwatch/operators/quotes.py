"""Quote checks: day-over-day changes, threshold breaches, latest quotes, staleness.

Every function takes the delivered feed (or a result of another function
here) and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwatch.functions.cleaning import drop_incomplete
from fundwatch.functions.dates import as_date, is_weekday, trailing_month
from fundwatch.functions.labels import breaches, change_label, change_pct, decimal_lit
from fundwatch.operators.feed import SHARE_PRICE, current_feed, share_prices

CHANGE_COLUMNS = ["fund_id", "quote_date", "value", "prev_value", "change_pct", "change_label"]


def quote_changes_between(feed: DataFrame, start: dt.date | None, end: dt.date | None,
                          index_code: str = SHARE_PRICE,
                          require_previous: bool = False) -> DataFrame:
    """Each current non-null quote dated in ``[start, end]`` with the previous day's value.

    "Previous" is exactly one calendar day earlier, from the current feed, and
    may lie before ``start``; when that row is missing or null the previous
    value is the current one, so a Friday-to-Monday jump shows no change.
    Open bounds (None) cover the whole feed. ``require_previous`` keeps only
    quotes whose previous calendar day has a non-null quote: true
    day-over-day moves.
    """
    scan_start = start - dt.timedelta(days=1) if start is not None else None
    cur = current_feed(share_prices(feed, scan_start, end, index_code))
    today = cur if start is None else cur.where(F.col("quote_date") >= F.lit(start))
    return changes_from_current(today, cur, require_previous)


def changes_from_current(today: DataFrame, current: DataFrame,
                         require_previous: bool = False) -> DataFrame:
    """Label the rows of ``today`` against ``current`` rows one calendar day earlier.

    Both inputs hold one row per (fund, series, date) after the current-feed
    rule. The previous day is found with an equi-join on (fund, series,
    date + 1): both sides are one row per key, so a fund with a long history
    never concentrates in one task.
    """
    today = today.where(F.col("value").isNotNull())
    earlier = current.select("fund_id", "index_code",
                             F.date_add("quote_date", 1).alias("quote_date"),
                             F.col("value").alias("earlier_value"))
    if require_previous:
        earlier = earlier.where(F.col("earlier_value").isNotNull())
    joined = today.join(earlier, ["fund_id", "index_code", "quote_date"],
                        "inner" if require_previous else "left")
    prev = F.coalesce(F.col("earlier_value"), F.col("value"))
    return joined.select(
        F.col("fund_id").cast("string").alias("fund_id"),
        "quote_date",
        "value",
        prev.alias("prev_value"),
        change_pct("value", prev).alias("change_pct"),
        change_label("value", prev, "earlier_value").alias("change_label"),
    )


def quote_changes(feed: DataFrame, as_of, months: int = 1,
                  index_code: str = SHARE_PRICE) -> DataFrame:
    """Quote changes in the trailing window ``[add_months(as_of, -months), as_of]``."""
    start, end = trailing_month(as_of, months)
    return quote_changes_between(feed, start, end, index_code)


def threshold_breaches(changes: DataFrame, pct=3) -> DataFrame:
    """Changes whose move reaches ``pct`` percent of the current value (exact, inclusive)."""
    return changes.where(breaches("value", "prev_value", pct))


def latest_per_fund(changes: DataFrame) -> DataFrame:
    """The newest row of each fund, by ``quote_date``.

    An aggregate over a struct led by the date rather than a sort: it combines
    map-side, so a fund with many rows is reduced before the shuffle.
    """
    rest = [c for c in changes.columns if c not in ("fund_id", "quote_date")]
    newest = changes.groupBy("fund_id").agg(F.max(F.struct("quote_date", *rest)).alias("r"))
    return newest.select("fund_id", *[F.col(f"r.{c}").alias(c) for c in ["quote_date", *rest]])


def latest_quotes(feed: DataFrame, as_of, months: int = 1) -> DataFrame:
    """Each fund's latest non-null share price in the trailing window, with its label."""
    return latest_per_fund(quote_changes(feed, as_of, months))


def latest_breaches(feed: DataFrame, as_of, pct=3, months: int = 1) -> DataFrame:
    """Each fund's most recent breach in the window (the threshold applies first)."""
    return latest_per_fund(threshold_breaches(quote_changes(feed, as_of, months), pct))


def daily_movers(feed: DataFrame, as_of, pct=3) -> DataFrame:
    """Funds whose quote dated exactly ``as_of`` breaches against the day before.

    Only two days of quotes are read.
    """
    d = as_date(as_of)
    return threshold_breaches(quote_changes_between(feed, d, d), pct)


def daily_movers_as_known(feed: DataFrame, as_of, pct=3,
                          known_at: dt.datetime | str | None = None) -> DataFrame:
    """Daily movers from only the rows received by ``known_at`` (default: as_of 20:00 UTC).

    A ``known_at`` without a time zone is read as UTC, whatever the session time zone.
    """
    if known_at is None:
        known_at = dt.datetime.combine(as_date(as_of), dt.time(20, 0))
    if isinstance(known_at, str):
        known_at = dt.datetime.fromisoformat(known_at)
    if known_at.tzinfo is None:
        known_at = known_at.replace(tzinfo=dt.timezone.utc)
    cutoff = F.lit(known_at)
    return daily_movers(feed.where(F.col("received_at") <= cutoff), as_of, pct)


def daily_movers_range(feed: DataFrame, start, end, pct=3) -> DataFrame:
    """Daily movers of every weekday in ``[start, end]``, tagged with their as-of date.

    One pass: the movers of date d are the breaching changes dated d, so the
    whole range is one join rather than one job per date.
    """
    changes = quote_changes_between(feed, as_date(start), as_date(end))
    hits = threshold_breaches(changes.where(is_weekday("quote_date")), pct)
    return hits.select(F.col("quote_date").alias("as_of"), "fund_id", "value", "prev_value",
                       "change_label")


def fresh_dates(latest: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` newest distinct dates among latest quote dates, ranked, with fund counts."""
    per_date = latest.groupBy("quote_date").agg(F.count(F.lit(1)).alias("funds"))
    top = per_date.orderBy(F.col("quote_date").desc()).limit(n)
    # After the limit the rows sit in one partition, so this ranking adds no exchange.
    rank = F.row_number().over(Window.orderBy(F.col("quote_date").desc()))
    return top.select("quote_date", rank.cast("int").alias("rank"), "funds")


def stale_funds(latest: DataFrame, fresh: int = 2) -> DataFrame:
    """Funds whose latest quote date is not among the ``fresh`` newest such dates.

    Staleness is relative to the data: when every feed stops together nothing
    is stale. The fresh dates are at most ``fresh`` rows, so they are broadcast.
    """
    top = F.broadcast(fresh_dates(latest, fresh).select("quote_date"))
    return latest.join(top, "quote_date", "left_anti").select("fund_id", "quote_date")


def stale_count(stale: DataFrame) -> DataFrame:
    """One row with the number of stale funds (0 when none)."""
    return stale.agg(F.count(F.lit(1)).alias("stale_count"))


def latest_dates_by_day(feed: DataFrame, start, end, months: int = 1) -> DataFrame:
    """For every weekday d in ``[start, end]``, each fund's latest non-null quote date
    within ``[add_months(d, -months), d]``.

    A quote is the latest from its own date to the day before the fund's next
    one, and for at most about a month, so it is expanded to just those days.
    """
    start, end = as_date(start), as_date(end)
    window_start, _ = trailing_month(start, months)
    cur = current_feed(share_prices(feed, window_start, end)).where(F.col("value").isNotNull())
    reach = 31 * months + 1
    first = F.greatest(F.col("quote_date"), F.lit(start))
    following = F.lead("quote_date").over(Window.partitionBy("fund_id").orderBy("quote_date"))
    cur = cur.withColumn("until", F.date_sub(following, 1))
    # ``least`` skips the null of a fund's last quote.
    last = F.least(F.date_add("quote_date", reach), F.lit(end), F.col("until"))
    days = cur.where(first <= last).select(
        "fund_id", "quote_date",
        F.explode(F.sequence(first, last)).alias("as_of"))
    return days.where(is_weekday("as_of") &
                      (F.add_months("as_of", -months) <= F.col("quote_date")))


def stale_funds_range(feed: DataFrame, start, end, fresh: int = 2,
                      months: int = 1) -> DataFrame:
    """Stale-fund lists as of every weekday in ``[start, end]``, each with its own window."""
    latest = latest_dates_by_day(feed, start, end, months)
    per_day = latest.groupBy("as_of", "quote_date").agg(F.count(F.lit(1)).alias("funds"))
    rank = F.row_number().over(Window.partitionBy("as_of").orderBy(F.col("quote_date").desc()))
    # At most ``fresh`` dates per weekday of the range: a bounded broadcast.
    newest = F.broadcast(per_day.select("as_of", "quote_date", rank.alias("r"))
                         .where(F.col("r") <= fresh).drop("r"))
    stale = latest.join(newest, ["as_of", "quote_date"], "left_anti")
    return stale.select("as_of", F.col("fund_id").cast("string").alias("fund_id"),
                        F.col("quote_date").alias("last_quote_date"))


def quote_revisions(feed: DataFrame) -> DataFrame:
    """Quote keys delivered with two or more distinct values (null counts as one).

    Two aggregations: by key and value first, which collapses exact repeats
    map-side, then by key.
    """
    key = ["fund_id", "index_code", "quote_date"]
    by_value = feed.groupBy(*key, "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))
    per_key = by_value.groupBy(*key).agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"),
        F.max(F.struct(F.col("last_at"), F.col("value"))).alias("w"))
    return per_key.where(F.col("distinct_values") >= 2).select(
        *key, F.col("deliveries").cast("bigint").alias("deliveries"), "distinct_values",
        "first_received_at", "last_received_at", F.col("w.value").alias("current_value"))


def quote_gaps(feed: DataFrame) -> DataFrame:
    """Interruptions in each fund's share prices, past or open, counted in market dates.

    A market date is a weekday on which at least half of the funds active that day (between
    their first and last price) have a price. ``resumed_on`` is null for a gap still open.
    Market dates are numbered once, so a gap's length is a difference of two numbers.
    """
    prices = current_feed(share_prices(feed)).where(F.col("value").isNotNull()).select(
        "fund_id", "quote_date")
    one = F.lit(1)
    lives = prices.groupBy("fund_id").agg(F.min("quote_date").alias("first"),
                                          F.max("quote_date").alias("last"))
    changes = (prices.select("quote_date", one.alias("priced"), F.lit(0).alias("began"),
                             F.lit(0).alias("ended"))
               .unionAll(lives.select("first", F.lit(0), one, F.lit(0)))
               .unionAll(lives.select("last", F.lit(0), F.lit(0), one)))
    daily = changes.groupBy("quote_date").agg(*[F.sum(c).alias(c)
                                                for c in ("priced", "began", "ended")])
    # One row per calendar date: few enough for a single running total.
    so_far = Window.orderBy("quote_date").rowsBetween(Window.unboundedPreceding, 0)
    active = F.sum("began").over(so_far) - F.sum("ended").over(so_far) + F.col("ended")
    market = (is_weekday("quote_date") & (F.col("priced") * 2 >= active)).cast("int")
    calendar = (daily.select("quote_date", market.alias("is_market"))
                .withColumn("number", F.sum("is_market").over(so_far)))
    total = F.max("number").over(Window.partitionBy())
    calendar = calendar.withColumn("total", total)
    numbered = prices.join(calendar, "quote_date")
    per_fund = Window.partitionBy("fund_id").orderBy("quote_date")
    before_next = F.lead(F.col("number") - F.col("is_market")).over(per_fund)
    gaps = numbered.select(
        F.col("fund_id").cast("string").alias("fund_id"), F.col("quote_date").alias("last_quote"),
        F.lead("quote_date").over(per_fund).alias("resumed_on"),
        (F.coalesce(before_next, F.col("total")) - F.col("number")).alias("missing_days"))
    return gaps.where(F.col("missing_days") > 0)


# Series whose values must agree on every date: price times count is the fund's net assets.
NET_ASSET_SERIES = {"share_price": SHARE_PRICE, "share_count": "@QTDCOTAS", "net_assets": "@PL"}


def net_asset_differences(feed: DataFrame, pct=3) -> DataFrame:
    """Dates on which share price times share count misses net assets by ``pct`` percent or more.

    Only dates with all three values count. The series are read in one pass and brought side by side
    by one aggregation.
    """
    names = list(NET_ASSET_SERIES)
    rows = current_feed(feed.where(F.col("index_code").isin(*NET_ASSET_SERIES.values())))
    sides = rows.groupBy("fund_id", "quote_date").agg(*[
        F.max(F.when(F.col("index_code") == code, F.col("value"))).alias(name)
        for name, code in NET_ASSET_SERIES.items()])
    miss = F.col("share_price") * F.col("share_count") - F.col("net_assets")
    size = F.abs("net_assets")
    found = drop_incomplete(sides, names).withColumn("miss", miss).where(
        (F.col("miss") != 0) & (F.abs("miss") * 100 >= size * decimal_lit(pct)))
    share = F.try_divide(F.col("miss").cast("double"), size.cast("double")) * 100
    return found.select(F.col("fund_id").cast("string").alias("fund_id"), "quote_date", *names,
                        share.alias("difference_pct"))
