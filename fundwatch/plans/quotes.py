"""Quote-check jobs over the extracts under a root folder, with default parameters.

Each job reads ``quote_feed`` (and the registry where needed) and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables named as the extracts; tests run them on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundwatch.functions.dates import previous_business_day
from fundwatch.operators import peers
from fundwatch.operators import quotes as q
from fundwatch.sources.readers import Tables

AS_OF = dt.date(2024, 6, 28)
PCT = 3
RANGE_START, RANGE_END = dt.date(2024, 1, 1), dt.date(2024, 6, 28)
KNOWN_AT = dt.datetime(2024, 6, 28, 20, 0, 0)


def quote_changes(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Share prices of the trailing month with the previous day's value and a change label."""
    return q.quote_changes(Tables(spark, root).quote_feed, as_of)


def threshold_breaches(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT) -> DataFrame:
    """Quote changes of the trailing month that reach the threshold."""
    return q.threshold_breaches(q.quote_changes(Tables(spark, root).quote_feed, as_of), pct)


def latest_breaches(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT) -> DataFrame:
    """Each fund's most recent breach in the trailing month."""
    return q.latest_breaches(Tables(spark, root).quote_feed, as_of, pct)


def latest_quotes(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each fund's latest non-null share price in the trailing month."""
    return q.latest_quotes(Tables(spark, root).quote_feed, as_of)


def daily_movers(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT,
                 run_date=None) -> DataFrame:
    """Funds that moved by at least the threshold on the as-of date.

    Given ``run_date`` instead, the as-of date is its previous business day
    (Friday for a Monday run; no holiday calendar).
    """
    if run_date is not None:
        as_of = previous_business_day(run_date)
    return q.daily_movers(Tables(spark, root).quote_feed, as_of, pct)


def daily_movers_as_known(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT,
                          known_at=KNOWN_AT) -> DataFrame:
    """Daily movers from the rows received by the evening cut-off."""
    return q.daily_movers_as_known(Tables(spark, root).quote_feed, as_of, pct, known_at)


def daily_movers_range(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END,
                       pct=PCT) -> DataFrame:
    """Daily movers of every weekday of a date range."""
    return q.daily_movers_range(Tables(spark, root).quote_feed, start, end, pct)


def fresh_dates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The two newest dates among funds' latest quote dates."""
    return q.fresh_dates(q.latest_quotes(Tables(spark, root).quote_feed, as_of))


def stale_funds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Funds whose latest quote is older than the two freshest dates."""
    return q.stale_funds(q.latest_quotes(Tables(spark, root).quote_feed, as_of))


def stale_count(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Number of stale funds before any registry join."""
    return q.stale_count(q.stale_funds(q.latest_quotes(Tables(spark, root).quote_feed, as_of)))


def stale_funds_range(spark: SparkSession, root: str, start=RANGE_START,
                      end=RANGE_END) -> DataFrame:
    """Stale-fund lists as of every weekday of a date range."""
    return q.stale_funds_range(Tables(spark, root).quote_feed, start, end)


def quote_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Quote keys delivered more than once with differing values."""
    return q.quote_revisions(Tables(spark, root).quote_feed)


def quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Interruptions of each fund's share prices, past or still open, in market dates."""
    return q.quote_gaps(Tables(spark, root).quote_feed)


def net_asset_check(spark: SparkSession, root: str, pct=PCT) -> DataFrame:
    """Share prices that contradict the fund's own net assets and share count, on any date."""
    return q.net_asset_differences(Tables(spark, root).quote_feed, pct)


def stale_fund_peers(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The five quoting funds that moved most like each stale fund, with the price each implies."""
    return peers.stale_fund_peers(Tables(spark, root).quote_feed, as_of)


# Reference SQL. ``current`` applies the current-feed rule with a window,
# ``changes`` joins each quote to the row one calendar day earlier, and the
# label's tenths are computed on integers scaled by 10^8.
CURRENT_FEED_SQL = """
current AS (
  SELECT fund_id, index_code, quote_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY fund_id, index_code, quote_date
                                 ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
    FROM quote_feed) WHERE rn = 1),
prices AS (SELECT * FROM current WHERE index_code = '@VCOTA'),
changes_all AS (
  SELECT fund_id, quote_date, value, prev_value, earlier_value,
         CAST(abs(value - prev_value) * 100000000 AS HUGEINT) AS d8,
         CAST(abs(value) * 100000000 AS HUGEINT) AS a8
  FROM (SELECT t1.fund_id, t1.quote_date, t1.value, t2.value AS earlier_value,
               coalesce(t2.value, t1.value) AS prev_value
        FROM prices t1 LEFT JOIN prices t2
          ON t1.fund_id = t2.fund_id AND t1.quote_date = t2.quote_date + INTERVAL 1 DAY
        WHERE t1.value IS NOT NULL)),
labelled AS (
  SELECT CAST(fund_id AS VARCHAR) AS fund_id, quote_date, value, prev_value,
         CASE WHEN value = 0 THEN NULL
              ELSE CAST(value - prev_value AS DOUBLE) / abs(CAST(value AS DOUBLE)) * 100
         END AS change_pct,
         CASE WHEN value = 0 THEN
                CASE WHEN coalesce(earlier_value, 0) = 0 THEN '0.0%' ELSE '-100.0%' END
              ELSE (CASE WHEN prev_value > value THEN '-' ELSE '+' END)
                   || CAST((2000 * d8 + a8) // (2 * a8) // 10 AS VARCHAR) || '.'
                   || CAST((2000 * d8 + a8) // (2 * a8) % 10 AS VARCHAR) || '%'
         END AS change_label
  FROM changes_all)"""

QUOTE_CHANGES_SQL = f"""WITH {CURRENT_FEED_SQL}
SELECT * FROM labelled WHERE quote_date BETWEEN DATE '2024-05-28' AND DATE '2024-06-28'"""

THRESHOLD_BREACHES_SQL = f"""WITH {CURRENT_FEED_SQL}
SELECT * FROM labelled WHERE quote_date BETWEEN DATE '2024-05-28' AND DATE '2024-06-28'
  AND abs(value - prev_value) * 100 >= value * 3"""

LATEST_QUOTES_SQL = f"""WITH {CURRENT_FEED_SQL},
w AS (SELECT * FROM labelled WHERE quote_date BETWEEN DATE '2024-05-28' AND DATE '2024-06-28')
SELECT * FROM w WHERE quote_date = (SELECT max(quote_date) FROM w x WHERE x.fund_id = w.fund_id)"""

LATEST_BREACHES_SQL = f"""WITH {CURRENT_FEED_SQL},
w AS (SELECT * FROM labelled WHERE quote_date BETWEEN DATE '2024-05-28' AND DATE '2024-06-28'
        AND abs(value - prev_value) * 100 >= value * 3)
SELECT * FROM w WHERE quote_date = (SELECT max(quote_date) FROM w x WHERE x.fund_id = w.fund_id)"""

DAILY_MOVERS_SQL = f"""WITH {CURRENT_FEED_SQL}
SELECT * FROM labelled WHERE quote_date = DATE '2024-06-28'
  AND abs(value - prev_value) * 100 >= value * 3"""

DAILY_MOVERS_AS_KNOWN_SQL = DAILY_MOVERS_SQL.replace(
    "FROM quote_feed)",
    "FROM quote_feed WHERE received_at <= TIMESTAMPTZ '2024-06-28 20:00:00+00')")

DAILY_MOVERS_RANGE_SQL = f"""WITH {CURRENT_FEED_SQL}
SELECT quote_date AS as_of, fund_id, value, prev_value, change_label FROM labelled
WHERE quote_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-28'
  AND dayofweek(quote_date) NOT IN (0, 6)
  AND abs(value - prev_value) * 100 >= value * 3"""

_LATEST_SQL = f"""WITH {CURRENT_FEED_SQL},
w AS (SELECT * FROM labelled WHERE quote_date BETWEEN DATE '2024-05-28' AND DATE '2024-06-28'),
latest AS (SELECT fund_id, max(quote_date) AS quote_date FROM w GROUP BY fund_id),
fresh AS (SELECT DISTINCT quote_date FROM latest ORDER BY quote_date DESC LIMIT 2)"""

FRESH_DATES_SQL = f"""{_LATEST_SQL}
SELECT f.quote_date,
       CAST((SELECT count(*) FROM fresh g WHERE g.quote_date >= f.quote_date) AS INTEGER) AS rank,
       (SELECT count(*) FROM latest l WHERE l.quote_date = f.quote_date) AS funds
FROM fresh f"""

STALE_FUNDS_SQL = f"""{_LATEST_SQL}
SELECT fund_id, quote_date FROM latest WHERE quote_date NOT IN (SELECT quote_date FROM fresh)"""

STALE_COUNT_SQL = f"""{_LATEST_SQL}
SELECT count(*) AS stale_count FROM latest
WHERE quote_date NOT IN (SELECT quote_date FROM fresh)"""

STALE_FUNDS_RANGE_SQL = f"""WITH {CURRENT_FEED_SQL},
days AS (SELECT CAST(d AS DATE) AS as_of
         FROM range(DATE '2024-01-01', DATE '2024-06-29', INTERVAL 1 DAY) r(d)
         WHERE dayofweek(d) NOT IN (0, 6)),
latest AS (
  SELECT days.as_of, p.fund_id, max(p.quote_date) AS quote_date
  FROM days JOIN prices p
    ON p.value IS NOT NULL AND p.quote_date <= days.as_of
   AND p.quote_date >= CAST(days.as_of - INTERVAL 1 MONTH AS DATE)
  GROUP BY days.as_of, p.fund_id),
ranked AS (
  SELECT as_of, quote_date, dense_rank() OVER (PARTITION BY as_of ORDER BY quote_date DESC) AS r
  FROM latest)
SELECT l.as_of, CAST(l.fund_id AS VARCHAR) AS fund_id, l.quote_date AS last_quote_date
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM ranked k WHERE k.as_of = l.as_of
                  AND k.quote_date = l.quote_date AND k.r <= 2)"""

QUOTE_REVISIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fund_id, index_code, quote_date
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM quote_feed),
groups AS (
  SELECT fund_id, index_code, quote_date, count(*) AS deliveries,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM quote_feed GROUP BY fund_id, index_code, quote_date)
SELECT g.*, r.value AS current_value
FROM groups g JOIN ranked r ON r.rn = 1 AND r.fund_id = g.fund_id
  AND r.index_code = g.index_code AND r.quote_date = g.quote_date
WHERE g.distinct_values >= 2"""

QUOTE_GAPS_SQL = f"""WITH {CURRENT_FEED_SQL},
priced AS (SELECT fund_id, quote_date FROM prices WHERE value IS NOT NULL),
lives AS (SELECT fund_id, min(quote_date) AS a, max(quote_date) AS b FROM priced GROUP BY fund_id),
daily AS (SELECT quote_date, count(*) AS n FROM priced GROUP BY quote_date),
market AS (
  SELECT quote_date AS d FROM daily JOIN lives ON quote_date BETWEEN a AND b
  WHERE dayofweek(quote_date) NOT IN (0, 6)
  GROUP BY quote_date, n HAVING 2 * n >= count(*)),
steps AS (SELECT fund_id, quote_date, lead(quote_date) OVER (PARTITION BY fund_id
                                                             ORDER BY quote_date) AS following
          FROM priced)
SELECT CAST(fund_id AS VARCHAR) AS fund_id, quote_date AS last_quote, following AS resumed_on,
       count(*) AS missing_days
FROM steps JOIN market ON d > quote_date AND (following IS NULL OR d < following)
GROUP BY ALL"""

NET_ASSET_CHECK_SQL = f"""WITH {CURRENT_FEED_SQL},
sides AS (
  SELECT CAST(p.fund_id AS VARCHAR) AS fund_id, p.quote_date, p.value AS share_price,
         c.value AS share_count, n.value AS net_assets,
         CAST(p.value AS DOUBLE) * CAST(c.value AS DOUBLE) - CAST(n.value AS DOUBLE) AS miss
  FROM current p JOIN current c USING (fund_id, quote_date) JOIN current n USING (fund_id, quote_date)
  WHERE p.index_code = '@VCOTA' AND c.index_code = '@QTDCOTAS' AND n.index_code = '@PL')
SELECT fund_id, quote_date, share_price, share_count, net_assets,
       miss / nullif(abs(CAST(net_assets AS DOUBLE)), 0) * 100 AS difference_pct
FROM sides WHERE miss <> 0 AND abs(miss) * 100 >= 3 * abs(CAST(net_assets AS DOUBLE))"""

STALE_FUND_PEERS_SQL = f"""{_LATEST_SQL},
now AS (SELECT w.* FROM w JOIN latest USING (fund_id, quote_date)),
moves AS (
  SELECT CAST(fund_id AS VARCHAR) AS fund_id, quote_date,
         CAST(value AS DOUBLE) / CAST(earlier_value AS DOUBLE) - 1 AS x
  FROM changes_all WHERE value > 0 AND earlier_value > 0
    AND quote_date > DATE '2023-06-28' AND quote_date <= DATE '2024-06-28'),
pairs AS (
  SELECT s.fund_id, p.fund_id AS peer_id, corr(a.x, b.x) AS correlation
  FROM now s JOIN now p ON s.quote_date NOT IN (SELECT quote_date FROM fresh)
                       AND p.quote_date IN (SELECT quote_date FROM fresh)
  JOIN moves a ON a.fund_id = s.fund_id
  JOIN moves b ON b.fund_id = p.fund_id AND b.quote_date = a.quote_date
  GROUP BY ALL HAVING count(*) >= 100 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY fund_id ORDER BY correlation DESC, CAST(peer_id AS BIGINT))
                 AS INTEGER) AS rank FROM pairs)
SELECT r.fund_id, r.rank, r.peer_id, r.correlation, s.quote_date AS last_quote,
       CAST(s.value AS DOUBLE) * CAST(p.value AS DOUBLE) / nullif(CAST(t.value AS DOUBLE), 0) AS implied_value
FROM ranked r JOIN now s ON s.fund_id = r.fund_id JOIN now p ON p.fund_id = r.peer_id
LEFT JOIN prices t ON CAST(t.fund_id AS VARCHAR) = r.peer_id AND t.quote_date = s.quote_date
WHERE r.rank <= 5"""
