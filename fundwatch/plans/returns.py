"""Return jobs: month-end quotes and twelve-month returns for every fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import positions as pos
from fundwatch.operators import returns as r
from fundwatch.operators.registry import DEFAULT_CODE_MAPPING
from fundwatch.plans.quotes import CURRENT_FEED_SQL
from fundwatch.sources.readers import Tables

MIN_YEAR = 2020


def month_end_quotes(spark: SparkSession, root: str, min_year: int = MIN_YEAR,
                     fund_ids: list[str] | None = None) -> DataFrame:
    """Each fund's last quote of every month since ``min_year``, dropped on a weekend."""
    feed = r.of_funds(Tables(spark, root).quote_feed, fund_ids, DEFAULT_CODE_MAPPING)
    return r.month_end_quotes(feed, min_year)


def annual_returns(spark: SparkSession, root: str, min_year: int = MIN_YEAR) -> DataFrame:
    """Return of every fund from each month end to the same month a year later."""
    return r.annual_returns(Tables(spark, root).quote_feed, min_year)


def chosen_fund_returns(spark: SparkSession, root: str, fund_ids: list[str] | None = None,
                        min_year: int = MIN_YEAR,
                        mapping: dict[str, str] | None = None) -> DataFrame:
    """Annual returns of the chosen fund codes only, by default those that watched clients hold."""
    t = Tables(spark, root)
    if fund_ids is None:
        fund_ids = pos.extract(t.fund_pos, pos.FUNDS, t.watch_list).select("fundo").distinct()
    mapping = DEFAULT_CODE_MAPPING if mapping is None else mapping
    return r.annual_returns(r.of_funds(t.quote_feed, fund_ids, mapping), min_year)


# Reference SQL: month ends by year and month, and the date a year later as
# a correlated subquery per month end.
_MONTH_ENDS_SQL = f"""WITH {CURRENT_FEED_SQL},
last_days AS (SELECT fund_id, max(quote_date) AS d FROM prices
              WHERE quote_date >= DATE '2020-01-01'
              GROUP BY fund_id, year(quote_date), month(quote_date)),
ends AS (SELECT l.fund_id, l.d AS month_end, p.value
         FROM last_days l JOIN prices p ON p.fund_id = l.fund_id AND p.quote_date = l.d
         WHERE dayofweek(l.d) NOT IN (0, 6))"""

MONTH_END_QUOTES_SQL = f"""{_MONTH_ENDS_SQL}
SELECT CAST(fund_id AS VARCHAR) AS fund_id, month_end, value FROM ends"""

ANNUAL_RETURNS_SQL = f"""{_MONTH_ENDS_SQL},
with_b AS (
  SELECT e.*, (SELECT max(p.quote_date) FROM prices p
               WHERE p.fund_id = e.fund_id
                 AND year(p.quote_date) = year(e.month_end + INTERVAL 1 YEAR)
                 AND month(p.quote_date) = month(e.month_end + INTERVAL 1 YEAR)
                 AND dayofweek(p.quote_date) NOT IN (0, 6)) AS date_b
  FROM ends e),
vals AS (
  SELECT w.fund_id, w.month_end, w.date_b,
         CAST(CASE WHEN w.value = 0 THEN 0.00001 ELSE w.value END AS DECIMAL(20,8)) AS value_a,
         p.value AS value_b
  FROM with_b w LEFT JOIN prices p ON p.fund_id = w.fund_id AND p.quote_date = w.date_b)
SELECT CAST(fund_id AS VARCHAR) AS fund_id, month_end AS date_a, date_b, value_a, value_b,
       CAST(value_b - value_a AS DOUBLE) / CAST(value_a AS DOUBLE) * 100 AS return_pct
FROM vals"""


CHOSEN_FUND_RETURNS_SQL = f"""SELECT * FROM ({ANNUAL_RETURNS_SQL})
WHERE CASE WHEN fund_id = '9001' THEN '10007' ELSE fund_id END IN (
  SELECT CAST(codigofundosinacor AS VARCHAR) FROM fund_pos
  WHERE codigofundosinacor IS NOT NULL AND codigo IN (SELECT client_id FROM watch_list))"""
