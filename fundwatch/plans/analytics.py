"""Analytic jobs: approximate statistics, identity reconciliation and quote models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import approx, identity, models
from fundwatch.plans.quotes import AS_OF, CURRENT_FEED_SQL
from fundwatch.sources.readers import Tables


def approx_daily_fund_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of funds that published a share price on each date."""
    return approx.approx_daily_fund_counts(Tables(spark, root).quote_feed)


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly quantiles of absolute daily price changes across all funds."""
    return approx.approx_change_quantiles(Tables(spark, root).quote_feed)


def approx_security_holders(spark: SparkSession, root: str) -> DataFrame:
    """Per ISIN of the equity book, approximate distinct holders and exact totals."""
    return approx.approx_security_holders(Tables(spark, root).equity_pos)


def fund_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids and fund codes grouped into connected identities through account codes."""
    return identity.fund_identity_groups(Tables(spark, root).fund_account)


# Reference SQL: every node's reachable tax ids by a recursive walk over
# shared codes; the group is the least one reached.
FUND_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT tax_id, regexp_replace(CAST(account_code AS VARCHAR), '.$', '') AS code
          FROM fund_account WHERE length(CAST(account_code AS VARCHAR)) >= 2),
reach(tax_id, other) AS (
  SELECT DISTINCT tax_id, tax_id FROM fund_account
  UNION
  SELECT r.tax_id, e2.tax_id FROM reach r
  JOIN edges e1 ON e1.tax_id = r.other JOIN edges e2 ON e2.code = e1.code),
tax_groups AS (SELECT tax_id, min(other) AS group_id FROM reach GROUP BY tax_id),
code_groups AS (SELECT e.code, min(t.group_id) AS group_id
                FROM edges e JOIN tax_groups t USING (tax_id) GROUP BY e.code),
nodes AS (SELECT 'tax_id' AS node_kind, tax_id AS node, group_id FROM tax_groups
          UNION ALL SELECT 'fund_id', code, group_id FROM code_groups)
SELECT node_kind, node, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM nodes"""

EXACT_DAILY_FUND_COUNTS_SQL = """
SELECT quote_date, CAST(count(DISTINCT fund_id) AS DOUBLE) AS funds_est, count(*) AS rows
FROM quote_feed WHERE index_code = '@VCOTA' AND value IS NOT NULL GROUP BY quote_date"""

EXACT_SECURITY_HOLDERS_SQL = """
SELECT cod_isin, CAST(count(DISTINCT cod_cli) AS DOUBLE) AS holders_est, count(*) AS positions,
       CAST(sum(qtde_tot) AS BIGINT) AS total_qty
FROM equity_pos GROUP BY cod_isin"""

# Exact magnitudes of daily changes per month, the population the quantiles approximate.
CHANGE_MAGNITUDES_SQL = f"""WITH {CURRENT_FEED_SQL}
SELECT CAST(date_trunc('month', quote_date) AS DATE) AS month, abs(change_pct) AS x
FROM labelled WHERE value <> 0"""


def quote_anomaly_model(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Trailing-month changes scored against each fund's own normal daily movement."""
    return models.quote_anomalies(Tables(spark, root).quote_feed, as_of)


def stale_risk_model(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Probability that each active fund publishes no quote in the week after the as-of date."""
    return models.stale_risk(Tables(spark, root).quote_feed, as_of)
