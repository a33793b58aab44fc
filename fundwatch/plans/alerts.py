"""Alert jobs: message lines, the clients concerned, and corrections to past alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import alerts as al
from fundwatch.operators import quotes as q
from fundwatch.operators import registry as reg
from fundwatch.plans.quotes import (AS_OF, CURRENT_FEED_SQL, DAILY_MOVERS_SQL, LATEST_QUOTES_SQL,
                                    PCT, STALE_FUNDS_SQL)
from fundwatch.plans.registry import FUND_REGISTRY_SQL
from fundwatch.sources.readers import Tables


def alert_message_lines(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT) -> DataFrame:
    """Every mover and stale fund of the evening message, marked when the sheets lack it."""
    t = Tables(spark, root)
    return al.message_lines(q.daily_movers(t.quote_feed, as_of, pct),
                            q.stale_funds(q.latest_quotes(t.quote_feed, as_of)),
                            reg.fund_registry(t.fund_register, t.fund_account))


def alert_client_impact(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT,
                        mapping: dict[str, str] | None = None) -> DataFrame:
    """Clients holding the funds on the alert lists, with value at stake and gain or loss."""
    t = Tables(spark, root)
    latest = q.latest_quotes(t.quote_feed, as_of)
    return al.client_impact(q.daily_movers(t.quote_feed, as_of, pct), q.stale_funds(latest),
                            latest, t.fund_pos,
                            reg.DEFAULT_CODE_MAPPING if mapping is None else mapping)


def alert_corrections(spark: SparkSession, root: str, pct=PCT) -> DataFrame:
    """Past mover alerts that quotes received later have missed, withdrawn or restated."""
    return al.alert_corrections(Tables(spark, root).quote_feed, pct)


# Reference SQL over the alert lists' own reference SQL.
ALERT_MESSAGE_LINES_SQL = f"""
WITH m AS ({DAILY_MOVERS_SQL}), s AS ({STALE_FUNDS_SQL}), r AS ({FUND_REGISTRY_SQL})
SELECT 'movers' AS section, fund_id, quote_date, 'R$ ' || printf('%.8f', value) AS value_text,
       'R$ ' || printf('%.8f', prev_value) AS prev_text, change_label,
       fund_id IN (SELECT fund_id FROM r WHERE fund_id IS NOT NULL) AS in_sheets FROM m
UNION ALL
SELECT 'stale', fund_id, quote_date, NULL, NULL, NULL,
       fund_id IN (SELECT fund_id FROM r WHERE fund_id IS NOT NULL) FROM s"""

ALERT_CLIENT_IMPACT_SQL = f"""
WITH m AS ({DAILY_MOVERS_SQL}), s AS ({STALE_FUNDS_SQL}), l AS ({LATEST_QUOTES_SQL}),
alerts AS (
  SELECT 'mover' AS alert, l.*, m.value - m.prev_value AS move FROM l JOIN m USING (fund_id)
  UNION ALL SELECT 'stale', l.*, NULL FROM l JOIN s USING (fund_id)),
held AS (SELECT CAST(codigofundosinacor AS VARCHAR) AS code, codigo AS client_id,
                CAST(sum(qtdcotas) AS DECIMAL(30, 8)) AS shares
         FROM fund_pos GROUP BY ALL)
SELECT alert, code AS fund_id, client_id, shares, quote_date,
       CAST(shares AS DOUBLE) * CAST(value AS DOUBLE) AS market_value,
       CAST(shares AS DOUBLE) * CAST(move AS DOUBLE) AS gain
FROM alerts JOIN held ON code = CASE WHEN fund_id = '9001' THEN '10007' ELSE fund_id END"""

ALERT_CORRECTIONS_SQL = f"""WITH {CURRENT_FEED_SQL},
reports AS (
  SELECT quote_date AS as_of, * FROM quote_feed WHERE index_code = '@VCOTA'
  UNION ALL SELECT quote_date + 1, * FROM quote_feed WHERE index_code = '@VCOTA'),
arrived AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, fund_id, quote_date
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM reports
  WHERE dayofweek(as_of) NOT IN (0, 6)
    AND received_at <= CAST(CAST(as_of + CASE dayofweek(as_of) WHEN 5 THEN 3 ELSE 1 END
                                 AS TIMESTAMP) + INTERVAL 17 HOUR AS TIMESTAMPTZ)),
then_pairs AS (
  SELECT a.as_of, CAST(a.fund_id AS VARCHAR) AS fund_id, a.value,
         coalesce(b.value, a.value) AS prev
  FROM arrived a LEFT JOIN arrived b ON b.rn = 1 AND b.as_of = a.as_of
   AND b.fund_id = a.fund_id AND b.quote_date = a.as_of - 1
  WHERE a.rn = 1 AND a.quote_date = a.as_of AND a.value IS NOT NULL),
reported AS (SELECT * FROM then_pairs WHERE abs(value - prev) * 100 >= value * 3),
now_list AS (SELECT quote_date AS as_of, fund_id, value, prev_value AS prev FROM labelled
             WHERE dayofweek(quote_date) NOT IN (0, 6)
               AND abs(value - prev_value) * 100 >= value * 3)
SELECT as_of, fund_id,
       CASE WHEN r.value IS NULL THEN 'missed' WHEN c.value IS NULL THEN 'withdrawn'
            ELSE 'restated' END AS correction,
       r.value AS reported_value, r.prev AS reported_prev,
       c.value AS current_value, c.prev AS current_prev
FROM reported r FULL JOIN now_list c USING (as_of, fund_id)
WHERE r.value IS NULL OR c.value IS NULL OR r.value <> c.value OR r.prev <> c.prev"""
