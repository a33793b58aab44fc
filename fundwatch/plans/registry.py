"""Registry jobs: visible funds, fund codes, the crosswalk and current quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import names
from fundwatch.operators import quotes as q
from fundwatch.operators import registry as reg
from fundwatch.plans.quotes import AS_OF, CURRENT_FEED_SQL, PCT
from fundwatch.sources.readers import Tables


def visible_funds(spark: SparkSession, root: str) -> DataFrame:
    """Tax id and name of every visible register row."""
    return reg.visible_funds(Tables(spark, root).fund_register)


def fund_codes(spark: SparkSession, root: str) -> DataFrame:
    """One name and fund code per visible tax id."""
    t = Tables(spark, root)
    return reg.fund_codes(t.fund_register, t.fund_account)


def fund_registry(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk, one row per visible register row."""
    t = Tables(spark, root)
    return reg.fund_registry(t.fund_register, t.fund_account)


def fund_registry_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk with repeated rows removed."""
    t = Tables(spark, root)
    return reg.fund_registry(t.fund_register, t.fund_account, distinct=True)


def current_quotes(spark: SparkSession, root: str, as_of=AS_OF,
                   mapping: dict[str, str] | None = None) -> DataFrame:
    """Latest price of each registered fund for the morning report."""
    t = Tables(spark, root)
    return reg.current_quotes(q.latest_quotes(t.quote_feed, as_of),
                              reg.fund_registry(t.fund_register, t.fund_account), mapping)


def current_quotes_with_unquoted(spark: SparkSession, root: str, as_of=AS_OF,
                                 mapping: dict[str, str] | None = None) -> DataFrame:
    """Latest price per registry row, keeping registered funds without a quote."""
    t = Tables(spark, root)
    return reg.current_quotes(q.latest_quotes(t.quote_feed, as_of),
                              reg.fund_registry(t.fund_register, t.fund_account), mapping,
                              keep_unquoted=True)


def unregistered_quoted_funds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Quoted funds that reports drop because no registry row matches them."""
    t = Tables(spark, root)
    return reg.unregistered_quoted_funds(q.latest_quotes(t.quote_feed, as_of),
                                         reg.fund_registry(t.fund_register, t.fund_account))


def fund_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """The registered fund that each fund name in the client book most likely stands for."""
    t = Tables(spark, root)
    return names.fund_name_matches(t.fund_pos, t.fund_register, t.fund_account)


def unmatched_fund_resolution(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Why each quoted fund is missing from the registry, and where it may be registered."""
    t = Tables(spark, root)
    return reg.unmatched_fund_resolution(unregistered_quoted_funds(spark, root, as_of),
                                         t.fund_register, t.fund_account)


def registered_unquoted_funds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Registered funds with no latest quote in the trailing month."""
    t = Tables(spark, root)
    return reg.registered_unquoted_funds(
        reg.fund_registry(t.fund_register, t.fund_account, distinct=True),
        q.latest_quotes(t.quote_feed, as_of))


def registered_movers(spark: SparkSession, root: str, as_of=AS_OF, pct=PCT) -> DataFrame:
    """Daily movers with the registry's tax id and name; unregistered funds drop out."""
    t = Tables(spark, root)
    movers = q.daily_movers(t.quote_feed, as_of, pct)
    registry = reg.fund_registry(t.fund_register, t.fund_account)
    return reg.enrich(movers, registry).select(
        "fund_id", "quote_date", "value", "prev_value", "change_label", "tax_id", "fund_name")


def registered_stale_funds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Stale funds with the registry's tax id and name."""
    t = Tables(spark, root)
    stale = q.stale_funds(q.latest_quotes(t.quote_feed, as_of))
    registry = reg.fund_registry(t.fund_register, t.fund_account)
    return reg.enrich(stale, registry).select("fund_id", "quote_date", "tax_id", "fund_name")


# Reference SQL: the registry joins register rows to accounts first and
# groups after, in the order the source systems define it.
REGISTRY_SQL = """
visible AS (SELECT tax_id, fund_name FROM fund_register WHERE visible_portal = 1 OR visible = 1),
codes AS (
  SELECT v.tax_id, max(v.fund_name) AS fund_name,
         nullif(regexp_replace(CAST(max(a.account_code) AS VARCHAR), '.$', ''), '') AS fund_id
  FROM visible v JOIN fund_account a ON v.tax_id = a.tax_id GROUP BY v.tax_id),
registry AS (SELECT c.tax_id, c.fund_name, c.fund_id FROM codes c JOIN visible v USING (tax_id))"""

VISIBLE_FUNDS_SQL = f"WITH {REGISTRY_SQL} SELECT * FROM visible"
FUND_CODES_SQL = f"WITH {REGISTRY_SQL} SELECT * FROM codes"
FUND_REGISTRY_SQL = f"WITH {REGISTRY_SQL} SELECT * FROM registry"
FUND_REGISTRY_DISTINCT_SQL = f"WITH {REGISTRY_SQL} SELECT DISTINCT * FROM registry"

LATEST_MAPPED_SQL = f"""WITH {CURRENT_FEED_SQL}, {REGISTRY_SQL},
w AS (SELECT * FROM labelled WHERE quote_date BETWEEN DATE '2024-05-28' AND DATE '2024-06-28'),
latest AS (SELECT * FROM w
           WHERE quote_date = (SELECT max(quote_date) FROM w x WHERE x.fund_id = w.fund_id)),
mapped AS (SELECT CASE WHEN fund_id = '9001' THEN '10007' ELSE fund_id END AS fund_id,
                  quote_date, value FROM latest)"""

CURRENT_QUOTES_SQL = f"""{LATEST_MAPPED_SQL}
SELECT m.quote_date AS last_update, 'R$ ' || printf('%.8f', m.value) AS current_value,
       r.tax_id, r.fund_name
FROM mapped m JOIN registry r ON m.fund_id = r.fund_id"""

CURRENT_QUOTES_WITH_UNQUOTED_SQL = f"""{LATEST_MAPPED_SQL}
SELECT m.quote_date AS last_update, 'R$ ' || printf('%.8f', m.value) AS current_value,
       r.tax_id, r.fund_name
FROM registry r LEFT JOIN mapped m ON m.fund_id = r.fund_id"""

UNREGISTERED_QUOTED_FUNDS_SQL = f"""{LATEST_MAPPED_SQL}
SELECT fund_id, quote_date, value FROM mapped
WHERE fund_id NOT IN (SELECT fund_id FROM registry WHERE fund_id IS NOT NULL)"""

REGISTERED_UNQUOTED_FUNDS_SQL = f"""{LATEST_MAPPED_SQL}
SELECT DISTINCT tax_id, fund_name, fund_id FROM registry
WHERE fund_id IS NULL OR fund_id NOT IN (SELECT fund_id FROM mapped)"""

REGISTERED_MOVERS_SQL = f"""WITH {CURRENT_FEED_SQL}, {REGISTRY_SQL}
SELECT l.fund_id, l.quote_date, l.value, l.prev_value, l.change_label, r.tax_id, r.fund_name
FROM labelled l JOIN registry r ON l.fund_id = r.fund_id
WHERE l.quote_date = DATE '2024-06-28' AND abs(l.value - l.prev_value) * 100 >= l.value * 3"""

REGISTERED_STALE_FUNDS_SQL = f"""WITH {CURRENT_FEED_SQL}, {REGISTRY_SQL},
w AS (SELECT * FROM labelled WHERE quote_date BETWEEN DATE '2024-05-28' AND DATE '2024-06-28'),
latest AS (SELECT fund_id, max(quote_date) AS quote_date FROM w GROUP BY fund_id),
fresh AS (SELECT DISTINCT quote_date FROM latest ORDER BY quote_date DESC LIMIT 2)
SELECT l.fund_id, l.quote_date, r.tax_id, r.fund_name
FROM latest l JOIN registry r ON l.fund_id = r.fund_id
WHERE l.quote_date NOT IN (SELECT quote_date FROM fresh)"""

UNMATCHED_FUND_RESOLUTION_SQL = f"""{UNREGISTERED_QUOTED_FUNDS_SQL.replace(
    "SELECT fund_id, quote_date, value FROM mapped", ", lost AS (SELECT * FROM mapped")}),
owners AS (
  SELECT DISTINCT regexp_replace(CAST(account_code AS VARCHAR), '.$', '') AS fund_id,
         nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS digits FROM fund_account),
known AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits, max(fund_name) AS fund_name,
         max(CASE WHEN visible_portal = 1 OR visible = 1 THEN 1 ELSE 0 END) AS shown
  FROM fund_register GROUP BY 1),
named AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits,
         CAST(max(CAST(fund_id AS BIGINT)) AS VARCHAR) AS registered_as FROM codes GROUP BY 1)
SELECT l.fund_id, l.quote_date, o.digits AS tax_id,
       CASE WHEN o.digits IS NULL THEN 'no_account' WHEN k.shown = 1 THEN 'visible'
            WHEN k.shown = 0 THEN 'hidden' ELSE 'unregistered' END AS status,
       k.fund_name, n.registered_as
FROM lost l LEFT JOIN (SELECT * FROM owners WHERE digits IS NOT NULL) o ON o.fund_id = l.fund_id
LEFT JOIN known k ON k.digits = o.digits LEFT JOIN named n ON n.digits = o.digits"""
