"""Loading jobs: ingest with quarantine, keyed upserts and their streaming forms.

``out`` names the folder of the tables a job maintains: runs given the same one add to it, and a
stream resumes where it stopped. Without it a run starts from nothing in a folder of its own, so it
answers from the present input alone. Each job returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import silence, upsert
from fundwatch.plans.quotes import CURRENT_FEED_SQL
from fundwatch.session import new_output
from fundwatch.sinks.writers import read_back
from fundwatch.sources import ingest
from fundwatch.sources.readers import Tables, table_path
from fundwatch.sources.schemas import QUOTE_FEED
from fundwatch.streaming import quotes as streams

FEED_FILES = "quote_feed*.parquet"


def quote_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curated quote history from the delivered feed, rejected rows quarantined."""
    return ingest.ingest_quotes(spark, table_path(root, QUOTE_FEED),
                                out or new_output(spark, "quote_ingest"))


def registry_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loaded and rejected row counts of the fund and account registers."""
    return ingest.ingest_registry(spark, root, out or new_output(spark, "registry_ingest"))


def book_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row counts of the eight position books written as one snapshot."""
    return ingest.ingest_books(spark, root, out or new_output(spark, "book_ingest"))


def quote_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current quote table after merging the whole feed into it."""
    out = out or new_output(spark, "quote_upsert")
    upsert.upsert_quotes(Tables(spark, root).quote_feed, f"{out}/current")
    return upsert.read_current(spark, f"{out}/current")


def stream_quote_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current quote table maintained by the streaming upsert over the feed files."""
    out = out or new_output(spark, "stream_quote_upsert")
    streams.stream_quote_upsert(streams.quote_stream(spark, root, FEED_FILES),
                                f"{out}/current", f"{out}/_checkpoint")
    return upsert.read_current(spark, f"{out}/current")


def stream_latest_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each fund's latest share price, maintained incrementally over the feed files."""
    out = out or new_output(spark, "stream_latest_quotes")
    streams.stream_latest_quotes(streams.quote_stream(spark, root, FEED_FILES),
                                 f"{out}/current", f"{out}/latest", f"{out}/_checkpoint")
    return read_back(spark, f"{out}/latest", upsert.LATEST_SCHEMA)


def stream_movers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Movers of every quote date, maintained incrementally over the feed files."""
    out = out or new_output(spark, "stream_movers")
    streams.stream_movers(streams.quote_stream(spark, root, FEED_FILES),
                          f"{out}/current", f"{out}/movers", f"{out}/_checkpoint")
    return upsert.read_movers(spark, f"{out}/movers")


def stream_silence_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every silence of a fund while others went on quoting, followed over the feed files."""
    out = out or new_output(spark, "stream_silence_alerts")
    streams.stream_silence_alerts(streams.quote_stream(spark, root, FEED_FILES), out,
                                  f"{out}/_checkpoint")
    return silence.read_silences(spark, out)


# Reference SQL for the tables these jobs maintain.
_RANKED_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fund_id, index_code, quote_date
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM quote_feed)"""

QUOTE_UPSERT_SQL = f"""WITH {_RANKED_SQL}
SELECT fund_id, index_code, quote_date, value, received_at FROM ranked WHERE rn = 1"""

STREAM_QUOTE_UPSERT_SQL = QUOTE_UPSERT_SQL

STREAM_LATEST_QUOTES_SQL = f"""WITH {_RANKED_SQL},
cur AS (SELECT * FROM ranked WHERE rn = 1 AND index_code = '@VCOTA' AND value IS NOT NULL)
SELECT CAST(fund_id AS VARCHAR) AS fund_id, quote_date, value FROM cur c
WHERE quote_date = (SELECT max(quote_date) FROM cur d WHERE d.fund_id = c.fund_id)"""

QUOTE_INGEST_SQL = """
SELECT DISTINCT fund_id, index_code, quote_date, value, received_at FROM quote_feed
WHERE fund_id IS NOT NULL AND index_code IS NOT NULL AND quote_date IS NOT NULL
  AND received_at IS NOT NULL AND quote_date <= CAST(received_at AT TIME ZONE 'UTC' AS DATE)"""

REGISTRY_INGEST_SQL = """
SELECT 'fund_register' AS table_name, count(tax_id) AS row_count,
       count(*) - count(tax_id) AS rejected_count FROM fund_register
UNION ALL
SELECT 'fund_account', count(tax_id), count(*) - count(tax_id) FROM fund_account"""

BOOK_INGEST_SQL = """
SELECT 'equity_pos' AS table_name, count(*) AS row_count FROM equity_pos
UNION ALL SELECT 'dividend_pos', count(*) FROM dividend_pos
UNION ALL SELECT 'futures_pos', count(*) FROM futures_pos
UNION ALL SELECT 'fund_pos', count(*) FROM fund_pos
UNION ALL SELECT 'collateral_pos', count(*) FROM collateral_pos
UNION ALL SELECT 'pledged_asset', count(*) FROM pledged_asset
UNION ALL SELECT 'lent_pos', count(*) FROM lent_pos
UNION ALL SELECT 'borrowed_pos', count(*) FROM borrowed_pos"""

STREAM_MOVERS_SQL = f"""WITH {CURRENT_FEED_SQL}
SELECT quote_date AS as_of, fund_id, value, prev_value, change_label FROM labelled
WHERE abs(value - prev_value) * 100 >= value * 3"""

# Every fund's state at every arrival time; alerts are the turns from one state to the other.
STREAM_SILENCE_ALERTS_SQL = """
WITH live AS (
  SELECT CAST(fund_id AS VARCHAR) AS fund_id, received_at, max(quote_date) AS quote_date FROM quote_feed
  WHERE index_code = '@VCOTA' AND value IS NOT NULL
    AND quote_date <= CAST(received_at AT TIME ZONE 'UTC' AS DATE)
  GROUP BY ALL),
market AS (SELECT received_at, max(max(quote_date)) OVER (ORDER BY received_at) AS market_date
           FROM live GROUP BY received_at),
states AS (
  SELECT f.fund_id, m.received_at, m.market_date,
         max(l.quote_date) OVER (PARTITION BY f.fund_id ORDER BY m.received_at) AS newest
  FROM (SELECT DISTINCT fund_id FROM live) f CROSS JOIN market m
  LEFT JOIN live l ON l.fund_id = f.fund_id AND l.received_at = m.received_at),
flags AS (SELECT *, coalesce(market_date - newest > 7, false) AS silent FROM states),
turns AS (
  SELECT * FROM flags
  QUALIFY silent <> coalesce(lag(silent) OVER (PARTITION BY fund_id ORDER BY received_at), false)),
spells AS (SELECT *, lead(received_at) OVER (PARTITION BY fund_id ORDER BY received_at) AS ended_at
           FROM turns)
SELECT fund_id, received_at AS alerted_at, newest AS last_quote, ended_at FROM spells WHERE silent"""
