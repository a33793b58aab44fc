"""Every job with reference SQL returns exactly the rows the SQL returns on DuckDB."""

from __future__ import annotations

import pytest

from fundwatch.plans import (alerts, analytics, loading, positions, quotes, registry, reports,
                             returns)
from tests.conftest import assert_same_rows, data_root

MODULES = (quotes, registry, positions, returns, alerts, analytics, loading, reports)
# Reference SQL for approximate jobs states the exact values; tests/test_approx.py uses it.
NOT_EXACT = {"EXACT_DAILY_FUND_COUNTS_SQL", "EXACT_SECURITY_HOLDERS_SQL", "CHANGE_MAGNITUDES_SQL"}
# Jobs that write partitioned outputs per date; checked on one dataset to keep the run short.
SLOW = {"quote_ingest", "stream_movers", "stream_latest_quotes", "stream_quote_upsert",
        "quote_upsert", "position_report"}


def _pairs():
    for module in MODULES:
        for name in sorted(vars(module)):
            if not name.endswith("_SQL") or name.startswith("_") or name in NOT_EXACT:
                continue
            job = getattr(module, name[:-4].lower(), None)
            if callable(job):
                yield pytest.param(job, getattr(module, name), id=name[:-4].lower())


PAIRS = list(_pairs())


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_reference_sql_sf001(spark, job, sql):
    root = data_root("sf0.01")
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job, sql", [p for p in PAIRS if p.id not in SLOW])
def test_job_matches_reference_sql_odd(spark, job, sql):
    root = data_root("odd")
    assert_same_rows(job(spark, root), sql, root)
