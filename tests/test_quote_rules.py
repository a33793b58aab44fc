"""Quote checks on small hand-built feeds with hand-derived expectations.

The quotes below are made up for the tests; each fund isolates one rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundwatch.functions.dates import previous_business_day, trailing_month
from fundwatch.operators import quotes as q
from fundwatch.sources.schemas import QUOTE_FEED

AS_OF = dt.date(2024, 3, 15)


def feed_of(spark, rows):
    """Rows of (fund_id, 'MM-DD' or date, value, hours after the quote's 20:00 arrival)."""
    out = []
    for row in rows:
        fund, day, value = row[:3]
        late = row[3] if len(row) > 3 else 0
        d = day if isinstance(day, dt.date) else dt.date.fromisoformat(f"2024-{day}")
        at = dt.datetime(d.year, d.month, d.day, 20, tzinfo=dt.timezone.utc) + dt.timedelta(
            hours=late)
        v = None if value is None else Decimal(str(value))
        out.append((fund, "@VCOTA", d, v, at))
    return spark.createDataFrame(out, QUOTE_FEED.schema)


CASES = [
    (1, "03-14", 100), (1, "03-15", 104),
    (2, "03-14", 100), (2, "03-15", 103),
    (3, "03-14", 103), (3, "03-15", 100),
    (4, "03-14", 5), (4, "03-15", 0),
    (5, "03-14", 0), (5, "03-15", 0),
    (6, "03-08", 100), (6, "03-11", 150),
    (7, "03-12", 100), (7, "03-13", 110), (7, "03-14", 110),
    (8, "02-14", 100),
    (9, "02-14", 100), (9, "02-15", 90),
    (10, "03-14", 100.01), (10, "03-15", 100),
    (11, "03-13", 100), (11, "03-15", None),
    (12, "03-14", -2), (12, "03-15", -2),
    (13, "03-14", 0), (13, "03-15", 50),
    (14, "03-14", 399), (14, "03-15", 400),
]

# fund -> (latest date, label, mover, stale)
EXPECTED = {
    "1": ("03-15", "+3.8%", True, False), "2": ("03-15", "+2.9%", False, False),
    "3": ("03-15", "-3.0%", True, False), "4": ("03-15", "-100.0%", True, False),
    "5": ("03-15", "0.0%", True, False), "6": ("03-11", "+0.0%", False, True),
    "7": ("03-14", "+0.0%", False, False), "9": ("02-15", "-11.1%", False, True),
    "10": ("03-15", "-0.0%", False, False), "11": ("03-13", "+0.0%", False, True),
    "12": ("03-15", "+0.0%", True, False), "13": ("03-15", "+100.0%", True, False),
    "14": ("03-15", "+0.3%", False, False),
}


@pytest.fixture(scope="module")
def feed(spark):
    return feed_of(spark, CASES)


def test_latest_quotes_and_labels(feed):
    got = {r.fund_id: (r.quote_date.strftime("%m-%d"), r.change_label)
           for r in q.latest_quotes(feed, AS_OF).collect()}
    assert got == {f: (d, label) for f, (d, label, _, _) in EXPECTED.items()}


def test_daily_movers(feed):
    got = {r.fund_id for r in q.daily_movers(feed, AS_OF, 3).collect()}
    assert got == {f for f, e in EXPECTED.items() if e[2]}


def test_stale_funds(feed):
    got = {r.fund_id for r in q.stale_funds(q.latest_quotes(feed, AS_OF)).collect()}
    assert got == {f for f, e in EXPECTED.items() if e[3]}
    assert q.stale_count(q.stale_funds(q.latest_quotes(feed, AS_OF))).first().stale_count == 3


def test_fresh_dates_ranked(feed):
    got = [(r.quote_date, r.rank, r.funds) for r in
           q.fresh_dates(q.latest_quotes(feed, AS_OF)).orderBy("rank").collect()]
    assert got == [(dt.date(2024, 3, 15), 1, 9), (dt.date(2024, 3, 14), 2, 1)]


def test_change_pct_uses_current_value_as_denominator(feed):
    row = q.quote_changes(feed, AS_OF).where("fund_id = '1' AND quote_date = '2024-03-15'").first()
    assert row.change_pct == pytest.approx(4 / 104 * 100)
    assert row.prev_value == Decimal("100")


def test_previous_row_may_precede_window(feed):
    row = q.quote_changes(feed, AS_OF).where("fund_id = '9'").first()
    assert row.prev_value == Decimal("100") and row.change_label == "-11.1%"


def test_latest_breach_is_not_latest_quote(feed):
    got = {r.fund_id: r.quote_date for r in q.latest_breaches(feed, AS_OF, 3).collect()}
    assert got["7"] == dt.date(2024, 3, 13)


def test_threshold_monotone_for_positive_values(feed):
    changes = q.quote_changes(feed, AS_OF).where(F.col("value") > 0)
    sizes = [q.threshold_breaches(changes, p).count() for p in (0, 1, 3, 5, 50)]
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[0] == changes.count()


def test_revisions_and_repeats_use_the_current_row(spark):
    rows = CASES + [(2, "03-15", 120, -1), (2, "03-15", 103), (1, "03-15", 104)]
    got = {r.fund_id: r.change_label for r in q.latest_quotes(feed_of(spark, rows), AS_OF).collect()}
    assert got["2"] == "+2.9%" and got["1"] == "+3.8%"


def test_revision_to_null_hides_the_quote(spark):
    rows = [(1, "03-14", 100), (1, "03-15", 104), (1, "03-15", None, 5)]
    got = q.latest_quotes(feed_of(spark, rows), AS_OF).collect()
    assert [(r.quote_date, r.change_label) for r in got] == [(dt.date(2024, 3, 14), "+0.0%")]


def test_tie_on_arrival_takes_larger_value(spark):
    rows = [(1, "03-14", 100), (1, "03-15", 104), (1, "03-15", 110), (1, "03-15", None)]
    got = q.latest_quotes(feed_of(spark, rows), AS_OF).first()
    assert got.value == Decimal("110")


def test_movers_as_known_ignore_late_rows(spark):
    rows = [(1, "03-14", 100), (1, "03-15", 100), (1, "03-15", 110, 20)]
    feed = feed_of(spark, rows)
    assert q.daily_movers_as_known(feed, AS_OF, 3).count() == 0
    assert q.daily_movers(feed, AS_OF, 3).count() == 1
    late = dt.datetime(2024, 3, 20)
    assert q.daily_movers_as_known(feed, AS_OF, 3, late).count() == 1


def test_movers_range_equals_daily_movers_per_day(feed):
    days = [AS_OF - dt.timedelta(days=k) for k in range(0, 10)]
    ranged = q.daily_movers_range(feed, days[-1], days[0], 3)
    for d in days:
        want = sorted(r.fund_id for r in q.daily_movers(feed, d, 3).collect()) if d.weekday() < 5 \
            else []
        got = sorted(r.fund_id for r in ranged.where(F.col("as_of") == d).collect())
        assert got == want, d


def test_stale_range_equals_stale_funds_per_day(feed):
    days = [AS_OF - dt.timedelta(days=k) for k in range(0, 6)]
    ranged = q.stale_funds_range(feed, days[-1], days[0])
    for d in days:
        if d.weekday() >= 5:
            continue
        want = sorted((r.fund_id, r.quote_date) for r in
                      q.stale_funds(q.latest_quotes(feed, d)).collect())
        got = sorted((r.fund_id, r.last_quote_date) for r in
                     ranged.where(F.col("as_of") == d).collect())
        assert got == want, d


def test_revisions_audit(spark):
    rows = [(1, "03-14", 100), (1, "03-14", 101, 3), (1, "03-14", 100), (2, "03-14", None),
            (2, "03-14", 5, 1), (3, "03-14", 7), (3, "03-14", 7)]
    got = {r.fund_id: (r.deliveries, r.distinct_values, r.current_value)
           for r in q.quote_revisions(feed_of(spark, rows)).collect()}
    assert got == {1: (3, 2, Decimal("101")), 2: (2, 2, Decimal("5"))}


@pytest.mark.parametrize("run, as_of", [("2024-03-18", "2024-03-15"), ("2024-03-19", "2024-03-18"),
                                        ("2024-03-17", "2024-03-16")])
def test_previous_business_day(run, as_of):
    assert previous_business_day(run) == dt.date.fromisoformat(as_of)


def test_window_start_clamps_at_month_end():
    assert trailing_month("2024-03-31") == (dt.date(2024, 2, 29), dt.date(2024, 3, 31))
