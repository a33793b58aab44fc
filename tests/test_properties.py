"""Property tests: quote changes on random feeds equal a plain-Python reading of the rules.

The feeds are generated for the test: a few funds over a few days, with gaps,
zero and negative values, nulls, repeats and later revisions.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundwatch.operators import quotes as q
from fundwatch.sources.schemas import QUOTE_FEED

BASE = dt.date(2024, 3, 1)
VALUES = st.one_of(st.none(), st.sampled_from([Decimal(0), Decimal(-2)]),
                   st.decimals(min_value=Decimal("0.01"), max_value=Decimal("500"), places=2))
ROW = st.tuples(st.integers(1, 3), st.integers(0, 9), VALUES, st.integers(0, 3))


def brute_force(rows, pct):
    current = {}
    for fund, day, value, late in rows:
        key = (fund, day)
        rank = (late, value is not None, value if value is not None else Decimal(0))
        if key not in current or rank > current[key][0]:
            current[key] = (rank, value)
    out = {}
    for (fund, day), (_, value) in current.items():
        if value is None:
            continue
        earlier = current.get((fund, day - 1), (None, None))[1]
        prev = value if earlier is None else earlier
        if value == 0:
            label = "0.0%" if (earlier or 0) == 0 else "-100.0%"
        else:
            tenths = (abs(value - prev) * 1000 / abs(value)).quantize(Decimal(1), ROUND_HALF_UP)
            label = ("-" if prev > value else "+") + f"{tenths // 10}.{tenths % 10}%"
        hit = abs(value - prev) * 100 >= value * pct
        out[(str(fund), BASE + dt.timedelta(days=day))] = (label, hit)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=25), pct=st.sampled_from([0, 1, 3, 10]))
def test_changes_match_brute_force(spark, rows, pct):
    data = [(fund, "@VCOTA", BASE + dt.timedelta(days=day), value,
             dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc) + dt.timedelta(hours=late))
            for fund, day, value, late in rows]
    feed = spark.createDataFrame(data, QUOTE_FEED.schema).repartition(3)
    changes = q.quote_changes_between(feed, BASE, BASE + dt.timedelta(days=9))
    got = {(r.fund_id, r.quote_date): r.change_label for r in changes.collect()}
    want = brute_force(rows, pct)
    assert got == {k: v[0] for k, v in want.items()}
    hits = {(r.fund_id, r.quote_date) for r in q.threshold_breaches(changes, pct).collect()}
    assert hits == {k for k, v in want.items() if v[1]}
