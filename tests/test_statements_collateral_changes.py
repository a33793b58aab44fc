"""Prices as known over time, collateral allotment and book changes on hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from fundwatch.operators import changes, collateral, quotes, statements
from fundwatch.plans import positions
from fundwatch.sources.readers import SchemaMismatch, read_table
from fundwatch.sources.schemas import (COLLATERAL_POS, FUND_POS, PLEDGED_ASSET, QUOTE_FEED)
from tests.conftest import data_root

UTC = dt.timezone.utc
START, END = dt.datetime(2024, 5, 28, tzinfo=UTC), dt.datetime(2024, 6, 29, tzinfo=UTC)


def _quotes(spark, rows, series="@VCOTA"):
    """Feed rows from (fund, date, value, arrival)."""
    return spark.createDataFrame(
        [(fund, series, dt.date.fromisoformat(day), None if value is None else Decimal(value),
          dt.datetime.fromisoformat(at).replace(tzinfo=UTC)) for fund, day, value, at in rows],
        QUOTE_FEED.schema)


def test_known_prices_follow_arrivals_revisions_and_withdrawals(spark):
    feed = _quotes(spark, [
        (9001, "2020-01-02", 1, "2020-01-02T20:00"),   # old, but known until a newer date arrives
        (9001, "2024-06-03", 3, "2024-06-03T20:00"),
        (9001, "2024-06-03", 3, "2024-06-04T08:00"),   # a repeat changes nothing
        (9001, "2024-05-31", 2, "2024-06-05T08:00"),   # late and older than what is known
        (9001, "2024-06-03", None, "2024-06-06T08:00"),  # withdrawn: the older date counts again
        (9001, "2024-06-10", 4, "2024-06-30T08:00"),   # after the period
        (5, "2024-06-10", None, "2024-06-10T20:00"),
        (5, "2024-06-11", 7, "2024-06-11T20:00"), (5, "2024-06-11", None, "2024-06-12T20:00")])
    known = statements.known_prices(feed, START, END, {"9001": "10007"})
    got = sorted((r.fund_id, r.known_from.astimezone(UTC), r.known_until.astimezone(UTC), str(r.quote_date),
                  int(r.value)) for r in known.collect())

    def at(*when):
        return dt.datetime(2024, *when, tzinfo=UTC)

    assert got == [("10007", START, at(6, 3, 20), "2020-01-02", 1),
                   ("10007", at(6, 3, 20), at(6, 6, 8), "2024-06-03", 3),
                   ("10007", at(6, 6, 8), END, "2024-05-31", 2),
                   ("5", at(6, 11, 20), at(6, 12, 20), "2024-06-11", 7)]
    book = spark.createDataFrame([(1, "A", code, "F", Decimal(2), None, None, None)
                                  for code in (5, 5, None)], FUND_POS.schema)
    assert [(r.client_id, r.shares, r.market_value) for r in
            statements.holding_values(known, book).collect()] == [(1, 4, 28.0)]
    assert statements.known_prices(feed.limit(0), START, END, {}).isEmpty()


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_allotment_uses_up_assets_in_order(spark, partitions):
    """One client holds nearly all rows, so that its line of money spans many partitions."""
    rng, required, pledged = random.Random(4), [], []
    for k in range(400):
        client = 1 if k % 10 else k
        required.append((k, client, None, Decimal(rng.choice([0, 1, 5, 700])) if k % 7 else None))
        pledged.append((k, None, client, None, None, dt.date(2024, 1, 1 + k % 3), None, None, None, None,
                        Decimal(rng.choice([-1, 2, 3, 4, 90, 600]))))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = collateral.collateral_allotment(spark.createDataFrame(required, COLLATERAL_POS.schema),
                                                spark.createDataFrame(pledged, PLEDGED_ASSET.schema))
        got = Counter(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = Counter()
    for client in {r[1] for r in required}:
        assets = [[r[0], r[10]] for r in sorted(pledged, key=lambda r: (r[5], r[0])) if r[2] == client and r[10] > 0]
        for r in required:
            left = r[3] if r[1] == client and r[3] else 0
            while left and assets:
                part = min(left, assets[0][1])
                want[client, r[0], assets[0][0], part] += 1
                left, assets[0][1] = left - part, assets[0][1] - part
                assets = assets if assets[0][1] else assets[1:]
            if left:
                want[client, r[0], None, left] += 1
        want.update((client, None, asset, rest) for asset, rest in assets)
    assert got == want


def test_changes_count_repeats_and_swap_with_the_deliveries(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, " a"), (3, None)]
    a = spark.createDataFrame(rows, "client long, name string")
    b = spark.createDataFrame([(1, "a"), (1, None), (1, None), (2, "a"), (3, None)], a.schema)

    def counts(*books):
        return sorted(map(tuple, changes.change_counts(changes.row_changes(*books), "client").collect()))

    assert counts(a, b) == [(1, 1, 1), (2, 1, 1)]
    assert counts(a, b.where("client = 3")) == [(1, 0, 3), (2, 0, 1)]
    assert counts(a, a.orderBy("name")) == []


def test_book_changes_fail_on_a_missing_column(spark, scratch_dir):
    books = {name: read_table(spark, data_root("sf0.001"), name) for name in positions.CLIENT_KEYS}
    assert positions.book_changes(books, books, scratch_dir).isEmpty()
    with pytest.raises(SchemaMismatch):
        positions.book_changes(books, books | {"lent_pos": books["lent_pos"].drop("val_ir")}, scratch_dir)


def test_net_assets_are_compared_exactly_at_the_limit(spark):
    day = "2024-06-03"
    feed = _quotes(spark, [(k, day, price, f"{day}T20:00") for k, price in enumerate([103, 97, 102, 100, 5])])
    feed = feed.unionByName(_quotes(spark, [(k, day, 1, f"{day}T20:00") for k in range(5)], "@QTDCOTAS"))
    net = [100, 100, 100, None, 0]
    feed = feed.unionByName(_quotes(spark, [(k, day, n, f"{day}T20:00") for k, n in enumerate(net)], "@PL"))
    got = {r.fund_id: r.difference_pct for r in quotes.net_asset_differences(feed.union(feed)).collect()}
    assert got == {"0": 3.0, "1": -3.0, "4": None}
