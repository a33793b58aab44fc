"""Approximate statistics within their bounds, and identity groups against union-find."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from fundwatch.operators import identity
from fundwatch.plans import analytics
from fundwatch.sources.schemas import FUND_ACCOUNT
from tests.conftest import data_root, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_fund_counts_within_five_percent(spark, name):
    root = data_root(name)
    got = {r.quote_date: (r.funds_est, r.rows)
           for r in analytics.approx_daily_fund_counts(spark, root).collect()}
    exact = {d: (n, rows) for d, n, rows in
             duck(root).execute(analytics.EXACT_DAILY_FUND_COUNTS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for d, (n, rows) in exact.items():
        assert got[d][1] == rows
        assert abs(got[d][0] - n) <= 0.05 * n


def test_security_holders_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r.cod_isin: r for r in analytics.approx_security_holders(spark, root).collect()}
    exact = duck(root).execute(analytics.EXACT_SECURITY_HOLDERS_SQL).fetchall()
    assert len(got) == len(exact)
    for isin, n, positions, qty in exact:
        assert got[isin].positions == positions and got[isin].total_qty == qty
        assert abs(got[isin].holders_est - n) <= 0.05 * n


def test_change_quantiles_rank_bounds(spark):
    root = data_root("sf0.01")
    got = {r.month: r for r in analytics.approx_change_quantiles(spark, root).collect()}
    by_month: dict = {}
    for month, x in duck(root).execute(analytics.CHANGE_MAGNITUDES_SQL).fetchall():
        by_month.setdefault(month, []).append(x)
    assert got.keys() == by_month.keys()
    for month, xs in by_month.items():
        n = len(xs)
        assert got[month].n == n
        for qv, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            assert sum(x <= v for x in xs) >= (qv - 0.01) * n
            assert sum(x < v for x in xs) <= (qv + 0.01) * n


def _union_find(pairs):
    parent: dict = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        parent[find(a)] = find(b)
    return find


def _brute_force_groups(rows):
    nodes, pairs = set(), []
    for tax, code in rows:
        nodes.add(("tax_id", tax))
        text = None if code is None else str(code)
        if text is not None and len(text) >= 2:
            nodes.add(("fund_id", text[:-1]))
            pairs.append((("tax_id", tax), ("fund_id", text[:-1])))
    find = _union_find(pairs)
    members: dict = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        gid = min(v for k, v in group if k == "tax_id")
        for n in group:
            out[n] = (gid, len(group))
    return out


def test_identity_groups_equal_union_find(spark):
    path = f"{data_root('sf0.01')}/fund_account.parquet"
    rows = [(r["tax_id"], r["account_code"]) for r in pq.read_table(path).to_pylist()]
    got = {(r.node_kind, r.node): (r.group_id, r.group_size) for r in
           identity.fund_identity_groups(spark.read.parquet(path)).collect()}
    assert got == _brute_force_groups(rows)


def test_identity_groups_follow_long_chains(spark):
    # A made-up chain: tax id k shares a code with tax id k + 1, 12 links long.
    rows = []
    for k in range(12):
        rows.append((f"T{k:02d}", (100 + k) * 10 + 1))
        rows.append((f"T{k + 1:02d}", (100 + k) * 10 + 2))
    rows.append(("SOLO", 7))
    df = spark.createDataFrame(rows, FUND_ACCOUNT.schema)
    got = {(r.node_kind, r.node): (r.group_id, r.group_size)
           for r in identity.fund_identity_groups(df).collect()}
    assert got == _brute_force_groups(rows)
    assert got[("tax_id", "T12")] == ("T00", 25)
    assert got[("tax_id", "SOLO")] == ("SOLO", 1)
