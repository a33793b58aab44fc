"""Registry, position and return rules on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundwatch.functions.labels import currency_label
from fundwatch.operators import positions as pos
from fundwatch.operators import registry as reg
from fundwatch.operators import returns as ret
from fundwatch.plans import returns as returns_plans
from fundwatch.sources.schemas import (ALL_TABLES, BORROWED_POS, EQUITY_POS, FUND_ACCOUNT,
                                       FUND_REGISTER, LENT_POS, QUOTE_FEED, WATCH_LIST)
from tests.conftest import data_root



def register(spark, rows):
    return spark.createDataFrame(rows, FUND_REGISTER.schema)


def accounts(spark, rows):
    return spark.createDataFrame(rows, FUND_ACCOUNT.schema)


def test_name_and_code_are_separate_maxima(spark):
    r = register(spark, [("T1", "Alfa", 1, 0), ("T1", "Beta", 0, 1)])
    a = accounts(spark, [("T1", 1231), ("T1", 4567)])
    assert [tuple(x) for x in reg.fund_codes(r, a).collect()] == [("T1", "Beta", "456")]
    assert reg.fund_registry(r, a).count() == 2
    assert reg.fund_registry(r, a, distinct=True).count() == 1


@pytest.mark.parametrize("codes, want", [([99, 100], "10"), ([7], None), ([None], None)])
def test_code_is_numeric_max_without_check_digit(spark, codes, want):
    r = register(spark, [("T1", "Alfa", 1, 1)])
    a = accounts(spark, [("T1", c) for c in codes])
    assert reg.fund_codes(r, a).first().fund_id == want


def test_visibility_flags(spark):
    r = register(spark, [("A", "a", 0, 0), ("B", "b", None, 0), ("C", "c", None, 1)])
    assert [x.tax_id for x in reg.visible_funds(r).collect()] == ["C"]


def test_tax_id_without_account_is_absent(spark):
    r = register(spark, [("A", "a", 1, 1), ("B", "b", 1, 1)])
    a = accounts(spark, [("A", 12)])
    assert [x.tax_id for x in reg.fund_registry(r, a).collect()] == ["A"]


def test_current_quotes_remap_and_inner_join(spark):
    latest = spark.createDataFrame(
        [("9001", dt.date(2024, 6, 28), Decimal("1234.5")), ("55", dt.date(2024, 6, 28),
                                                           Decimal("-2"))],
        "fund_id string, quote_date date, value decimal(20,8)")
    registry = spark.createDataFrame([("T1", "Fund", "10007"), ("T2", "Other", "99")],
                                     "tax_id string, fund_name string, fund_id string")
    got = [tuple(r) for r in reg.current_quotes(latest, registry).collect()]
    assert got == [(dt.date(2024, 6, 28), "R$ 1234.50000000", "T1", "Fund")]
    kept = reg.current_quotes(latest, registry, keep_unquoted=True).collect()
    assert sorted((r.tax_id, r.current_value) for r in kept) == [
        ("T1", "R$ 1234.50000000"), ("T2", None)]
    unreg = reg.unregistered_quoted_funds(latest, registry).collect()
    assert [r.fund_id for r in unreg] == ["55"]


def test_currency_label_negative_and_small(spark):
    df = spark.createDataFrame([(Decimal("-0.00000001"),), (Decimal("0"),)], "v decimal(20,8)")
    assert [r[0] for r in df.select(currency_label("v")).collect()] == [
        "R$ -0.00000001", "R$ 0.00000000"]


def _book(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


def _borrowed(spark, clients):
    return _book(spark, BORROWED_POS, [(c, f"ISIN{c}B{i}", Decimal(1), Decimal(1), None, 1,
                                        Decimal(1), Decimal(1), None, Decimal(1), Decimal(1))
                                       for i, c in enumerate(clients)])


def _lent(spark, clients):
    return _book(spark, LENT_POS, [(c, f"ISIN{c}L{i}", "T", "VIS", 1, Decimal(1), Decimal(1),
                                    Decimal(1), None, Decimal(1), None)
                                   for i, c in enumerate(clients)])


def _equity(spark, clients):
    return _book(spark, EQUITY_POS, [(c, i, "name ", f"ISIN{c}E{i}", "VIS", "ABCD3", 10, None)
                                     for i, c in enumerate(clients)])


def test_unified_fanout_counts(spark):
    watch = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)),
                                   (2, dt.date(2024, 1, 1))], WATCH_LIST.schema)
    b = pos.extract(_borrowed(spark, [1, 1]), pos.BORROWED, watch)
    s = pos.extract(_lent(spark, [1, 1, 1, 2, 3]), pos.LENT, watch)
    e = pos.extract(_equity(spark, [1, 1, 2, 2]), pos.EQUITY, watch)
    unified = pos.unified_positions(b, s, e)
    assert unified.columns == pos.UNIFIED_COLUMNS and len(unified.columns) == 28
    per_client = {r.cod_cli: r["count"] for r in unified.groupBy("cod_cli").count().collect()}
    assert per_client == {1: 12, 2: 2}
    two = unified.where("cod_cli = 2").collect()
    assert all(r.cod_isin_btctoma is None for r in two)
    fan = {r.cod_cli: r.unified_rows for r in pos.unified_fanout(b, s, e).collect()}
    assert fan == per_client


def test_unified_rows_of_one_client_spread_over_tasks(spark):
    """Two lending books of 1,500 rows and one equity row multiply into 2.25 million rows."""
    b = pos.project(_borrowed(spark, [1] * 1500), pos.BORROWED)
    s = pos.project(_lent(spark, [1] * 1500), pos.LENT)
    e = pos.project(_equity(spark, [1]), pos.EQUITY)
    sizes = [r["count"] for r in pos.unified_positions(b, s, e).groupBy(
        F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 1500 * 1500
    assert max(sizes) <= sum(sizes) / 4


def test_unified_rows_of_one_security_spread_over_tasks(spark):
    """1,500 borrowed and 1,500 lent rows of one client and ISIN; rows without an ISIN match none."""
    number = F.hash("cod_isin").cast("long")  # tells the rows apart
    b = pos.project(_borrowed(spark, [1] * 1500).withColumn("qtde_acoe_orig", number).withColumn(
        "cod_isin", F.lit("ISIN")), pos.BORROWED)
    s = pos.project(_lent(spark, [1] * 1500).withColumn("qtde_acoe", number).withColumn(
        "cod_isin", F.lit("ISIN")), pos.LENT)
    e = pos.project(_equity(spark, [1, 2]).withColumn(
        "cod_isin", F.when(F.col("cod_cli") == 1, "ISIN")), pos.EQUITY)
    b = b.unionByName(b.limit(1).withColumn("cod_isin_btctoma", F.lit(None).cast("string")))
    rows = pos.unified_positions_by_isin(b, s, e)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 1500 * 1500 + 2
    assert max(sizes) <= sum(sizes) / 4
    assert sorted(r.cod_cli for r in rows.where("cod_isin IS NULL").collect()) == [1, 2]


def test_chosen_funds_are_filtered_in_the_scan(spark):
    root = data_root("sf0.01")
    every = returns_plans.annual_returns(spark, root)
    ids = sorted(r.fund_id for r in every.select("fund_id").distinct().collect())[:3]
    chosen = returns_plans.chosen_fund_returns(spark, root, [*ids, ids[0], "no fund"])
    want = every.where(F.col("fund_id").isin(ids))
    assert sorted(map(str, chosen.collect())) == sorted(map(str, want.collect()))
    plan = chosen._jdf.queryExecution().toString()
    assert f"In(fund_id, [{','.join(sorted(ids, key=int))}])" in plan
    assert returns_plans.chosen_fund_returns(spark, root, []).count() == 0
    assert {r.fund_id for r in returns_plans.chosen_fund_returns(spark, root, ["10007"])
            .collect()} == {"9001"}


def test_watch_list_repeat_does_not_repeat_rows(spark):
    watch = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2))],
                                  WATCH_LIST.schema)
    eq = _equity(spark, [1, 1, 2])
    assert pos.extract(eq, pos.EQUITY, watch).count() == 2


def test_client_book_counts_include_empty_clients(spark):
    watch = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (9, dt.date(2024, 1, 1))],
                                  WATCH_LIST.schema)
    books = {b: spark.createDataFrame([], ALL_TABLES[b].schema) for b, _ in pos.BOOK_COUNT_COLUMNS}
    books["equity_pos"] = _equity(spark, [1, 1, 3])
    books["lent_pos"] = _lent(spark, [1])
    got = {r.client_id: (r.equity_rows, r.lent_rows, r.borrowed_rows)
           for r in pos.client_book_counts(books, watch).collect()}
    assert got == {1: (2, 1, 0), 9: (0, 0, 0)}


def test_annual_returns_rules(spark):
    quotes = [("2019-12-31", 90), ("2020-01-31", 100), ("2020-02-28", 100), ("2020-02-29", 101),
              ("2020-03-31", 0), ("2021-01-29", 110), ("2021-01-31", 999), ("2021-03-31", 1)]
    rows = [(1, "@VCOTA", dt.date.fromisoformat(d), Decimal(v),
             dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) for d, v in quotes]
    feed = spark.createDataFrame(rows, QUOTE_FEED.schema)
    got = sorted((r.date_a, r.date_b, r.value_a, r.value_b, r.return_pct)
                 for r in ret.annual_returns(feed, 2020).collect())
    d = dt.date.fromisoformat
    assert got == [
        (d("2020-01-31"), d("2021-01-29"), Decimal("100"), Decimal("110"), 10.0),
        (d("2020-03-31"), d("2021-03-31"), Decimal("0.00001"), Decimal("1"), 9999900.0),
        (d("2021-03-31"), None, Decimal("1"), None, None)]
    ends = {r.month_end for r in ret.month_end_quotes(feed, 2020).collect()}
    assert d("2020-02-29") not in ends and d("2021-01-31") not in ends


def test_collateral_shortfall_sums_and_nulls(spark):
    summary = spark.createDataFrame(
        [(1, 1, Decimal("10.00"), Decimal("30.00")), (2, 1, None, Decimal("5.00")),
         (3, 2, None, None), (4, 3, Decimal("50.00"), Decimal("20.00"))],
        "id bigint, cod_cli bigint, garantia_depositada decimal(20,2), "
        "garantia_requerida decimal(20,2)")
    got = [tuple(r) for r in pos.collateral_shortfall(summary).collect()]
    assert got == [(1, Decimal("10.00"), Decimal("35.00"), Decimal("25.00"))]


def test_held_fund_valuation_one_row_per_holding(spark):
    holdings = spark.createDataFrame(
        [(1, "a", 10007, "F", Decimal("2"), Decimal(1), None, None),
         (1, "a", None, "G", Decimal("3"), Decimal(1), None, None)],
        "cd_cliente bigint, nm_cliente string, fundo bigint, cd_fundo string, "
        "qtdcotas decimal(20,8), valoraplicacao decimal(20,2), valorcorrigido decimal(20,2), "
        "valorresgate decimal(20,2)")
    latest = spark.createDataFrame([("10007", dt.date(2024, 6, 28), Decimal("1.5"))],
                                   "fund_id string, quote_date date, value decimal(20,8)")
    got = sorted((r.fundo or 0, r.market_value) for r in
                 pos.held_fund_valuation(holdings, latest).collect())
    assert got == [(0, None), (10007, 3.0)]
