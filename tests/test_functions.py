"""Column helpers: cleaning, remapping, type binding, labels and date text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from fundwatch.functions import (blank_to_null, display_date, drop_incomplete,
                                 fill_missing,
                                 previous_business_day_col, remap_codes,
                                 run_stamp, strip_check_digit, tenths_half_up)
from fundwatch.functions.dates import add_months, next_business_day
from fundwatch.sources.readers import SchemaMismatch, bind
from fundwatch.sources.schemas import FUND_ACCOUNT


def test_blank_to_null_and_typed_fill(spark):
    df = spark.createDataFrame([("", None, None), ("x", 1, "y")], "a string, b int, c string")
    cleaned = blank_to_null(df)
    assert [r.a for r in cleaned.collect()] == [None, "x"]
    filled = fill_missing(cleaned, {"b": 0, "c": ""}).collect()
    assert [(r.b, r.c) for r in filled] == [(0, ""), (1, "y")]


def test_remap_codes_keeps_unmapped_and_nulls(spark):
    df = spark.createDataFrame([("9001",), ("5",), (None,)], "fund_id string")
    got = [r.fund_id for r in remap_codes(df, "fund_id", {"9001": "10007"}).collect()]
    assert got == ["10007", "5", None]


def test_strip_check_digit(spark):
    df = spark.createDataFrame([(1231,), (7,), (None,)], "c bigint")
    assert [r[0] for r in df.select(strip_check_digit("c")).collect()] == ["123", None, None]


def test_tenths_half_up_is_exact(spark):
    df = spark.createDataFrame([(Decimal("250"), Decimal("1000")), (Decimal("249.99999999"),
                                                                   Decimal("1000"))],
                               "n decimal(20,8), d decimal(20,8)")
    assert [int(r[0]) for r in df.select(tenths_half_up(df.n * 1000, df.d)).collect()] == [
        250, 250]


def test_jdbc_style_binding_casts_wider_types(spark):
    # Made up for the test: a remote table that delivers the account code as a decimal.
    remote = spark.createDataFrame([("T1", Decimal("12345"))],
                                   "TAX_ID string, ACCOUNT_CODE decimal(19,0)")
    with pytest.raises(SchemaMismatch):
        bind(remote, FUND_ACCOUNT)
    bound = bind(remote, FUND_ACCOUNT, cast=True)
    assert bound.schema["account_code"].dataType == T.LongType()
    assert bound.first().account_code == 12345


def test_date_text_and_shifts():
    assert run_stamp(dt.datetime(2024, 7, 1, 17, 0)) == "01-07-2024_17-00"
    assert display_date("2024-06-28") == "28/06/2024"
    assert next_business_day(dt.date(2024, 6, 28)) == dt.date(2024, 7, 1)
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)


def test_previous_business_day_column(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 18),), (dt.date(2024, 3, 19),),
                                (dt.date(2024, 3, 17),)], "run date")
    got = [r[0] for r in df.select(previous_business_day_col("run")).collect()]
    assert got == [dt.date(2024, 3, 15), dt.date(2024, 3, 18), dt.date(2024, 3, 16)]


def test_drop_incomplete_treats_blank_text_as_missing(spark):
    df = spark.createDataFrame([("a", 1), ("", 2), (None, 3), ("b", None)], "t string, n int")
    assert [tuple(r) for r in drop_incomplete(df, ["t", "n"]).collect()] == [("a", 1)]
