"""Scalar functions: casts, ids, dates, calendar and hash keys."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinrisk.functions import calendar_columns, month_diff, surrogate_key
from clinrisk.operators.conform import conform
from clinrisk.plans.gold import dim_date
from clinrisk.sources.catalog import ColumnMap


AGE = [ColumnMap("age", "age", "decimal(3,0)")]


def test_double_id_prints_as_digits(spark):
    df = spark.createDataFrame([(73557.0,), (None,)], "seqn double")
    assert [r[0] for r in conform(df, []).collect()] == ["73557", None]


def test_decimal_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 139.5, 34.995, 4.25, -2.5)], "seqn long, a double, b double, c double, d double")
    types = {"a": "decimal(3,0)", "b": "decimal(5,2)", "c": "decimal(5,1)", "d": "decimal(3,0)"}
    row = conform(df, [ColumnMap(c, c, t) for c, t in types.items()]).first()
    assert tuple(row)[1:] == (Decimal("140"), Decimal("35.00"), Decimal("4.3"), Decimal("-3"))


def test_overflowing_cast_fails_even_without_ansi(spark):
    df = spark.createDataFrame([(1, 1000.0)], "seqn long, age double")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="does not fit"):
                conform(df, AGE).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


VISIT = [ColumnMap("visit", "visit", "timestamp_ntz"), ColumnMap("flag", "flag", "boolean")]


def test_iso_text_and_flags(spark):
    df = spark.createDataFrame([(1, "2025-01-03T10:20:30.5", "TRUE"), (2, "2025-01-03", "false"), (3, None, None)],
                               "seqn long, visit string, flag string")
    assert [tuple(r)[1:] for r in conform(df, VISIT).collect()] == [
        (dt.datetime(2025, 1, 3, 10, 20, 30, 500000), True), (dt.datetime(2025, 1, 3), False), (None, None)]


@pytest.mark.parametrize("visit,flag", [("2025-1-3", "true"), ("2025-01-03T10:00:00+05:00", "true"), (" 2025-01-03", "true"),
                                        ("2025-01-03", " true"), ("2025-01-03", "yes"), ("2025-02-30", "true")])
def test_other_text_fails(spark, visit, flag):
    df = spark.createDataFrame([(1, visit, flag)], "seqn long, visit string, flag string")
    with pytest.raises(Exception, match="does not fit|not a boolean"):
        conform(df, VISIT).collect()


@pytest.mark.parametrize("visit,expected", [
    (dt.date(2025, 7, 31), 1), (dt.date(2025, 2, 28), 6), (dt.date(2024, 8, 1), 12),
    (dt.date(2024, 7, 31), 13), (dt.date(2026, 12, 1), -16), (None, None),
])
def test_month_boundaries(spark, visit, expected):
    df = spark.createDataFrame([(visit,)], "v date")
    assert df.select(month_diff(F.col("v"), F.lit(dt.date(2025, 8, 15)))).first()[0] == expected


def test_calendar(spark):
    cal = dim_date(spark, dt.date(2025, 8, 15))
    assert cal.count() == 7531
    assert cal.agg(F.max("full_date")).first()[0] == dt.date(2030, 8, 14)
    assert cal.where(F.col("full_date") == dt.date(2025, 8, 15)).first()["date_sk"] == 5706
    row = cal.where(F.col("full_date") == dt.date(2010, 1, 3)).first()
    assert (row.date_sk, row.year, row.week_of_year, row.day_of_week, row.month_name, row.day_name) == \
        (3, 2010, 53, 0, "Jan", "Sun")
    assert cal.columns == ["date_sk", "full_date", "year", "month", "day", "week_of_year", "day_of_week",
                           "month_name", "day_name"]


def test_leap_day_run_date_clamps(spark):
    cal = dim_date(spark, dt.date(2024, 2, 29))
    assert cal.agg(F.max("full_date")).first()[0] == dt.date(2029, 2, 27)


def test_calendar_columns_names(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 15),)], "d date")
    row = df.select(*calendar_columns(F.col("d"))).first()
    assert (row.month_name, row.day_name, row.day_of_week) == ("Aug", "Fri", 5)


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("1", 5706), ("1", None)], "id string, date_sk int")
    rows = df.select(surrogate_key(F.col("id")).alias("p"), "date_sk").select(
        "p", surrogate_key(F.col("p"), F.col("date_sk")).alias("f")).collect()
    assert rows[0].p == "c4ca4238a0b923820dcc509a6f75849b"
    assert rows[0].f == "08484c0e0152b417bca619798aedfc27"
    assert rows[1].f == "41da1cc2de287d99b9bc3e64539f7901"
