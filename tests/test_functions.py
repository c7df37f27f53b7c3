"""Hand-computed cases for the scalar expressions and keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kedai.functions import blank_to_null, int_div, is_blank, round_whole, surrogate_key, trim_spaces
from kedai.functions import whole_days_between
from kedai.operators.dimensions import dim_dates


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.49"),), (Decimal("2.50"),), (Decimal("-2.50"),), (None,)],
                               "m decimal(12,2)")
    got = [r[0] for r in df.select(round_whole("m")).collect()]
    assert got == [2, 3, -3, None]


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([(1, "a@b.co"), (1, None)], "id bigint, email string")
    got = [r[0] for r in df.select(surrogate_key("id", "email")).collect()]
    assert got == ["bf50f5f97e5231a50816df08de916124", "9902a3dc3ffe71035ef18229afae9987"]
    day = spark.range(1).select(surrogate_key(F.lit(dt.date(2024, 1, 1))).alias("k")).first()["k"]
    assert day == "f867f4b1ba30bf4bbed342c32b89110c"


def test_trim_only_spaces_and_blank_rules(spark):
    # Made-up strings: padded, tab-only, two spaces, NULL.
    df = spark.createDataFrame([("  a b ",), ("\t",), ("  ",), (None,)], "s string")
    rows = df.select(trim_spaces("s"), blank_to_null("s"), is_blank("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("a b", "a b", False), ("\t", "\t", False), ("", None, True), (None, None, True)]


def test_whole_days_truncate_toward_zero(spark):
    a, b = dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 4, 1, 0)
    df = spark.createDataFrame([(a, b), (b, a)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [2, -2]


def test_integer_division_truncates_and_guards_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0), (None, 3)], "a bigint, b bigint")
    assert [r[0] for r in df.select(int_div("a", "b")).collect()] == [3, -3, None, None]


def test_calendar_names_padded_and_weekend(spark):
    cal = dim_dates(spark)
    assert cal.count() == 4748
    row = cal.filter(F.col("date_day") == F.lit(dt.date(2024, 5, 5))).first()
    assert row["day_name"] == "Sunday   " and row["month_name"] == "May      " and row["is_weekend"]
