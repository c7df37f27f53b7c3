"""Dimensions: every staged row with a hashed surrogate key, plus a calendar.

Dimensions keep every staged row, repeats included; the checks report the
resulting duplicate keys instead of the model hiding them. The variant's
``product_sk`` hashes the product id alone while the product dimension hashes
id and title, so the two never match; no model joins on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions import surrogate_key
from kedai.functions.keys import surrogate_key_sql

CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_customers(stg: DataFrame) -> DataFrame:
    """Customer dimension keyed on (customer_id, email)."""
    return stg.selectExpr(
        f"{surrogate_key_sql('customer_id', 'email')} AS customer_sk",
        "customer_id", "email", "name", "country", "status", "created_at",
    )


def dim_products(stg: DataFrame) -> DataFrame:
    """Product dimension keyed on (product_id, title)."""
    return stg.selectExpr(
        f"{surrogate_key_sql('product_id', 'title')} AS product_sk",
        "product_id", "title", "category",
    )


def dim_product_variants(stg: DataFrame) -> DataFrame:
    """Variant dimension keyed on (variant_id, whole-number price)."""
    return stg.selectExpr(
        f"{surrogate_key_sql('variant_id', 'price')} AS variant_sk",
        "variant_id",
        f"{surrogate_key_sql('product_id')} AS product_sk",
        "price",
    )


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START,
              end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Day and month names are English and space-padded to nine characters;
    the weekend is Saturday and Sunday. The calendar's size is fixed by its
    range, not by the data, which is what makes broadcasting it safe.
    """
    days = (end - start).days + 1
    date_day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(date_day.alias("date_day"))
        .select(
            surrogate_key("date_day").alias("date_sk"),
            "date_day",
            F.year("date_day").alias("year"),
            F.month("date_day").alias("month"),
            F.dayofmonth("date_day").alias("day"),
            F.rpad(F.date_format("date_day", "EEEE"), 9, " ").alias("day_name"),
            F.rpad(F.date_format("date_day", "MMMM"), 9, " ").alias("month_name"),
            F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
        )
    )


_SK_NULL = "'_dbt_utils_surrogate_key_null_'"


def sk_sql(*cols: str) -> str:
    """DuckDB text of the surrogate key over the given column expressions."""
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), {_SK_NULL})" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


DIM_CUSTOMERS_SQL = f"""
SELECT {sk_sql('customer_id', 'email')} AS customer_sk, customer_id, email, name, country, status, created_at
FROM stg_customers"""

DIM_PRODUCTS_SQL = f"""
SELECT {sk_sql('product_id', 'title')} AS product_sk, product_id, title, category
FROM stg_products"""

DIM_PRODUCT_VARIANTS_SQL = f"""
SELECT {sk_sql('variant_id', 'price')} AS variant_sk, variant_id, {sk_sql('product_id')} AS product_sk, price
FROM stg_product_variants"""

DIM_DATES_SQL = f"""
SELECT {sk_sql('date_day')} AS date_sk, date_day
FROM (SELECT CAST(d AS DATE) AS date_day
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d))"""
