"""Sinks and sources: bronze batches, CSV extracts, JDBC, synthetic rows."""

import datetime as dt
import tempfile
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kedai import jobs
from kedai.plans.lake import Lake, default_root
from kedai.schemas import BRONZE_SCHEMAS, RAW_TABLES, business_columns
from kedai.sources import synthetic
from kedai.sources.files import read_csv, write_csv
from kedai.sources.tables import read_raw, stored_schema

UTC = dt.timezone.utc


def _lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="kedai-lake-"))


def _tables(spark, folder):
    return {n: read_raw(spark, folder, n) for n in RAW_TABLES}


def test_csv_round_trip_keeps_text_nulls_and_decimals(spark):
    # Made-up catalogue rows with commas, quotes, tabs, line breaks, accents and an empty title.
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 678901, tzinfo=UTC)
    env = (t, "backfill_csv", "b", "I", t, False)
    rows = [
        (1, 'Cable, "braided" 2m', "Audio", "Tidewell", True, t, *env),
        (2, "", None, " padded ", None, None, *env),
        (3, "tab\there\nnew line", "Storage", "Crème", False, t, *env),
        (3, "tab\there\nnew line", "Storage", "Crème", False, t, *env),
    ]
    df = spark.createDataFrame(rows, BRONZE_SCHEMAS["products_raw"])
    path = tempfile.mkdtemp(prefix="kedai-csv-") + "/extract"
    write_csv(df, path)
    back = read_csv(spark, path, BRONZE_SCHEMAS["products_raw"])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_synthetic_rows_are_in_range_and_partition_independent(spark):
    a = synthetic.generate_order_items(spark, 500)
    b = synthetic.generate_order_items(spark, 500).repartition(7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert a.columns == business_columns("order_items_raw")
    bad = a.filter(
        ~F.col("qty").between(1, 5) | ~F.col("unit_price").between(5, 500)
        | (F.col("variant_id") - F.col("product_id") * 10 > 3) | (F.col("variant_id") - F.col("product_id") * 10 < 1)
        | (F.col("line_amount") != F.col("qty") * (F.col("unit_price") - F.col("discount")) + F.col("tax"))
    )
    assert bad.count() == 0
    v = synthetic.generate_variants(spark, 300).collect()
    for r in v:
        digits = [int(ch) for ch in r["barcode"]]
        assert len(digits) == 13
        assert (sum(d * (1 if i % 2 == 0 else 3) for i, d in enumerate(digits[:12])) + digits[12]) % 10 == 0
        assert 1 <= r["cost"] <= r["price"]


def test_delivery_id_follows_the_rows(spark):
    first = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    again = first.orderBy("id", ascending=False)
    assert jobs.delivery_id({"t": first}) == jobs.delivery_id({"t": again})
    assert jobs.delivery_id({"t": first}) != jobs.delivery_id({"t": first.union(first)})


def test_files_that_disagree_on_a_type_have_no_common_schema(spark, tmp_path):
    spark.sql("SELECT 1 AS a, 'x' AS b").write.parquet(str(tmp_path / "t.parquet"))
    assert stored_schema(spark, str(tmp_path), "t").simpleString() == "struct<a:int,b:string>"
    spark.sql("SELECT 'y' AS a, 'x' AS b").write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert stored_schema(spark, str(tmp_path), "t").simpleString() == "struct<a:void,b:void>"


def test_a_cluster_without_a_shared_folder_is_refused():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default),
                              sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(ValueError, match="spark.kedai.lake.root"):
        default_root(session)
