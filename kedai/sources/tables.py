"""Readers for the raw landing tables stored as Parquet.

A folder holds one ``<name>.parquet`` per table. Reading is lazy: Catalyst
prunes columns and pushes filters into the Parquet scan of each model.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StructField, StructType

from kedai.schemas import BRONZE_SCHEMAS, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``folder``, read with its declared schema when it has one.

    A declared schema means no job is spent inferring it from file footers,
    and a file whose columns drifted fails loudly instead of changing types.
    """
    schema = BRONZE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def stored_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """The schema that all files of a table share; columns have no type where files contradict each other."""
    path = table_path(folder, name)
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return StructType([StructField(f.name, NullType()) for f in spark.read.parquet(path).schema])


@dataclass(frozen=True)
class RawTables:
    """The seven raw tables of one landing snapshot."""

    customers: DataFrame
    products: DataFrame
    product_variants: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    shipments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers_raw": self.customers,
            "products_raw": self.products,
            "product_variants_raw": self.product_variants,
            "orders_raw": self.orders,
            "order_items_raw": self.order_items,
            "payments_raw": self.payments,
            "shipments_raw": self.shipments,
        }

    @classmethod
    def from_mapping(cls, tables: dict[str, DataFrame]) -> "RawTables":
        return cls(
            customers=tables["customers_raw"],
            products=tables["products_raw"],
            product_variants=tables["product_variants_raw"],
            orders=tables["orders_raw"],
            order_items=tables["order_items_raw"],
            payments=tables["payments_raw"],
            shipments=tables["shipments_raw"],
        )


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """All seven raw tables from ``folder``."""
    return RawTables.from_mapping({n: read_raw(spark, folder, n) for n in RAW_TABLES})
