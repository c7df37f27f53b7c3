"""The model graph: staging, warehouse and marts as lazy DataFrames.

``Models`` wires the pure model functions together once per run. Nothing runs
until a sink or a check triggers an action; a shared sub-result such as the
per-order line totals is defined once and used by three marts, and within one
action Spark reuses its exchange instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kedai.operators import dimensions, facts, marts, staging
from kedai.session import AS_OF


@dataclass
class Models:
    """Lazily built models of one run over a mapping of raw table name to DataFrame."""

    spark: SparkSession
    raw: dict[str, DataFrame]
    as_of: dt.datetime = AS_OF
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def _get(self, name: str, build) -> DataFrame:
        return self.overrides[name] if name in self.overrides else build()

    # staging -------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._get("stg_customers", lambda: staging.stg_customers(self.raw["customers_raw"], self.as_of))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._get("stg_orders", lambda: staging.stg_orders(self.raw["orders_raw"], self.as_of))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._get("stg_order_items",
                         lambda: staging.stg_order_items(self.raw["order_items_raw"], self.as_of))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._get("stg_products", lambda: staging.stg_products(self.raw["products_raw"], self.as_of))

    @cached_property
    def stg_product_variants(self) -> DataFrame:
        return self._get("stg_product_variants",
                         lambda: staging.stg_product_variants(self.raw["product_variants_raw"], self.as_of))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._get("stg_payments", lambda: staging.stg_payments(self.raw["payments_raw"], self.as_of))

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return self._get("stg_shipments", lambda: staging.stg_shipments(self.raw["shipments_raw"], self.as_of))

    def staging_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in staging.STAGING_TABLES}

    # warehouse -----------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: dimensions.dim_customers(self.stg_customers))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: dimensions.dim_products(self.stg_products))

    @cached_property
    def dim_product_variants(self) -> DataFrame:
        return self._get("dim_product_variants",
                         lambda: dimensions.dim_product_variants(self.stg_product_variants))

    @cached_property
    def dim_dates(self) -> DataFrame:
        return self._get("dim_dates", lambda: dimensions.dim_dates(self.spark))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._get("fct_orders", lambda: facts.fct_orders(self.stg_orders, self.dim_customers))

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._get("fct_order_items", lambda: facts.fct_order_items(
            self.stg_order_items, self.stg_orders, self.dim_products, self.dim_product_variants))

    @cached_property
    def fct_payments(self) -> DataFrame:
        return self._get("fct_payments", lambda: facts.fct_payments(
            self.stg_payments, self.stg_orders, self.dim_customers))

    @cached_property
    def fct_shipments(self) -> DataFrame:
        return self._get("fct_shipments", lambda: facts.fct_shipments(self.stg_shipments, self.stg_orders))

    def warehouse_tables(self) -> dict[str, DataFrame]:
        names = ["dim_customers", "dim_products", "dim_product_variants", "dim_dates",
                 "fct_orders", "fct_order_items", "fct_payments", "fct_shipments"]
        return {name: getattr(self, name) for name in names}

    # marts ---------------------------------------------------------------
    @cached_property
    def order_item_totals(self) -> DataFrame:
        return self._get("order_item_totals", lambda: marts.order_item_totals(self.fct_order_items))

    @cached_property
    def payments_by_status(self) -> DataFrame:
        return marts.payments_by_status(self.fct_payments)

    @cached_property
    def paid_totals(self) -> DataFrame:
        return marts.paid_totals(self.fct_payments)

    @cached_property
    def mart_orders(self) -> DataFrame:
        return self._get("mart_orders", lambda: marts.mart_orders(
            self.fct_orders, self.order_item_totals, self.payments_by_status, self.dim_customers))

    @cached_property
    def mart_daily_revenue(self) -> DataFrame:
        return self._get("mart_daily_revenue", lambda: marts.mart_daily_revenue(
            self.fct_orders, self.order_item_totals, self.paid_totals))

    @cached_property
    def mart_customer_metrics(self) -> DataFrame:
        return self._get("mart_customer_metrics", lambda: marts.mart_customer_metrics(
            self.dim_customers, self.fct_orders, self.order_item_totals, self.as_of))

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return self._get("mart_product_performance", lambda: marts.mart_product_performance(
            self.fct_order_items, self.fct_orders, self.dim_products, self.dim_product_variants))

    @cached_property
    def mart_shipments(self) -> DataFrame:
        return self._get("mart_shipments", lambda: marts.mart_shipments(
            self.fct_shipments, self.fct_orders, self.dim_customers))

    def mart_tables(self) -> dict[str, DataFrame]:
        names = ["mart_orders", "mart_daily_revenue", "mart_customer_metrics",
                 "mart_product_performance", "mart_shipments"]
        return {name: getattr(self, name) for name in names}
