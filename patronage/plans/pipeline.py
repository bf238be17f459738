"""The analytics asset graph as one object: inputs, views and stored tables.

Stored inputs and marts are written through a :class:`Warehouse`; views are
lazy DataFrames over the stored tables. Each ``build_*`` method writes one
stored table from what it reads and returns the rows written, so a job is the
sequence of builds in dependency order.
"""

from __future__ import annotations

import datetime as dt
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import marts, sales, scoring, staging, web
from patronage.sources import Warehouse, read_source

log = logging.getLogger("patronage.pipeline")

# Reporting date the jobs use unless told otherwise. Pinning it makes a rerun
# on the same inputs reproduce the stored tables; pass ``as_of=None`` to use
# today's date instead.
REPORTING_DATE = dt.date(2025, 1, 1)

# Inputs of the lifetime-value lineage, of the external-source load, and of the whole graph.
CUSTOMER_INPUTS = ["raw_customers", "raw_orders", "customer_demographics"]
EXTERNAL_SOURCES = ["product_catalog", "web_events", "customer_demographics"]
ALL_INPUTS = ["raw_customers", "raw_orders", "customer_demographics", "product_catalog", "web_events"]


# Stored tables that streams extend from an input, file by file.
STREAMED_TABLES = {"raw_customers": "stg_customers_enriched", "raw_orders": "stg_orders_enriched",
                   "web_events": "web_visit_sessions"}


class AnalyticsPipeline:
    """Reads inputs from ``source_dir`` and stores results in ``warehouse``."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                 as_of: dt.date | str | None = REPORTING_DATE):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse = warehouse or Warehouse(spark)
        self.as_of = as_of
        self.written: list[tuple[str, int]] = []
        # For streamed tables: their version before the input was listed, and the files found.
        self._covered: dict[str, dict[str, Any]] = {}

    # -- inputs ------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        """An input read from the source folder with its declared schema."""
        table = STREAMED_TABLES.get(name)
        since = self.warehouse.version(table) if table else 0
        df = read_source(self.spark, self.source_dir, name)
        if table:
            self._covered[table] = {
                "since": since, "inputs": df.select(F.col("_metadata.file_path").alias("input")).distinct()}
        return df

    def store_input(self, name: str) -> int:
        return self._write(self.source(name), name)

    def input(self, name: str) -> DataFrame:
        """An input as stored in the warehouse when it was loaded, else from the source folder."""
        if self._wrote(name):
            return self.warehouse.read(name)
        return self.source(name)

    def _wrote(self, name: str) -> bool:
        return any(n == name for n, _ in self.written)

    def _write(self, df: DataFrame, name: str) -> int:
        rows = self.warehouse.write(df, name, **self._covered.get(name, {}))
        self.written.append((name, rows))
        log.info("stored %s.%s: %d rows", self.warehouse.database, name, rows)
        return rows

    # -- views ---------------------------------------------------------------
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.input("raw_customers"))

    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.input("raw_orders"))

    def stg_customer_demographics(self) -> DataFrame:
        return staging.stg_customer_demographics(self.input("customer_demographics"))

    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.input("product_catalog"))

    def stg_web_events(self) -> DataFrame:
        return staging.stg_web_events(self.input("web_events"))

    def int_customer_order_details(self) -> DataFrame:
        return scoring.int_customer_order_details(
            self.stg_customers(), self.stg_orders(), self.stg_customer_demographics())

    def int_order_patterns(self) -> DataFrame:
        return scoring.int_order_patterns(
            self.stg_customers(), self.stg_orders(), self.stg_customer_demographics())

    def int_customer_scoring(self) -> DataFrame:
        return scoring.int_customer_scoring(self.int_order_patterns())

    def publish_views(self) -> None:
        """Publish the staging and intermediate views under their names."""
        for name in ["stg_customers", "stg_orders", "stg_customer_demographics", "stg_products",
                     "stg_web_events", "int_customer_order_details", "int_order_patterns",
                     "int_customer_scoring"]:
            self.warehouse.publish_view(getattr(self, name)(), name)

    # -- stored tables ---------------------------------------------------------
    def build_stg_customers_enriched(self) -> int:
        return self._write(staging.stg_customers_enriched(self.input("raw_customers"), self.as_of),
                           "stg_customers_enriched")

    def build_stg_orders_enriched(self) -> int:
        return self._write(staging.stg_orders_enriched(self.input("raw_orders"), self.as_of),
                           "stg_orders_enriched")

    def build_customer_orders(self) -> int:
        return self._write(marts.customer_orders(self.warehouse.read("stg_customers_enriched"),
                                                 self.stg_orders()), "customer_orders")

    def build_order_summary(self) -> int:
        return self._write(marts.order_summary(self.warehouse.read("stg_orders_enriched")),
                           "order_summary")

    def build_customer_segments(self) -> int:
        return self._write(marts.customer_segments(self.warehouse.read("customer_orders")),
                           "customer_segments")

    def build_customer_lifetime_value(self) -> int:
        return self._write(scoring.customer_lifetime_value(self.int_customer_scoring()),
                           "customer_lifetime_value")

    def build_customer_scoring_report(self) -> int:
        """The tier report; read from the mart when this run already stored it.

        The mart holds one row per scored buyer with its tier, so grouping it
        gives the same report without recomputing the scoring chain.
        """
        if self._wrote("customer_lifetime_value"):
            mart = self.warehouse.read("customer_lifetime_value")
            report = scoring.report_from_tiers(mart.select(
                "clv_tier", "frequency_score", "monetary_score", "reliability_score", "total_spent"))
        else:
            report = scoring.customer_scoring_report(self.int_customer_scoring())
        return self._write(report, "customer_scoring_report")

    def build_enriched_web_sessions(self) -> int:
        return self._write(web.enriched_web_sessions(self.stg_web_events()), "enriched_web_sessions")

    def build_web_visit_sessions(self) -> int:
        return self._write(web.web_visit_sessions(self.stg_web_events()), "web_visit_sessions")

    def build_category_revenue(self) -> int:
        return self._write(sales.category_revenue(
            self.input("order_lines"), self.stg_orders(), self.stg_products()), "category_revenue")

    def build_customer_360(self) -> int:
        """The customer profile, from the three marts that it puts side by side."""
        profile = marts.customer_360(*[self.warehouse.read(name) for name in
                                       ["customer_orders", "customer_lifetime_value", "enriched_web_sessions"]])
        return self._write(profile, "customer_360")

    # -- results ---------------------------------------------------------------
    def stored(self, name: str) -> DataFrame:
        df = self.warehouse.read(name)
        if name == "order_summary":
            return df.orderBy(F.col("order_date").desc_nulls_last())
        if name == "customer_scoring_report":
            return df.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("clv_tier").asc())
        return df

    def report(self) -> DataFrame:
        """One row per table written by this pipeline: name and rows written (last write wins)."""
        latest = dict(self.written)
        return self.spark.createDataFrame(list(latest.items()), "table_name string, row_count bigint")

    def preview_report(self, n: int = 20) -> tuple[int, list]:
        """Rows and first rows of the stored tier report, as a job run reports them.

        The report has one row per tier, so the preview is bounded by the tier list.
        """
        count, rows = self.warehouse.preview("customer_scoring_report", n)
        log.info("customer_scoring_report: %d rows; preview %s", count, [tuple(r) for r in rows])
        return count, rows
