"""Batch jobs over an input folder.

Every function takes ``(spark, source_dir)`` plus keyword options and returns
a DataFrame. Jobs that store tables write them into the ``database`` of the
session catalog (created when absent) and return either the stored rows or
one ``(table_name, row_count)`` row per table written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import audit, buyers, catalog, marts, scoring, staging, web
from patronage.plans.pipeline import (
    ALL_INPUTS,
    CUSTOMER_INPUTS,
    EXTERNAL_SOURCES,
    REPORTING_DATE,
    AnalyticsPipeline,
)
from patronage.sources import INPUT_SCHEMAS, Warehouse, read_csv, read_source

DEFAULT_DATABASE = "analytics"
# Namespace of the stored source tables written by the external-source load.
EXTERNAL_DATABASE = "external"
# Ends of the two quarters that the tier migration compares unless told otherwise.
QUARTER_ENDS = (dt.date(2024, 9, 30), dt.date(2024, 12, 31))


def _pipeline(spark: SparkSession, source_dir: str, database: str,
              as_of: dt.date | str | None = REPORTING_DATE) -> AnalyticsPipeline:
    return AnalyticsPipeline(spark, source_dir, Warehouse(spark, database), as_of)


# -- views: typed inputs and intermediate results (nothing stored) ------------

def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customer register, one row per raw record."""
    return staging.stg_customers(read_source(spark, source_dir, "raw_customers"))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders, one row per delivered order row."""
    return staging.stg_orders(read_source(spark, source_dir, "raw_orders"))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed product catalog."""
    return staging.stg_products(read_source(spark, source_dir, "product_catalog"))


def stg_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed web events with zone-less event times."""
    return staging.stg_web_events(read_source(spark, source_dir, "web_events"))


def stg_customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed demographic records."""
    return staging.stg_customer_demographics(read_source(spark, source_dir, "customer_demographics"))


def int_customer_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's orders with customer attributes and optional demographics."""
    return _pipeline(spark, source_dir, DEFAULT_DATABASE).int_customer_order_details()


def int_order_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-buyer order statistics."""
    return _pipeline(spark, source_dir, DEFAULT_DATABASE).int_order_patterns()


def int_customer_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-buyer frequency, monetary and reliability scores and completion rate."""
    return _pipeline(spark, source_dir, DEFAULT_DATABASE).int_customer_scoring()


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order counts with an approximate distinct-buyer count (for very large feeds)."""
    return marts.approx_daily_unique_customers(stg_orders(spark, source_dir))


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL keys, repeated keys and exact repeated rows of each raw input."""
    tables = {t: read_source(spark, source_dir, t) for t, _ in audit.AUDITED_KEYS}
    return audit.source_key_audit(tables)


def product_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, distinct products and price range per product category."""
    return catalog.product_category_summary(stg_products(spark, source_dir))


def daily_web_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily events, funnel counts, visitors and converting customers from the tracking feed."""
    return web.daily_web_funnel(stg_web_events(spark, source_dir))


def product_web_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views, cart additions and visitors per catalog product."""
    return web.product_web_demand(stg_products(spark, source_dir), stg_web_events(spark, source_dir))


def clv_tier_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per lifetime-value tier by demographic country and age group."""
    mart = scoring.customer_lifetime_value(int_customer_scoring(spark, source_dir))
    return buyers.clv_tier_by_country(mart, stg_customer_demographics(spark, source_dir))


def clv_tier_migration(spark: SparkSession, source_dir: str, *, from_date: dt.date = QUARTER_ENDS[0],
                       to_date: dt.date = QUARTER_ENDS[1]) -> DataFrame:
    """Buyers who moved between lifetime-value tiers from one date to another, and their spending."""
    return buyers.clv_tier_migration(stg_customers(spark, source_dir), stg_orders(spark, source_dir),
                                     stg_customer_demographics(spark, source_dir), from_date, to_date)


def clv_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and money lost, counted once or counted repeatedly by the lifetime-value mart."""
    return buyers.clv_revenue_reconciliation(stg_customers(spark, source_dir), stg_orders(spark, source_dir),
                                             stg_customer_demographics(spark, source_dir))


def repeat_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and longest days between a buyer's consecutive order dates."""
    return buyers.repeat_purchase_intervals(stg_customers(spark, source_dir), stg_orders(spark, source_dir))


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup month's customers who order in each later (or earlier) month."""
    return buyers.signup_cohort_retention(stg_customers(spark, source_dir), stg_orders(spark, source_dir))


# -- stored tables -----------------------------------------------------------------

def stg_customers_enriched(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                           as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Store customers with tenure at ``as_of`` and email domain; return the stored rows."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_customers_enriched()
    return p.stored("stg_customers_enriched")


def stg_orders_enriched(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                        as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Store orders with age at ``as_of`` and size band; return the stored rows."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_orders_enriched()
    return p.stored("stg_orders_enriched")


def customer_orders(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                    as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Store per-customer order totals (customers without orders kept)."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_customers_enriched()
    p.build_customer_orders()
    return p.stored("customer_orders")


def order_summary(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                  as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Store the daily order summary; return it newest date first."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_orders_enriched()
    p.build_order_summary()
    return p.stored("order_summary")


def customer_segments(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                      as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Store value segments and purchase-frequency labels per customer."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_customers_enriched()
    p.build_customer_orders()
    p.build_customer_segments()
    return p.stored("customer_segments")


def customer_lifetime_value(spark: SparkSession, source_dir: str, *,
                            database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the lifetime-value mart: weighted score index and tier per buyer."""
    p = _pipeline(spark, source_dir, database)
    p.build_customer_lifetime_value()
    return p.stored("customer_lifetime_value")


def customer_scoring_report(spark: SparkSession, source_dir: str, *,
                            database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the tier report and return it by revenue, highest first."""
    p = _pipeline(spark, source_dir, database)
    p.build_customer_scoring_report()
    return p.stored("customer_scoring_report")


def enriched_web_sessions(spark: SparkSession, source_dir: str, *,
                          database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the per-customer web funnel roll-up."""
    p = _pipeline(spark, source_dir, database)
    p.build_enriched_web_sessions()
    return p.stored("enriched_web_sessions")


def stg_customer_web_activity(spark: SparkSession, source_dir: str, *,
                              database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rebuild the web roll-up and republish the stored table as a view."""
    p = _pipeline(spark, source_dir, database)
    p.build_enriched_web_sessions()
    view = web.stg_customer_web_activity(p.stored("enriched_web_sessions"))
    return p.warehouse.publish_view(view, "stg_customer_web_activity")


def web_visit_sessions(spark: SparkSession, source_dir: str, *,
                       database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the web visits: each customer's events split at 30 minutes of inactivity."""
    p = _pipeline(spark, source_dir, database)
    p.build_web_visit_sessions()
    return p.stored("web_visit_sessions")


def campaign_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per web campaign, its visits and how many of them led to a purchase."""
    return web.campaign_conversions(staging.stg_web_events(read_source(spark, source_dir, "web_events")))


def category_revenue(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store monthly revenue, units and orders per product category."""
    p = _pipeline(spark, source_dir, database)
    p.build_category_revenue()
    return p.stored("category_revenue")


def customer_360(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                 as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Store the customer profile: orders, segment, lifetime-value tier and web activity."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_customers_enriched()
    p.build_customer_orders()
    p.build_customer_lifetime_value()
    p.build_enriched_web_sessions()
    p.build_customer_360()
    return p.stored("customer_360")


# -- scheduled jobs -------------------------------------------------------------

def clv_full_lineage(spark: SparkSession, source_dir: str, *,
                     database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the customer, order and demographic inputs, then rebuild the lifetime-value mart."""
    p = _pipeline(spark, source_dir, database)
    for name in CUSTOMER_INPUTS:
        p.store_input(name)
    p.build_customer_lifetime_value()
    return p.stored("customer_lifetime_value")


def clv_seed_to_mart(spark: SparkSession, source_dir: str, *,
                     database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reload the customer register, then rebuild the lifetime-value mart."""
    p = _pipeline(spark, source_dir, database)
    p.store_input("raw_customers")
    p.build_customer_lifetime_value()
    return p.stored("customer_lifetime_value")


def seed_to_scoring_report(spark: SparkSession, source_dir: str, *,
                           database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reload the customer register, rebuild the tier report and preview it."""
    p = _pipeline(spark, source_dir, database)
    p.store_input("raw_customers")
    p.build_customer_scoring_report()
    p.preview_report()
    return p.stored("customer_scoring_report")


def demographics_to_clv(spark: SparkSession, source_dir: str, *,
                        database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rewrite the demographics table, then rebuild the lifetime-value mart that reads it."""
    p = _pipeline(spark, source_dir, database)
    p.store_input("customer_demographics")
    p.build_customer_lifetime_value()
    return p.stored("customer_lifetime_value")


def demographics_and_seed_to_clv_and_report(spark: SparkSession, source_dir: str, *,
                                            database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rewrite demographics and the register, rebuild the mart, then the tier report."""
    p = _pipeline(spark, source_dir, database)
    p.store_input("customer_demographics")
    p.store_input("raw_customers")
    p.build_customer_lifetime_value()
    p.build_customer_scoring_report()
    p.preview_report()
    return p.stored("customer_scoring_report")


def enriched_staging_refresh(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                             as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Rebuild the enriched customer and order tables; report rows written."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_customers_enriched()
    p.build_stg_orders_enriched()
    return p.report()


def hourly_table_refresh(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                         as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Rebuild the six stored model tables in dependency order; report rows written."""
    p = _pipeline(spark, source_dir, database, as_of)
    p.build_stg_customers_enriched()
    p.build_stg_orders_enriched()
    p.build_customer_orders()
    p.build_order_summary()
    p.build_customer_segments()
    p.build_customer_lifetime_value()
    return p.report()


def load_seeds(spark: SparkSession, source_dir: str, *,
               database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the customer register and order feed as typed tables; report rows written."""
    p = _pipeline(spark, source_dir, database)
    p.store_input("raw_customers")
    p.store_input("raw_orders")
    return p.report()


def load_csv_seeds(spark: SparkSession, csv_dir: str, *, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the customer register and order feed from CSV files; profile every stored column.

    ``csv_dir`` holds a file or folder ``<table>.csv`` for each table, with a header
    line. A record that doesn't fit the declared types fails the load.
    """
    store = Warehouse(spark, database)
    profiles = []
    for name in ("raw_customers", "raw_orders"):
        store.write(read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", INPUT_SCHEMAS[name]), name)
        profiles.append(audit.column_profile(store.read(name)).select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_values"))
    return profiles[0].unionByName(profiles[1])


def load_external_sources(spark: SparkSession, source_dir: str, *,
                          database: str = EXTERNAL_DATABASE) -> DataFrame:
    """Store the product catalog, web events and demographics in the external namespace."""
    p = _pipeline(spark, source_dir, database)
    for name in EXTERNAL_SOURCES:
        p.store_input(name)
    return p.report()


def refresh_all_assets(spark: SparkSession, source_dir: str, *, database: str = DEFAULT_DATABASE,
                       as_of: dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Materialise the whole asset graph in dependency order; report every stored dataset."""
    p = _pipeline(spark, source_dir, database, as_of)
    for name in ALL_INPUTS:
        p.store_input(name)
    p.publish_views()
    p.build_stg_customers_enriched()
    p.build_stg_orders_enriched()
    p.build_customer_orders()
    p.build_order_summary()
    p.build_customer_segments()
    p.build_customer_lifetime_value()
    p.build_enriched_web_sessions()
    p.build_customer_scoring_report()
    return p.report()
