"""Declared schemas of the raw inputs.

Every field is nullable and no key is enforced: the raw feeds carry repeated
rows, repeated ids and NULLs, and the transforms keep them as delivered.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("created_at", DateType()),
)

# The amount keeps its third decimal: the size band reads the raw amount
# before it is rounded to the cent.
RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("amount", DecimalType(18, 3)),
    ("status", StringType()),
)

CUSTOMER_DEMOGRAPHICS = _schema(
    ("customer_id", LongType()),
    ("country", StringType()),
    ("region", StringType()),
    ("age_group", StringType()),
    ("gender", StringType()),
    ("household_income", IntegerType()),
)

PRODUCT_CATALOG = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", DecimalType(10, 2)),
)

# Event time arrives as zone-less text, `yyyy-MM-dd HH:mm:ss[.SSS]`.
WEB_EVENTS = _schema(
    ("event_id", LongType()),
    ("customer_id", LongType()),
    ("event_type", StringType()),
    ("page_url", StringType()),
    ("event_timestamp", StringType()),
)

ORDER_LINES = _schema(
    ("line_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DecimalType(10, 2)),
)

DATASETS = _schema(
    ("dataset_id", StringType()),
    ("kind", StringType()),
    ("code_version", StringType()),
    ("period_seconds", LongType()),
)

EDGES = _schema(
    ("dataset_id", StringType()),
    ("parent_id", StringType()),
)

REFRESH_LOG = _schema(
    ("dataset_id", StringType()),
    ("finished_at", TimestampNTZType()),
    ("code_version", StringType()),
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "customer_demographics": CUSTOMER_DEMOGRAPHICS,
    "product_catalog": PRODUCT_CATALOG,
    "web_events": WEB_EVENTS,
    "order_lines": ORDER_LINES,
    "datasets": DATASETS,
    "edges": EDGES,
    "refresh_log": REFRESH_LOG,
}
