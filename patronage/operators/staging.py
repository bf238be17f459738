"""Staging transforms: one typed row per raw row, nothing filtered or deduplicated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import (
    as_of_date,
    band,
    days_between,
    email_domain,
    money,
    to_local_timestamp,
)
from patronage.functions.columns import ORDER_SIZE_BANDS, ORDER_SIZE_DEFAULT


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer register with the signup date as a date; names and emails untouched."""
    return raw_customers.select(
        "customer_id", "first_name", "last_name", "email",
        F.col("created_at").cast("date").alias("signup_date"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with the amount as money to the cent and the status as delivered."""
    return raw_orders.select(
        "order_id", "customer_id",
        F.col("order_date").cast("date").alias("order_date"),
        money("amount").alias("order_amount"),
        F.col("status").alias("order_status"),
    )


def stg_products(product_catalog: DataFrame) -> DataFrame:
    """Product listings with the name renamed and the price as money."""
    return product_catalog.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        money("price").alias("price"),
    )


def stg_web_events(web_events: DataFrame) -> DataFrame:
    """Web events with the text time parsed to a zone-less timestamp (fractions kept)."""
    return web_events.select(
        "event_id", "customer_id", "event_type", "page_url",
        to_local_timestamp("event_timestamp").alias("event_timestamp"),
    )


def stg_customer_demographics(demographics: DataFrame) -> DataFrame:
    """Demographic records with the yearly income as a 2-decimal amount."""
    return demographics.select(
        "customer_id", "country", "region", "age_group", "gender",
        F.col("household_income").cast("decimal(10,2)").alias("household_income"),
    )


def stg_customers_enriched(raw_customers: DataFrame,
                           as_of: dt.date | str | None = None) -> DataFrame:
    """Customers with tenure in days at ``as_of`` (default today) and the email domain."""
    customers = stg_customers(raw_customers)
    return customers.select(
        *customers.columns,
        days_between(as_of_date(as_of), "signup_date").alias("days_since_signup"),
        email_domain("email").alias("email_domain"),
    )


def stg_orders_enriched(raw_orders: DataFrame,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Orders with their age in days at ``as_of`` and a size band from the raw amount.

    The band reads the unrounded amount, so 99.996 is stored as 100.00 but
    labelled small.
    """
    return raw_orders.select(
        "order_id", "customer_id",
        F.col("order_date").cast("date").alias("order_date"),
        money("amount").alias("order_amount"),
        F.col("status").alias("order_status"),
        days_between(as_of_date(as_of), F.col("order_date").cast("date")).alias("days_since_order"),
        band("amount", ORDER_SIZE_BANDS, ORDER_SIZE_DEFAULT).alias("order_size_category"),
    )
