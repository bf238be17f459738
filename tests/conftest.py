"""Shared fixtures: one local Spark session, the input folders, and sample tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from patronage.sources import from_rows
from patronage.sources.schemas import (
    CUSTOMER_DEMOGRAPHICS,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    WEB_EVENTS,
)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[*]")
               .appName("patronage-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# Small tables whose expected results are worked out by hand: five people (one never
# buys), eight orders and nine web events, all made up for the tests.
SAMPLE_CUSTOMERS = [
    (11, "Ivo", "Tamm", "ivo.tamm@mail.example", d("2023-11-30")),
    (12, "Nadia", "Okoro", "nadia@shop.example", d("2024-01-08")),
    (13, "Per", "Lind", "per.lind@mail.example", d("2024-02-29")),
    (14, "Rosa", "Quist", "rosa.q@work.example", d("2024-05-17")),
    (15, "Wen", "Abara", "wen@work.example", d("2024-06-30")),
]
SAMPLE_ORDERS = [
    (901, 11, d("2024-03-04"), Decimal("310.00"), "completed"),
    (902, 11, d("2024-03-14"), Decimal("15.50"), "completed"),
    (903, 12, d("2024-04-01"), Decimal("400.00"), "pending"),
    (904, 12, d("2024-04-21"), Decimal("260.25"), "completed"),
    (905, 13, d("2024-05-05"), Decimal("340.00"), "cancelled"),
    (906, 14, d("2024-06-01"), Decimal("101.00"), "completed"),
    (907, 14, d("2024-06-01"), Decimal("110.00"), "completed"),
    (908, 14, d("2024-06-11"), Decimal("119.00"), "completed"),
]
SAMPLE_DEMOGRAPHICS = [
    (11, "EE", "Tartu", "45-54", "male", 31000),
    (12, "NG", "Lagos", "25-34", "female", 22000),
    (14, "SE", "Skåne", "65+", "female", None),
]
SAMPLE_EVENTS = [
    (1, 11, "search", "/search?q=lamp", "2024-03-01 08:00:00"),
    (2, 11, "page_view", "/products/31", "2024-03-01 08:02:00"),
    (3, 11, "purchase", "/checkout", "2024-03-04 19:30:00"),
    (4, 12, "page_view", "/products/7", "2024-04-01 12:00:00"),
    (5, 12, "add_to_cart", "/products/7", "2024-04-01 12:01:30"),
    (6, 13, "page_view", "/", "2024-05-05 07:45:00"),
    (7, 14, "add_to_cart", "/products/8", "2024-06-01 21:00:00"),
    (8, 14, "purchase", "/checkout", "2024-06-01 21:10:00"),
    (9, 14, "purchase", "/checkout", "2024-06-11 09:00:00"),
]


@pytest.fixture(scope="session")
def sample(spark):
    return {
        "raw_customers": from_rows(spark, SAMPLE_CUSTOMERS, RAW_CUSTOMERS),
        "raw_orders": from_rows(spark, SAMPLE_ORDERS, RAW_ORDERS),
        "customer_demographics": from_rows(spark, SAMPLE_DEMOGRAPHICS, CUSTOMER_DEMOGRAPHICS),
        "web_events": from_rows(spark, SAMPLE_EVENTS, WEB_EVENTS),
    }
