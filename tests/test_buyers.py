"""Reports on buyers, visits, products and held-back tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.operators import buyers, lineage, marts, scoring, staging, web
from patronage.sources import from_rows
from patronage.sources.schemas import (
    CUSTOMER_DEMOGRAPHICS,
    DATASETS,
    EDGES,
    PRODUCT_CATALOG,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    REFRESH_LOG,
    WEB_EVENTS,
)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def staged(sample):
    return (staging.stg_customers(sample["raw_customers"]), staging.stg_orders(sample["raw_orders"]),
            staging.stg_customer_demographics(sample["customer_demographics"]))


@pytest.fixture(scope="module")
def mart(staged):
    return scoring.customer_lifetime_value(scoring.int_customer_scoring(scoring.int_order_patterns(*staged)))


def test_tiers_by_country(spark, sample, mart):
    # made-up second records: the same place written differently, and another age group
    more = from_rows(spark, [(11, " ee", "Tartu", "45-54", None, None), (14, "SE", None, "55-64", None, None)],
                     CUSTOMER_DEMOGRAPHICS)
    places = staging.stg_customer_demographics(sample["customer_demographics"].union(more))
    assert rows(buyers.clv_tier_by_country(mart, places)) == {
        ("EE", "45-54", "gold", 1, 1.0), ("NG", "25-34", "gold", 1, 1.0), (None, None, "silver", 1, 1.0),
        ("SE", "65+", "platinum", 1, 1.0), ("SE", "55-64", "platinum", 1, 1.0)}


def test_tier_migration(staged):
    moved = buyers.clv_tier_migration(*staged, dt.date(2024, 3, 31), dt.date(2024, 6, 30))
    assert rows(moved) == {("gold", "gold", 1, Decimal(0)), (None, "gold", 1, Decimal("660.25")),
                           (None, "silver", 1, Decimal(340)), (None, "platinum", 1, Decimal(330))}


def test_revenue_reconciliation(spark, sample, staged):
    day = dt.date(2024, 7, 1)
    orders = sample["raw_orders"].union(from_rows(
        spark, [(950, None, day, Decimal(5), "completed"), (951, 99, day, None, "completed")], RAW_ORDERS))
    customers = staged[0].union(staged[0].where("customer_id = 13"))
    assert rows(buyers.clv_revenue_reconciliation(customers, staging.stg_orders(orders), staged[2])) == {
        ("no_customer_id", 1, Decimal(5), 0, Decimal(0)), ("unknown_customer", 1, Decimal(0), 0, Decimal(0)),
        ("counted_once", 7, Decimal("1315.75"), 7, Decimal("1315.75")),
        ("counted_repeatedly", 1, Decimal(340), 2, Decimal(680))}


def test_repeat_purchases_and_cohorts(spark, sample, staged):
    extra = from_rows(spark, [(960, 11, dt.date(2024, 3, 17), None, None), (961, 15, None, None, None)], RAW_ORDERS)
    orders = staging.stg_orders(sample["raw_orders"].union(extra).union(extra))
    assert rows(buyers.repeat_purchase_intervals(staged[0], orders)) == {
        (11, 3, 6.5, 10), (12, 2, 20.0, 20), (13, 1, None, None), (14, 2, 10.0, 10), (15, 0, None, None)}
    late = from_rows(spark, [(16, "Bo", "Ek", None, dt.date(2024, 5, 31))], RAW_CUSTOMERS)
    customers = staged[0].union(staging.stg_customers(late))
    assert rows(buyers.signup_cohort_retention(customers, orders)) == {
        (dt.date(2023, 11, 1), 4, 1, 1, 1.0), (dt.date(2024, 1, 1), 3, 1, 1, 1.0),
        (dt.date(2024, 2, 1), 3, 1, 1, 1.0), (dt.date(2024, 5, 1), 1, 1, 2, 0.5)}


def test_customer_profile(sample, staged, mart):
    totals = marts.customer_orders(staging.stg_customers_enriched(sample["raw_customers"], "2025-01-01"), staged[1])
    sessions = web.enriched_web_sessions(staging.stg_web_events(sample["web_events"]))
    got = {r[0]: r[5:] for r in rows(marts.customer_360(totals, mart, sessions))}
    assert got == {
        11: (2, Decimal("325.50"), "medium_value", "occasional", Decimal("3.85"), "gold", 3, 1, 0, 1, True),
        12: (2, Decimal("660.25"), "high_value", "occasional", Decimal("3.90"), "gold", 2, 1, 1, 0, False),
        13: (1, Decimal("340.00"), "medium_value", "occasional", Decimal("2.70"), "silver", 1, 1, 0, 0, False),
        14: (3, Decimal("330.00"), "medium_value", "frequent", Decimal("4.20"), "platinum", 3, 0, 1, 2, True),
        15: (0, Decimal("0.00"), "no_purchases", "inactive", None, None, 0, 0, 0, 0, False)}


def test_visits_end_after_more_than_half_an_hour(spark):
    times = ["23:20:00", "23:50:00", "23:50:00"]  # half an hour apart, and a repeated event
    events = [(i, 1, "page_view", "/", f"2024-03-01 {t}") for i, t in enumerate(times)]
    events += [(7, 1, "purchase", "/", "2024-03-02 00:20:00"), (8, 1, "search", "/", "2024-03-02 00:50:00.001"),
               (9, None, "search", "/", "2024-03-02 00:50:00"), (10, 1, "search", "/", None)]
    visits = web.web_visit_sessions(staging.stg_web_events(from_rows(spark, events, WEB_EVENTS)))
    at = dt.datetime
    assert rows(visits) == {
        (1, at(2024, 3, 1, 23, 20), at(2024, 3, 2, 0, 20), 4, 3, 0, 1, True),
        (1, at(2024, 3, 2, 0, 50, 0, 1000), at(2024, 3, 2, 0, 50, 0, 1000), 1, 0, 0, 0, False)}


def test_product_demand_counts_exact_pages(spark, sample):
    listings = [(7, "Lamp", "home", Decimal(5)), (7, "Lamp", "home", Decimal(6)), (8, "Mug", None, None),
                (9, "Rug", "home", None)]
    other = [(20 + i, 12, "page_view", url, "2024-04-02 10:00:00") for i, url in enumerate(
        ["/products/7?ref=a", "/products/7/x", "/products/07", "/Products/7", "/products/7\n", "/products", None])]
    events = sample["web_events"].union(from_rows(
        spark, [*other, (40, None, "search", "/products/7", "2024-04-02 10:00:00")], WEB_EVENTS))
    got = web.product_web_demand(staging.stg_products(from_rows(spark, listings, PRODUCT_CATALOG)),
                                 staging.stg_web_events(events))
    assert rows(got) == {(7, "Lamp", "home", 2, 1, 1), (8, "Mug", None, 0, 1, 1), (9, "Rug", "home", 0, 0, 0)}


def test_dependencies_that_hold_tables_back(spark):
    at = dt.datetime
    edges = from_rows(spark, [("t", "v"), ("v", "a"), ("t", "b"), ("t", "c"), ("t", "b"), ("n", "a")], EDGES)
    datasets = from_rows(spark, [("t", "table", "v1", 3600), ("v", "view", "v1", None), ("n", "table", "v1", None),
                                 ("a", "source", None, None), ("b", "source", None, None)], DATASETS)
    log = from_rows(spark, [("a", at(2024, 12, 24, 12, 59, 58, 500000), None), ("b", at(2024, 12, 24, 13, 0), None),
                            ("c", at(2024, 12, 24, 13, 40), None)], REFRESH_LOG)
    got = lineage.stale_dependency_chains(datasets, edges, log, at(2024, 12, 24, 13, 37, 30))
    refreshed = at(2024, 12, 24, 12, 59, 58, 500000)
    assert rows(got) == {("t", "a", at(2024, 12, 24, 13, 0), refreshed, 1),
                         ("t", "c", at(2024, 12, 24, 13, 0), None, None), ("n", "a", None, refreshed, None)}


def test_orders_of_a_busy_account_are_split(spark, staged):
    day = dt.date(2024, 7, 1)
    orders = staging.stg_orders(from_rows(
        spark, [(i, 11 if i % 2 else 1000 + i, day, Decimal(1), "completed") for i in range(4000)], RAW_ORDERS))
    assert rows(scoring.busy_accounts(orders)) == {(11, 500)}
    details = scoring.int_customer_order_details(staged[0].union(staged[0]), orders, staged[2])
    assert details.count() == 4000
    assert details.select("order_id").distinct().count() == 2000
