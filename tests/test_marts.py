"""Customer totals, segments, daily summary, web roll-up and key audit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from patronage.operators import audit, marts, staging, web
from patronage.sources import from_rows, read_source
from patronage.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS, WEB_EVENTS

AS_OF = dt.date(2025, 1, 1)


def test_customer_orders_keeps_non_buyers_and_matches_join(spark, odd_dir):
    customers = staging.stg_customers_enriched(read_source(spark, odd_dir, "raw_customers"), AS_OF)
    orders = staging.stg_orders(read_source(spark, odd_dir, "raw_orders"))
    fast = marts.customer_orders(customers, orders)
    slow = marts.customer_orders_from_join(customers, orders)
    assert fast.exceptAll(slow).isEmpty() and slow.exceptAll(fast).isEmpty()
    assert fast.where(F.col("total_orders") == 0).count() > 0


def test_customer_orders_edge_rows(spark):
    # made-up customers and orders covering repeats, a missing "@" and refunds
    customers = from_rows(spark, [
        (1, "A", "B", "a@b.c", dt.date(2024, 12, 31)),
        (1, "A", "B", "a@b.c", dt.date(2024, 12, 31)),   # repeated record counts orders twice
        (2, "C", "D", "cd", None),                        # no orders, no '@'
        (3, "E", "F", "e@f", dt.date(2024, 1, 1)),
    ], RAW_CUSTOMERS)
    orders = from_rows(spark, [
        (1, 1, dt.date(2024, 3, 1), Decimal("10.00"), "completed"),
        (2, 1, dt.date(2024, 3, 2), None, "pending"),
        (3, 3, dt.date(2024, 3, 2), Decimal("-20.00"), "returned"),
        (4, None, dt.date(2024, 3, 2), Decimal("5.00"), "completed"),
    ], RAW_ORDERS)
    rows = {r.customer_id: r for r in marts.customer_orders(
        staging.stg_customers_enriched(customers, AS_OF), staging.stg_orders(orders)).collect()}
    assert (rows[1].total_orders, rows[1].total_revenue, rows[1].avg_order_value) == (4, Decimal("20.00"), 10.0)
    assert rows[1].days_since_signup == 1 and rows[1].email_domain == "b.c"
    assert (rows[2].total_orders, rows[2].total_revenue, rows[2].avg_order_value) == (0, Decimal("0.00"), 0.0)
    assert rows[2].first_order_date is None and rows[2].email_domain == ""
    segments = {r.customer_id: r for r in marts.customer_segments(marts.customer_orders(
        staging.stg_customers_enriched(customers, AS_OF), staging.stg_orders(orders))).collect()}
    assert (segments[3].customer_segment, segments[3].purchase_frequency) == ("no_purchases", "occasional")
    assert (segments[2].customer_segment, segments[2].purchase_frequency) == ("no_purchases", "inactive")


def test_order_summary_laws_and_order(spark, odd_dir):
    enriched = staging.stg_orders_enriched(read_source(spark, odd_dir, "raw_orders"), AS_OF)
    summary = marts.order_summary(enriched)
    rows = summary.collect()
    dates = [r.order_date for r in rows if r.order_date is not None]
    assert dates == sorted(dates, reverse=True)
    assert all(r.order_date is not None for r in rows[:len(dates)])  # a NULL date comes last
    per_day = {r.order_date: r.n for r in enriched.groupBy("order_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in rows:
        assert r.large_orders + r.medium_orders + r.small_orders == per_day[r.order_date]


def test_sample_order_summary(sample):
    rows = marts.order_summary(staging.stg_orders_enriched(sample["raw_orders"], AS_OF)).collect()
    assert len(rows) == 7 and rows[0].order_date == dt.date(2024, 6, 11)
    assert sum(r.daily_revenue for r in rows) == Decimal("1655.75")
    assert [sum(getattr(r, c) for r in rows) for c in
            ["completed_orders", "pending_orders", "shipped_orders", "large_orders", "medium_orders",
             "small_orders"]] == [6, 1, 0, 3, 4, 1]


def test_approx_unique_customers_within_five_percent(spark, sf001):
    orders = staging.stg_orders(read_source(spark, sf001, "raw_orders"))
    approx = {r.order_date: r.approx_unique_customers
              for r in marts.approx_daily_unique_customers(orders).collect()}
    exact = {r.order_date: r.n for r in orders.groupBy("order_date")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_sample_web_sessions(sample):
    rows = {r.customer_id: r for r in web.enriched_web_sessions(
        staging.stg_web_events(sample["web_events"])).collect()}
    assert [(rows[k].event_count, rows[k].page_views, rows[k].add_to_carts, rows[k].purchases, rows[k].converted)
            for k in range(11, 15)] == [(3, 1, 0, 1, True), (2, 1, 1, 0, False), (1, 1, 0, 0, False),
                                        (3, 0, 1, 2, True)]
    assert rows[11].session_end == dt.datetime(2024, 3, 4, 19, 30)


def test_web_sessions_case_sensitive_and_anonymous(spark):
    events = from_rows(spark, [
        (1, None, "Page_View", "/", "2024-01-01 00:00:00"),
        (2, None, None, "/", None),
        (3, 7, "PURCHASE", "/", "2024-01-01 00:00:01.500"),
        (3, 7, "PURCHASE", "/", "2024-01-01 00:00:01.500"),
    ], WEB_EVENTS)
    rows = {r.customer_id: r for r in web.enriched_web_sessions(staging.stg_web_events(events)).collect()}
    assert rows[None].event_count == 2 and rows[None].page_views == 0
    assert rows[7].event_count == 2 and rows[7].purchases == 0 and rows[7].converted is False


def test_key_audit_law(spark, odd_dir):
    tables = {t: read_source(spark, odd_dir, t) for t, _ in audit.AUDITED_KEYS}
    for r in audit.source_key_audit(tables).collect():
        df = tables[r.table_name]
        key = F.col(r.key_column)
        counts = df.where(key.isNotNull()).groupBy(r.key_column).agg(F.count(F.lit(1)).alias("n"))
        on_repeated = counts.where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        assert r.distinct_keys + (on_repeated - r.repeated_keys) + r.null_keys == r.row_count
        assert r.repeated_rows == r.row_count - df.distinct().count()


def test_customer_orders_agree_with_patterns_when_keys_are_unique(sample):
    """With unique customer and demographic keys, the two marts report the same buyer revenue."""
    from patronage.operators import scoring
    orders_mart = {r.customer_id: r for r in marts.customer_orders(
        staging.stg_customers_enriched(sample["raw_customers"], AS_OF),
        staging.stg_orders(sample["raw_orders"])).collect()}
    patterns = scoring.int_order_patterns(staging.stg_customers(sample["raw_customers"]),
                                          staging.stg_orders(sample["raw_orders"]),
                                          staging.stg_customer_demographics(sample["customer_demographics"]))
    for r in patterns.collect():
        assert orders_mart[r.customer_id].total_revenue == r.total_spent
        assert orders_mart[r.customer_id].total_orders == r.order_count


def test_hot_customer_under_sort_merge_join(spark):
    """One made-up account holds a third of all orders; results are exact with skew splitting on."""
    from patronage.operators import scoring
    customers = spark.range(1, 301).selectExpr(
        "id AS customer_id", "'n' AS first_name", "'m' AS last_name", "concat('c', id, '@x.org') AS email",
        "DATE'2024-01-01' AS created_at")
    orders = spark.range(0, 30000).selectExpr(
        "id AS order_id", "CASE WHEN id % 3 = 0 THEN 1 ELSE 1 + id % 300 END AS customer_id",
        "date_add(DATE'2024-01-01', CAST(id % 365 AS INT)) AS order_date",
        "CAST(id % 500 AS DECIMAL(18,3)) AS amount", "'completed' AS status")
    demographics = spark.range(1, 301).selectExpr(
        "id AS customer_id", "'US' AS country", "'CA' AS region", "'25-34' AS age_group", "'F' AS gender",
        "1000 AS household_income")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        c, o, d = (staging.stg_customers(customers), staging.stg_orders(orders),
                   staging.stg_customer_demographics(demographics))
        details = scoring.int_customer_order_details(c, o, d)
        assert details.count() == 30000
        fast = scoring.int_order_patterns(c, o, d)
        slow = scoring.order_patterns_from_details(details)
        assert fast.exceptAll(slow).isEmpty() and slow.exceptAll(fast).isEmpty()
        hot = fast.where("customer_id = 1").first()
        assert hot.order_count == 10000
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
