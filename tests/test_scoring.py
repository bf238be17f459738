"""Order patterns, scores, lifetime-value tiers and the tier report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from patronage.operators import scoring, staging
from patronage.sources import from_rows, read_source
from patronage.sources.schemas import CUSTOMER_DEMOGRAPHICS, RAW_CUSTOMERS, RAW_ORDERS


def staged(tables):
    return (staging.stg_customers(tables["raw_customers"]), staging.stg_orders(tables["raw_orders"]),
            staging.stg_customer_demographics(tables["customer_demographics"]))


def clv_rows(tables):
    c, o, d = staged(tables)
    return {r.customer_id: r for r in scoring.customer_lifetime_value(
        scoring.int_customer_scoring(scoring.int_order_patterns(c, o, d))).collect()}


def test_sample_lifetime_value(sample):
    rows = clv_rows(sample)
    got = {k: (r.order_count, r.total_spent, r.order_span_days, r.completed_revenue, r.frequency_score,
               r.monetary_score, r.reliability_score, r.completion_rate, r.clv_score, r.clv_tier)
           for k, r in rows.items()}
    assert got == {
        11: (2, Decimal("325.50"), 10, Decimal("325.50"), 3, 4, 5, 1.0, Decimal("3.85"), "gold"),
        12: (2, Decimal("660.25"), 20, Decimal("260.25"), 3, 5, 3, 0.5, Decimal("3.90"), "gold"),
        13: (1, Decimal("340.00"), 0, Decimal("0.00"), 2, 4, 1, 0.0, Decimal("2.70"), "silver"),
        14: (3, Decimal("330.00"), 10, Decimal("330.00"), 4, 4, 5, 1.0, Decimal("4.20"), "platinum"),
    }


def test_sample_scoring_report(sample):
    c, o, d = staged(sample)
    report = scoring.customer_scoring_report(scoring.int_customer_scoring(scoring.int_order_patterns(c, o, d)))
    assert [tuple(r) for r in report.collect()] == [
        ("gold", 2, 3.0, 4.5, 4.0, 492.88, Decimal("985.75")),
        ("silver", 1, 2.0, 4.0, 1.0, 340.0, Decimal("340.00")),
        ("platinum", 1, 4.0, 4.0, 5.0, 330.0, Decimal("330.00")),
    ]


def edge_tables(spark):
    """Small made-up tables covering the cases the sample misses."""
    customers = [
        (1, "Ann", "Lee", "ann@x.org", dt.date(2024, 1, 1)),
        (1, "Ann", "Lee", "ann@x.org", dt.date(2024, 1, 1)),      # exact repeat
        (2, "Bo", None, "bo@x.org", dt.date(2024, 6, 1)),          # ordered before signup
        (3, "Cy", "Ng", None, None),                               # all amounts NULL
        (4, "Di", "Fo", "di@x.org", dt.date(2024, 1, 1)),          # order ids all NULL
        (5, "Ed", "Go", "ed@x.org", dt.date(2024, 1, 1)),          # no orders
        (6, "Fa", "Ha", "fa@x.org", dt.date(2024, 1, 1)),          # refund only
    ]
    orders = [
        (10, 1, dt.date(2024, 2, 1), Decimal("100.005"), "completed"),
        (11, 1, dt.date(2024, 2, 3), None, "Completed"),
        (12, 2, dt.date(2024, 5, 1), Decimal("20"), None),
        (13, 3, dt.date(2024, 5, 1), None, "completed"),
        (None, 4, dt.date(2024, 5, 2), Decimal("5"), "completed"),
        (14, 6, dt.date(2024, 5, 3), Decimal("-20"), "returned"),
        (15, None, dt.date(2024, 5, 3), Decimal("1"), "completed"),   # no customer
        (16, 99, dt.date(2024, 5, 3), Decimal("1"), "completed"),     # unknown customer
    ]
    demographics = [
        (1, "US", "CA", "25-34", "F", 1000),
        (1, "US", "NV", "25-34", "F", 2000),    # two records double customer 1
        (3, None, None, None, None, None),
    ]
    return {"raw_customers": from_rows(spark, customers, RAW_CUSTOMERS),
            "raw_orders": from_rows(spark, orders, RAW_ORDERS),
            "customer_demographics": from_rows(spark, demographics, CUSTOMER_DEMOGRAPHICS)}


def test_edge_cases_match_detail_grouping(spark):
    tables = edge_tables(spark)
    c, o, d = staged(tables)
    fast = scoring.int_order_patterns(c, o, d)
    slow = scoring.order_patterns_from_details(scoring.int_customer_order_details(c, o, d))
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)
    rows = {r.customer_id: r for r in scoring.int_customer_scoring(fast).collect()}
    # two copies x two demographic records x two orders
    assert rows[1].order_count == 8 and rows[1].total_spent == Decimal("400.04")
    assert rows[1].completed_orders == 4
    assert rows[3].total_spent is None and rows[3].monetary_score == 1
    assert rows[3].completed_revenue is None
    assert rows[4].order_count == 0 and rows[4].frequency_score == 1
    assert rows[4].completion_rate == 0.0 and rows[4].reliability_score == 1
    assert 5 not in rows
    details = {r.customer_id: r for r in scoring.int_customer_order_details(c, o, d).collect()}
    assert details[2].days_from_signup_to_order == -31
    assert 99 not in details and None not in details


def test_fast_patterns_equal_detail_grouping_on_odd_tables(spark, odd_dir):
    tables = {t: read_source(spark, odd_dir, t) for t in ["raw_customers", "raw_orders", "customer_demographics"]}
    c, o, d = staged(tables)
    fast = scoring.int_order_patterns(c, o, d)
    slow = scoring.order_patterns_from_details(scoring.int_customer_order_details(c, o, d))
    assert fast.count() == slow.count()
    assert fast.exceptAll(slow).isEmpty() and slow.exceptAll(fast).isEmpty()


def test_report_counts_sum_to_mart_rows(spark, odd_dir):
    tables = {t: read_source(spark, odd_dir, t) for t in ["raw_customers", "raw_orders", "customer_demographics"]}
    scored = scoring.int_customer_scoring(scoring.int_order_patterns(*staged(tables)))
    report = scoring.customer_scoring_report(scored).collect()
    assert sum(r.customer_count for r in report) == scored.count()
    revenues = [r.total_revenue for r in report]
    assert revenues == sorted(revenues, reverse=True)


def test_repartitioning_changes_nothing(spark, odd_dir):
    tables = {t: read_source(spark, odd_dir, t) for t in ["raw_customers", "raw_orders", "customer_demographics"]}
    shuffled = {k: v.repartition(7) for k, v in tables.items()}
    a = scoring.int_order_patterns(*staged(tables))
    b = scoring.int_order_patterns(*staged(shuffled))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_sample_order_details(sample):
    """Eight orders of four buyers, worked out by hand."""
    details = scoring.int_customer_order_details(
        staging.stg_customers(sample["raw_customers"]), staging.stg_orders(sample["raw_orders"]),
        staging.stg_customer_demographics(sample["customer_demographics"]))
    rows = {row.order_id: row for row in details.collect()}
    assert len(rows) == 8
    assert {order: row.days_from_signup_to_order for order, row in rows.items()} == {
        901: 95, 902: 105, 903: 84, 904: 104, 905: 66, 906: 15, 907: 15, 908: 25}
    assert (rows[901].country, rows[901].region, rows[901].age_group, rows[901].household_income) == (
        "EE", "Tartu", "45-54", 31000)
    assert (rows[905].first_name, rows[905].country, rows[905].household_income) == ("Per", None, None)
    assert (rows[906].order_amount, rows[906].order_status, rows[906].household_income) == (101, "completed", None)


def test_sample_order_patterns_and_scores(sample):
    patterns = scoring.int_order_patterns(
        staging.stg_customers(sample["raw_customers"]), staging.stg_orders(sample["raw_orders"]),
        staging.stg_customer_demographics(sample["customer_demographics"]))
    names = ["order_count", "total_spent", "avg_order_amount", "order_span_days", "completed_orders", "completed_revenue"]
    got = {row.customer_id: tuple(float(row[name]) for name in names) for row in patterns.collect()}
    assert got == {11: (2, 325.5, 162.75, 10, 2, 325.5), 12: (2, 660.25, 330.125, 20, 1, 260.25),
                   13: (1, 340, 340, 0, 0, 0), 14: (3, 330, 110, 10, 3, 330)}
    scores = ["frequency_score", "monetary_score", "completion_rate", "reliability_score"]
    got = {row.customer_id: tuple(row[name] for name in scores) for row in scoring.int_customer_scoring(patterns).collect()}
    assert got == {11: (3, 4, 1.0, 5), 12: (3, 5, 0.5, 3), 13: (2, 4, 0.0, 1), 14: (4, 4, 1.0, 5)}
