"""Physical plans: no Python evaluation, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from patronage.operators import lineage as graphs
from patronage.operators import sales
from patronage.plans import jobs, lineage
from patronage.sources import Warehouse

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    jobs.int_customer_order_details, jobs.int_order_patterns, jobs.int_customer_scoring,
    jobs.approx_daily_unique_customers, jobs.source_key_audit, jobs.product_category_summary,
    jobs.daily_web_funnel, jobs.stg_web_events,
], ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for name in FORBIDDEN:
        assert name not in text


def test_lineage_plan_has_no_cartesian(spark, sf001):
    text = plan_text(lineage.freshness_report(spark, sf001))
    for name in FORBIDDEN:
        assert name not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.int_order_patterns(spark, sf001))
    # demographics only contribute their record count per id
    assert "ReadSchema: struct<customer_id:bigint>" in text


def test_order_feed_is_combined_before_its_shuffle(spark, sf001):
    text = plan_text(jobs.int_order_patterns(spark, sf001))
    assert "partial_sum" in text and "partial_count" in text


@pytest.mark.parametrize("job", [jobs.daily_web_funnel, jobs.approx_daily_unique_customers],
                         ids=lambda f: f.__name__)
def test_distinct_counts_do_not_expand_rows(spark, sf001, job):
    assert "Expand" not in plan_text(job(spark, sf001))


def test_order_summary_distinct_count_does_not_expand_rows(spark, sf001):
    from patronage.operators import marts, staging
    from patronage.sources import read_source
    summary = marts.order_summary(staging.stg_orders_enriched(read_source(spark, sf001, "raw_orders"), "2025-01-01"))
    assert "Expand" not in plan_text(summary)


def test_only_small_graph_tables_are_broadcast(spark):
    # Files of these ids take under 1 MB, less than Spark's limit for broadcasts.
    ids = spark.range(60_000).select(F.format_string("warehouse.daily.table_%06d", "id").alias("dataset_id"))
    few, many = graphs._store(ids.limit(100)), graphs._store(ids)
    assert "BroadcastHashJoin" in plan_text(ids.join(few, "dataset_id", "left"))
    assert "Broadcast" not in plan_text(ids.join(many, "dataset_id", "left"))


def test_only_few_updated_keys_are_broadcast(spark):
    wh = Warehouse(spark, "plan_test")
    rows = spark.range(60_000).select(F.format_string("warehouse.daily.table_%06d", "id").alias("k"))
    wh.write(rows, "keyed")
    wh.upsert(rows.limit(10), "keyed", rows.limit(10), "k")
    assert "BroadcastHashJoin" in plan_text(wh.read("keyed"))
    wh.upsert(rows, "keyed", rows, "k")
    assert "Broadcast" not in plan_text(wh.read("keyed"))
    assert wh.read("keyed").count() == 60_000


def test_order_lines_are_dealt_out_before_they_are_grouped(spark):
    lines = spark.range(1000).selectExpr("id AS line_id", "id % 400 AS order_id", "id % 7 AS product_id",
                                         "2 AS quantity", "CAST(1.5 AS DECIMAL(10, 2)) AS unit_price")
    orders = spark.range(400).selectExpr("id AS order_id", "DATE'2024-03-09' AS order_date")
    products = spark.range(7).selectExpr("id AS product_id", "'toys' AS category")
    revenue = sales.category_revenue(lines.union(lines), orders, products)
    assert [(row.revenue, row.units, row.orders) for row in revenue.collect()] == [(3000, 2000, 400)]
    plan = sales.category_revenue(lines, orders, products)._jdf.queryExecution().executedPlan().toString()
    for key in ["line_id", "order_id"]:  # a plan lists the source of a table last
        below_grouping = plan[plan.rindex(f"HashAggregate(keys=[{key}#"):]
        assert "Exchange" in below_grouping.split("Range (")[0]
