"""Jobs store what they return, replace tables on rerun, and report rows written."""

from __future__ import annotations

import os

from patronage.plans import jobs
from patronage.sources import Warehouse


def test_rerun_gives_the_same_tables(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    first = jobs.clv_full_lineage(spark, source_dir, database="jobs_test").collect()
    second = jobs.clv_full_lineage(spark, source_dir, database="jobs_test").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    stored = Warehouse(spark, "jobs_test").read("customer_lifetime_value")
    assert stored.count() == len(first)
    assert spark.table("jobs_test.raw_orders").count() == spark.read.parquet(
        os.path.join(source_dir, "raw_orders.parquet")).count()


def test_refresh_all_assets_reports_every_stored_dataset(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    report = {r.table_name: r.row_count for r in
              jobs.refresh_all_assets(spark, source_dir, database="jobs_test").collect()}
    assert len(report) == 13
    wh = Warehouse(spark, "jobs_test")
    for name, rows in report.items():
        assert wh.read(name).count() == rows
    assert report["customer_segments"] == report["customer_orders"]
    assert report["stg_orders_enriched"] == report["raw_orders"]
    assert spark.catalog.tableExists("int_customer_scoring")  # published view


def test_scoring_report_sums_to_mart(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    report = jobs.demographics_and_seed_to_clv_and_report(spark, source_dir, database="jobs_test").collect()
    mart = Warehouse(spark, "jobs_test").read("customer_lifetime_value")
    assert sum(r.customer_count for r in report) == mart.count()
    total = mart.agg({"total_spent": "sum"}).first()[0]
    assert sum(r.total_revenue for r in report if r.total_revenue is not None) == total
