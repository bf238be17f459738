"""Jobs compared with their SQL statements, run by DuckDB over the same input files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from patronage.plans import jobs, lineage
from patronage.plans.sql import load_sql
from patronage.streaming import jobs as streams

TABLES = ["raw_customers", "raw_orders", "customer_demographics", "product_catalog", "web_events", "order_lines",
          "datasets", "edges", "refresh_log"]

CASES = [
    (jobs.stg_customers, "stg_customers"),
    (jobs.stg_orders, "stg_orders"),
    (jobs.stg_products, "stg_products"),
    (jobs.stg_web_events, "stg_web_events"),
    (jobs.stg_customer_demographics, "stg_customer_demographics"),
    (jobs.stg_customers_enriched, "stg_customers_enriched"),
    (jobs.stg_orders_enriched, "stg_orders_enriched"),
    (jobs.source_key_audit, "source_key_audit"),
    (jobs.product_category_summary, "product_category_summary"),
    (jobs.daily_web_funnel, "daily_web_funnel"),
    (jobs.category_revenue, "category_revenue"),
    (jobs.campaign_conversions, "campaign_conversions"),
    (streams.stream_pending_orders, "pending_orders"),
    (jobs.load_seeds, "load_seeds_row_counts"),
    (jobs.load_external_sources, "external_sources_row_counts"),
    (jobs.enriched_staging_refresh, "enriched_staging_row_counts"),
    (lineage.upstream_lineage, "upstream_lineage"),
    (lineage.downstream_impact, "downstream_impact"),
    (lineage.stored_dependencies, "stored_dependencies"),
    (lineage.freshness_report, "freshness_report"),
    (lineage.refresh_waves, "refresh_waves"),
    (lineage.dependency_cycles, "dependency_cycles"),
    (lineage.refresh_cadence_report, "refresh_cadence_report"),
]


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    return value


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql_name", CASES, ids=[name for _, name in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql_name):
    source_dir = os.path.join(data_root, folder)
    df = job(spark, source_dir)
    got = [tuple(normal(v) for v in row) for row in df.collect()]
    result = duck(source_dir).sql(load_sql(sql_name))
    want = [tuple(normal(v) for v in row) for row in result.fetchall()]
    assert df.columns == result.columns
    assert sorted(got, key=repr) == sorted(want, key=repr)
