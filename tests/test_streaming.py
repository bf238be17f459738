"""Streams drained over files that land in steps equal the batch transforms, across restarts."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from patronage.operators import marts, staging, web
from patronage.plans import jobs
from patronage.plans.incremental import CustomerLifetimeValueUpkeep, CustomerSegmentsUpkeep
from patronage.plans.pipeline import AnalyticsPipeline
from patronage.sources import Warehouse, read_source
from patronage.streaming import jobs as streams

AS_OF = dt.date(2025, 1, 1)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def landing(spark, tmp_path, odd_dir, table, key):
    """A landing folder with the first half of a table; returns a callable landing the second half."""
    folder = tmp_path / "landing"
    table_folder = folder / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    df = read_source(spark, odd_dir, table)
    staged = tmp_path / f"{table}_halves"
    df.where(f"{key} % 2 = 0").coalesce(1).write.parquet(str(staged / "a"))
    df.where(f"{key} % 2 = 1 OR {key} IS NULL").coalesce(1).write.parquet(str(staged / "b"))

    def land(half: str, n: int) -> None:
        part = next((staged / half).glob("part-*.parquet"))
        shutil.copy(part, table_folder / f"part-{n}.parquet")

    land("a", 1)
    other = folder / f"{table}_old.parquet"  # a table with a similar name
    df.limit(3).write.mode("overwrite").parquet(str(other))
    return str(folder), (lambda: land("b", 2)), df


def test_enriched_orders_append_stream_restarts_without_duplicates(spark, tmp_path, odd_dir):
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "customer_id")
    checkpoint = str(tmp_path / "ck")
    streams.stream_enriched_orders(spark, folder, database="stream_test", checkpoint_location=checkpoint,
                                   new_stream=True)
    land_rest()
    out = streams.stream_enriched_orders(spark, folder, database="stream_test", checkpoint_location=checkpoint)
    assert out.count() == orders.count()
    assert same(out, staging.stg_orders_enriched(orders, AS_OF))
    again = streams.stream_enriched_orders(spark, folder, database="stream_test", checkpoint_location=checkpoint)
    assert again.count() == orders.count()


def test_order_summary_stream_restarts_without_double_counting(spark, tmp_path, odd_dir):
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "order_id")
    checkpoint = str(tmp_path / "ck_summary")
    first = streams.stream_order_summary(spark, folder, database="stream_test", checkpoint_location=checkpoint,
                                         new_stream=True)
    assert first.count() > 0
    land_rest()
    out = streams.stream_order_summary(spark, folder, database="stream_test", checkpoint_location=checkpoint)
    assert same(out, marts.order_summary(staging.stg_orders_enriched(orders, AS_OF)))


def test_web_sessions_stream(spark, tmp_path, odd_dir):
    folder, land_rest, events = landing(spark, tmp_path, odd_dir, "web_events", "event_id")
    land_rest()
    out = streams.stream_web_sessions(spark, folder, database="stream_test")
    assert same(out, web.enriched_web_sessions(staging.stg_web_events(events)))


def test_backlog_drains_in_bounded_epochs(spark, tmp_path, odd_dir, monkeypatch):
    monkeypatch.setattr(streams, "MAX_FILES_PER_TRIGGER", 1)
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "order_id")
    land_rest()
    out = streams.stream_order_summary(spark, folder, database="stream_test")
    assert same(out, marts.order_summary(staging.stg_orders_enriched(orders, AS_OF)))


def test_a_table_in_a_single_file_streams_like_a_folder(spark, odd_dir):
    out = streams.stream_enriched_orders(spark, odd_dir, database="stream_test")
    assert same(out, staging.stg_orders_enriched(read_source(spark, odd_dir, "raw_orders"), AS_OF))


def test_a_batch_refresh_and_a_stream_share_a_table(spark, tmp_path, odd_dir):
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "order_id")
    checkpoint, store = str(tmp_path / "ck_shared"), Warehouse(spark, "share_test")
    streams.stream_enriched_orders(spark, folder, database="share_test", checkpoint_location=checkpoint, new_stream=True)
    land_rest()  # the refresh takes in a file that the stream has yet to read
    assert AnalyticsPipeline(spark, folder, store, AS_OF).build_stg_orders_enriched() == orders.count()
    late = orders.limit(5)
    late.coalesce(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    out = streams.stream_enriched_orders(spark, folder, database="share_test", checkpoint_location=checkpoint)
    assert same(out, staging.stg_orders_enriched(orders.unionByName(late), AS_OF))


def test_a_running_stream_goes_on_after_a_batch_refresh(spark, tmp_path, odd_dir):
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "order_id")
    store = Warehouse(spark, "running_test")
    query = streams.start_enriched_orders(spark, folder, str(tmp_path / "ck_running"), database="running_test",
                                          as_of=AS_OF, processing_time="1 second")
    try:
        query.processAllAvailable()
        AnalyticsPipeline(spark, folder, store, AS_OF).build_stg_orders_enriched()
        land_rest()
        query.processAllAvailable()
    finally:
        query.stop()
    assert same(store.read("stg_orders_enriched"), staging.stg_orders_enriched(orders, AS_OF))


def test_streams_that_feed_one_mart_count_every_order_once(spark, tmp_path, odd_dir):
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "order_id")
    for table in ("raw_customers", "customer_demographics"):
        read_source(spark, odd_dir, table).write.parquet(f"{folder}/{table}.parquet")
    starts = [(streams.start_customer_orders, {"as_of": AS_OF}), (streams.start_customer_segments, {"as_of": AS_OF}),
              (streams.start_customer_lifetime_value, {}), (streams.start_scoring_report, {})]
    store = Warehouse(spark, "pair_test")
    CustomerSegmentsUpkeep(store, AS_OF).reset()
    CustomerLifetimeValueUpkeep(store).reset()
    for step in range(2):
        for k, (start, options) in enumerate(starts):
            start(spark, folder, str(tmp_path / f"ck_{k}"), database="pair_test", processing_time=None,
                  compact_every=1, **options).awaitTermination()
        if not step:
            land_rest()
    batch = AnalyticsPipeline(spark, folder, Warehouse(spark, "pair_batch_test"), AS_OF)
    for build in ("stg_customers_enriched", "customer_orders", "customer_segments", "customer_lifetime_value",
                  "customer_scoring_report"):
        getattr(batch, f"build_{build}")()
    for table in ("customer_orders", "customer_segments", "customer_lifetime_value", "customer_scoring_report"):
        assert same(store.read(table), batch.warehouse.read(table)), table


def test_one_stream_keeps_all_order_tables(spark, tmp_path, odd_dir):
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "order_id")
    for table in ("raw_customers", "customer_demographics"):
        read_source(spark, odd_dir, table).write.parquet(f"{folder}/{table}.parquet")
    checkpoint, store = str(tmp_path / "ck_all"), Warehouse(spark, "all_test")
    streams.stream_all_marts(spark, folder, database="all_test", checkpoint_location=checkpoint, new_stream=True)
    land_rest()
    jobs.hourly_table_refresh(spark, folder, database="all_test")  # rebuilds the same tables in between
    report = streams.stream_all_marts(spark, folder, database="all_test", checkpoint_location=checkpoint)
    jobs.hourly_table_refresh(spark, folder, database="all_batch_test")
    for table in ("stg_orders_enriched", "customer_orders", "customer_segments", "customer_lifetime_value", "order_summary"):
        assert same(store.read(table), Warehouse(spark, "all_batch_test").read(table)), table
    money = {row.table_name: row.revenue for row in report.collect()}
    assert len(money) == 6
    assert money["customer_orders"] == money["customer_segments"]
    assert money["customer_lifetime_value"] == money["customer_scoring_report"]


def test_pending_orders_resume_and_leave_the_list(spark, tmp_path, odd_dir):
    folder, land_rest, orders = landing(spark, tmp_path, odd_dir, "raw_orders", "customer_id")
    options = {"database": "pending_test", "checkpoint_location": str(tmp_path / "ck_pending")}
    first = streams.stream_pending_orders(spark, folder, new_stream=True, **options)
    gone = first.select("order_id").limit(1).collect()[0].order_id
    late = spark.createDataFrame([(gone, None, None, None, "Pending")], orders.schema)  # another label ends it for good
    late.coalesce(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    land_rest()
    out = streams.stream_pending_orders(spark, folder, **options)
    pending = F.coalesce(F.col("status") == "pending", F.lit(False))
    want = (orders.unionByName(late).where("order_id IS NOT NULL").groupBy("order_id")
            .agg(F.min("order_date").alias("order_date"), F.min(pending).alias("open")).where("open").drop("open"))
    assert same(out.drop("days_since_order"), want) and out.where(F.col("order_id") == gone).isEmpty()
    day_later = streams.pending_orders(Warehouse(spark, "pending_test"), "2025-01-02")
    ages = out.join(day_later.select("order_id", F.col("days_since_order").alias("later")), "order_id")
    assert ages.where("later - days_since_order <> 1").isEmpty()
