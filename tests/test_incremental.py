"""Incremental upkeep equals the batch transform after every batch, and replays change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.operators import lineage, marts, scoring, staging, web
from patronage.plans.incremental import (
    ActiveBuyersUpkeep,
    CustomerLifetimeValueUpkeep,
    CustomerOrdersUpkeep,
    CustomerSegmentsUpkeep,
    LineageUpkeep,
    OrderSummaryUpkeep,
    WebSessionsUpkeep,
    WebVisitsUpkeep,
)
from patronage.sources import Warehouse, read_source

AS_OF = dt.date(2025, 1, 1)
PARTS = 3


def batches(df, key):
    """Cut a table into PARTS batches by a hash of one column (late rows land anywhere)."""
    tagged = df.withColumn("_b", F.pmod(F.xxhash64(F.col(key), F.lit("cut")), F.lit(PARTS)))
    return [tagged.where(F.col("_b") == i).drop("_b") for i in range(PARTS)]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_order_summary_upkeep(spark, odd_dir):
    orders = read_source(spark, odd_dir, "raw_orders")
    upkeep = OrderSummaryUpkeep(Warehouse(spark, "inc_test"), as_of=AS_OF)
    upkeep.reset()
    parts = batches(orders, "order_id")
    for i, part in enumerate(parts):
        upkeep.apply(part, i)
        seen = parts[0]
        for p in parts[1:i + 1]:
            seen = seen.unionByName(p)
        assert same(upkeep.result(), marts.order_summary(staging.stg_orders_enriched(seen, AS_OF)))
    upkeep.apply(parts[0], 0)
    assert same(upkeep.result(), marts.order_summary(staging.stg_orders_enriched(orders, AS_OF)))


def test_web_sessions_upkeep(spark, odd_dir):
    events = read_source(spark, odd_dir, "web_events")
    upkeep = WebSessionsUpkeep(Warehouse(spark, "inc_test"))
    upkeep.reset()
    parts = batches(events, "event_timestamp")
    for i, part in enumerate(parts):
        upkeep.apply(part, i)
    upkeep.apply(parts[1], 1)
    assert same(upkeep.result(), web.enriched_web_sessions(staging.stg_web_events(events)))


def test_customer_orders_and_segments_upkeep(spark, odd_dir):
    orders = read_source(spark, odd_dir, "raw_orders")
    customers = read_source(spark, odd_dir, "raw_customers")
    upkeep = CustomerSegmentsUpkeep(Warehouse(spark, "inc_test"), as_of=AS_OF)
    upkeep.reset()
    order_parts, customer_parts = batches(orders, "order_id"), batches(customers, "email")
    for i in range(PARTS):
        upkeep.apply(i, orders=order_parts[i], customers=customer_parts[i])
    upkeep.apply(2, orders=order_parts[2], customers=customer_parts[2])
    expected = marts.customer_orders(staging.stg_customers_enriched(customers, AS_OF), staging.stg_orders(orders))
    assert same(upkeep.result(), expected)
    assert same(upkeep.segments(), marts.customer_segments(expected))


def test_customer_orders_with_whole_register(spark, odd_dir):
    orders = read_source(spark, odd_dir, "raw_orders")
    customers = read_source(spark, odd_dir, "raw_customers")
    upkeep = CustomerOrdersUpkeep(Warehouse(spark, "inc_test"), as_of=AS_OF)
    upkeep.reset()
    first, rest = customers.where("customer_id % 2 = 0"), customers
    order_parts = batches(orders, "order_id")
    upkeep.apply(0, orders=order_parts[0], customers_whole=first)
    upkeep.apply(1, orders=order_parts[1], customers_whole=rest)
    upkeep.apply(2, orders=order_parts[2], customers_whole=rest)
    expected = marts.customer_orders(staging.stg_customers_enriched(customers, AS_OF), staging.stg_orders(orders))
    assert same(upkeep.result(), expected)


def test_lifetime_value_upkeep(spark, odd_dir):
    orders = read_source(spark, odd_dir, "raw_orders")
    customers = read_source(spark, odd_dir, "raw_customers")
    demographics = read_source(spark, odd_dir, "customer_demographics")
    upkeep = CustomerLifetimeValueUpkeep(Warehouse(spark, "inc_test"))
    upkeep.reset()
    parts = batches(orders, "order_date")
    for i, part in enumerate(parts):
        upkeep.apply(part, customers, demographics, i)
    upkeep.apply(parts[0], customers, demographics, 0)
    c, o, d = (staging.stg_customers(customers), staging.stg_orders(orders),
               staging.stg_customer_demographics(demographics))
    expected = scoring.customer_lifetime_value(scoring.int_customer_scoring(scoring.int_order_patterns(c, o, d)))
    assert same(upkeep.result(), expected)


def test_compaction_keeps_results_and_skips_folded_replays(spark, odd_dir):
    orders = read_source(spark, odd_dir, "raw_orders")
    upkeep = OrderSummaryUpkeep(Warehouse(spark, "inc_test"), as_of=AS_OF)
    upkeep.reset()
    parts = batches(orders, "order_id")
    upkeep.apply(parts[0], 0)
    upkeep.apply(parts[1], 1)
    assert upkeep.compact() == 1
    upkeep.apply(parts[1], 1)          # folded already: skipped
    upkeep.apply(parts[2], 2)
    upkeep.apply(parts[2], 2)          # replay after compaction
    assert same(upkeep.result(), marts.order_summary(staging.stg_orders_enriched(orders, AS_OF)))
    assert upkeep.compact() == 2
    assert same(upkeep.result(), marts.order_summary(staging.stg_orders_enriched(orders, AS_OF)))


def test_lifetime_value_compaction(spark, odd_dir):
    orders = read_source(spark, odd_dir, "raw_orders")
    customers = read_source(spark, odd_dir, "raw_customers")
    demographics = read_source(spark, odd_dir, "customer_demographics")
    upkeep = CustomerLifetimeValueUpkeep(Warehouse(spark, "inc_test"))
    upkeep.reset()
    parts = batches(orders, "order_id")
    upkeep.apply(parts[0], customers, demographics, 0)
    upkeep.compact()
    upkeep.apply(parts[1], customers, demographics, 1)
    upkeep.apply(parts[2], customers, demographics, 2)
    c, o, d = (staging.stg_customers(customers), staging.stg_orders(orders),
               staging.stg_customer_demographics(demographics))
    expected = scoring.customer_lifetime_value(scoring.int_customer_scoring(scoring.int_order_patterns(c, o, d)))
    assert same(upkeep.result(), expected)


def test_rebuild_repairs_a_damaged_mart(spark, odd_dir):
    events = read_source(spark, odd_dir, "web_events")
    upkeep = WebSessionsUpkeep(Warehouse(spark, "inc_test"))
    upkeep.reset()
    for i, part in enumerate(batches(events, "event_id")):
        upkeep.apply(part, i)
    damaged = upkeep.warehouse.read(upkeep.output).where("customer_id % 3 <> 0")
    upkeep.warehouse.write(damaged, upkeep.output)
    upkeep.rebuild()
    assert same(upkeep.result(), web.enriched_web_sessions(staging.stg_web_events(events)))


def test_a_register_replaced_in_place_is_noticed(spark, odd_dir):
    register = read_source(spark, odd_dir, "raw_customers")
    upkeep = CustomerOrdersUpkeep(Warehouse(spark, "inc_test"), as_of=AS_OF)
    upkeep.reset()
    half = register.where("customer_id % 2 = 0")
    upkeep.apply(0, customers_whole=half)
    assert upkeep.result().count() == upkeep._tuples(half).count()
    upkeep.apply(1, customers_whole=register)
    assert upkeep.result().count() == upkeep._tuples(register).count()
    assert upkeep.snapshot.changes(upkeep._tuples(register)).isEmpty()


def test_a_rebuild_between_batches_loses_no_rows(spark, odd_dir):
    events = read_source(spark, odd_dir, "web_events")
    store = Warehouse(spark, "inc_test")
    upkeep = WebSessionsUpkeep(store)
    upkeep.reset()
    upkeep.apply(events.where("event_id % 2 = 0"), 0)
    store.write(upkeep.result(), "enriched_web_sessions")  # as a batch job replaces the table
    upkeep.apply(events.where("event_id % 2 = 1"), 1)
    assert upkeep.result().count() == events.select("customer_id").distinct().count()


def test_a_stop_between_two_merges_is_made_good_by_the_replay(spark, odd_dir, monkeypatch):
    register = read_source(spark, odd_dir, "raw_customers")
    upkeep = CustomerSegmentsUpkeep(Warehouse(spark, "inc_test"), as_of=AS_OF)
    upkeep.reset()
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "_merge_derived", lambda touched: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.apply(0, customers_whole=register)
    upkeep.apply(0, customers_whole=register)
    assert upkeep.segments().count() == upkeep.result().count() > 0


def test_active_buyers_upkeep(spark, odd_dir):
    orders = read_source(spark, odd_dir, "raw_orders")
    upkeep = ActiveBuyersUpkeep(Warehouse(spark, "inc_test"))
    upkeep.reset()
    parts, seen = batches(orders, "order_id"), None
    for i, part in enumerate([*parts, parts[0]]):
        upkeep.apply(part, i % PARTS)
        if i == 1:
            upkeep.compact()
        seen = part if seen is None else seen.unionByName(part)
        bought = seen.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date").distinct()
        first = bought.groupBy("customer_id").agg(F.min("order_date").alias("first"))
        for period in ("day", "week", "month"):
            start = F.date_trunc(period, "order_date").cast("date")
            want = bought.join(first, "customer_id").withColumn("start", start).groupBy("start").agg(
                F.count_distinct("customer_id"), F.count_distinct(F.when(F.col("first") >= F.col("start"), F.col("customer_id"))))
            got = upkeep.result().where(F.col("period") == period).drop("period")
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_web_visits_upkeep_joins_visits(spark, odd_dir):
    events = read_source(spark, odd_dir, "web_events")
    upkeep = WebVisitsUpkeep(Warehouse(spark, "inc_test"))
    upkeep.reset()
    parts = batches(events, "event_id")  # neighbouring events arrive apart
    for i in [0, 1, 1, 2, 0]:
        upkeep.apply(parts[i], i)
    upkeep.compact()
    upkeep.apply(parts[2], 2)
    assert same(upkeep.result(), web.web_visit_sessions(staging.stg_web_events(events)))


def test_lineage_upkeep(spark, odd_dir):
    # A chain that the last batch shortens and closes to a cycle, next to real dependencies.
    chain = spark.createDataFrame([(f"n{k}", f"n{k + 1}") for k in range(6)], "dataset_id string, parent_id string")
    later = spark.createDataFrame([("n0", "n4"), ("n6", "n0"), ("n5", "n5")], chain.schema)
    upkeep = LineageUpkeep(Warehouse(spark, "inc_test"))
    upkeep.reset()
    seen = None
    for batch in [*batches(read_source(spark, odd_dir, "edges").unionByName(chain), "parent_id"), later, later]:
        upkeep.apply(batch)
        seen = batch if seen is None else seen.unionByName(batch)
    assert same(upkeep.result(), lineage.upstream_lineage(seen))
