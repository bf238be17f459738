"""Lineage walks, stored dependencies, waves, cycles, freshness and cadence on made-up graphs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import lineage
from patronage.sources import from_rows
from patronage.sources.schemas import DATASETS, EDGES, REFRESH_LOG

# The asset graph of the analytics project, plus a cycle (c1 -> c2 -> c3 -> c1),
# a self-loop (s), a node below the cycle (below) and a repeated edge.
GRAPH = [
    ("stg_customers", "raw_customers"), ("stg_orders", "raw_orders"),
    ("stg_customer_demographics", "customer_demographics"), ("stg_products", "product_catalog"),
    ("stg_web_events", "web_events"), ("enriched_web_sessions", "stg_web_events"),
    ("stg_customer_web_activity", "enriched_web_sessions"),
    ("stg_customers_enriched", "raw_customers"), ("stg_orders_enriched", "raw_orders"),
    ("int_customer_order_details", "stg_customers"), ("int_customer_order_details", "stg_orders"),
    ("int_customer_order_details", "stg_customer_demographics"),
    ("int_order_patterns", "int_customer_order_details"), ("int_customer_scoring", "int_order_patterns"),
    ("customer_lifetime_value", "int_customer_scoring"), ("customer_scoring_report", "int_customer_scoring"),
    ("customer_orders", "stg_customers_enriched"), ("customer_orders", "stg_orders"),
    ("customer_segments", "customer_orders"), ("order_summary", "stg_orders_enriched"),
    ("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("s", "s"), ("below", "c1"), ("below", "c1"),
]
VIEWS = ["stg_customers", "stg_orders", "stg_customer_demographics", "stg_products", "stg_web_events",
         "stg_customer_web_activity", "int_customer_order_details", "int_order_patterns", "int_customer_scoring"]
TABLES = ["stg_customers_enriched", "stg_orders_enriched", "customer_orders", "order_summary",
          "customer_segments", "customer_lifetime_value", "enriched_web_sessions", "customer_scoring_report"]
SOURCES = ["raw_customers", "raw_orders", "customer_demographics", "product_catalog", "web_events"]


def graph(spark):
    edges = from_rows(spark, GRAPH, EDGES)
    datasets = from_rows(spark, [(v, "view", "v1", None) for v in VIEWS]
                         + [(t, "table", "v1", 600) for t in TABLES]
                         + [(s, "source", None, None) for s in SOURCES], DATASETS)
    return edges, datasets


def brute_force_lineage():
    """Shortest depths by breadth-first search from every node, in plain Python."""
    parents = {}
    for child, parent in set(GRAPH):
        parents.setdefault(child, set()).add(parent)
    result = {}
    for start in parents:
        frontier, depth, seen = {start}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for p in parents.get(node, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for anc, k in seen.items():
            result[(start, anc)] = k
    return result


def test_upstream_lineage_matches_breadth_first_search(spark):
    edges, _ = graph(spark)
    got = {(r.dataset_id, r.ancestor_id): r.depth for r in lineage.upstream_lineage(edges).collect()}
    assert got == brute_force_lineage()
    clv = {a: k for (dsid, a), k in got.items() if dsid == "customer_lifetime_value"}
    assert len(clv) == 9 and max(clv.values()) == 5
    assert got[("c1", "c1")] == 3 and got[("s", "s")] == 1


def test_downstream_is_upstream_reversed(spark):
    edges, _ = graph(spark)
    up = {(r.dataset_id, r.ancestor_id, r.depth) for r in lineage.upstream_lineage(edges).collect()}
    down = {(r.dependent_id, r.dataset_id, r.depth) for r in lineage.downstream_impact(edges).collect()}
    assert up == down


def test_stored_dependencies_look_through_views(spark):
    edges, datasets = graph(spark)
    deps = {}
    for r in lineage.stored_dependencies(edges, datasets).collect():
        deps.setdefault(r.dataset_id, set()).add(r.dependency_id)
    assert deps["customer_lifetime_value"] == {"raw_customers", "raw_orders", "customer_demographics"}
    assert deps["customer_orders"] == {"stg_customers_enriched", "raw_orders"}
    assert deps["s"] == {"s"}


def test_refresh_waves_and_cycles(spark):
    edges, datasets = graph(spark)
    waves = {r.dataset_id: r.wave for r in lineage.refresh_waves(edges, datasets).collect()}
    assert waves["raw_orders"] == 0 and waves["customer_lifetime_value"] == 5
    assert waves["customer_segments"] == 3
    assert all(waves[n] is None for n in ["c1", "c2", "c3", "s", "below"])
    for child, parent in GRAPH:
        if waves[child] is not None and waves[parent] is not None:
            assert waves[child] > waves[parent]
    cycles = {r.dataset_id: (r.cycle_group, r.group_size) for r in lineage.dependency_cycles(edges).collect()}
    assert cycles == {"c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3), "s": ("s", 1)}


def test_freshness_report(spark):
    edges = from_rows(spark, [("t", "v"), ("v", "src"), ("t", "u"), ("w", "u"), ("n", "src")], EDGES)
    datasets = from_rows(spark, [
        ("src", "source", None, None), ("v", "view", "v2", None), ("u", "table", "v1", 3600),
        ("t", "table", "v1", 3600), ("w", "table", "v1", 3600), ("n", "table", "v1", None),
        ("m", "view", "v1", None),
    ], DATASETS)
    at = dt.datetime
    log = from_rows(spark, [
        ("src", at(2024, 12, 24, 13, 10), None),
        ("v", at(2024, 12, 24, 9, 0), "v1"), ("v", at(2024, 12, 24, 9, 0), "v2"),
        ("u", at(2024, 12, 24, 13, 5), "v1"),
        ("t", at(2024, 12, 24, 12, 59, 59), "v1"),
        ("w", at(2024, 12, 24, 13, 0), "v1"),
        ("w", at(2024, 12, 24, 14, 0), "v1"),     # after as_of: ignored
    ], REFRESH_LOG)
    report = {r.dataset_id: (r.stored_deps, r.fresh_deps, r.status)
              for r in lineage.freshness_report(datasets, edges, log, at(2024, 12, 24, 13, 37, 30)).collect()}
    assert report == {
        "src": (0, 0, "unmanaged"),
        "v": (1, 0, "current"),          # greatest version among tied refreshes is v2
        "u": (0, 0, "current"),
        "t": (2, 2, "ready"),            # deps src (13:10) and u (13:05) refreshed this hour
        "w": (1, 1, "current"),
        "n": (1, 0, "waiting"),          # no period: no dependency counts as fresh
        "m": (0, 0, "missing"),
    }


def test_cadence_gaps_match_plain_window(spark):
    datasets = from_rows(spark, [("a", "table", "v1", 60), ("b", "table", "v1", None),
                                 ("c", "table", "v1", 60), ("z", "source", None, None)], DATASETS)
    base = dt.datetime(2024, 12, 1)
    rows = [("a", base + dt.timedelta(seconds=s), "v1") for s in [0, 30, 30, 95.5, 3600 * 5, 3600 * 5 + 61, 90000]]
    rows += [("b", base, "v1"), ("b", base + dt.timedelta(hours=30), "v1"), ("z", base, None)]
    log = from_rows(spark, rows, REFRESH_LOG)
    got = {r.dataset_id: tuple(r)[1:] for r in
           lineage.refresh_cadence_report(datasets, log, bucket_seconds=600).collect()}
    times = log.select("dataset_id", "finished_at").distinct()
    w = Window.partitionBy("dataset_id").orderBy("finished_at")
    gaps = {r.dataset_id: r for r in times.select(
        "dataset_id", (F.col("finished_at").cast("timestamp").cast("double")
                       - F.lag(F.col("finished_at").cast("timestamp").cast("double")).over(w)).alias("g"))
        .groupBy("dataset_id").agg(F.max("g").alias("mx"), F.count_if(F.col("g") > 60).alias("late")).collect()}
    assert got["a"][1] == 7 and got["a"][4] == int(gaps["a"].mx) and got["a"][5] == gaps["a"].late
    assert got["b"][4] == 30 * 3600 and got["b"][5] == 0
    assert got["c"] == (60, 0, None, None, None, 0)
    assert "z" not in got


def test_long_cycle_groups_into_one_component(spark):
    ring = [(f"n{i:03d}", f"n{(i + 1) % 60:03d}") for i in range(60)]
    ring += [("tail", "n000"), ("n010", "side"), ("side", "n010")]
    edges = from_rows(spark, ring, EDGES)
    got = {r.dataset_id: (r.cycle_group, r.group_size) for r in lineage.dependency_cycles(edges).collect()}
    expected = {f"n{i:03d}": ("n000", 61) for i in range(60)}
    expected["side"] = ("n000", 61)
    assert got == expected
