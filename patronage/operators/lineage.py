"""Dataset lineage and refresh reports over the dependency graph.

The graph is an edge table ``(dataset_id, parent_id)``: ``dataset_id`` reads
``parent_id``. Transitive walks are breadth-first frontier joins: each round
joins only the pairs found in the previous round with the edges, drops pairs
already known (a left anti join), and checkpoints the new frontier to the
shared checkpoint folder so that the plan does not grow with the number of
rounds. A round that finds nothing ends the walk, so cycles terminate.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.session import checkpoint_dir, joined_by_size

EPOCH = dt.datetime(1970, 1, 1)


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint (survives executor loss, cuts lineage)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    For loops of many joins: unlike a checkpoint, a file carries over none of the
    conditions that Spark has inferred, which would double from round to round. Its rows
    are counted on the way, so that small graphs, and only they, join without a shuffle.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/graph-{uuid.uuid4().hex}"
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return joined_by_size(df.sparkSession.read.schema(df.schema).parquet(path), observation.get.get("rows", 0))


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("dataset_id", "parent_id").distinct()


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp column.

    Counted in days and seconds of the day, so that no session time zone (nor an
    hour that it skips) takes part.
    """
    days = F.datediff(ts.cast("date"), F.lit(EPOCH).cast("timestamp_ntz").cast("date")).cast("long")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return (days * 86_400 + seconds) * 1_000_000 + micros


def _union_all(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def upstream_lineage(edges: DataFrame) -> DataFrame:
    """Every (dataset_id, ancestor_id) reachable through parents, at the shortest depth.

    A dataset on a cycle is its own ancestor at the length of its shortest cycle.
    Each round's new pairs are checkpointed once; the pairs found so far are
    the union of those pieces, so nothing already found is written again.
    """
    e = _cut(distinct_edges(edges))
    frontier = _cut(e.select("dataset_id", F.col("parent_id").alias("ancestor_id"),
                             F.lit(1).alias("depth")))
    found, depth = [frontier], 1
    while True:
        depth += 1
        step = (frontier.alias("f")
                .join(e.alias("e"), F.col("f.ancestor_id") == F.col("e.dataset_id"))
                .select(F.col("f.dataset_id"), F.col("e.parent_id").alias("ancestor_id"))
                .distinct()
                .join(_union_all(found).select("dataset_id", "ancestor_id"),
                      ["dataset_id", "ancestor_id"], "left_anti")
                .withColumn("depth", F.lit(depth)))
        step = _cut(step)
        if step.isEmpty():
            break
        found.append(step)
        frontier = step
    return _union_all(found).select("dataset_id", "ancestor_id", F.col("depth").cast("int"))


def lineage_changes(lineage: DataFrame, edges: DataFrame) -> DataFrame:
    """The pairs of :func:`upstream_lineage` that further ``edges`` add or bring closer.

    ``lineage`` holds the pairs known so far. Each changed path has a first new edge:
    known steps lead to it, and behind it follow known steps or another changed path.
    So only datasets at or below a new edge are looked at.
    """
    new = _store(distinct_edges(edges).join(
        lineage.hint("merge").where("depth = 1").select("dataset_id", F.col("ancestor_id").alias("parent_id")),
        ["dataset_id", "parent_id"], "left_anti"))
    if new.isEmpty():
        return lineage.limit(0)
    lineage = _store(lineage)  # every round below reads it
    below = lineage.select(F.col("dataset_id").alias("node"), F.col("ancestor_id").alias("dataset_id"), "depth")
    # Ways that end with a new edge, the first one on them.
    first = new.select("dataset_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("depth")).unionByName(
        below.join(new, "dataset_id").select(F.col("node").alias("dataset_id"), F.col("parent_id").alias("ancestor_id"),
                                             (F.col("depth") + 1).alias("depth")))
    first = _store(_shortest(first))
    changed = _store(_closer(first, lineage))
    found, step = changed, lineage
    while True:
        ways = first.select("dataset_id", F.col("ancestor_id").alias("via"), F.col("depth").alias("steps"))
        longer = ways.join(step.select(F.col("dataset_id").alias("via"), "ancestor_id", "depth"), "via").select(
            "dataset_id", "ancestor_id", (F.col("steps") + F.col("depth")).alias("depth"))
        fresh = _store(_closer(_closer(_shortest(longer), lineage), found))
        if step is lineage:  # the known steps are followed once, after that only what has changed
            fresh = _store(_shortest(fresh.unionByName(changed)))
        if fresh.isEmpty():
            return found
        found = _store(_shortest(found.unionByName(fresh)))
        step = fresh


def _shortest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("dataset_id", "ancestor_id").agg(F.min("depth").cast("int").alias("depth"))


def _closer(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs that are not known, or only at a greater depth."""
    before = known.select("dataset_id", "ancestor_id", F.col("depth").alias("before"))
    return (pairs.join(before, ["dataset_id", "ancestor_id"], "left")
            .where("before IS NULL OR depth < before").drop("before"))


def downstream_impact(edges: DataFrame) -> DataFrame:
    """Every (dataset_id, dependent_id) whose dependent reads the dataset transitively, at the shortest depth."""
    return upstream_lineage(edges).select(
        F.col("ancestor_id").alias("dataset_id"),
        F.col("dataset_id").alias("dependent_id"),
        "depth")


def stored_dependencies(edges: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each child's nearest stored ancestors, looking through views.

    A node is a view when the catalog lists it with kind 'view'; everything
    else (tables, sources, unknown ids) is stored. The walk expands only
    through views, so it ends at the first stored node on every path.
    """
    e = _cut(distinct_edges(edges))
    views = datasets.where(F.col("kind") == F.lit("view")).select(F.col("dataset_id").alias("node")).distinct()
    frontier = _cut(e.select("dataset_id", F.col("parent_id").alias("node")))
    seen = [frontier]
    while True:
        through = frontier.join(views, "node", "left_semi")
        step = (through.alias("f")
                .join(e.alias("e"), F.col("f.node") == F.col("e.dataset_id"))
                .select(F.col("f.dataset_id"), F.col("e.parent_id").alias("node"))
                .distinct()
                .join(_union_all(seen), ["dataset_id", "node"], "left_anti"))
        step = _cut(step)
        if step.isEmpty():
            break
        seen.append(step)
        frontier = step
    return (_union_all(seen).join(views, "node", "left_anti")
            .select("dataset_id", F.col("node").alias("dependency_id")).distinct())


def freshness_report(datasets: DataFrame, edges: DataFrame, refresh_log: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """One refresh status per catalog dataset at ``as_of``.

    Sources are 'unmanaged'. A view is 'missing' without a refresh, 'code_changed'
    when the version of its latest refresh differs from its code version, else
    'current'. A table is 'current' when refreshed in the current period,
    'ready' when all its stored dependencies were refreshed in that period,
    else 'waiting'. Periods are aligned to multiples of the refresh period
    since 1970-01-01 00:00:00.
    """
    as_of_us = int((as_of - EPOCH) / dt.timedelta(microseconds=1))
    log = refresh_log.where(F.col("finished_at") <= F.lit(as_of).cast("timestamp_ntz"))
    # Latest refresh and, among refreshes tied at that time, the greatest version.
    latest = (log.groupBy("dataset_id")
              .agg(F.max(F.struct("finished_at", "code_version")).alias("last"))
              .select("dataset_id",
                      F.col("last.finished_at").alias("last_refreshed_at"),
                      F.col("last.code_version").alias("logged_version")))
    period_us = F.col("period_seconds") * F.lit(1_000_000)
    period_start_us = F.lit(as_of_us) - F.pmod(F.lit(as_of_us), period_us)
    catalog = datasets.select("dataset_id", "kind", "code_version",
                              period_start_us.alias("period_start_us"))

    deps = stored_dependencies(edges, datasets)
    dep_latest = latest.select(F.col("dataset_id").alias("dependency_id"),
                               epoch_micros(F.col("last_refreshed_at")).alias("dep_us"))
    dep_counts = (deps.join(catalog.select("dataset_id", "period_start_us"), "dataset_id")
                  .join(dep_latest, "dependency_id", "left")
                  .groupBy("dataset_id")
                  .agg(F.count(F.lit(1)).alias("stored_deps"),
                       F.count_if(F.col("period_start_us").isNotNull()
                                  & (F.col("dep_us") >= F.col("period_start_us"))).alias("fresh_deps")))

    joined = (catalog.join(latest, "dataset_id", "left")
              .join(dep_counts, "dataset_id", "left")
              .withColumn("stored_deps", F.coalesce("stored_deps", F.lit(0)).cast("long"))
              .withColumn("fresh_deps", F.coalesce("fresh_deps", F.lit(0)).cast("long")))
    last_us = epoch_micros(F.col("last_refreshed_at"))
    kind = F.col("kind")
    status = (F.when(kind == F.lit("source"), F.lit("unmanaged"))
              .when((kind == F.lit("view")) & F.col("last_refreshed_at").isNull(), F.lit("missing"))
              .when((kind == F.lit("view")) & ~F.col("logged_version").eqNullSafe(F.col("code_version")),
                    F.lit("code_changed"))
              .when(kind == F.lit("view"), F.lit("current"))
              .when((kind == F.lit("table")) & (last_us >= F.col("period_start_us")), F.lit("current"))
              .when((kind == F.lit("table")) & (F.col("fresh_deps") == F.col("stored_deps")), F.lit("ready"))
              .when(kind == F.lit("table"), F.lit("waiting")))
    return joined.select("dataset_id", "kind", "last_refreshed_at", "stored_deps",
                         "fresh_deps", status.alias("status"))


def stale_dependency_chains(datasets: DataFrame, edges: DataFrame, refresh_log: DataFrame,
                            as_of: dt.datetime) -> DataFrame:
    """For each table that waits at ``as_of``, the stored dependencies that hold it back.

    A dependency holds a table back until it is refreshed in the table's current
    period. ``seconds_behind`` tells how long before the start of that period its last
    refresh was; it is NULL without a refresh or without a period.
    """
    micros = F.lit(1_000_000)
    waiting = freshness_report(datasets, edges, refresh_log, as_of).where("status = 'waiting'").select("dataset_id")
    as_of_seconds = F.lit((as_of - EPOCH) // dt.timedelta(seconds=1))
    periods = datasets.join(waiting, "dataset_id", "left_semi").select(
        "dataset_id", (as_of_seconds - F.pmod(as_of_seconds, "period_seconds")).alias("start"))
    latest = (refresh_log.where(F.col("finished_at") <= F.lit(as_of).cast("timestamp_ntz"))
              .groupBy(F.col("dataset_id").alias("dependency_id"))
              .agg(F.max("finished_at").alias("last_refreshed_at")))
    behind = F.col("start") * micros - epoch_micros(F.col("last_refreshed_at"))
    no_time = F.lit(0)
    return (stored_dependencies(edges, datasets).join(periods, "dataset_id")
            .join(latest, "dependency_id", "left")
            .withColumn("behind", behind).where("behind is null or behind > 0")
            .select("dataset_id", "dependency_id",
                    (F.lit(EPOCH).cast("timestamp_ntz")
                     + F.make_dt_interval(no_time, no_time, no_time, F.col("start"))).alias("period_start"),
                    "last_refreshed_at", F.floor(F.col("behind") / micros).cast("long").alias("seconds_behind")))


def graph_nodes(edges: DataFrame, datasets: DataFrame | None = None) -> DataFrame:
    parts = [edges.select("dataset_id"), edges.select(F.col("parent_id").alias("dataset_id"))]
    if datasets is not None:
        parts.append(datasets.select("dataset_id"))
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    return nodes.distinct()


def refresh_waves(edges: DataFrame, datasets: DataFrame) -> DataFrame:
    """A refresh wave per dataset: the longest path to a dataset without parents.

    Layers are peeled like a topological sort. Every dataset counts its parents
    without a wave; a round takes those placed in the round before off the counts of
    their children, and children with none left are placed next. So a round reads
    only the edges of newly placed datasets. Datasets on a cycle, or below one, never
    complete and get a NULL wave.
    """
    e = _store(distinct_edges(edges))
    nodes = graph_nodes(edges, datasets)
    counts = _store(e.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("unplaced")))
    placed = _store(nodes.join(counts, "dataset_id", "left_anti").withColumn("wave", F.lit(0)))
    waves, frontier, wave, partial = [placed], placed, 0, None
    while True:
        wave += 1
        reached = (e.join(frontier.select(F.col("dataset_id").alias("parent_id")), "parent_id")
                   .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("done")))
        # Counts of datasets that wait for further parents; the others are at their first one.
        waiting = reached if partial is None else reached.unionByName(partial)
        waiting = waiting.groupBy("dataset_id").agg(F.sum("done").alias("done"))
        state = _store(waiting.join(counts, "dataset_id"))
        frontier = state.where("done = unplaced").select("dataset_id", F.lit(wave).alias("wave"))
        if frontier.isEmpty():
            break
        waves.append(frontier)
        partial = state.where("done < unplaced").select("dataset_id", "done")
    return nodes.join(_union_all(waves), "dataset_id", "left").select("dataset_id", F.col("wave").cast("int"))


def _without_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges at datasets without parents or without dependents until none is left.

    Such datasets lie on no cycle. A graph without cycles is empty after half as
    many passes as its longest chain has edges.
    """
    edges = _store(edges)
    left = edges.count()
    while left:
        kept = _store(edges
                    .join(edges.select(F.col("dataset_id").alias("parent_id")), "parent_id", "left_semi")
                    .join(edges.select(F.col("parent_id").alias("dataset_id")), "dataset_id", "left_semi"))
        was, left, edges = left, kept.count(), kept
        if left == was:
            break
    return edges


def _first_reached(edges: DataFrame, start: str, end: str) -> DataFrame:
    """The first ``(node, label)`` that each node reaches from ``start`` to ``end``, itself included.

    First is meant by the hash of the ids, which keeps labels from creeping along a
    long cycle one step a round. Each round also takes the label of the label, since
    what that node reaches is reached as well.
    """
    own = F.struct(F.xxhash64("node").alias("hash"), F.col("node").alias("id"))
    labels = _store(edges.select(F.col(start).alias("node")).union(edges.select(end)).distinct()
                  .withColumn("label", own))
    while True:
        offers = (edges.join(labels.select(F.col("node").alias(end), "label"), end)
                  .groupBy(F.col(start).alias("node")).agg(F.min("label").alias("offer")))
        stepped = (labels.join(offers, "node", "left")
                   .select("node", F.col("label").alias("was"), F.least("label", "offer").alias("label")))
        further = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        moved = _store(stepped.join(further, F.col("label.id") == F.col("via"))
                     .select("node", "was", F.least("label", "beyond").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label != was").isEmpty():
            return labels


def dependency_cycles(edges: DataFrame) -> DataFrame:
    """Datasets on dependency cycles, grouped by cycle (strongly connected component).

    After dropping dead ends, every dataset is labelled with the first one that it
    reaches through parents, and, among those of one label, with the first one that
    reaches it. Where both agree, the dataset and its label reach each other, which
    makes a group. The rest goes round again. No pairs of ancestors are formed.
    """
    edges = distinct_edges(edges)
    loops = _store(edges.where("dataset_id = parent_id").select("dataset_id"))
    rest = _without_dead_ends(edges.where("dataset_id != parent_id"))
    groups = []
    while not rest.isEmpty():
        reached = _first_reached(rest, "dataset_id", "parent_id")
        alike = _store(_within(rest, reached))
        reaching = _first_reached(alike, "parent_id", "dataset_id")
        both = _store(reached.join(reaching.withColumnRenamed("label", "back"), "node"))
        sizes = (both.where("label = back").groupBy("label")
                 .agg(F.min("node").alias("cycle_group"), F.count(F.lit(1)).alias("group_size"))
                 .where("group_size > 1"))
        groups.append(_store(both.where("label = back").join(sizes, "label")
                           .select(F.col("node").alias("dataset_id"), "cycle_group", "group_size")))
        open_nodes = both.where("label != back").select("node", F.struct("label", "back").alias("label"))
        rest = _without_dead_ends(_within(alike, open_nodes))
    for group in groups:
        loops = loops.join(group, "dataset_id", "left_anti")
    alone = loops.select("dataset_id", F.col("dataset_id").alias("cycle_group"), F.lit(1).cast("long").alias("group_size"))
    return _union_all([alone, *groups])


def _within(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The edges whose two ends have the same label."""
    return (edges.join(labels.select(F.col("node").alias("dataset_id"), F.col("label").alias("one")), "dataset_id")
            .join(labels.select(F.col("node").alias("parent_id"), F.col("label").alias("other")), "parent_id")
            .where("one = other").select("dataset_id", "parent_id"))


def refresh_cadence_report(datasets: DataFrame, refresh_log: DataFrame,
                           bucket_seconds: int = 3600) -> DataFrame:
    """How often each scheduled table was refreshed and how often a refresh came late.

    Gaps are taken between consecutive distinct refresh times. To keep a
    heavily logged dataset from landing in one task, times are first ordered
    within (dataset, time bucket) groups; a second, much smaller ordering
    over each dataset's bucket summaries adds the gaps that cross buckets.
    """
    tables = datasets.where(F.col("kind") == F.lit("table")).select("dataset_id", "period_seconds")
    log = refresh_log.join(tables.select("dataset_id"), "dataset_id", "left_semi")
    totals = log.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("refresh_count"),
        F.min("finished_at").alias("first_refreshed_at"),
        F.max("finished_at").alias("last_refreshed_at"))

    bucket_us = bucket_seconds * 1_000_000
    times = (log.select("dataset_id", epoch_micros(F.col("finished_at")).alias("us")).distinct()
             .withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_us))))
    in_bucket = Window.partitionBy("dataset_id", "bucket").orderBy("us")
    inner_gaps = (times.select("dataset_id", (F.col("us") - F.lag("us").over(in_bucket)).alias("gap"))
                  .where(F.col("gap").isNotNull()))
    buckets = times.groupBy("dataset_id", "bucket").agg(F.min("us").alias("first_us"),
                                                        F.max("us").alias("last_us"))
    across = Window.partitionBy("dataset_id").orderBy("bucket")
    cross_gaps = (buckets.select("dataset_id",
                                 (F.col("first_us") - F.lag("last_us").over(across)).alias("gap"))
                  .where(F.col("gap").isNotNull()))
    gaps = (inner_gaps.unionByName(cross_gaps)
            .join(tables, "dataset_id")
            .groupBy("dataset_id")
            .agg(F.max("gap").alias("max_gap_us"),
                 F.count_if(F.col("period_seconds").isNotNull()
                            & (F.col("gap") > F.col("period_seconds") * F.lit(1_000_000))).alias("late")))
    report = (tables.join(totals, "dataset_id", "left")
              .join(gaps, "dataset_id", "left"))
    return report.select(
        "dataset_id", "period_seconds",
        F.coalesce("refresh_count", F.lit(0)).cast("long").alias("refresh_count"),
        "first_refreshed_at", "last_refreshed_at",
        F.floor(F.col("max_gap_us") / F.lit(1_000_000)).cast("long").alias("max_gap_seconds"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late_gaps"))


