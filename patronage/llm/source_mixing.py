"""Mixing the sources of a corpus to target weights by copying documents.

Each source has a target size in words. Dividing it by the source's own size gives
the number of copies that each of its documents is due, usually not a whole
number. Pivotal rounding settles the fractions: two documents of a source exchange
mass until one of them is taken or left out, and the other carries what is left to
the next pair. The mass of a source never changes on the way, so that the words
taken differ from the target by one document at most, while every document keeps
its own chance.

Pairs are settled in small buckets. What each bucket has left goes to the next
level of a tree, in which the buckets are fewer by ``FAN_IN``, until a source has
one document left, settled by its own chance. No task sees more than a bucket,
however large a source is. Everything is built from Spark's own functions, and all
chance comes from hashes of ids, so that a run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import checkpoint_dir

#: Shares of the sources, dealt out in their order again and again.
WEIGHTS = (5, 2, 1)
#: No source (and no document) is taken more often than this.
MOST_COPIES = 3
#: Documents settled together in a bucket.
FAN_IN = 64
#: Up to so many sources, their figures are broadcast (a few MB); beyond that they are joined by shuffle.
BROADCAST_SOURCES = 50_000

_WORDS = r"[^\x20\x09-\x0D]+"


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (a row per source, with its ``source_size``) and the ``target`` of each source.

    Sources in order of code points, NULL last, weigh ``weights`` in turn and share
    the size of all. None gets more than ``most_copies`` times its own size: what it
    leaves is shared among the others by weight.
    """
    # The order is kept in stored partitions; their row counts then give every row its place.
    placed = _cut(sizes.orderBy(F.col("source").asc_nulls_last())
                  .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.count(F.lit(1)).alias("rows")).select(  # a row per partition
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.col("offset") + F.col("at").bitwiseAND((1 << 33) - 1)
    weighed = _cut(placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        *sizes.columns,
        F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(most_copies)).alias("limit")))

    # Words per unit of weight: it rises as sources reach their limit, until no further one does.
    level, full = 0.0, -1
    while True:
        open_ = F.col("limit") > F.col("weight") * level
        sums = weighed.agg(
            F.sum("source_size").alias("total"), F.count_if(~open_).alias("full"),
            F.sum(F.when(~open_, F.col("limit"))).alias("limited"), F.sum(F.when(open_, F.col("weight"))).alias("weight")
        ).first()
        if sums.full == full or not sums.weight:
            break
        full, level = sums.full, (sums.total - (sums.limited or 0.0)) / sums.weight
    return weighed.select(*sizes.columns, F.least("limit", F.col("weight") * level).alias("target"))


def _chance(*values: Column | str) -> Column:
    """A number from 0 to 1 that depends on the values alone."""
    return F.pmod(F.xxhash64(F.lit("mix"), *values), F.lit(1 << 40)) / float(1 << 40)


def _settle_pair(state: Column, item: Column) -> Column:
    """Let the item held and the next one exchange mass until one of them is settled.

    The mass of an item lies between 0 (left out) and its size (taken).
    """
    held = state["held"]
    room_held, room_item = held["size"] - held["mass"], item["size"] - item["mass"]
    gain, loss = F.least(room_held, item["mass"]), F.least(held["mass"], room_item)
    # The chance that the item held gains is such that both keep their expected mass.
    gains = _chance(held["doc_id"], held["size"], item["doc_id"], item["size"]) * (gain + loss) < loss
    together = held["mass"] + item["mass"]

    def outcome(settled: Column, mass: Column, kept: Column) -> Column:
        return F.struct(kept.withField("mass", together - mass).alias("held"),
                        F.concat(state["settled"], F.array(settled.withField("mass", mass))).alias("settled"))

    return (F.when(held.isNull(), F.struct(item.alias("held"), state["settled"].alias("settled")))
            .when(gains & (room_held <= item["mass"]), outcome(held, held["size"], item))
            .when(gains, outcome(item, F.lit(0.0), held))
            .when(held["mass"] <= room_item, outcome(held, F.lit(0.0), item))
            .otherwise(outcome(item, item["size"], held)))


def _settle_buckets(items: DataFrame) -> DataFrame:
    """Settle all items of each bucket but one, which stays ``open``."""
    item = F.struct("doc_id", "size", "mass")
    kind = items.select(item.alias("item")).schema["item"].dataType.simpleString()
    start = F.struct(F.lit(None).cast(kind).alias("held"), F.array().cast(f"array<{kind}>").alias("settled"))
    # Large documents come first, so that a small one is left over.
    bucket = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), item.alias("item"))))
    rows = F.concat(F.array(F.struct(F.lit(True).alias("open"), F.col("state.held").alias("item"))),
                    F.transform("state.settled", lambda one: F.struct(F.lit(False).alias("open"), one.alias("item"))))
    keys = ["source_size", "target", "bucket"]
    return (items.groupBy("source", *keys).agg(bucket.alias("items"))
            .select("source", *keys, F.aggregate(F.col("items.item"), start, _settle_pair).alias("state"))
            .select("source", *keys, F.inline(rows)).select("source", *keys, "open", "item.*"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: ``taken`` is its words times its copies.

    ``docs`` has ``doc_id``, ``text`` and ``source``. ``size`` counts the words of
    a text (NULL has none), ``source_size`` those of its source, and ``target``
    is the size that the source is to have in the mix (see :func:`source_targets`).
    Texts without words are taken with 0 words. Repeated rows are drawn one by one.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORDS)), F.lit(0)).cast("long")
    sized = _cut(docs.select("doc_id", "source", words.alias("size"))
                 .groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows")))
    sizes = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                        F.count(F.lit(1)).alias("documents"))
    counts = sizes.agg(F.count(F.lit(1)), F.max("documents")).first()
    figures = source_targets(sizes, weights, most_copies).withColumnRenamed("source", "of")
    if counts[0] <= BROADCAST_SOURCES:
        figures = F.broadcast(figures)

    # Whole copies are settled at once; the fraction of a copy is the mass that a document starts with.
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    due = (copies - F.floor(copies)) * F.col("rows")  # equal rows share whole copies among themselves
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), due - (F.col("row") - 1)))
    buckets = F.ceil(F.col("documents") / FAN_IN)
    items = _cut(
        sized.join(figures, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .select("source", "source_size", "target", F.pmod(F.xxhash64("doc_id", "size"), buckets).alias("bucket"),
                "doc_id", F.col("size").cast("double").alias("size"), (share * F.col("size")).alias("mass")))
    unsettled = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    settled, left = items.where(~unsettled), items.where(unsettled)
    count = counts[1] or 0
    while count > 1:
        level = _cut(_settle_buckets(left))
        settled = settled.unionByName(level.where("NOT open").drop("open"))
        left = level.where("open").drop("open").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        count = -(-count // FAN_IN)
    last = F.when(_chance("doc_id", "size") * F.col("size") < F.col("mass"), F.col("size")).otherwise(0.0)
    return settled.unionByName(left.withColumn("mass", last)).select(
        "doc_id", F.col("size").cast("long").alias("size"), "source_size", "target",
        (F.floor(copies) * F.col("size") + F.col("mass")).cast("long").alias("taken"))
