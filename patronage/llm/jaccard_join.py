"""Exact near-duplicate groups: documents whose word n-gram sets overlap enough.

The join is a sparse matrix product of the document by n-gram incidence with its
own transpose, cut into blocks, of which only the useful part is formed:

1. Texts become sets of 5-word shingles. Equal sets are one row of the matrix,
   so exact copies cost nothing further.
2. Column blocks of the incidence are shuffled as packed arrays. Each block counts
   in how many sets a shingle occurs and drops shingles of a single set: they add
   to sizes, never to an overlap.
3. Two sets that reach the threshold must share one of the rarest shingles of
   each (the size-derived bound on their overlap leaves no other way). Sets without
   a shared shingle in that prefix drop out; the others fall into candidate
   families.
4. Within a family, row by row, the product accumulates overlap counts against the
   rows not yet linked, and pairs below their size-derived bound are discarded.
   A row leaves the product once it is linked, so a family of many similar copies
   never forms all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from patronage.llm.components import connected_components
from patronage.llm.texts import slices
from patronage.llm.words import SPACED_LOWER, Words, mix
from patronage.session import checkpoint_dir

SHINGLE = 5
THRESHOLD = 80
#: Shingles gathered in a task before they are packed into blocks.
CHUNK_SHINGLES = 1_000_000
#: Sets of one chunk that share a shingle before it counts as frequent everywhere.
FREQUENT = 256
#: Level of frequent shingles; others have the number of sets, at most one less.
FREQUENT_LEVEL = 255
#: Sets of a candidate family compared in one task; a larger family is cut into tiles.
TILE_SETS = 20_000
_ID_BITS = 48


def _shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 48-bit hashes."""
    words = Words(texts, SPACED_LOWER)
    hashes = words.windows(SHINGLE) >> np.uint64(64 - _ID_BITS)
    sets = []
    for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - first >= SHINGLE:
            sets.append(np.unique(hashes[first:end - SHINGLE + 1]))
        elif end > first:
            whole = np.array([end - first], dtype=np.uint64)
            for word in words.hashes[first:end]:
                whole = mix(whole * np.uint64(31) + word)
            sets.append(whole >> np.uint64(64 - _ID_BITS))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def _key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set, equal for equal sets."""
    total = mix(shingles + np.uint64(1)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))]))[0].astype(np.int64))


def _pack(ids: np.ndarray) -> bytes:
    """48-bit values in six bytes each."""
    return ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel().astype(np.uint64)


def _incidence(id_field: pa.Field, blocks: int):
    """Texts to rows of three kinds.

    A header per document (id, key and size of its set); per chunk and column
    block one row of packed (shingle, set) entries; and, for shingles that are
    frequent within a chunk, entries that need no counting, kept by set.
    """
    schema = pa.schema([("block", pa.int32()), id_field, ("key", pa.int64()), ("size", pa.int64()),
                        ("ids", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])

    def rows(columns: dict[str, list]) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns.get(field.name, [None] * length), field.type) for field in schema],
            schema=schema)

    def packed(keys: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate(sets)
        owner = np.repeat(np.array(keys, dtype=np.int64), [len(x) for x in sets])
        order = np.argsort(ids)
        ordered = ids[order]
        heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        many = np.diff(np.append(heads, len(ordered))) >= FREQUENT
        frequent = ordered[heads[many]]
        if len(frequent):
            for key, shingles in zip(keys, sets, strict=True):
                own = shingles[np.isin(shingles, frequent, assume_unique=True)]
                if len(own):
                    yield rows({"block": [key % blocks], "key": [key], "ids": [_pack(own)]})
            rare = ~np.isin(ids, frequent)
            ids, owner = np.append(ids[rare], frequent), np.append(owner[rare], np.zeros(len(frequent), np.int64))
            sizes = np.append(np.ones(rare.sum(), bool), np.zeros(len(frequent), bool))
        else:
            sizes = np.ones(len(ids), bool)
        block = (ids % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        for number in range(blocks):
            mine = order[cuts[number]:cuts[number + 1]]
            if len(mine):
                listed = mine[sizes[mine]]
                starts = np.flatnonzero(np.concatenate(([True], owner[listed][1:] != owner[listed][:-1]))) \
                    if len(listed) else np.empty(0, np.int64)
                yield rows({"block": [number], "ids": [_pack(ids[listed])],
                            "keys": [owner[listed][starts].tobytes()],
                            "counts": [np.diff(np.append(starts, len(listed))).astype(np.uint32).tobytes()]})
                marked = mine[~sizes[mine]]
                if len(marked):
                    yield rows({"block": [number], "ids": [_pack(ids[marked])], "keys": [b""]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, sets, held = [], [], 0
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for start, end in slices(texts):
                found = _shingle_sets(texts[start:end].to_pylist())
                own = [_key(x) if len(x) else None for x in found]
                yield rows({"block": [(x or 0) % blocks for x in own],
                            id_field.name: batch.column(0)[start:end].to_pylist(),
                            "key": own, "size": [len(x) for x in found]})
                for key, shingles in zip(own, found, strict=True):
                    if key is not None and key not in seen:
                        seen.add(key)
                        keys.append(key)
                        sets.append(shingles)
                        held += len(shingles)
                if held >= CHUNK_SHINGLES:
                    yield from packed(keys, sets)
                    keys, sets, held = [], [], 0
        if sets:
            yield from packed(keys, sets)

    return run, schema


def _count_blocks(id_field: pa.Field):
    """Per column block: headers pass; shared shingles return to their sets with a level."""
    schema = pa.schema([id_field, ("key", pa.int64()), ("size", pa.int64()),
                        ("ids", pa.binary()), ("levels", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, owners, frequent = [], [], []
        for batch in batches:
            plain = pc.is_null(batch["keys"])
            passing = batch.filter(plain)
            levels = [None if x is None else bytes([FREQUENT_LEVEL]) * (len(x) // 6)
                      for x in passing["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [passing[id_field.name], passing["key"], passing["size"], passing["ids"],
                 pa.array(levels, pa.binary())], schema=schema)
            packed = batch.filter(pc.invert(plain))
            for x, keys, counts in zip(packed["ids"].to_pylist(), packed["keys"].to_pylist(),
                                       packed["counts"].to_pylist(), strict=True):
                if counts is None:
                    frequent.append(_unpack(x))
                else:
                    ids.append(_unpack(x))
                    owners.append(np.repeat(np.frombuffer(keys, np.int64), np.frombuffer(counts, np.uint32)))
        if not ids:
            return
        entries, owner = np.concatenate(ids), np.concatenate(owners)
        ids.clear()
        owners.clear()
        order = np.lexsort((owner, entries))
        entries, owner = entries[order], owner[order]
        fresh = np.ones(len(entries), dtype=bool)  # a set seen by several tasks counts once
        fresh[1:] = (entries[1:] != entries[:-1]) | (owner[1:] != owner[:-1])
        entries, owner = entries[fresh], owner[fresh]
        heads = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
        many = np.diff(np.append(heads, len(entries)))
        level = np.repeat(np.minimum(many, FREQUENT_LEVEL - 1), many)
        if frequent:
            level[np.isin(entries, np.concatenate(frequent))] = FREQUENT_LEVEL
        shared = level > 1
        entries, owner, level = entries[shared], owner[shared], level[shared].astype(np.uint8)
        order = np.argsort(owner, kind="stable")
        entries, owner, level = entries[order], owner[order], level[order]
        cuts = np.append(np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))), len(owner)) \
            if len(owner) else np.zeros(1, np.int64)
        for at in range(0, len(cuts) - 1, 10_000):
            part = list(zip(cuts[at:at + 10_001][:-1], cuts[at:at + 10_001][1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(part), id_field.type), pa.array(owner[[a for a, _ in part]]),
                 pa.nulls(len(part), pa.int64()), pa.array([_pack(entries[a:b]) for a, b in part], pa.binary()),
                 pa.array([level[a:b].tobytes() for a, b in part], pa.binary())], schema=schema)

    return run, schema


def _prefixes(threshold: int):
    """Shared shingles of each set, rarest first, and how many of them are its prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"key": [], "size": [], "ids": [], "prefix": []}
            for key, size, ids, levels in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                shared = np.concatenate([_unpack(x) for x in ids])
                level = np.frombuffer(b"".join(levels), dtype=np.uint8)
                shared, first = np.unique(shared, return_index=True)
                level = level[first]
                prefix = size - -(-threshold * size // 100) + 1 - (size - len(shared))
                if prefix > 0:
                    shared = shared[np.lexsort((shared, level))]
                    out["key"].append(key)
                    out["size"].append(size)
                    out["ids"].append(_pack(shared))
                    out["prefix"].append(shared[:prefix].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["key"], pa.int64()), pa.array(out["size"], pa.int64()),
                 pa.array(out["ids"], pa.binary()), pa.array(out["prefix"], pa.list_(pa.int64()))],
                names=list(out))

    return run


def link_family(sizes: np.ndarray, sets: list[np.ndarray], threshold: int = THRESHOLD) -> np.ndarray:
    """The linked group of each set (the position of its first member).

    A breadth-first walk over the rows of the product: each row's overlaps with
    the rows still open come from the columns it touches; rows that reach
    ``100 * overlap >= threshold * union`` join its group and close.
    """
    count = len(sets)
    lengths = np.array([len(x) for x in sets])
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1] if offsets[-1] else np.empty(0, np.int64)
    order = np.argsort(columns, kind="stable")
    members, column_of = np.repeat(np.arange(count), lengths)[order], columns[order]
    starts = np.searchsorted(column_of, np.arange(columns.max(initial=-1) + 2))
    group = np.full(count, -1)
    is_open = np.ones(count, dtype=bool)
    left = listed = count
    for seed in range(count):
        if not is_open[seed]:
            continue
        is_open[seed] = False
        group[seed] = seed
        left -= 1
        waiting = [seed]
        while waiting and left:
            row = waiting.pop()
            own = columns[offsets[row]:offsets[row + 1]]
            many = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            overlap = np.bincount(members[at], minlength=count)
            union = sizes[row] + sizes - overlap
            linked = np.flatnonzero(is_open & (overlap > 0) & (100 * overlap >= threshold * union))
            is_open[linked] = False
            group[linked] = seed
            left -= len(linked)
            waiting.extend(linked.tolist())
            if left < listed // 2:  # drop closed rows from the columns
                listed = left
                keep = is_open[members]
                members, column_of = members[keep], column_of[keep]
                starts = np.searchsorted(column_of, np.arange(len(starts)))
    return group


def _families(threshold: int):
    """Rows sorted by family and tile pair to links (key, smallest key of its group)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, sizes, sets = None, [], [], []

        def linked() -> pa.RecordBatch:
            order = np.argsort(keys)
            own = np.array(keys, dtype=np.int64)[order]
            group = link_family(np.array(sizes)[order], [sets[i] for i in order], threshold)
            return pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[group])], names=["key", "root"])

        for batch in batches:
            for family, key, size, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if family != current:
                    if len(keys) > 1:
                        yield linked()
                    current, keys, sizes, sets = family, [], [], []
                keys.append(key)
                sizes.append(size)
                sets.append(_unpack(ids))
        if len(keys) > 1:
            yield linked()

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: int = THRESHOLD) -> DataFrame:
    """The group of each document: ``n_shingles`` and ``component_id``.

    Words are split at blanks with A-Z lower-cased; a text's set holds its
    distinct 5-word shingles, or its whole word sequence if that is shorter. Two
    documents link when ``100 * intersection >= threshold * union``.
    ``component_id`` is the smallest id reachable over links. Texts that are NULL
    or have no words link with nothing. Rows that repeat an id each give a row,
    and a row without an id still connects others; its component is the smallest
    id of its group, or NULL if no member has one.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    id_type = StructType.fromDDL(f"id {kind}")["id"].dataType  # of a struct id, all fields may be NULL
    id_field = pa.field("id", to_arrow_type(id_type))
    pack, _ = _incidence(id_field, blocks)
    count, _ = _count_blocks(id_field)
    counted = (picked
               .mapInArrow(pack, f"block int, id {kind}, key long, size long, ids binary, keys binary, counts binary")
               .repartitionById(blocks, F.pmod("block", F.lit(blocks)).cast("int"))
               .mapInArrow(count, f"id {kind}, key long, size long, ids binary, levels binary")
               .checkpoint())
    headers = counted.where("ids is null").select("id", "key", "size")
    sizes = headers.where("key is not null").groupBy("key").agg(F.max("size").alias("size"))
    shared = (counted.where("ids is not null").groupBy("key")
              .agg(F.collect_list("ids").alias("ids"), F.collect_list("levels").alias("levels")))
    rows = (sizes.join(shared, "key").select("key", "size", "ids", "levels")
            .mapInArrow(_prefixes(threshold), "key long, size long, ids binary, prefix array<long>")
            .checkpoint())

    entries = rows.select("key", F.explode("prefix").alias("shingle"))
    hubs = entries.groupBy("shingle").agg(F.min("key").alias("hub"), F.count("*").alias("sets"))
    candidates = (entries.join(hubs.where("sets > 1"), "shingle")
                  .where("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b")))
    families = connected_components(candidates)
    tiles = families.groupBy("root").agg(F.ceil(F.count("*") / TILE_SETS).cast("int").alias("tiles"))
    most = tiles.agg(F.max("tiles")).first()[0] or 1
    placed = rows.join(families.withColumnRenamed("node", "key"), "key").join(tiles, "root")
    tile = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.concat_ws(
        ":", F.col("root").cast("string"), F.least(tile, other).cast("string"),
        F.greatest(tile, other).cast("string"))))
    links = (placed.select(pair.alias("family"), "key", "size", "ids")
             .repartition(blocks, "family").sortWithinPartitions("family")
             .mapInArrow(_families(threshold), "key long, root long"))
    if most > 1:  # groups found in different tiles of a family may be one
        links = (connected_components(links.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))
                 .withColumnRenamed("node", "key"))
    grouped = (headers.join(links, "key", "left")
               .select("id", "size", "key", F.coalesce("root", "key").alias("root")))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("component"))
    return (grouped.join(smallest, "root", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id")))
