"""Finding benchmark passages inside documents.

A multi-pattern search after Wu and Manber, with words as its letters. The
patterns are all windows of ten consecutive words of the benchmark items. For
the last three words before a place in a document, a shift table tells how far
the search may jump without missing a pattern's end; where it may not jump, the
patterns that end in these three words are compared word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import map_texts
from patronage.llm.words import ALPHANUMERIC, Words, mix

WINDOW = 10
BLOCK = 3
#: Benchmark bytes searched for at once. A larger benchmark is cut into several sets.
SET_BYTES = 32_000_000
_TABLE_BITS = 20
#: Places that one lane of the search covers; all lanes advance together.
_LANE = 256


class PatternSet:
    """Search tables for all windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """``windows``: word hashes, a row per window; ``items``: the item of each row."""
        self.length = windows.shape[1]
        self.block = min(BLOCK, self.length)
        suffix = _combine(windows[:, self.length - self.block:])
        order = np.argsort(suffix, kind="stable")
        self.windows, self.items, self.suffix = windows[order], items[order], suffix[order]
        self.shifts = np.full(1 << _TABLE_BITS, self.length - self.block + 1, dtype=np.int64)
        for last in range(self.block, self.length + 1):
            slots = _slot(_combine(windows[:, last - self.block:last]))
            self.shifts[slots] = np.minimum(self.shifts[slots], self.length - last)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, item) of every occurrence inside a text."""
        first = words.bounds[:-1] + self.length - 1
        lanes = np.maximum(0, -(-(words.bounds[1:] - first) // _LANE))
        skipped = np.cumsum(lanes) - lanes
        at = np.repeat(first, lanes) + _LANE * (np.arange(lanes.sum()) - np.repeat(skipped, lanes))
        stop = np.minimum(at + _LANE, np.repeat(words.bounds[1:], lanes))
        ends = [np.empty(0, dtype=np.int64)]
        while len(at):
            shift = self.shifts[_slot(self._blocks(words, at))]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return self._confirm(words, np.concatenate(ends))

    def _blocks(self, words: Words, ends: np.ndarray) -> np.ndarray:
        return _combine(words.hashes[ends[:, None] + np.arange(1 - self.block, 1)])

    def _confirm(self, words: Words, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._blocks(words, ends)
        low = np.searchsorted(self.suffix, keys, "left")
        many = np.searchsorted(self.suffix, keys, "right") - low
        starts = np.repeat(ends - self.length + 1, many)
        rows = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        equal = np.ones(len(rows), dtype=bool)
        for k in range(self.length):
            equal &= words.hashes[starts + k] == self.windows[rows, k]
        return starts[equal], self.items[rows[equal]]


def _combine(hashes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(hashes.shape[1]):
        total = mix(total + hashes[:, k])
    return total


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def build_patterns(items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> dict:
    """Search tables for benchmark ``items`` (id, text); items without words have none."""
    words = Words([text for _, text in items], ALPHANUMERIC)
    by_length: dict[int, tuple[list, list]] = {}
    for item, (first, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        if end > first:
            size = min(window, end - first)
            rows = np.lib.stride_tricks.sliding_window_view(words.hashes[first:end], size)
            windows, owners = by_length.setdefault(int(size), ([], []))
            windows.append(rows)
            owners.append(np.full(len(rows), item))
    return {"names": [name for name, _ in items],
            "sets": [PatternSet(np.concatenate(windows), np.concatenate(owners))
                     for windows, owners in by_length.values()]}


def _item_sets(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    """The benchmark's items in lists of at most ``SET_BYTES`` of text (or one item)."""
    held, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string").cast("binary"))
    for name, text in rows.toLocalIterator():
        text = bytes(text or b"")
        if held and size + len(text) > SET_BYTES:
            yield held
            held, size = [], 0
        held.append((name, text))
        size += len(text)
    if held:
        yield held


def benchmark_search(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                     window: int = WINDOW) -> Callable[[list[bytes | None]], dict[str, list]]:
    """The function that searches a list of texts for the passages of a benchmark.

    The benchmark is a query set held by every task, in sets of bounded size that
    are searched one after another.
    """
    context = benchmark.sparkSession.sparkContext
    parts = [context.broadcast(build_patterns(items, window)) for items in _item_sets(benchmark, item_col, text_col)]

    def search(texts: list[bytes | None]) -> dict[str, list]:
        words = Words(texts, ALPHANUMERIC)
        hit = np.zeros(len(words.hashes), dtype=bool)
        found: list[set[str]] = [set() for _ in texts]
        for part in parts:
            for patterns in part.value["sets"]:
                starts, items = patterns.find(words)
                for k in range(patterns.length):
                    hit[starts + k] = True
                owners = np.searchsorted(words.bounds, starts, "right") - 1
                pairs = np.unique(np.stack([owners, items]), axis=1)
                for owner, item in pairs.T.tolist():
                    if (name := part.value["names"][item]) is not None:
                        found[owner].add(name)
        hits = np.concatenate(([0], np.cumsum(hit)))
        return {"n_words": np.diff(words.bounds),
                "n_hit": hits[words.bounds[1:]] - hits[words.bounds[:-1]],
                "items": [sorted(names) for names in found]}

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark.

    Words are runs of ASCII letters and digits and of anything beyond ASCII,
    with A-Z lower-cased. An item of fewer words than ``window`` counts as one
    window. Returns, a row per row of ``docs``: ``n_words``, ``n_hit`` (words
    inside an occurrence of any window), ``items`` (sorted ids of the items found,
    as strings; an item without an id marks words but is not listed). Documents
    without words, and all documents if the benchmark is empty, have no hits.
    """
    search = benchmark_search(benchmark, item_col, item_text_col, window)
    return map_texts(docs, lambda: search, "n_words long, n_hit long, items array<string>",
                     id_col, text_col, binary=True)


def contamination_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The found passages in a compact, comparable form: counts and a digest of the items."""
    return found.select(
        id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
