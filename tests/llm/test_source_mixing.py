"""Mixing of sources on documents made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from patronage.llm import source_mixing

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(3)
    names = ["a", "B", "é", "z", None, "tiny"]  # in order of code points: B a tiny z é, then NULL
    rows = [(k, " ".join(["word"] * int(rng.paretovariate(1.2) * 5)), rng.choice(names[:5]), "") for k in range(3000)]
    rows += [(5000, "one two", "tiny", ""), (5001, None, "tiny", ""), (5002, " \n", "a", ""), (5003, "", "empty", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    return rows, docs, source_mixing.mix_sources(docs.repartition(4)).collect()


def expected_targets(sizes):
    order = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(order)}
    total, targets, open_ = sum(sizes.values()), {}, set(order)
    while open_:
        level = (total - sum(targets.values())) / sum(weights[name] for name in open_)
        over = {name for name in open_ if 3 * sizes[name] < level * weights[name]}
        if not over:
            return targets | {name: level * weights[name] for name in open_}
        targets |= {name: 3 * sizes[name] for name in over}
        open_ -= over
    return targets


def test_sources_meet_their_targets(mixed):
    rows, _, got = mixed
    source_of = {doc_id: source for doc_id, _, source, _ in rows}
    text_of = {doc_id: text or "" for doc_id, text, *_ in rows}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for doc_id, source in source_of.items():
        sizes[source] += len(text_of[doc_id].split())
    for row in got:
        assert row.size == len(text_of[row.doc_id].split())
        assert row.taken in {row.size * copies for copies in range(4)}
        taken[source_of[row.doc_id]] += row.taken
        largest[source_of[row.doc_id]] = max(largest[source_of[row.doc_id]], row.size)
    targets = expected_targets(sizes)
    assert len(got) == len(rows) and sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for row in got:
        assert row.source_size == sizes[source_of[row.doc_id]]
        assert row.target == pytest.approx(targets[source_of[row.doc_id]])
    assert all(abs(taken[source] - targets[source]) <= largest[source] for source in sizes)
    assert targets["tiny"] == taken["tiny"] == 6


def test_every_run_draws_the_same(mixed):
    _, docs, got = mixed
    assert sorted(source_mixing.mix_sources(docs.repartition(7)).collect()) == sorted(got)


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, "a b c d", "x", "")] * 90 + [(None, "a b", "x", "")] * 10 + [(2, "a b", "y", "")] * 95
    got = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for size in (380, 190):
        own = [row for row in got if row.source_size == size]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 4


def test_no_documents(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert source_mixing.mix_sources(spark.createDataFrame([(1, None, None, "")], SCHEMA)).first().taken == 0
