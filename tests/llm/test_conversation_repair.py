"""Conversation repair against a cheapest-path search without blocks; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import md5, sha256

import pytest
from pyspark.sql import functions as F

from patronage.llm import conversation_repair


def plain_repair(turns):
    """Faults, cost, audit and digest of one conversation, given as (role, text) in order."""
    faults, seen = [], set()
    for role, text in turns:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen
                      else "" if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            text = "\n".join(f"{role}:{text}" for role, text in kept)
            return faults, cost, audit, sha256(text.encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        initial, name = ("a", "assistant") if last == "u" else ("u", "user")
        heapq.heappush(heap, (cost + 3, audit + "I", at, initial, (*kept, (name, ""))))
        if at == len(turns):
            continue
        role, text = turns[at]
        more = 3 if faults[at] == "truncated" else 0
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, kept))
        if faults[at] in ("", "truncated"):
            heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, initial, (*kept, (name, text))))
            if role[:1] == initial or (role[:1] == "s" and not last):
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*kept, (role, text))))


@pytest.fixture(scope="module")
def conversations():
    rng, rows = random.Random(1), []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8]) if conv % 30 else 70):
            odd = rng.random() < 0.4
            rows.append((conv, None if rng.random() < 0.05 else turn + (rng.random() < 0.2),
                         rng.choice(["system", "user", "assistant", "tool", "", None]) if odd else ["user", "assistant"][turn % 2],
                         rng.choice(["Yes.", "cut off", "", " \n", None, "Sure! "]) if odd else f"Turn {turn}."))
    return rows


@pytest.mark.parametrize("block", [64, 3])
def test_repairs_equal_a_plain_search(spark, monkeypatch, conversations, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    turns = spark.createDataFrame(conversations, "conv_id long, turn long, role string, text string")
    every = spark.range(151).select(F.col("id").alias("conv_id"))
    got = {row.conv_id: row for row in conversation_repair.repair_report(turns.repartition(3), every).collect()}
    assert len(got) == 151
    for conv in range(151):
        own = [(turn, " " if role is None else role, " " if text is None else text)
               for conv_id, turn, role, text in conversations if conv_id == conv]
        # Turns with the same number stand in the order of a digest.
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, md5(f"{len(row[1])}:{row[1]}{row[2]}".encode()).digest()))
        faults, cost, audit, digest = plain_repair([row[1:] for row in own])
        numbers = [turn for turn, *_ in own if turn is not None]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        row = got[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, digest)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Hi?"), (1, 3, "user", "Hi?"),
            (None, 1, "user", "Who?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(row.conv_id, row.place): (row.edit, row.role, row.text)
           for row in conversation_repair.repaired_turns(turns).collect()}
    assert got == {(1, 1): ("K", "system", "Be brief."), (1, 2): ("I", "user", ""), (1, 3): ("K", "assistant", "Hello."),
                   (1, 4): ("K", "user", "Hi?"), (1, 5): ("I", "assistant", ""),
                   (None, 1): ("K", "user", "Who?"), (None, 2): ("I", "assistant", "")}
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0
