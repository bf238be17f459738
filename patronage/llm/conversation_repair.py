"""Repairing the turn structure of damaged conversations at the least cost.

A whole conversation is an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, at a
price each. The cheapest repair is found by iterative deepening: a depth-first
search tries the edits in alphabetical order within a cost bound, and the bound
rises until a path gets through, which is then the cheapest repair and, among
equals, the first in the alphabet. A table of failed states keeps what each state
costs at least, so that none is searched again in vain.

Spark's own functions order the turns, find their faults and write each turn as one
letter. Conversations are cut into blocks of letters, which are searched apart for
every role they may begin and end with; a conversation takes the cheapest chain of
its blocks. So the search in a long conversation is spread over tasks, and its
texts pass through memory one batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 3, 4, 3
#: For a turn that stays although its text breaks off.
TRUNCATED_COST = 3
#: Turns searched together.
BLOCK_TURNS = 64

#: The role of the latest turn, by its initial: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = ROLES = ("", "s", "u", "a")
#: The role that an inserted or changed turn takes after each role.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

#: Characters that don't count as text.
BLANKS = " \t\n\x0b\x0c\r"
_FAULTS = ("blank", "duplicate", "truncated", "illegal")
_UNREACHED = 1 << 30
_PATHS = "paths array<struct<start: string, goal: string, cost: bigint, edits: string>>"


@lru_cache(maxsize=100_000)
def search_block(turns: str, start: str = START, goal: str | None = None) -> tuple[int, str] | None:
    """The cost and the edits of the cheapest way through a block of turns.

    Each turn is a letter: the initial of its role (``-`` for others), as a
    capital (``_``) if the text breaks off, or ``x`` if the turn must go. ``start``
    is the role before the block. The edits lead to the role ``goal`` with the last
    turn of the block; without a goal they end the conversation, if need be with
    turns inserted after it. ``None`` if nothing leads there.
    """
    extra = [TRUNCATED_COST if turn.isupper() or turn == "_" else 0 for turn in turns]
    ahead = [0]  # what the faults of the remaining turns cost, whatever the roles
    for turn, cost in zip(reversed(turns), reversed(extra), strict=True):
        ahead.append(ahead[-1] + (DELETE_COST if turn == "x" else cost))
    ahead.reverse()
    failed: dict[tuple[int, str], int] = {}

    def ends(at: int, role: str) -> bool:
        return at == len(turns) and (role == goal if goal is not None else role in (START, ASSISTANT))

    def costs_at_least(at: int, role: str) -> int:
        lost = goal in (START, SYSTEM) and role not in (START, goal)  # no way back to these roles
        if lost or (at == len(turns) and goal is not None and role != goal):
            return _UNREACHED
        return failed.get((at, role), ahead[at])

    def edits(at: int, role: str) -> Iterator[tuple[str, int, int, str]]:
        """Edits in alphabetical order: each with its cost and the state it leads to."""
        follows = FOLLOWING[role]
        if at == len(turns):
            yield INSERT, INSERT_COST, at, follows
            return
        turn = turns[at].lower()
        yield DELETE, DELETE_COST, at + 1, role
        yield INSERT, INSERT_COST, at, follows
        if turn == follows or (turn == SYSTEM and role == START):
            yield KEEP, extra[at], at + 1, turn
        if turn != "x":
            yield REROLE, REROLE_COST + extra[at], at + 1, follows

    def search(bound: int) -> str | None:
        """The first path that costs no more than ``bound``."""
        path: list[str] = []
        stack = [(0, start, bound, edits(0, start))]
        while stack:
            at, role, left, rest = stack[-1]
            for edit, cost, next_at, next_role in rest:
                if cost + costs_at_least(next_at, next_role) <= left:
                    path.append(edit)
                    if ends(next_at, next_role):
                        return "".join(path)
                    stack.append((next_at, next_role, left - cost, edits(next_at, next_role)))
                    break
            else:
                failed[at, role] = min(cost + costs_at_least(*state) for _, cost, *state in edits(at, role))
                stack.pop()
                del path[-1:]
        return None

    bound = costs_at_least(0, start)
    while bound < _UNREACHED:
        found = search(bound)
        if found is not None:
            return bound, found
        bound = failed[0, start]
    return None


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation in blocks of letters, with counts of its faults."""
    end = F.rtrim("text", F.lit(BLANKS))
    light = turns.select(
        "conv_id", "turn", "copy", F.substring("role", 1, 1).alias("initial"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("truncated"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "copy")
    same = Window.partitionBy("conv_id", "copy").orderBy(F.col("turn").asc_nulls_first())
    before = F.lag("initial").over(order)
    fault = (F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(F.col("truncated"), "truncated"))
    letter = F.when(F.col("initial").isin(SYSTEM, USER, ASSISTANT), F.col("initial")).otherwise("-")
    known = light.withColumns({
        "place": F.row_number().over(order),
        "last": F.lead(F.lit(True), 1, False).over(order) == F.lit(False),
        "illegal": before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au"),
        "new": F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn")),
        "fault": fault,
    }).withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                  .when(F.col("fault") == "truncated", F.translate(F.upper(letter), "-", "_")).otherwise(letter))
    by_place = F.array_sort(F.collect_list(F.struct("place", "letter")))
    return known.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("at")).agg(
        F.array_join(by_place["letter"], "").alias("letters"), F.bool_or("last").alias("last"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in _FAULTS[:3]],
        F.count_if("illegal").alias("illegal"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"), F.count_if("new").alias("turns"))


def _with_paths(blocks: DataFrame) -> DataFrame:
    """Add the cheapest path of each block for every role before and after it."""
    schema = StructType([*blocks.schema.fields, *StructType.fromDDL(_PATHS).fields])
    kind = to_arrow_schema(schema).field("paths").type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for letters, number, last in zip(*(batch[name].to_pylist() for name in ("letters", "at", "last")), strict=True):
                ways = [(start, goal, search_block(letters, start, goal))
                        for start in (ROLES if number else [START]) for goal in ([None] if last else ROLES)]
                paths.append([{"start": start, "goal": goal, "cost": way[0], "edits": way[1]}
                              for start, goal, way in ways if way])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, kind)], names=schema.names)

    return blocks.mapInArrow(search, schema)


def _cheapest_chain(blocks: list[dict]) -> tuple[int, str]:
    """The cost and edits of a conversation, from the paths through its blocks."""
    ahead: dict[str | None, int] = {None: 0}
    chances = []
    for block in reversed(blocks):
        ways = [(path["start"], path["cost"] + ahead[path["goal"]], path["edits"], path["goal"])
                for path in block["paths"] if path["goal"] in ahead]
        ahead = {}
        for start, cost, *_ in ways:
            ahead[start] = min(cost, ahead.get(start, cost))
        chances.append([way for way in ways if way[1] == ahead[way[0]]])
    role, audit = START, []
    for ways in reversed(chances):
        # No path is the beginning of another, as each ends with the block's last turn.
        edits, role = min((way[2:] for way in ways if way[0] == role), key=lambda way: way[0])
        audit.append(edits)
    return ahead.get(START, 0), "".join(audit)


def _applied(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """The edit, role and text of each turn, deleted ones included."""
    role = START
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == INSERT else next(turns)
        if edit == DELETE:
            yield edit, turn["role"], turn["text"]
            continue
        role = turn["role"][:1] if edit == KEEP else FOLLOWING[role]
        yield edit, turn["role"] if edit == KEEP else ROLE_NAMES[role], turn["text"]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """Report and repaired turns of each conversation; its turns are read as they are asked for."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
        blocks, turns = [], iter(())
        for row in own:
            if row["text"] is not None:
                turns = chain([row], own)
                break
            if row["paths"] is not None:
                blocks.append(row)
        cost, audit = _cheapest_chain(blocks)
        dated = [block for block in blocks if block["turns"] or block["first_turn"] is not None]
        gaps = (max(block["last_turn"] for block in dated) - min(block["first_turn"] for block in dated) + 1
                - sum(block["turns"] for block in dated)) if dated else 0
        report = {"conv_id": conv_id, "gaps": gaps, "cost": cost, "audit": audit}
        yield report | {name: sum(block[name] for block in blocks) for name in _FAULTS}, _applied(audit, turns)


def _replay(turns: DataFrame, conversations: DataFrame | None, rows_of: Callable, schema: str) -> DataFrame:
    """``rows_of`` applied to report and repaired turns of each conversation."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    # Tells turns apart by role and text, and orders those of one number.
    turns = turns.withColumn("copy", F.unhex(F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text"))))
    # The blocks of a long conversation are searched apart.
    found = _with_paths(_blocks(turns).repartition("conv_id", "at"))
    stream = found.drop("letters", "last").unionByName(
        turns.withColumnRenamed("turn", "at"), allowMissingColumns=True)
    if conversations is not None:
        stream = stream.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    stream = stream.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("text").isNotNull(), F.col("at").asc_nulls_first(), "copy")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    types = to_arrow_schema(StructType.fromDDL(f"conv_id {id_type}, {schema}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(rows_of(report, own) for report, own in _conversations(batches))
        while part := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(part, types)

    return stream.mapInArrow(run, f"conv_id {id_type}, {schema}")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: ``conv_id``, ``place``, ``role``, ``text``.

    ``edit`` tells what became of a turn: kept (K), given another role (R) or
    inserted (I) with an empty text. See :func:`repair_report` for the rules.
    """
    def rows(report: dict, own: Iterator[tuple[str, str, str]]) -> Iterator[dict]:
        left = (turn for turn in own if turn[0] != DELETE)
        for place, (edit, role, text) in enumerate(left, 1):
            yield {"conv_id": report["conv_id"], "place": place, "edit": edit, "role": role, "text": text}

    return _replay(turns, None, rows, "place bigint, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation, its cheapest repair and a digest of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a NULL role or text
    counts as one space. Turns are taken by number, those without one first and
    those with the same number in a fixed order. The first fault of a turn counts:
    ``blank`` (nothing but white space), ``duplicate`` (same role and text as an
    earlier one) or ``truncated`` (no full stop, question or exclamation mark at the
    end). ``illegal`` counts neighbours whose roles don't follow each other, ``gaps``
    the numbers missing between the first and the last. ``audit`` is the repair, a
    letter for each edit, and ``cost`` its price; blank and duplicate turns are
    always deleted. ``repaired_sha256`` is the digest of the repaired turns, written
    ``role:text`` and joined by line ends.

    Conversations named in ``conversations`` but without any turn get zeros.
    """
    def rows(report: dict, own: Iterator[tuple[str, str, str]]) -> Iterator[dict]:
        digest, sign = sha256(), ""
        for edit, role, text in own:
            if edit != DELETE:
                digest.update(f"{sign}{role}:{text}".encode())
                sign = "\n"
        yield report | {"repaired_sha256": digest.hexdigest()}

    counts = ", ".join(f"{name} bigint" for name in ("gaps", *_FAULTS, "cost"))
    return _replay(turns, conversations, rows, f"{counts}, audit string, repaired_sha256 string")
