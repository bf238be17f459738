"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut the bytes of a text (with a space before it) into tokens.
Where tokens of both end at the same byte, the text falls into groups; a token of
one is linked with each token of the other that shares a byte with it. Links are
counted by pair of ids over the whole corpus, and every document is told how
common its own links are: a table to carry embeddings or training signals from
one vocabulary to another starts from these counts.

Texts are encoded once. Each slice of texts (a megabyte or two) numbers the
distinct pairs in it, so the corpus-wide count, the join with its result and the
way back all move pairs by slice instead of single links.
"""

from __future__ import annotations

import uuid
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from patronage.llm.texts import map_texts
from patronage.llm.tokenizer_files import BYTE_LEVEL_PATTERN, SETTLED, byte_alphabet, parse, read_tokenizer
from patronage.session import checkpoint_dir

#: Text that shares one numbering of pairs: enough for pairs to recur, small enough for a worker.
SLICE_BYTES = 1_500_000

_FIGURES = "n_a long, n_b long, n_groups long, n_links long"


class ByteTokens:
    """A byte-level ``tokenizers`` file whose ids follow the order of its merges."""

    def __init__(self, source: str):
        back = {char: byte for byte, char in byte_alphabet().items()}
        data = parse(source)
        special = {token["content"] for token in data["added_tokens"]}
        ranks = {bytes(back[char] for char in token): number
                 for token, number in data["model"]["vocab"].items() if token not in special}
        self._encode = tiktoken.Encoding(
            "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._unsettled = regex.compile(f"[^{SETTLED}]").search
        self._library = Tokenizer.from_str(source)
        self._library.encode_special_tokens = True  # in a text, their strings are plain text
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes_of[number] = token

    def encode(self, text: str) -> list[int]:
        if not text.isascii() and self._unsettled(text):  # libraries may disagree on new letters
            return self._library.encode(text, add_special_tokens=False).ids
        return self._encode(text)


class PieceTokens:
    """A ``sentencepiece`` model with byte fallback."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = [self._bytes(number) for number in range(self._model.get_piece_size())]

    def _bytes(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: groups break where a start reaches all ends before it."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(starts), dtype=np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return groups


def overlaps(starts: np.ndarray, ends: np.ndarray, other_starts: np.ndarray,
             other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the intervals of two sorted, gapless lists that share a position."""
    first = np.searchsorted(other_ends, starts, "right")
    count = np.searchsorted(other_starts, ends, "left") - first
    own = np.repeat(np.arange(len(starts)), count)
    return own, np.arange(len(own)) + np.repeat(first - (np.cumsum(count) - count), count)


class Aligner:
    """Aligns slices of texts; see :func:`align_tokens` for the result."""

    def __init__(self, byte_tokens: ByteTokens, piece_tokens: PieceTokens):
        self.a, self.b = byte_tokens, piece_tokens
        self._sizes = [np.array([len(token) for token in side.bytes_of], dtype=np.int64)
                       for side in (byte_tokens, piece_tokens)]
        numbers = range(max(len(sizes) for sizes in self._sizes))
        # Ids as text, followed by a comma, a bar (end of a group's first side) or a semicolon (end of a group).
        self._written = np.array([f"{number}{sign}" for sign in ",|;" for number in numbers], dtype=object)

    def _encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        ids_a = [self.a.encode(f" {text}") if text else [] for text in texts]
        ids_b = self.b.encode([text or "" for text in texts])
        for row, text in enumerate(texts):
            whole = f" {text}".encode() if text else b""
            if not (whole == b"".join(map(self.a.bytes_of.__getitem__, ids_a[row]))
                    == b"".join(map(self.b.bytes_of.__getitem__, ids_b[row]))):
                ids_a[row], ids_b[row] = [], []
        return ids_a, ids_b

    def align(self, texts: list[str | None]) -> dict[str, list]:
        ids, counts, starts, ends = [], [], [], []
        for lists, sizes in zip(self._encode(texts), self._sizes, strict=True):
            counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            ids.append(np.fromiter(chain.from_iterable(lists), np.int64, counts[-1].sum()))
            # All texts of a slice stand one after the other: both sides cover the same bytes.
            ends.append(np.cumsum(sizes[ids[-1]]))
            starts.append(ends[-1] - sizes[ids[-1]])
        rows = np.arange(len(texts))
        row_of = np.concatenate([np.repeat(rows, count) for count in counts])
        groups = coalesce(np.concatenate(starts), np.concatenate(ends))
        digests = self._digests(ids, groups, counts[0] + counts[1])
        n_groups = np.bincount(row_of[np.unique(groups, return_index=True)[1]], minlength=len(texts))
        own, other = overlaps(starts[0], ends[0], starts[1], ends[1])
        n_links = np.bincount(row_of[own], minlength=len(texts))
        pairs, number, met = np.unique(ids[0][own] * len(self._sizes[1]) + ids[1][other],
                                       return_inverse=True, return_counts=True)
        rest = [None] * (len(texts) - 1)
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": n_groups, "n_links": n_links,
                "groups_sha256": digests, "links": _packed(number, met, n_links),
                "pairs": [pairs[np.argsort(-met, kind="stable")], *rest], "met": [-np.sort(-met), *rest]}

    def _digests(self, ids: list[np.ndarray], groups: np.ndarray, counts: np.ndarray) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2``, hashed; nothing for a text without tokens."""
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order = np.lexsort((side, groups))  # stable: tokens stay in order of the text
        part = groups[order] * 2 + side[order]
        last = np.append(part[1:] != part[:-1], True)[:len(part)]
        sign = np.where(last, side[order] + 1, 0)
        written = self._written[np.concatenate(ids)[order] + sign * (len(self._written) // 3)].tolist()
        digests, at = [], 0
        for count in counts.tolist():
            text = "".join(written[at:at + count])[:-1]
            digests.append(sha256(text.encode()).hexdigest() if count else "")
            at += count
        return digests


def _packed(number: np.ndarray, met: np.ndarray, n_links: np.ndarray) -> list[bytes]:
    """Each text's links as numbers of pairs, the commonest pair being 0: sorted, as differences, compressed."""
    rank = np.empty(len(met), dtype=np.int64)
    rank[np.argsort(-met, kind="stable")] = np.arange(len(met))
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(np.diff(np.sort(part), prepend=0).astype("<u4").tobytes())
            for part in np.split(rank[number], np.cumsum(n_links)[:-1])]


def _unpacked(links: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(links), "<u4"), dtype=np.int64)


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_model: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies lie over each other, for every document.

    ``n_a`` and ``n_b`` count the tokens of the byte-level tokenizer and of the
    piece model, ``n_groups`` the stretches between common token ends,
    ``n_links`` the pairs of tokens that overlap, and ``groups_sha256`` is a
    digest of all groups. ``count_sum`` adds up how often the id pair of each
    link is linked in the whole corpus; ``n_best`` counts the links whose pair is
    the commonest one (ties included) of its piece.

    NULL and empty texts, and texts that the piece model changes (it may fold
    rare characters), have no tokens: zeros and an empty digest. Rows with
    repeated or missing ids each give a row.
    """
    spark = docs.sparkSession
    with open(piece_model, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    source = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def make():
        aligner = Aligner(ByteTokens(source.value), PieceTokens(model.value))
        slice_number = TaskContext.get().partitionId() << 32

        def align(texts: list[str | None]) -> dict[str, list]:
            nonlocal slice_number
            slice_number += 1
            return aligner.align(texts) | {"slice": [slice_number] * len(texts)}

        return align

    path = f"{checkpoint_dir(spark).rstrip('/')}/aligned-{uuid.uuid4().hex}"
    (map_texts(docs, make, f"{_FIGURES}, groups_sha256 string, links binary, pairs array<long>, met array<long>, "
                           "slice long", id_col, text_col, slice_bytes=SLICE_BYTES)
     .write.option("compression", "zstd").parquet(path))
    aligned = spark.read.parquet(path)

    found = aligned.where("pairs IS NOT NULL").select(
        "slice", F.posexplode(F.arrays_zip("pairs", "met")).alias("number", "at")).select(
        "slice", "number", F.col("at.pairs").alias("pair"), F.col("at.met").alias("met"))
    pieces = len(PieceTokens(model.value).bytes_of)
    totals = found.groupBy("pair").agg(F.sum("met").alias("total")).withColumn("piece", F.col("pair") % pieces)
    commonest = totals.groupBy("piece").agg(F.max("total").alias("highest"))  # a row per piece of the vocabulary
    totals = totals.join(F.broadcast(commonest), "piece").select(
        "pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    counted = found.join(totals, "pair").select(F.col("slice").alias("of_slice"), "number", "total", "best")

    own = aligned.drop("pairs", "met")
    id_type = aligned.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, {_FIGURES}, n_best long, count_sum long, groups_sha256 string"
    types = to_arrow_schema(StructType.fromDDL(schema))

    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        total, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        number = pairs["number"].to_numpy()
        total[number], best[number] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
        links = [_unpacked(packed) for packed in texts["links"].to_pylist()]
        return (texts.append_column("n_best", pa.array([int(best[link].sum()) for link in links], pa.int64()))
                .append_column("count_sum", pa.array([int(total[link].sum()) for link in links], pa.int64()))
                .select(types.names).cast(types))

    return own.groupBy("slice").cogroup(counted.groupBy("of_slice")).applyInArrow(weigh, schema)
