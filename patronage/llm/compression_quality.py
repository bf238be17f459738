"""A quality classifier that compares how well texts compress.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text resembles the side whose dictionary makes it smaller.
The difference of both sizes, normalised by their sum, is turned into a
probability by a logistic calibration, which also sees how compressible the text
is at all: endless repetition leaves no difference to measure.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import learnable, map_texts

#: Labelled texts learned from, per class, and the characters read of each.
SAMPLE_TEXTS = 2000
SAMPLE_SIZE = 20_000
DICTIONARY_BYTES = 64_000
#: Texts are compressed in blocks, so that a dictionary counts for every part of a long text.
BLOCK_BYTES = 500
LEVEL = 3


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", texts: int = SAMPLE_TEXTS) -> list[tuple[bytes, int]]:
    """Up to ``texts`` texts of each class (1 good, 0 bad), chosen by a hash of their id.

    Held-out documents, rows without id or label and empty texts are left out; of
    long texts the sample holds the first ``SAMPLE_SIZE`` characters.
    """
    known = labels.where(learnable(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(texts)
        chosen = part if chosen is None else chosen.union(part)
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = (picked.where(F.octet_length("text") > 0).join(F.broadcast(chosen), "id")
            .select(F.substring("text", 1, SAMPLE_SIZE).alias("text"), "label").collect())
    return [(row["text"].encode(), int(row["label"]))
            for row in sorted(rows, key=lambda row: (hash_order(row["text"]), row["label"]))]


def hash_order(text: str) -> int:
    """A stable order that mixes texts, so that halves of a sample are alike."""
    return int.from_bytes(zstandard.ZstdCompressor(write_checksum=True).compress(text.encode())[-4:], "little")


class CompressionClassifier:
    """Scores texts by two dictionaries and a calibration; picklable, about 130 KB."""

    def __init__(self, sample: list[tuple[bytes, int]]):
        """Dictionaries come from one half of the sample, the calibration from the other."""
        self._compressors = None
        labels = np.array([label for _, label in sample])
        self.weights = None
        self.base = float((labels.sum() + 1) / (len(labels) + 2))
        if min((labels == 0).sum(), (labels == 1).sum()) < 4:
            return  # too little to learn from: every text gets the share of good labels
        self.dictionaries = [_dictionary([text for text, _ in _half(sample, label, 0)]) for label in (0, 1)]
        rest = [*_half(sample, 0, 1), *_half(sample, 1, 1)]
        self.weights = _logistic(self.features([text for text, _ in rest]), np.array([label for _, label in rest]))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def features(self, texts: list[bytes]) -> np.ndarray:
        """(1, normalised size difference, log of the compression ratio) for each text."""
        if self._compressors is None:
            self._compressors = []
            for data in self.dictionaries:
                loaded = zstandard.ZstdCompressionDict(data)
                loaded.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=loaded, write_content_size=False, write_dict_id=False).compress)
        rows = []
        for text in texts:
            blocks = [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
            bad, good = (sum(len(compress(block)) for block in blocks) for compress in self._compressors)
            total = bad + good
            rows.append((1.0, 20 * (bad - good) / total if total else 0.0,
                         np.log(total / 2 / len(text)) if total else 0.0))
        return np.array(rows).reshape(-1, 3)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability that each text is good; empty and NULL texts get the base rate."""
        scores = np.full(len(texts), self.base)
        filled = [k for k, text in enumerate(texts) if text]
        if self.weights is not None and filled:
            odds = self.features([texts[k] for k in filled]) @ self.weights
            scores[filled] = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        return scores


def _half(sample: list[tuple[bytes, int]], label: int, half: int) -> list[tuple[bytes, int]]:
    return [pair for pair in sample if pair[1] == label][half::2]


def _dictionary(texts: list[bytes]) -> bytes:
    blocks = [text[at:at + BLOCK_BYTES] for text in texts for at in range(0, len(text), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x for x in blocks if len(x) >= 8]).as_bytes()
    except zstandard.ZstdError:  # too few texts for training: they are the dictionary themselves
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Regularised logistic regression by Newton's method."""
    weights, ridge = np.zeros(features.shape[1]), 0.1 * np.eye(features.shape[1])
    for _ in range(rounds):
        fitted = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - fitted) - ridge @ weights
        curve = (features * (fitted * (1 - fitted))[:, None]).T @ features + ridge
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` (1 if at least 0.5) for every whole text."""
    model = CompressionClassifier(labelled_sample(docs, labels, id_col, text_col, label_col))
    return (map_texts(docs, lambda: lambda texts: {"score": model.score(texts)}, "score double",
                      id_col, text_col, binary=True)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
