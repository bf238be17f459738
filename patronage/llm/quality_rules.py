"""Document quality by weak supervision over many simple rules.

Each rule looks at one statistic of a text and votes "good", "bad" or abstains.
Expectation-maximisation over the votes of all documents estimates how often
each rule votes which way on good and on bad text, without any labels; the
votes of a document then give the posterior probability that it is good. A rule
that good text often fails too (verses and lists repeat themselves) thus no longer
removes a document that all others favour; markup symbols still do.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import map_texts
from patronage.llm.words import ALPHANUMERIC, BLANKS, SPACED, Words, mix
from patronage.session import checkpoint_dir

STATISTICS = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, n_lines long, n_capitals long, n_bare_marks long, n_mark_runs long"""
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
GOOD, BAD, ABSTAIN = 1, 2, 0
#: How often a rule is expected to object to good and to bad text, and how many documents
#: that expectation is worth: in a larger corpus the votes themselves decide.
PRIOR_OBJECTIONS = np.array([0.002, 0.25])
PRIOR_DOCUMENTS = 1000.0
#: The same for rules that good text fails more often.
LENIENT_OBJECTIONS = {"repeats": np.array([0.05, 0.25]), "duplicate_lines": np.array([0.05, 0.25])}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every whole text, a row per row of ``docs``.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (markup
    symbols); ``n_lines`` (lines that hold a word) and ``n_dup_lines`` (those
    equal to an earlier one); ``n_repeat_words`` (words in three-word windows
    that occur twice or more); ``n_capitals`` (A-Z); ``n_bare_marks`` (words without
    a letter or digit); ``n_mark_runs`` (places where two or more punctuation marks
    follow each other). NULL and empty texts give zeros.
    """
    return map_texts(docs, lambda: _statistics, STATISTICS, id_col, text_col, binary=True)


def _statistics(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    words = Words(texts, SPACED)
    data, counts = words.data, np.diff(words.bounds)

    def per_text(wanted: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(wanted)))
        return sums[words.offsets[1:] - 1] - sums[words.offsets[:-1]]

    letters = ALPHANUMERIC[0][data]
    marks = SPACED[0][data] & ~letters
    in_words = np.concatenate(([0], np.cumsum(letters)))
    bare = np.concatenate(([0], np.cumsum(in_words[words.ends] == in_words[words.starts])))
    run_starts = np.zeros(len(data), dtype=bool)
    run_starts[1:-1] = ~marks[:-2] & marks[1:-1] & marks[2:]

    lines = [[x for x in text.split(b"\n") if x.strip(BLANKS)] if text else [] for text in texts]
    return {
        "n_words": counts,
        "word_chars": per_text(SPACED[0][data] & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(np.isin(data, list(SYMBOLS))),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
        "n_repeat_words": _repeated(words, counts),
        "n_lines": np.array([len(x) for x in lines], dtype=np.int64),
        "n_capitals": per_text((data >= 65) & (data <= 90)),
        "n_bare_marks": np.diff(bare[words.bounds]),
        "n_mark_runs": per_text(run_starts),
    }


def _repeated(words: Words, counts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window found at two or more places of it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    hashes = words.windows(REPEAT_WINDOW)
    inside = np.flatnonzero(owner[:len(hashes)] == owner[REPEAT_WINDOW - 1:])
    keys = hashes[inside] ^ mix(owner[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(owner), dtype=bool)
    for k in range(REPEAT_WINDOW):
        covered[inside[repeated] + k] = True
    return np.bincount(owner[covered], minlength=len(counts))


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _low_is_good(value: Column, good: float, bad: float) -> Column:
    return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)


#: Each rule's vote from the statistics of a text.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: _low_is_good(_ratio("n_symbols", "n_words"), 0.02, 0.1),
    "capitals": lambda: _low_is_good(_ratio("n_capitals", "word_chars"), 0.1, 0.3),
    "repeats": lambda: _low_is_good(_ratio("n_repeat_words", "n_words"), 0.05, 0.2),
    "duplicate_lines": lambda: _low_is_good(_ratio("n_dup_lines", "n_lines"), 0.1, 0.3),
    "word_length": lambda: F.when(_ratio("word_chars", "n_words").between(3.5, 7.5), GOOD)
    .when(_ratio("word_chars", "n_words").between(3, 10), ABSTAIN).otherwise(BAD),
    "bare_marks": lambda: _low_is_good(_ratio("n_bare_marks", "n_words"), 0.05, 0.2),
    "mark_runs": lambda: _low_is_good(_ratio("n_mark_runs", "n_words"), 0.05, 0.2),
}


def expected_objections() -> np.ndarray:
    """How often each of ``RULES`` is expected to object to good and to bad text."""
    return np.array([LENIENT_OBJECTIONS.get(name, PRIOR_OBJECTIONS) for name in RULES])


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200,
              expected: np.ndarray = PRIOR_OBJECTIONS) -> np.ndarray:
    """Posterior probability of "good" for each distinct row of votes.

    ``votes`` (patterns x rules) with how many documents cast each. The model
    takes the rules as independent given the quality, and an abstention as no
    evidence. Its only parameters are how often each rule objects to good and to
    bad text. The fit starts from the ``expected`` rates (a pair, or one per rule), which
    keep the weight of ``PRIOR_DOCUMENTS`` documents, so that a rule has a rate even
    where hardly any text gets its vote.
    """
    votes, counts = np.atleast_2d(votes), counts.astype(float)
    objects, agrees = votes == BAD, votes == GOOD
    rates = expected = np.broadcast_to(expected, (votes.shape[1], 2))
    strength, share_good = PRIOR_DOCUMENTS, 0.8
    posterior = np.zeros(len(votes))
    for _ in range(rounds):
        logs = objects @ np.log(rates) + agrees @ np.log(1 - rates) + np.log([share_good, 1 - share_good])
        renewed = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -700, 700)))
        if np.abs(renewed - posterior).max() < 1e-9:
            break
        posterior = renewed
        weights = np.stack([posterior, 1 - posterior]) * counts
        share_good = (weights[0].sum() + 0.8 * strength) / (counts.sum() + strength)
        against, cast = weights @ objects, weights @ (objects | agrees)
        rates = ((against + strength * expected.T) / (cast + strength)).T
    return posterior


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """Statistics, ``quality`` (posterior probability) and the verdict for each document.

    ``base_failed`` marks texts of under 50 words or with over half their words
    in repeated windows; ``kept`` is false for those, else ``quality >=
    threshold``. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    votes = F.array(*(rule().alias(name) for name, rule in RULES.items()))
    measured = (text_statistics(docs, id_col, text_col)
                .withColumn("votes", F.array_join(votes.cast("array<string>"), ""))
                .checkpoint())
    patterns = measured.groupBy("votes").count().collect()  # at most 3 ** rules rows
    if patterns:
        posterior = fit_votes(np.array([[int(v) for v in row[0]] for row in patterns]),
                              np.array([row[1] for row in patterns]), expected=expected_objections())
        known = [(row[0], float(p)) for row, p in zip(patterns, posterior, strict=True)]
    else:
        known = []
    table = docs.sparkSession.createDataFrame(known, "votes string, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(F.broadcast(table), "votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= threshold))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "quality", "votes"))
