"""Languages of texts, span by span.

Words are runs of letters. The script of a word narrows down the languages it can
belong to; character trigram models then score it for each of them. A Viterbi pass
over the words of a text finds the best sequence of languages when every switch
costs a penalty, which labels the spans of mixed-language text and keeps single
borrowed words from splitting a text.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import learnable, map_texts

#: Texts learned from, per language (expected number), and the characters read of each.
SAMPLE_TEXTS = 500
SAMPLE_SIZE = 20_000
#: Cost of a change of language between two words, in nats.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that at least this share of its words uses.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"
_TABLE = 1 << 16
_SMOOTHING = 0.05
_letters = re.compile(r"[^\W\d_]+").findall

#: First code points of ranges and the script of their letters.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other")]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_NUMBERS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    return _letters(unicodedata.normalize("NFC", text).lower()) if text else []


class _Trigrams:
    """Hashed character trigrams of a list of words, with the script of each word."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer(f"  {'  '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(lengths + 2) - lengths - 2
        first, second, third = codes[:-2], codes[1:-1], codes[2:]
        pair = first * np.uint32(2654435761) + second * np.uint32(40503)
        self.pair = (pair ^ (pair >> np.uint32(15))) % np.uint32(_TABLE)
        triple = (pair + third) * np.uint32(2246822519)
        self.triple = (triple ^ (triple >> np.uint32(15))) % np.uint32(_TABLE)
        self.script = _NUMBERS[np.searchsorted(_STARTS, codes[self.starts + 2], "right") - 1]


class LanguageModel:
    """Trigram tables for each language; picklable, half a megabyte per language."""

    def __init__(self, sample: dict[str, list[str]]):
        """``sample``: texts of each language. Languages whose texts have no words are left out."""
        words = {name: [word for text in texts for word in words_of(text)] for name, texts in sample.items()}
        self.names = sorted(name for name in words if words[name])
        count = len(self.names)
        self.triples = np.zeros((_TABLE, count), dtype=np.float32)
        self.pairs = np.zeros((_TABLE, count), dtype=np.float32)
        self.scripts = np.zeros((len(SCRIPTS), count), dtype=bool)
        for k, name in enumerate(self.names):
            grams = _Trigrams(words[name])
            self.triples[:, k] = np.log(np.bincount(grams.triple, minlength=_TABLE) + _SMOOTHING)
            self.pairs[:, k] = np.log(np.bincount(grams.pair, minlength=_TABLE) + 40 * _SMOOTHING)
            used = np.bincount(grams.script, minlength=len(SCRIPTS)) / len(words[name])
            self.scripts[:, k] = used >= SCRIPT_SHARE

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, relative to its best one.

        A language that doesn't use the word's script scores far below the others;
        a word whose script no language uses scores zero in all.
        """
        grams = _Trigrams(words)
        scores = np.add.reduceat(self.triples[grams.triple] - self.pairs[grams.pair], grams.starts, axis=0)
        allowed = self.scripts[grams.script]
        scores = np.where(allowed, scores, -np.inf)
        best = scores.max(axis=1, keepdims=True)
        relative = np.where(allowed, scores - np.where(np.isfinite(best), best, 0), -40.0)
        return np.where(allowed.any(axis=1, keepdims=True), np.maximum(relative, -40.0), 0.0)

    def label(self, texts: list[str | None]) -> dict[str, list]:
        """``lang_pred``, ``score`` and ``spans`` (language, first word, number of words) of each text.

        ``score`` is the share of the main language times ``certainty``, the
        probability that the words given to it are in that language.
        """
        index: dict[str, int] = {}
        found = [[index.setdefault(word, len(index)) for word in words_of(text)] for text in texts]
        if not index or not self.names:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts),
                    "certainty": [0.0] * len(texts), "spans": [[] for _ in texts]}
        scores = self.word_scores(list(index))
        sizes = np.fromiter(map(len, index), np.int64, len(index))
        order = sorted(range(len(texts)), key=lambda k: -len(found[k]))
        filled = [k for k in order if found[k]]
        paths = best_paths([np.array(found[k]) for k in filled], scores, SWITCH_PENALTY)
        out = {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts),
               "certainty": [0.0] * len(texts), "spans": [[] for _ in texts]}
        for k, path in zip(filled, paths, strict=True):
            words = np.array(found[k])
            letters = np.bincount(path, weights=sizes[words], minlength=len(self.names))
            winner = int(letters.argmax())
            total = scores[words[path == winner]].sum(axis=0)
            certainty = 1 / np.exp(np.clip(total - total[winner], -50, 50)).sum()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [len(path)])).tolist()
            out["lang_pred"][k] = self.names[winner]
            out["certainty"][k] = float(certainty)
            out["score"][k] = float(letters[winner] / letters.sum() * certainty)
            out["spans"][k] = [{"lang": self.names[path[a]], "first_word": a, "n_words": b - a}
                               for a, b in zip(cuts, cuts[1:])]
        return out


def best_paths(texts: list[np.ndarray], scores: np.ndarray, penalty: float) -> list[np.ndarray]:
    """The best language of every word, for texts (word numbers) sorted from long to short.

    All texts advance by one word at a time. After each word only the best
    language so far matters to a switch, so a step costs one pass over the scores.
    """
    lengths = np.array([len(text) for text in texts])
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    words = np.concatenate(texts)
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max() + 1), "right")
    stays = np.ones((len(words), scores.shape[1]), dtype=bool)
    leaders = np.zeros(len(words), dtype=np.int16)  # the best language before each word
    state = scores[words[bounds[:-1]]]
    final = np.zeros(len(texts), dtype=np.int64)
    for step in range(1, len(active) + 1):
        going = active[step] if step < len(active) else 0
        final[going:len(state)] = state[going:].argmax(axis=1)
        if not going:
            break
        state = state[:going]
        at = bounds[:going] + step
        leader = state.argmax(axis=1)
        switched = state[np.arange(going), leader][:, None] - penalty
        stays[at] = state >= switched
        leaders[at] = leader
        state = np.maximum(state, switched) + scores[words[at]]
    path = np.empty(len(words), dtype=np.int64)
    current = final
    for step in range(len(active) - 1, -1, -1):
        going = active[step]
        at = bounds[:going] + step
        path[at] = current[:going]
        stay = stays[at, current[:going]]
        current[:going] = np.where(stay, current[:going], leaders[at])
    return np.split(path, bounds[1:-1])


def language_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    texts: int = SAMPLE_TEXTS) -> dict[str, list[str]]:
    """About ``texts`` texts of each language, chosen by a hash of their id.

    Held-out documents and rows without id or language are left out; of long texts
    the sample holds the first ``SAMPLE_SIZE`` characters from the first letter on.
    """
    known = (docs.where(learnable(id_col) & F.col(lang_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                     F.col(lang_col).cast("string").alias("lang")))
    shares = known.groupBy("lang").count().select("lang", (F.lit(texts * 1_000_000) / F.col("count")).alias("share"))
    start = F.substring(F.regexp_replace("text", r"^\P{L}++", ""), 1, SAMPLE_SIZE)
    rows = (known.join(F.broadcast(shares), "lang")
            .where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share"))
            .where("text is not null").select("lang", start).collect())
    sample: dict[str, list[str]] = {}
    for lang, text in rows:
        sample.setdefault(lang, []).append(text)
    return sample


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", model: LanguageModel | None = None) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1) and ``spans`` for every whole text.

    Without a ``model``, one is fitted on a sample of the documents themselves.
    Texts that are NULL or have no letter are ``und`` with score 0 and no spans.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(
        model or LanguageModel(language_sample(docs, id_col, text_col, lang_col)))
    return map_texts(docs, lambda: fitted.value.label,
                     "lang_pred string, score double, "
                     "spans array<struct<lang: string, first_word: long, n_words: long>>", id_col, text_col)
