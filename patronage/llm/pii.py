"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strings in a settled format are always reported. Looser look-alikes (phone numbers
without a country code, spelled-out addresses) are judged by weak supervision: labelers that look at the shape, at gazetteers and
at the words before a string vote for or against it. Expectation-maximisation over
the votes on all strings of the corpus estimates how reliable each labeler is; the
resulting probabilities train a small classifier that decides on each string.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import map_texts, slices

KINDS = ("email", "ip", "card", "phone")
_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_digits = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_local_phone = re.compile(r"\(?\b[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b")
_spelled = re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,4}\b")

#: Words that tend to stand before personal data of a kind, and before other numbers.
CONTEXT = {"email": {"mail", "email", "contact", "write"}, "ip": {"ip", "address", "host"},
           "card": {"card", "visa", "mastercard", "credit", "debit", "payment"},
           "phone": {"phone", "call", "tel", "telephone", "mobile", "fax", "contact"}}
OTHER_CONTEXT = {"version", "isbn", "order", "invoice", "section", "page", "id", "figure", "serial", "part"}
#: First digits of the card issuers in use, and common top-level domains.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "35", "36", "38")
DOMAINS = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "eu"}


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for k, digit in enumerate(map(int, reversed(digits))):
        total += digit if k % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, @ and a dotted domain, in one pass over the @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _local:
            start -= 1
        match = _domain.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def _digits_of(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def settled_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of strings in a settled format, by kind and start."""
    spans = [(0, *span) for span in _emails(text)] if "@" in text else []
    for match in _ip.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255
               for part in (part.lstrip("0") or "0" for part in match.group().split("."))):
            spans.append((1, *match.span()))
    for match in _digits.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _digits_of(match.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *match.span()))
    if "+" in text:
        spans += [(3, *match.span()) for match in _phone.finditer(text) if 9 <= len(_digits_of(match.group())) <= 15]
    return spans


def loose_spans(text: str, settled: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of look-alikes that overlap no settled span nor each other.

    Spelled-out addresses and phone numbers without country code. A card number
    without a valid check digit is none, so cards have no look-alikes.
    """
    found = [(0, *match.span()) for match in _spelled.finditer(text)] if "at)" in text or "at]" in text else []
    found += [(3, *match.span()) for match in _local_phone.finditer(text)]
    taken = sorted((start, end) for _, start, end in settled)
    reach = list(accumulate((end for _, end in taken), max))
    kept, free_from = [], 0
    for kind, start, end in sorted(found, key=lambda span: (span[1], -span[2])):
        before = bisect_left(taken, (end,))  # settled spans that begin before this one ends
        if start >= free_from and (not before or reach[before - 1] <= start):
            kept.append((kind, start, end))
            free_from = end
    return kept


def votes(text: str, kind: int, start: int, end: int) -> str:
    """The labelers' votes on a string: the kind, then + (personal), - (not) or 0 (no opinion) each.

    Labelers: format, gazetteer, words before it, characters around it.
    """
    found, name = text[start:end], KINDS[kind]
    digits = _digits_of(found)
    if name == "email":
        shape, listed = "@" in found, re.split(r"\W+", found.lower().rstrip(")]"))[-1] in DOMAINS
    elif name == "ip":
        shape, listed = True, not found.startswith(("0.", "127.", "255."))
    elif name == "card":
        shape, listed = luhn(digits), digits.startswith(ISSUERS) and len(digits) in (15, 16)
    else:
        shape, listed = found.startswith("+") or "(" in found, digits[-10:-9] not in ("0", "1")
    before = re.findall(r"[a-z]+", text[max(0, start - 40):start].lower())[-4:]
    context = "+" if CONTEXT[name].intersection(before) else "-" if OTHER_CONTEXT.intersection(before) else "0"
    joined = (start > 0 and (text[start - 1].isalnum() or text[start - 1] in "-_/#.")) or text[end:end + 1].isalnum()
    return f"{kind}{'+' if shape else '-'}{'+' if listed else '-'}{context}{'-' if joined else '0'}"


def fit_votes(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that strings with given votes are personal data.

    Every labeler has one reliability, the chance that a vote of it is right. It
    starts at 0.8 and is re-estimated from all strings with that belief worth a
    tenth of them; a logistic classifier on kind and votes then learns from the
    estimated probabilities.
    """
    if not counts:
        return {}
    patterns = list(counts)
    weight = np.array([counts[pattern] for pattern in patterns], dtype=float)
    cast = np.array([["-0+".index(vote) - 1 for vote in pattern[1:]] for pattern in patterns])
    reliability, share, belief = np.full(cast.shape[1], 0.8), 0.5, 0.1 * weight.sum() + 1
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + cast @ np.log(reliability / (1 - reliability))
        personal = 1 / (1 + np.exp(-odds))
        right = np.where(cast > 0, personal[:, None], 1 - personal[:, None]) * (cast != 0) * weight[:, None]
        reliability = (right.sum(axis=0) + 0.8 * belief) / (((cast != 0) * weight[:, None]).sum(axis=0) + belief)
        reliability = np.clip(reliability, 0.5, 0.99)
        share = np.clip((personal @ weight + 0.5 * belief) / (weight.sum() + belief), 0.05, 0.95)
    kinds = np.array([[pattern[0] == str(kind) for kind in range(len(KINDS))] for pattern in patterns], dtype=float)
    features = np.hstack([kinds, cast])
    weights, scale = np.zeros(features.shape[1]), weight / weight.sum()
    for _ in range(2000):
        fitted = 1 / (1 + np.exp(-features @ weights))
        weights += features.T @ (scale * (personal - fitted)) - 1e-4 * weights
    return dict(zip(patterns, (1 / (1 + np.exp(-features @ weights))).tolist(), strict=True))


class SpanClassifier:
    """Finds spans in texts: settled ones always, look-alikes by their probability."""

    def __init__(self, probabilities: dict[str, float], threshold: float = 0.5):
        self.accepted = {pattern for pattern, chance in probabilities.items() if chance >= threshold}

    def spans(self, text: str | None) -> tuple[list, list]:
        """(settled spans, all spans), each by kind and start."""
        settled = settled_spans(text or "")
        added = [span for span in loose_spans(text or "", settled) if votes(text, *span) in self.accepted]
        return settled, sorted(settled + added)

    def redact(self, text: str | None) -> str | None:
        """The text with every span replaced by its kind in brackets; of overlapping spans one mark stays."""
        if not text:
            return text
        parts, done = [], 0
        for kind, start, end in sorted(self.spans(text)[1], key=lambda span: (span[1], -span[2])):
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def fit_span_classifier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SpanClassifier:
    """Learn from the votes on all strings of all documents; only their counts reach the driver."""
    def count(texts: list[str | None]) -> dict[str, list]:
        seen: Counter[str] = Counter()
        for text in texts:
            if text:
                settled = settled_spans(text)
                seen.update(votes(text, *span) for span in settled + loose_spans(text, settled))
        return {"seen": [list(seen.items()), *[None] * (len(texts) - 1)]}

    rows = (map_texts(docs, lambda: count, "seen map<string, long>", id_col, text_col)
            .select(F.explode("seen").alias("votes", "count")).groupBy("votes").agg(F.sum("count")).collect())
    return SpanClassifier(fit_votes({row[0]: row[1] for row in sorted(rows)}))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``settled`` and ``spans`` of every whole text, as arrays of "kind:start:end".

    Positions count code points, ends are exclusive; spans come by kind, then
    start. NULL and empty texts have none.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_span_classifier(docs, id_col, text_col))

    def find(texts: list[str | None]) -> dict[str, list]:
        found = [model.value.spans(text) for text in texts]
        named = [[[f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans] for spans in pair] for pair in found]
        return {"settled": [pair[0] for pair in named], "spans": [pair[1] for pair in named]}

    return map_texts(docs, lambda: find, "settled array<string>, spans array<string>", id_col, text_col)


def redacted(model: SpanClassifier, text: Column) -> Column:
    """A text column with personal data replaced by marks such as ``[email]``."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        parts = [pa.array([text and model.redact(text) for text in texts[start:end].to_pylist()], pa.string())
                 for start, end in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return redact(text)
