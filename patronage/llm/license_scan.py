"""License notices in documents, by an exact set-similarity join with templates.

A text is read in overlapping blocks of words. A block matches a template when it
holds enough of the template's distinct words. The template words are put in order
of their frequency over all documents, rarest first. A matching block must then
hold a word of the template's short prefix, must have enough distinct words, and
must have its first common word early enough; only blocks that pass these three
filters are compared word by word, and no match can be lost. Licenses of one family
differ in a word or two, so a template can also name runs of words that must stand in
the block as they are.

Short phrases that settle a license on their own are found as consecutive words.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import map_texts
from patronage.llm.words import ALPHANUMERIC, Words, hash_words

#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices as their licenses word them. Words in brackets must all be there, side by side: without
#: that, the few and common words of a short notice also turn up scattered over other texts.
TEMPLATES = {
    "Permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "[Released under the MIT License]": "mit",
    "Licensed under the [Apache License Version 2 0]": "apache-2",
    "Licensed under [CC BY NC 4 0]": "cc-by-nc",
    "[Creative Commons Attribution NonCommercial 4 0 International] License": "cc-by-nc",
    "[Creative Commons Attribution NonCommercial 3 0 Unported] License": "cc-by-nc",
    "[Creative Commons Attribution ShareAlike 4 0 International] License": "cc-by-sa",
    "[Creative Commons Attribution ShareAlike 3 0 Unported] License": "cc-by-sa",
    "This work is licensed under the [GNU General Public License] [version 3]": "gpl-3",
    "This work is licensed under the [GNU General Public License] [version 2]": "gpl-2",
    "[GNU General Public License] as published by the Free Software Foundation either [version 3]": "gpl-3",
    "[GNU General Public License] as published by the Free Software Foundation either [version 2]": "gpl-2",
    "GNU [Lesser] General Public License as published by the Free Software Foundation": "lgpl",
    "GNU [Library] General Public License as published by the Free Software Foundation": "lgpl",
    "Redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the [Mozilla Public License] v 2 0": "mpl-2",
}
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9
#: Words from one block to the next, at least; a block has twice as many. Longer templates have longer blocks.
BLOCK_WORDS = 32
_bracketed = re.compile(r"\[([^]]*)\]").findall


class _Template:
    """A template's distinct words, rarest first, and the bounds that follow from its size."""

    def __init__(self, text: str, label: str, counts: dict[int, int]):
        ordered = hash_words(text.encode().split(), ALPHANUMERIC).tolist()
        hashes = set(ordered)
        # Every occurrence lies whole in a block, even with a tenth of other words in between.
        self.step = max(BLOCK_WORDS, int(np.ceil(len(ordered) / CONTAINMENT)))
        self.required = [hash_words(run.encode().split(), ALPHANUMERIC).tolist() for run in _bracketed(text)]
        self.label = label
        self.words = sorted(hashes, key=lambda word: (counts.get(word, 0), word))
        self.needed = int(np.ceil(CONTAINMENT * len(self.words) - 1e-9))
        self.prefix = self.words[:len(self.words) - self.needed + 1]

    def containment(self, block: set[int], words: list[int]) -> float:
        """The share of words in the block, or 0 if it is no match. ``words``: the block in order."""
        if len(block) < self.needed:
            return 0.0
        first = next((k for k, word in enumerate(self.words) if word in block), len(self.words))
        if len(self.words) - first < self.needed:
            return 0.0
        found = sum(word in block for word in self.words)
        if found < self.needed or not all(_holds(words, run) for run in self.required):
            return 0.0
        return found / len(self.words)


def _holds(words: list[int], run: list[int]) -> bool:
    return any(words[k:k + len(run)] == run for k in range(len(words) - len(run) + 1))


def template_word_counts(docs: DataFrame, templates: dict[str, str], id_col: str = "doc_id",
                         text_col: str = "text") -> dict[int, int]:
    """How often each template word occurs in all documents, by word hash."""
    vocabulary = np.unique(hash_words(" ".join(templates).encode().split(), ALPHANUMERIC))

    def count(texts: list[bytes | None]) -> dict[str, list]:
        hashes = Words(texts, ALPHANUMERIC).hashes
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        totals = np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        return {"counts": [totals.tolist(), *[None] * (len(texts) - 1)]}

    counted = map_texts(docs, lambda: count, "counts array<long>", id_col, text_col, binary=True)
    rows = (counted.where("counts is not null").select(F.posexplode("counts").alias("word", "count"))
            .groupBy("word").agg(F.sum("count")).collect())
    return {int(vocabulary[row[0]]): row[1] for row in rows}


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every whole text.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for
    places where a phrase stands (how many, the smallest and largest first word,
    the labels); ``labels`` adds those of matching templates; ``score`` is the
    highest containment of a matching template, or 1 where a phrase stands. Labels
    are distinct, sorted and comma-joined. NULL and empty texts have none. See
    ``TEMPLATES`` for brackets in templates.
    """
    templates, phrases = templates or TEMPLATES, phrases or PHRASES
    counts = template_word_counts(docs, templates, id_col, text_col)
    wanted = [_Template(text, label, counts) for text, label in templates.items()]
    by_step = {template.step: [x for x in wanted if x.step == template.step] for template in wanted}
    prefixes = {step: np.unique(np.array([word for template in group for word in template.prefix], dtype=np.uint64))
                for step, group in by_step.items()}
    spoken = [(hash_words(text.encode().split(), ALPHANUMERIC), label) for text, label in phrases.items()]

    def scan(texts: list[bytes | None]) -> dict[str, list]:
        words = Words(texts, ALPHANUMERIC)
        hashes, bounds = words.hashes, words.bounds
        places: list[list[int]] = [[] for _ in texts]
        base: list[set[str]] = [set() for _ in texts]
        for phrase, label in spoken:
            at = np.flatnonzero(hashes == phrase[0])
            for k in range(1, len(phrase)):
                at = at[at + k < len(hashes)]
                at = at[hashes[at + k] == phrase[k]]
            owner = np.searchsorted(bounds, at, "right") - 1
            inside = at + len(phrase) <= bounds[owner + 1]
            for text, start in zip(owner[inside].tolist(), at[inside].tolist(), strict=True):
                places[text].append(start - int(bounds[text]))
                base[text].add(label)
        labels = [set(x) for x in base]
        scores = [1.0 if x else 0.0 for x in base]
        for step, prefix in prefixes.items():
            slot = np.minimum(np.searchsorted(prefix, hashes), len(prefix) - 1)
            at = np.flatnonzero(prefix[slot] == hashes)
            owner = np.searchsorted(bounds, at, "right") - 1
            half = (at - bounds[owner]) // step
            for text, number in {*zip(owner.tolist(), half.tolist(), strict=True),
                                 *zip(owner.tolist(), (half - 1).tolist(), strict=True)}:
                start = int(bounds[text]) + max(0, number) * step
                ordered = hashes[start:min(start + 2 * step, int(bounds[text + 1]))].tolist()
                block = set(ordered)
                for template in by_step[step]:
                    share = template.containment(block, ordered)
                    if share:
                        labels[text].add(template.label)
                        scores[text] = max(scores[text], share)
        return {"n_words": np.diff(bounds), "n_base": [len(x) for x in places],
                "first_word": [min(x, default=None) for x in places],
                "last_word": [max(x, default=None) for x in places],
                "base_labels": [",".join(sorted(x)) for x in base],
                "labels": [",".join(sorted(x)) for x in labels], "score": scores}

    return map_texts(docs, lambda: scan, "n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double", id_col, text_col, binary=True)
