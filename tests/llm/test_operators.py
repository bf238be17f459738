"""The text operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.llm import (
    bpe,
    compression_quality,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    license_scan,
    pii,
    quality_rules,
    token_counts,
)
from patronage.llm.id_filter import may_hold
from patronage.llm.texts import learnable
from patronage.llm.tokenizer_files import tokenizer_path

# Invented texts: nothing, blanks, one word, repeats, symbols, odd characters, a very long word and text.
ODD = [None, "", " \n\t ", "word", "word", "a b c a b c a b c\na b c\na b c", "### $$ | <x>", "Ünïcödé ΑΣ 漢字 \u0000 x",
       "x" * 70_000, " ".join(str(k) for k in range(30_000)), "a b c\x1fd"]


def table(spark, texts):
    """Documents with ids, an id that is NULL, a repeated id, and columns named like results."""
    rows = [(None if k == 3 else min(k, len(texts) - 2), text, 7, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, score string")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_rule_statistics_and_verdicts(spark):
    rows = quality_rules.judge_quality(table(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    got = Counter((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.kept) for r in rows)
    assert got[(15, 15, 0, 1, 15, False)] == 1  # every window of the repeated text recurs
    assert got[(0, 0, 0, 0, 0, False)] == 3
    assert quality_rules.judge_quality(table(spark, ODD).limit(0)).count() == 0


def test_votes_separate_good_from_bad():
    votes, counts = np.array([[1, 1, 1], [2, 1, 1], [2, 2, 1], [0, 0, 0]]), np.array([900, 40, 60, 5])
    good = quality_rules.fit_votes(votes, counts)
    assert good[0] > 0.9 > good[3] > 0.5 > good[1] > good[2]


def test_a_rule_that_objects_at_random_loses_its_weight():
    rng = np.random.default_rng(3)
    bad = rng.random(50_000) < 0.1
    sound = [np.where(rng.random(len(bad)) < np.where(bad, 0.9, 0.01), 2, 1) for _ in range(3)]
    votes = np.stack([*sound, np.where(rng.random(len(bad)) < 0.4, 2, 1)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    good = dict(zip(map(tuple, patterns.tolist()), quality_rules.fit_votes(patterns, counts), strict=True))
    assert good[1, 1, 1, 2] > 0.99 and good[2, 2, 1, 1] < 0.05  # only the sound rules count
    few = dict(zip(map(tuple, patterns.tolist()), quality_rules.fit_votes(patterns, counts / 1e4), strict=True))
    assert few[1, 1, 1, 2] < good[1, 1, 1, 2]  # five documents leave the expectation as it was


def test_rule_statistics_equal_brute_force(spark):
    rng = random.Random(12)
    # Invented texts of few words, marks and line ends, so that lines and windows recur.
    parts = ["a", "Bé", "c.", "##", "|", "...", "x!?", "漢", "\n", "\n\n", "\t", "D-E"]
    texts = [*ODD[:8], *(" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(80))]

    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        places = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        mark = r"[^\x20\x09-\x0DA-Za-z0-9\x80-\U0010FFFF]"
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(places), len(lines), len(re.findall("[A-Z]", text or "")),
                sum(re.fullmatch(f"{mark}+", word) is not None for word in words), len(re.findall(f"{mark}{{2,}}", text or "")))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: tuple(row)[1:] for row in quality_rules.text_statistics(docs).collect()}
    assert found == {k: count(text) for k, text in enumerate(texts)}


def test_four_approvals_outvote_repetition_but_not_symbols(spark):
    rng = random.Random(5)
    # Invented texts: plain ones, one with a refrain, one full of markup.
    plain = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(60)]
    refrain = " ".join([plain[0], *plain[1].split()[:12], *plain[1].split()[:12]])
    texts = [*plain, refrain, plain[2] + " " + "#" * 12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.votes, row.kept) for row in quality_rules.judge_quality(docs).collect()}
    assert found[60] == ("1121111", True)
    assert found[61] == ("2111111", False)
    assert all(found[k] == ("1111111", True) for k in range(60))


@pytest.mark.parametrize("tile", [20_000, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile)
    rng = random.Random(4)
    base = [[rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(60)] for _ in range(6)]
    texts = list(ODD)
    for words in base:
        for _ in range(12):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(60)] = "changed"
            texts.append(" ".join(changed))
    docs = table(spark, texts)
    ids = [row.doc_id for row in docs.collect()]
    sets, root = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            root = [root[a] if r == root[b] else r for r in root]
    smallest = {r: min((i for i, x in zip(ids, root, strict=True) if x == r and i is not None), default=None) for r in root}
    want = Counter((i, len(s), smallest[r]) for i, s, r in zip(ids, sets, root, strict=True))
    assert Counter(map(tuple, jaccard_join.near_duplicate_groups(docs).collect())) == want
    assert jaccard_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(2)
    items = [" ".join(rng.choice("abcd") for _ in range(n)) for n in (30, 12, 3, 0)]
    texts = [*ODD, *[" ".join(rng.choice("ABcd") for _ in range(200)) for _ in range(20)], f"x, {items[0]}! y", items[1]]
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[1]), (9, None)], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(table(spark, texts), benchmark).collect()
    want = Counter()
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, found = set(), set()
        for item, passage in enumerate(items):
            part = passage.split()
            size = min(10, len(part))
            windows = {tuple(part[k:k + size]) for k in range(len(part) - size + 1)} if part else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        want[(len(words), len(hit), tuple(sorted(found)))] += 1
    assert Counter((r.n_words, r.n_hit, tuple(r["items"])) for r in rows) == want
    assert all(r.n_hit == 0 for r in decontamination.find_benchmark_passages(table(spark, texts), benchmark.limit(0)).collect())


def test_tokens_equal_the_library(spark):
    special = [*ODD, "hello <|endoftext|> x<|startoftext|>Y", "don't  we'll\n\n I'M"]
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = Counter()
    for text in special:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[(np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))] += 1
    rows = bpe.encode_texts(table(spark, special), tokenizer_path("word_bpe_49k.json")).collect()
    assert Counter((bytes(r.ids), r.decoded) for r in rows) == want
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counted = token_counts.count_tokens(table(spark, special), tokenizer_path("byte_bpe_50k.json")).collect()
    assert sorted(r.n_tokens for r in counted) == sorted(len(library.encode(x or "").ids) for x in special)


def test_byte_level_encoding_round_trips():
    codec = bpe.worker_codec(open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8").read())
    assert all(codec.decode(codec.encode(text)) == text for text in ODD if text)


# Invented words of two languages and two scripts.
WORDS = {"aa": "thing other with that there", "bb": "zwik vrok zork kwiz rikov", "cc": "слово другое очень много здесь"}


def test_languages_and_spans(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(WORDS[lang].split(), k=40)), lang) for k, lang in enumerate(sorted(WORDS) * 30)]
    mixed = f"{WORDS['aa']} {WORDS['aa']} {WORDS['bb']} {WORDS['bb']}"
    docs = spark.createDataFrame([*rows, (1000, mixed, None), (1001, None, "aa"), (1002, "12 !", "bb")],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert [(s.lang, s.n_words) for s in found[1000].spans] == [("aa", 10), ("bb", 10)]
    assert found[1001].lang_pred == found[1002].lang_pred == "und"
    assert {r.lang_pred for r in language_id.identify_languages(table(spark, ODD).selectExpr("*", "null lang")).collect()} == {"und"}


def test_languages_of_long_texts_are_learned(spark):
    rng = random.Random(6)
    rows = [(k, "1 " * 15_000 * (lang == "bb") + " ".join(rng.choices(WORDS[lang].split(), k=6000 if lang == "bb" else 40)), lang)
            for k, lang in enumerate(["aa", "bb"] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language_id.language_sample(docs)
    assert sample["bb"] and max(map(len, sample["bb"])) == language_id.SAMPLE_SIZE
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs).collect()} == {k: lang for k, _, lang in rows}


def test_quality_is_learned_from_long_texts(spark):
    rng = random.Random(7)
    kinds = ["### buy && now $$$ click ### free".split(), "the river runs slowly past the old stone bridge".split()]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(kinds[k % 2], k=6000)), k % 2) for k in range(40)],
                                 "doc_id long, text string, quality int")
    scored = compression_quality.score_quality(docs.drop("quality"), docs.drop("text")).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored)


def test_compression_scores_separate_held_out_texts(spark):
    rng = random.Random(3)
    kinds = ["### buy && now $$$ click ### free".split(), "the river runs slowly past the old stone bridge".split()]
    rows = [(k, " ".join(rng.choices(kinds[k % 2], k=60)), k % 2) for k in range(300)]
    docs = spark.createDataFrame([(k, text) for k, text, _ in rows] + [(999, None), (998, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, label) for k, _, label in rows] + [(5, None)], "doc_id long, quality int")
    scored = compression_quality.score_quality(docs, labels)
    scores = {r.doc_id: r.score for r in scored.where(~learnable()).collect()}
    assert scores and all((score >= 0.5) == bool(k % 2) for k, score in scores.items() if k < 300)
    assert all(0 <= r.score <= 1 for r in compression_quality.score_quality(docs, labels.limit(0)).collect())


def test_license_phrases_and_notices(spark):
    texts = [*ODD, "x Released UNDER the MIT License, under the mit license", "see CC-BY-NC 4.0",
             "This work is licensed under the GNU General Public License, version 3.", "the license of the work"]
    found = Counter((r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
                    for r in license_scan.scan_licenses(table(spark, texts)).collect())
    assert found == {(2, 2, 6, "mit", "mit"): 1, (1, 1, 1, "cc-by-nc", "cc-by-nc"): 1,
                     (0, None, None, "", "gpl-3"): 1, (0, None, None, "", ""): len(ODD) + 1}


def test_scattered_words_are_no_notice(spark):
    texts = {"The film was released under protest; the MIT professor lost his driving license.": "",
             "Licensed under Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "",
             "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
             "Released under the MIT license": "mit", "Licensed under the Apache License, Version 2.0": "apache-2",
             "The apache under version 2 0 of the act was licensed; a license": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: row.labels for row in license_scan.scan_licenses(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_notices_of_one_license_family_are_told_apart(spark):
    notice = ("you can redistribute it under the terms of the GNU {}General Public License as published by the "
              "Free Software Foundation{} version {} of the License, or (at your option) any later version.")
    texts = {notice.format("", ", either", 3): "gpl-3", notice.format("", "; either", 2): "gpl-2",
             notice.format("", ";", 2): "gpl-2", notice.format("Lesser ", "; either", "2.1"): "lgpl",
             notice.format("Lesser ", ", either", 3): "lgpl", notice.format("Library ", "; either", 2): "lgpl",
             "This work is licensed under the GNU General Public License, version 2": "gpl-2",
             "This work is licensed under the GNU General Public License (GPL), version 3": "gpl-3"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: row.labels for row in license_scan.scan_licenses(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_long_license_templates_match_wherever_they_stand(spark):
    whole, clause = (" ".join(f"{name}{k}" for k in range(size)) for name, size in (("term", 300), ("clause", 50)))
    docs = spark.createDataFrame([(k, f"{'x ' * k}{whole} y {'x ' * k}{clause} z") for k in range(0, 340, 17)],
                                 "doc_id int, text string")
    rows = license_scan.scan_licenses(docs, {whole: "long", clause: "middle"}).collect()
    assert {(row.labels, row.score) for row in rows} == {("long,middle", 1.0)}


def test_personal_data_is_found_and_redacted(spark):
    # Invented contact data and numbers.
    text = "mail a.b@c.example.com, ip 10.0.0.255 not 10.0.0.256, card 4242 4242 4242 4242, call +1 (555) 555-0100."
    rows = pii.find_personal_data(table(spark, [*ODD, text])).collect()
    spans = max((r.settled for r in rows), key=len)
    assert spans == ["email:5:22", "ip:27:37", "card:59:78", "phone:85:102"]
    assert sum(len(r.settled) > 0 for r in rows) == 1
    assert pii.SpanClassifier({}).redact(text).count("[") == 4


def test_phone_numbers_without_country_code(spark):
    # Invented numbers.
    texts = ["please call (555) 010-0123 today", "please call 555.010.0123 today", "please call 555-010-0123 today"]
    for text in texts:
        found = pii.loose_spans(text, pii.settled_spans(text))
        assert [(kind, text[start:end]) for kind, start, end in found] == [(3, text[12:-6])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = docs.select(pii.redacted(pii.fit_span_classifier(docs), F.col("text"))).collect()
    assert {row[0] for row in redacted} == {"please call [phone] today"}


def test_main_text_of_pages(spark):
    page = ('<head><title>T</title></head><nav><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav>'
            '<article><h1>A title</h1><p>Some  text &amp; more\nof it, long enough to matter.<p>Another one, with words.'
            '</article><div class="ad">Buy this now.</div><footer>&copy; someone</footer>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (2, "v", "")], "page_id long, url string, html string")
    rows = html_extraction.extract_main_text(pages, keep=["url"]).collect()
    assert sorted((r.page_id, r.text) for r in rows) == [
        (1, "A title\nSome text & more of it, long enough to matter.\nAnother one, with words."), (2, ""), (2, "")]
    assert html_extraction.main_texts(html_extraction.fit_page_model(), ["<div>" * 3000 + "deep"])


def test_id_filter_never_misses(spark):
    held = may_hold(spark.range(0, 100_000, 7), "id", bits=1 << 20)
    marked = {r.id for r in spark.range(2000).where(held(F.col("id"))).collect()}
    assert set(range(0, 2000, 7)) <= marked and len(marked) < 600
