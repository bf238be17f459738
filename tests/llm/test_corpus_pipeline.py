"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm.tokenizer_files import tokenizer_path


def invented_texts(count):
    rng = random.Random(8)
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(count)]


def test_only_copies_are_dropped_where_ids_repeat_or_lack(spark):
    a, b, c, d, e = invented_texts(5)
    rows = [(1, a), (7, a), (7, b), (7, c), (7, c), (None, d), (None, d), (None, b), (None, e), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(row) for row in corpus_pipeline.distinct_texts(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, a), (7, b), (7, c), (None, d), (None, e), (9, None), (9, "")], key=str)


def test_texts_with_a_common_passage_are_no_copies(spark):
    passage, *texts = invented_texts(301)
    docs = spark.createDataFrame([(5, f"{text} {passage[:60]}") for text in texts], "doc_id long, text string").coalesce(1)
    assert corpus_pipeline.distinct_texts(spark, docs, "").count() == 300


def test_texts_with_letters_stay_if_no_language_is_known(spark):
    texts = [*invented_texts(3), None, "12 !"]
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1, 2]


def write_corpus(spark, folder, texts, passage):
    """Invented documents with a surplus column, and a benchmark of one passage and odd items."""
    rows = [(k, text, "en", len(text or ""), "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, n_words string")
    docs.write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([("a", passage), ("b", None), (None, "")], "item_id string, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    a, b, c = invented_texts(3)
    docs = write_corpus(spark, tmp_path, [a, f"{b} {c[:60]} {b}", None, "", a], c[:60])
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 3, 4]
    assert corpus_pipeline.without_benchmarks(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_personal_data_is_replaced_in_all_documents(spark, tmp_path):
    docs = write_corpus(spark, tmp_path, ["write to ann@example.org now", None, "", "plain"], "")  # invented address
    rows = corpus_pipeline.without_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        ("write to [email] now", 20), (None, None), ("", 0), ("plain", 5)]
    assert corpus_pipeline.without_personal_data(spark, docs.limit(0), "").count() == 0


def test_the_whole_run_keeps_clean_texts_and_encodes_them(spark, tmp_path):
    *clean, copied, passage = invented_texts(8)
    texts = [*clean, copied, copied, f"{clean[0][:100]} {passage}", None, "12 !"]
    write_corpus(spark, tmp_path, texts, passage)
    found = {row.doc_id: np.frombuffer(row.ids, np.uint32).tolist()
             for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    assert found == {k: library.encode(text, add_special_tokens=False).ids
                     for k, text in enumerate([*clean, copied])}
