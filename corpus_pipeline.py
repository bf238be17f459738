"""Preparing a text corpus for training: five stages over the table ``documents``.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result as Parquet to the shared checkpoint folder and reads it back, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import bpe, decontamination, jaccard_join, language_id, pii
from patronage.llm.id_filter import may_hold
from patronage.llm.texts import read_table, text_test
from patronage.llm.tokenizer_files import tokenizer_path
from patronage.session import checkpoint_dir

#: Texts whose main language is less certain than this are rejected, however small its share.
LEAST_CERTAINTY = 0.2


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a recognisable language; texts that are NULL or have no letter go.

    If no document tells its language, there is none to recognise and all texts with letters stay.
    """
    model = spark.sparkContext.broadcast(language_id.LanguageModel(language_id.language_sample(docs)))

    def recognised(texts: list[str | None]) -> list[bool]:
        if not model.value.names:
            return [bool(language_id.words_of(text)) for text in texts]
        found = model.value.label(texts)
        return [lang != language_id.UNDETERMINED and certainty >= LEAST_CERTAINTY
                for lang, certainty in zip(found["lang_pred"], found["certainty"], strict=True)]

    return docs.where(text_test(recognised, F.col("text")))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be missing:
    only copies go. A row without an id stays only if no copy of it has one.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    numbered = spark.read.parquet(path)  # written, so that a row keeps its number whenever it is read
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = jaccard_join.near_duplicate_groups(
        numbered.select(place.alias("place"), F.col("doc.text").alias("text")), id_col="place")
    surplus = groups.where("place.row != component_id.row").select("place.row").checkpoint()
    uncertain = may_hold(surplus, "row")(F.col("row"))  # most texts need not be shuffled for the join
    checked = numbered.where(uncertain).join(surplus, "row", "left_anti")
    return numbered.where(~uncertain).select("doc.*").union(checked.select("doc.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; texts that are NULL or without words stay."""
    search = decontamination.benchmark_search(read_table(spark, source_dir, "benchmark"))

    def clean(texts: list[str | None]) -> list[bool]:
        return (search([text and text.encode() for text in texts])["n_hit"] == 0).tolist()

    return docs.where(text_test(clean, F.col("text")))


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by marks and ``n_chars`` brought up to date.

    NULL and empty texts stay as they are.
    """
    text = pii.redacted(pii.fit_span_classifier(docs), F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers.

    NULL and empty texts have none.
    """
    return bpe.encode_texts(docs, tokenizer_path("word_bpe_49k.json"), decode=False)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", distinct_texts),
    ("benchmark decontamination", without_benchmarks),
    ("personal data redaction", without_personal_data),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder and return the last one's result."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
