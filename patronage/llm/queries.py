"""The text operators applied to whole tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
    source_mixing,
    token_alignment,
    token_counts,
)
from patronage.llm.texts import held_out, read_table
from patronage.llm.tokenizer_files import tokenizer_path


def rule_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics, posterior quality and verdict of every document."""
    return quality_rules.judge_quality(read_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and items that every document shares with the benchmark."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return decontamination.contamination_report(found)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return jaccard_join.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document under the byte-level tokenizer."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"),
                                     tokenizer_path("byte_bpe_50k.json"))


def document_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.encode_texts(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def compression_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents not held out."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    return (compression_quality.score_quality(docs, labels)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language, certainty and language spans of every document."""
    return (language_id.identify_languages(read_table(spark, source_dir, "documents"))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = pii.find_personal_data(read_table(spark, source_dir, "documents"))
    kinds = F.transform("settled", lambda span: F.substring_index(span, ":", 1))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join("settled", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, source_dir, "pages")
    return html_extraction.extract_main_text(pages, keep=["url"]).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def token_alignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of the byte-level and of the piece tokenizer lie over each other."""
    return token_alignment.align_tokens(read_table(spark, source_dir, "documents"),
                                        tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix of sources with target weights."""
    return source_mixing.mix_sources(read_table(spark, source_dir, "documents"))
