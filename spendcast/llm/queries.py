"""Corpus queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.decontamination import find_contamination
from spendcast.llm.documents import text_key
from spendcast.llm.expressions import covered_length
from spendcast.llm.html_extraction import extract_main_text
from spendcast.llm.licenses import scan_licenses
from spendcast.llm.line_dedup import remove_repeated_chunks
from spendcast.llm.near_duplicates import near_duplicate_groups
from spendcast.llm.piece_coding import encode_documents
from spendcast.llm.quality import score_quality
from spendcast.llm.repeated_spans import remove_repeated_spans
from spendcast.llm.scratch import keep
from spendcast.llm.sharding import assign_shards
from spendcast.llm.token_counts import with_token_counts
from spendcast.llm.vocabulary import Vocabulary

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 40


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from `model_path`, defaulting to `MODEL_FILE` in `$TOKENIZER_DIR`."""
    return Vocabulary.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signal counts, filter flags and quality score."""
    scores_df, _ = score_quality(read_corpus_table(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scores_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, labels and highest template containment (0 if no match)."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _listed(F.col("mentions.label")).alias("base_labels"),
        _listed(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot. Shard row counts differ by at most one."""
    text_bytes = F.col("text").cast("binary")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.length(text_bytes), F.lit(0)).cast("long") + 16).alias("size"),
        F.coalesce(F.crc32(text_bytes), F.lit(0)).alias("text_crc32"),
    )
    return assign_shards(keep(manifest, "manifest"), num_shards).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4,096-token context window."""
    return with_token_counts(
        read_corpus_table(spark, data_dir), load_vocabulary(model_path)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the smallest id in its connected component at 85% similarity."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, percent=85
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return encode_and_verify(
        read_corpus_table(spark, data_dir), load_vocabulary(model_path)
    )


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids`, the decoded text's SHA-256 and a hash-based round-trip check."""
    decoded_df = encode_documents(
        docs, vocabulary, decode_again=True
    ).withColumnRenamed("decoded", "text")
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("text", 256).alias("decoded_sha256"),
        (text_key() == F.col("text_key")).alias("round_trip"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes and return per-document removal counts and the remaining bytes' SHA-256."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in characters."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus and return each document's remaining text and removed lines."""
    deduplicated_df = remove_repeated_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a SHA-256 of the matched item ids."""
    hits_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        covered_length(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_listed(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.size("spans") > 0).alias("contaminated"),
    )


def _listed(strings: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(strings)), ",")
