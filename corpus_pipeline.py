"""Pipeline that turns raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except
the last preserves the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.decontamination import drop_contaminated
from spendcast.llm.line_dedup import remove_repeated_chunks
from spendcast.llm.near_duplicates import drop_near_duplicates
from spendcast.llm.quality import drop_low_quality
from spendcast.llm.queries import encode_and_verify, load_vocabulary, read_corpus_table
from spendcast.llm.scratch import ScratchSpace, keep


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality-rule vote, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, update `n_chars` for modified documents, and drop any that become empty."""
    deduped = remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    is_modified = F.size("removed_lines") > 0
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("original.n_chars"))
        )
    return (
        deduped.filter(~is_modified | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify the result with a round-trip decode."""
    return encode_and_verify(docs, load_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each intermediate result is materialized as Parquet in the shared directory and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ScratchSpace() as previous_scratch, ScratchSpace() as current_scratch:
        for name, stage in intermediate_stages:
            docs = current_scratch.store(stage(spark, docs, sf_dir), name)
            previous_scratch.close()
            previous_scratch, current_scratch = current_scratch, previous_scratch
        return keep(last_stage(spark, docs, sf_dir), last_name)
