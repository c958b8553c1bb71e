"""Document keys and helpers for filtering a corpus by key.

A corpus has an integer `doc_id` and a string `text`. Ids should be unique, but no operator relies on that: a
document is identified by both its id and its text. Rows that match on both are the same document and get the same
result. Rows that share only the id are distinct documents, ordered by a hash of the text. Null ids sort last.
Results include the hash as `text_key` so they can be joined back to the correct row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.names import require_columns
from spendcast.llm.scratch import broadcast_if_small

KEY_COLUMNS = ["doc_key", "text_key"]

_MAX_DOC_KEY = 2**63 - 1


def doc_key(id_column: str = "doc_id") -> Column:
    """Return the id as a non-null long, so joins and sorts need no null handling."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_DOC_KEY)).alias(
        "doc_key"
    )


def text_key() -> Column:
    """Return a hash that distinguishes documents with the same `doc_key`. Null text is hashed as an empty string."""
    return F.xxhash64(F.col("doc_id").isNull(), F.coalesce("text", F.lit(""))).alias(
        "text_key"
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `KEY_COLUMNS` and `text` (empty if null), dropping other columns to avoid name collisions."""
    require_columns(docs.columns, ("doc_id", "text"), "the corpus")
    return docs.select(
        F.col("doc_id").cast("long"),
        doc_key(),
        text_key(),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return `KEY_COLUMNS` and a `row` struct containing all input columns."""
    require_columns(docs.columns, ("doc_id", "text"), "the corpus")
    return docs.select(doc_key(), text_key(), F.struct("*").alias("row"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the corpus with a materialized result on `doc_id` and `text_key`, preserving all corpus columns."""
    rejected_keys = broadcast_if_small(rejected.select(doc_key(), "text_key"))
    return pack_rows(docs).join(rejected_keys, KEY_COLUMNS, "left_anti").select("row.*")
