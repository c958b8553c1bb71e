"""Find groups or pairs of near-duplicate documents by the exact Jaccard similarity of their word shingles.

Exact duplicates are collapsed first, then documents with too many unshared shingles to reach the threshold are pruned.
Neither step loses a match. The remaining candidates are joined by T-occurrence search (`set_join`). Each shingle is
represented by its 64-bit hash.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.documents import (
    KEY_COLUMNS,
    doc_key,
    select_keyed_text,
    pack_rows,
    without,
)
from spendcast.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    ascii_lower,
    find_words,
    window_hashes,
)
from spendcast.llm.scratch import ScratchSpace, broadcast_if_small, keep
from spendcast.llm.set_join import SetJoin

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_SHINGLES = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row with `doc_id`, `text_key`, `n_shingles`, `component_id` and `is_first`.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than `shingle_words` is a single shingle.
    Two documents are linked if their Jaccard similarity is at least `percent` percent. `component_id` is the smallest
    id in the component, and `is_first` flags that document. Null, empty and blank texts have no shingles or links.
    Duplicate rows get identical results, a component with only null ids has a null `component_id`, an empty corpus
    returns no rows, and other columns are ignored. `block_shingles` controls task size and does not affect the result.
    """
    with ScratchSpace() as scratch:
        set_join = SetJoin(percent, block_shingles, scratch)
        sketches, classes, shingle_sets = _group_exact_duplicates(
            select_keyed_text(docs), shingle_words, percent, scratch
        )
        linked_classes = classes.join(set_join.components(shingle_sets), "node")
        component_roots = scratch.store(
            linked_classes.groupBy("component").agg(F.min("first").alias("leader")),
            "leaders",
        )
        class_roots = linked_classes.join(
            broadcast_if_small(component_roots), "component"
        ).select("digest", "leader")
        representatives = classes.join(class_roots, "digest", "left").select(
            "digest", F.coalesce("leader", "first").alias("head")
        )
        representatives = broadcast_if_small(
            scratch.store(representatives, "group-heads")
        )

        current_doc = F.struct(*KEY_COLUMNS, "doc_id")
        representative = F.coalesce("head", current_doc)
        groups = sketches.join(representatives, "digest", "left").select(
            "doc_id",
            "text_key",
            "n_shingles",
            representative.doc_id.alias("component_id"),
            (representative == current_doc).alias("is_first"),
        )
        return keep(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one row, with all columns, for each group's first document. Texts without words form singleton groups."""
    groups = (
        near_duplicate_groups(docs, shingle_words, percent)
        .groupBy("doc_id", "text_key", "is_first")
        .count()
    )
    duplicates = keep(groups.filter("NOT is_first OR count > 1"), "surplus-documents")
    repeated_first_keys = duplicates.filter("is_first").select(doc_key(), "text_key")
    if repeated_first_keys.isEmpty():
        return without(docs, duplicates)
    deduplicated = (
        pack_rows(docs)
        .join(broadcast_if_small(repeated_first_keys), KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )
    return without(docs, duplicates).union(deduplicated)


class SimilarDocuments(NamedTuple):
    """Similarity join result. Exact duplicates form one class, identified by its first `doc_id` and `text_key`.

    `members` has one row per input row: `doc_id`, `text_key`, `n_shingles`, `class_id`, `class_key` and `n_links`, the
    number of other documents linked to it, including exact duplicates. `pairs` has one row per linked pair of classes,
    with the earlier class on the left: `left_id`, `left_key`, `right_id`, `right_key` and the exact `similarity`.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarDocuments:
    """Find all similar pairs, with the same parameters and edge-case handling as `near_duplicate_groups`.

    Texts with the same word sequence are exact duplicates, and a text without words is a singleton class. Cost grows
    with the number of links between distinct texts, so prefer `near_duplicate_groups` if only the groups are needed.
    """
    with ScratchSpace() as scratch:
        set_join = SetJoin(percent, block_shingles, scratch)
        sketches, classes, shingle_sets = _group_exact_duplicates(
            select_keyed_text(docs), shingle_words, percent, scratch
        )
        class_sizes = (
            sketches.select("digest", *KEY_COLUMNS)
            .distinct()
            .groupBy("digest")
            .agg(F.count("*").alias("copies"))
        )
        classes = scratch.store(classes.join(class_sizes, "digest"), "counted-classes")

        nodes = broadcast_if_small(
            classes.filter("node IS NOT NULL").select(
                "node", F.struct("first", "copies")
            )
        )
        links = (
            set_join.links(shingle_sets)
            .join(nodes.toDF("a", "one"), "a")
            .join(nodes.toDF("b", "other"), "b")
        )
        left = F.least("one", "other").alias("left")
        right = F.greatest("one", "other").alias("right")
        links = keep(links.select(left, right, "similarity"), "similar-classes")

        symmetric_links = links.select("left.first", "right.copies").union(
            links.select("right.first", "left.copies")
        )
        neighbour_counts = symmetric_links.groupBy("first").agg(
            F.sum("copies").alias("partners")
        )
        n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
        degrees = classes.join(neighbour_counts, "first", "left").select(
            "digest", "first", n_links.alias("n_links")
        )
        members = sketches.join(
            broadcast_if_small(scratch.store(degrees, "degrees")), "digest", "left"
        ).select(
            "doc_id",
            "text_key",
            "n_shingles",
            *_alias_document_keys(
                F.coalesce("first", F.struct(*KEY_COLUMNS, "doc_id")), "class"
            ),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        pairs = links.select(
            *_alias_document_keys(F.col("left.first"), "left"),
            *_alias_document_keys(F.col("right.first"), "right"),
            "similarity",
        )
        return SimilarDocuments(keep(members, "class-members"), pairs)


def _alias_document_keys(document: Column, prefix: str) -> list[Column]:
    return [
        document.doc_id.alias(f"{prefix}_id"),
        document.text_key.alias(f"{prefix}_key"),
    ]


def _group_exact_duplicates(
    texts: DataFrame, shingle_words: int, percent: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the per-row sketches, the exact-duplicate classes and the candidates' shingle sets."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    sketches = scratch.store(
        _build_sketches(_with_shingles(texts, shingle_words), percent),
        "shingle-sketches",
    )
    first_doc = F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
    classes = (
        sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles").agg(first_doc)
    )
    classes = scratch.store(
        _prefilter_candidates(classes, sketches, percent), "copy-classes"
    )

    candidates = classes.filter("node IS NOT NULL")
    candidate_texts = texts.join(
        broadcast_if_small(
            candidates.select("first.doc_key", "first.text_key", "node")
        ),
        KEY_COLUMNS,
    )
    shingle_sets = _with_shingles(
        candidate_texts.dropDuplicates(["node"]), shingle_words
    ).select("node", "shingles")
    return sketches, classes, scratch.store(shingle_sets, "shingle-sets")


def _with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    words = F.col("words")
    shingles = (
        F.when(
            F.size(words) >= shingle_words,
            F.array_distinct(window_hashes(words, shingle_words)),
        )
        .when(F.size(words) > 0, F.array(F.xxhash64(words)))
        .otherwise(F.array())
    )
    tokenized = texts.withColumn(
        "words", find_words(ascii_lower(F.col("text")), WHITESPACE_WORD_PATTERN)
    )
    return tokenized.withColumn("shingles", shingles)


def _build_sketches(shingled: DataFrame, percent: int) -> DataFrame:
    """Compute a digest of each row's words and sample the shingles in a fixed hash range into `witnesses`.

    The sampling rate is about 1.75 times the largest fraction of unshared shingles that still allows a match.
    """
    sample_percent = 1.75 * (100 - percent) + 1

    def is_sampled(shingle: Column) -> Column:
        return F.pmod(shingle, F.lit(100)) < round(sample_percent)

    return shingled.select(
        "doc_id",
        *KEY_COLUMNS,
        F.unhex(F.sha2(F.concat_ws(" ", "words"), 256)).alias("digest"),
        F.size("shingles").cast("long").alias("n_shingles"),
        F.filter("shingles", is_sampled).alias("witnesses"),
    )


def _prefilter_candidates(
    classes: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    """Assign a `node` id to each exact-duplicate class, or null if it provably has no match.

    A sampled shingle that is unique to one class cannot be in any intersection. If too few shingles remain after
    excluding those, the class cannot reach the threshold. The unique count is a lower bound rather than an estimate,
    so an unrepresentative sample only lets more candidates through.
    """
    class_hash = F.xxhash64("digest").alias("owner")
    sampled_shingles = sketches.select(class_hash, "witnesses").select(
        "owner", F.explode("witnesses").alias("shingle")
    )
    owner_ranges = sampled_shingles.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = owner_ranges.filter("owner = last_owner").groupBy("owner").count()
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    node = F.when(
        100 * max_overlap >= percent * F.col("n_shingles"),
        F.monotonically_increasing_id(),
    )
    return (
        classes.select("*", class_hash)
        .join(unique_counts, "owner", "left")
        .select("digest", "first", node.alias("node"))
    )
