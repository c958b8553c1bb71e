"""Detect benchmark contamination in a training corpus using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.names import require_columns
from spendcast.llm.documents import KEY_COLUMNS, without
from spendcast.llm.expressions import (
    ALNUM_WORD_PATTERN,
    ascii_lower,
    bind,
    find_words,
    indices,
)
from spendcast.llm.positional_index import PositionalIndex, build_index_rows
from spendcast.llm.scratch import ScratchSpace, broadcast_if_small, keep

WINDOW_WORDS = 10


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return `item_id` and `terms` per sliding window of `width` words. Shorter non-empty items yield one window."""
    require_columns(benchmark.columns, ("item_id", "text"), "the benchmark")
    if width < 1:
        raise ValueError("a window needs at least one word")

    def build_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(width))
        starts = indices(F.when(length > 0, F.size(words) - length + 1))
        return F.transform(
            starts,
            lambda start: F.transform(
                indices(length), lambda offset: words[start + offset]
            ),
        )

    words = find_words(ascii_lower(F.coalesce("text", F.lit(""))), ALNUM_WORD_PATTERN)
    return benchmark.select(
        "item_id", F.explode(bind(words, build_windows)).alias("terms")
    )


def search_benchmark(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Run the `find_contamination` search against a prebuilt index, which can be reused across benchmarks."""
    with ScratchSpace() as scratch:
        windows = benchmark_windows(benchmark, width).withColumn(
            "phrase_id", F.xxhash64("terms")
        )
        windows = scratch.store(windows.distinct(), "benchmark-windows")
        matches = index.search(windows.select("phrase_id", "terms").distinct(), slop)
        phrase_items = windows.select("phrase_id", "item_id")
        id_bytes = F.coalesce(F.octet_length(F.col("item_id").cast("string")), F.lit(0))
        doc_matches = (
            matches.join(broadcast_if_small(phrase_items, id_bytes), "phrase_id")
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.collect_set(F.struct("start", "end")).alias("spans"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
        array_cols = [
            F.sort_array(F.coalesce(name, F.array())).alias(name)
            for name in ("spans", "item_ids")
        ]
        joined = index.documents().join(doc_matches, KEY_COLUMNS, "left")
        return keep(
            joined.select(
                "doc_id", "text_key", F.col("n_words").cast("long"), *array_cols
            ),
            "contamination",
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_words` and the sorted arrays `spans` and `item_ids` for each input row.

    Each `(start, end)` span holds the word offsets of one benchmark window match, which may contain up to `slop`
    extra words. Matching ignores ASCII case and punctuation. Null and empty texts in either table have no words.
    Items with a null id produce spans but are omitted from `item_ids`, and duplicate items are listed once. Duplicate
    rows get identical results. An empty corpus yields no rows, an empty benchmark no spans. Other columns are ignored.
    """
    with ScratchSpace() as scratch:
        index = PositionalIndex(
            scratch.store(build_index_rows(docs), "positional-index")
        )
        return search_benchmark(index, benchmark, width, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns."""
    return without(
        docs,
        find_contamination(docs, benchmark, width, slop).filter(F.size("spans") > 0),
    )
