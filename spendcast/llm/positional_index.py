"""Positional inverted index with phrase and proximity search.

The index is partitioned by document into *segments* of a few megabytes of text. A posting list holds one term's
positions in one segment, so list size is independent of corpus size, even for frequent terms, and building the index
requires no shuffle. A search reads only the posting lists of its query terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import (
    split_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    set_default_arrow_batch_size,
    iter_text_slices,
)
from spendcast.llm.documents import KEY_COLUMNS, select_keyed_text
from spendcast.llm.posting_lists import MATCH_SCHEMA, search_segment
from spendcast.llm.scratch import ScratchSpace, broadcast_if_small, keep

SEGMENT_BYTES = 4 << 20

_INDEX_SCHEMA = (
    "segment long, term string, frequency int, positions binary, "
    "doc_id long, doc_key long, text_key long, first_position int, n_words int"
)

# Maps each byte to its ASCII-lowercased value, or to 0 if it is a term separator.
_CASE_FOLD_TABLE = np.array(
    [bytes([b]).lower()[0] if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)],
    np.uint8,
)


def build_index_rows(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the index as a single table, to be written out and then opened with `PositionalIndex`.

    Terms are the ASCII-lowercased matches of `ALNUM_WORD_PATTERN`. A row with a `term` is a posting list, whose
    `positions` are packed 32-bit word offsets within the segment. A row with a null `term` records an input row's
    location in its segment. The same task writes both kinds of row, so they stay consistent if the task is retried.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in iter_text_slices(batch["text"], segment_bytes):
                yield from _invert_segment(batch[rows], segment_id).to_batches()
                segment_id += 1

    set_default_arrow_batch_size(docs.sparkSession)
    return select_keyed_text(docs).mapInArrow(index_partition, _INDEX_SCHEMA)


@dataclass(frozen=True)
class PositionalIndex:
    """Query interface over a stored table produced by `build_index_rows`."""

    table: DataFrame

    def documents(self) -> DataFrame:
        """Return `segment`, `doc_id`, `KEY_COLUMNS`, `first_position` and `n_words` for each indexed row."""
        return self.table.filter("term IS NULL").select(
            "segment", "doc_id", *KEY_COLUMNS, "first_position", "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for phrases, each given as a `phrase_id` (long) and a non-empty `terms` array.

        The result has `KEY_COLUMNS`, `phrase_id`, and each match's `start` and exclusive `end` as word offsets in the
        document. With `slop`, the terms must appear in order with at most that many intervening words in total, and
        every span that contains no shorter match is returned. Each phrase is routed only to the segments that contain
        its rarest term.
        """
        if slop < 0:
            raise ValueError("the slop cannot be negative")
        with ScratchSpace() as scratch:
            phrase_terms = scratch.store(
                phrases.select("*", F.explode(F.array_distinct("terms")).alias("term")),
                "terms",
            )
            query_terms = scratch.store(
                phrase_terms.select("term").distinct(), "asked-terms"
            )
            query_terms = broadcast_if_small(query_terms, F.octet_length("term"))
            postings = self.table.join(query_terms, "term", "left_semi")
            # Aggregate first to avoid skew: a shuffle join would send all posting lists of a frequent term to one task.
            term_counts = self.table.groupBy("term").agg(
                F.sum("frequency").alias("total")
            )
            term_counts = scratch.store(
                term_counts.join(query_terms, "term", "left_semi"), "term-totals"
            )

            rarest_term = F.min(F.struct(F.coalesce("total", F.lit(0)), "term")).term
            terms_with_counts = phrase_terms.join(
                broadcast_if_small(term_counts, F.octet_length("term")), "term", "left"
            )
            phrase_anchors = scratch.store(
                terms_with_counts.groupBy("phrase_id", "terms").agg(
                    rarest_term.alias("term")
                ),
                "anchors",
            )
            phrase_anchors = broadcast_if_small(
                phrase_anchors,
                16 * F.size("terms") + F.octet_length(F.concat_ws("", "terms")),
            )
            routed_phrases = self.table.select(
                F.col("segment").alias("target"), "term"
            ).join(phrase_anchors, "term")

            def search_cogroup(
                entries: pa.Table, segment_queries: pa.Table
            ) -> pa.Table:
                return search_segment(entries, segment_queries, slop)

            entries = postings.unionByName(self.table.filter("term IS NULL")).groupBy(
                "segment"
            )
            queries = routed_phrases.select("target", "phrase_id", "terms").groupBy(
                "target"
            )
            return keep(
                entries.cogroup(queries).applyInArrow(search_cogroup, MATCH_SCHEMA),
                "phrase-matches",
            )


def _invert_segment(docs: pa.RecordBatch, segment_id: int) -> pa.Table:
    data, offsets = flatten_to_bytes(docs["text"])
    case_folded = _CASE_FOLD_TABLE[data]
    in_word = case_folded != 0
    after_separator = np.concatenate(([True], ~in_word))
    after_separator[offsets] = True
    is_word_start = in_word & after_separator[:-1]
    first_positions = np.searchsorted(np.flatnonzero(is_word_start), offsets).astype(
        np.int32
    )

    word_bytes = case_folded[in_word]
    words = split_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    term_ids = words.indices.to_numpy()
    frequencies = np.bincount(term_ids, minlength=len(words.dictionary)).astype(
        np.int32
    )
    positions = np.sort(
        (term_ids.astype(np.int64) << 32) | np.arange(len(term_ids))
    ).astype("<i4")

    postings = pa.table(
        {
            "segment": np.full(len(frequencies), segment_id),
            "term": words.dictionary.cast(pa.binary()).view(pa.string()),
            "frequency": frequencies,
            "positions": split_bytes(
                positions, 4 * lengths_to_offsets(frequencies)
            ).cast(pa.binary()),
        }
    )
    doc_locations = pa.table(
        {
            "segment": np.full(docs.num_rows, segment_id),
            **{name: docs[name] for name in ("doc_id", *KEY_COLUMNS)},
            "first_position": first_positions[:-1],
            "n_words": np.diff(first_positions),
        }
    )
    return pa.concat_tables([postings, doc_locations], promote_options="default")
