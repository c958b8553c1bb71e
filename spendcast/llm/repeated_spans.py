"""Exact substring deduplication across a corpus, using run-length indexes.

A whole corpus doesn't fit in one index. Identical windows have the same anchor (see `anchors`), so the segments of
each anchor can be processed independently:

1. Segments whose anchor occurs only once cannot contain duplicates and are filtered out.
2. Identical segments, keyed by anchor and 64-bit digest, are aggregated before the shuffle. Only the first
   occurrence is retained, so a passage with millions of copies is indexed once.
3. The remaining segments are sorted by anchor. Each task builds run-length indexes over complete anchor groups, which
   are repetitive by construction, and flags the long matches (see `run_length_index`).
4. The segments of a skewed anchor, such as one inside a short boilerplate line, are repartitioned by longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.anchors import Segments, find_segments
from spendcast.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    iter_slices,
    concat_ranges,
    rebatch_by_group,
)
from spendcast.llm.documents import KEY_COLUMNS, select_keyed_text
from spendcast.llm.expressions import bind, indices
from spendcast.llm.run_length_index import flag_repeated_windows
from spendcast.llm.scratch import ScratchSpace, keep

MIN_BYTES = 100
MAX_SEGMENTS_PER_ANCHOR = 2048

_INDEX_BYTES = 1 << 17
_TILES_PER_BATCH = 64
_KEY_SCHEMA = ", ".join(f"{name} long" for name in KEY_COLUMNS)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    anchor_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_bytes`, the removed `spans` and the `kept` bytes for each input row.

    A UTF-8 byte is removed if it is in a substring of `min_bytes` bytes that also occurs earlier: in a document with a
    smaller id, or at a lower offset in the same one. Substrings are matched against the original input and never cross
    documents. `spans` are the maximal removed ranges `(start, end)`; they may split a character, so `kept` is binary.
    Null text is treated as empty. Rows with the same id and text count as one document and aren't deduplicated against
    each other. An empty corpus returns no rows, and other columns are ignored. `anchor_segments` is the segment count
    above which an anchor is treated as skewed; it limits one anchor's load on a task and doesn't affect the result.
    """
    if min(min_bytes, anchor_segments) < 1:
        raise ValueError("the length and the segments per anchor must be positive")
    texts = select_keyed_text(docs).select(
        "doc_id", *KEY_COLUMNS, F.col("text").cast("binary").alias("data")
    )
    with ScratchSpace() as scratch:
        passages, span_dfs = (
            texts.select(*KEY_COLUMNS, F.lit(0).alias("offset"), "data"),
            [],
        )
        for anchor_size in sorted(
            {max(1, min_bytes // 3), min_bytes - min_bytes // 8, min_bytes}
        ):
            spans, passages = _run_anchor_pass(
                passages, min_bytes, anchor_size, anchor_segments, scratch
            )
            span_dfs.append(spans)
            if passages.isEmpty():
                break
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        spans_by_doc = (
            reduce(DataFrame.union, span_dfs)
            .repartition(*KEY_COLUMNS)
            .groupBy(*KEY_COLUMNS)
        )
        merged_spans = keep(
            spans_by_doc.agg(bind(sorted_spans, _merge_spans).alias("spans")),
            "repeated-spans",
        )

    texts_with_spans = texts.join(merged_spans, KEY_COLUMNS, "left")
    return texts_with_spans.withColumn("spans", F.coalesce("spans", F.array())).select(
        "doc_id",
        "text_key",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        bind(
            F.col("data"), lambda data: _bytes_outside_spans(data, F.col("spans"))
        ).alias("kept"),
    )


def _run_anchor_pass(
    passages: DataFrame,
    window_size: int,
    anchor_size: int,
    max_segments: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans found at this anchor size, and skewed anchors' segments as passages for the next pass."""
    anchors = _extract_segments(passages, window_size, anchor_size, with_places=False)
    shared_anchors = scratch.store(
        _count_candidate_anchors(anchors).select("anchor"), "shared-anchors"
    )
    segments = _extract_segments(passages, window_size, anchor_size, with_places=True)
    candidates = scratch.store(
        segments.join(shared_anchors, "anchor", "left_semi"), "suspect-segments"
    )

    location = F.struct(*KEY_COLUMNS, "start", "offset")
    variants = candidates.groupBy("anchor", "digest", "length", "periodic")
    variants = scratch.store(
        variants.agg(F.min(location).alias("first"), F.count("*").alias("copies")),
        "variants",
    )
    first_occurrences = variants.filter("copies > 1").select(
        "anchor", "digest", "first"
    )
    duplicates = candidates.join(first_occurrences, ["anchor", "digest"]).filter(
        location > F.col("first")
    )
    duplicate_spans = duplicates.select(
        *KEY_COLUMNS, "start", (F.col("start") + F.col("length")).alias("end")
    )

    unresolved = variants.join(
        scratch.store(_count_candidate_anchors(variants), "contested-anchors"), "anchor"
    )
    is_skewed = (F.col("weight") > max_segments) & F.lit(anchor_size < window_size)
    segment_refs = unresolved.select(
        "first.*", "length", "anchor", is_skewed.alias("crowded")
    )
    segment_data = scratch.store(
        _with_segment_bytes(segment_refs, passages), "contested-segments"
    )
    matched_spans = scratch.store(
        _find_repeated_spans(segment_data.filter("NOT crowded"), window_size),
        "matched-spans",
    )
    spans = matched_spans.union(scratch.store(duplicate_spans, "copied-spans"))
    return spans, segment_data.filter("crowded").select(*KEY_COLUMNS, "offset", "data")


def _count_candidate_anchors(segments: DataFrame) -> DataFrame:
    """Return segment counts for the anchors that may have a repeated window. Periodic segments count twice."""
    weight = F.sum(1 + F.col("periodic").cast("int"))
    return segments.groupBy("anchor").agg(weight.alias("weight")).filter("weight > 1")


def _extract_segments(
    passages: DataFrame, window_size: int, anchor_size: int, with_places: bool
) -> DataFrame:
    """Split passages into segments and return each segment's `anchor` and `periodic` flag.

    If `with_places` is set, also return its passage's key and offset, its `start` in the document, length and digest.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_to_bytes(batch["data"])
            for tiles in batched(
                find_segments(data, bounds, window_size, anchor_size), _TILES_PER_BATCH
            ):
                segments = Segments(*map(np.concatenate, zip(*tiles)))
                locations = (
                    _build_location_columns(segments, batch, memoryview(data), bounds)
                    if with_places
                    else {}
                )
                yield pa.record_batch(
                    {
                        "anchor": segments.anchors,
                        "periodic": segments.periodic,
                        **locations,
                    }
                )

    location_schema = (
        f", {_KEY_SCHEMA}, offset int, start int, length int, digest long"
        if with_places
        else ""
    )
    return passages.mapInArrow(
        segment_batches, f"anchor long, periodic boolean{location_schema}"
    )


def _build_location_columns(
    segments: Segments, passages: pa.RecordBatch, data: memoryview, bounds: np.ndarray
) -> dict:
    passage_columns = {
        name: passages[name].to_numpy()[segments.texts]
        for name in (*KEY_COLUMNS, "offset")
    }
    byte_ranges = zip(
        segments.starts.tolist(), (segments.starts + segments.lengths).tolist()
    )
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in byte_ranges],
        np.uint64,
    )
    return {
        **passage_columns,
        "start": (
            passage_columns["offset"] + segments.starts - bounds[segments.texts]
        ).astype(np.int32),
        "length": segments.lengths.astype(np.int32),
        "digest": digests.view(np.int64),
    }


def _with_segment_bytes(segment_refs: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract the referenced segments as standalone passages with `anchor` and `crowded`, dropping duplicate rows."""
    refs = F.collect_list(F.struct("anchor", "crowded", "start", "length")).alias(
        "cuts"
    )
    passage_refs = (
        segment_refs.repartition(*KEY_COLUMNS, "offset")
        .groupBy(*KEY_COLUMNS, "offset")
        .agg(refs)
    )

    def slice_segment(data: Column, ref: Column) -> Column:
        payload = F.substring(data, ref.start - F.col("offset") + 1, ref.length)
        return F.struct(
            ref.anchor.alias("anchor"),
            ref.crowded.alias("crowded"),
            ref.start.alias("offset"),
            payload.alias("data"),
        )

    segments = bind(
        F.col("data"),
        lambda data: F.transform("cuts", lambda ref: slice_segment(data, ref)),
    )
    return (
        passages.join(passage_refs, [*KEY_COLUMNS, "offset"])
        .select(*KEY_COLUMNS, F.inline(segments))
        .distinct()
    )


def _find_repeated_spans(segments: DataFrame, window_size: int) -> DataFrame:
    """Return `KEY_COLUMNS`, `start` and `end` for each run of windows that occur earlier under the same anchor."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_bounds in rebatch_by_group(batches, ["anchor"]):
            for chunk in iter_slices(
                flatten_to_bytes(batch["data"])[1][group_bounds], _INDEX_BYTES
            ):
                yield _find_spans_in_slice(
                    batch[group_bounds[chunk.start] : group_bounds[chunk.stop]],
                    window_size,
                )

    sorted_segments = segments.repartition("anchor").sortWithinPartitions(
        "anchor", *KEY_COLUMNS, "offset"
    )
    return sorted_segments.mapInArrow(find_spans, f"{_KEY_SCHEMA}, start int, end int")


def _find_spans_in_slice(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data, bounds = flatten_to_bytes(segments["data"])
    window_counts = np.diff(bounds) - window_size + 1
    window_starts = concat_ranges(bounds[:-1], window_counts)
    is_repeated = flag_repeated_windows(data, window_starts, window_size)

    continues_run = np.concatenate(
        ([False], is_repeated[1:] & is_repeated[:-1], [False])
    )
    continues_run[lengths_to_offsets(window_counts)] = False
    first = window_starts[is_repeated & ~continues_run[:-1]]
    last = window_starts[is_repeated & ~continues_run[1:]]
    segment_idx = np.searchsorted(bounds, first, "right") - 1
    shift = segments["offset"].to_numpy()[segment_idx] - bounds[segment_idx]
    spans = {
        "start": (first + shift).astype(np.int32),
        "end": (last + shift + window_size).astype(np.int32),
    }
    return pa.record_batch(
        {**{name: segments[name].take(segment_idx) for name in KEY_COLUMNS}, **spans}
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They consist of fixed-size windows, so sorting by start also sorts by end."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.start > F.get(spans, i - 1).end, F.lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.end < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes not covered by `spans`. Casts between binary and string are lossless."""

    def slice_gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1).end, F.lit(0))
        end = F.coalesce(F.get(spans, i).start, F.length(data))
        return F.substring(data, start + 1, end - start).cast("string")

    return F.array_join(F.transform(indices(F.size(spans) + 1), slice_gap), "").cast(
        "binary"
    )
