"""Line-level deduplication with content-defined chunking, using only built-in Spark functions.

A rolling hash over the hashes of the last few lines determines the chunk boundaries. Boundaries depend only on nearby
lines, so a shared passage is split the same way in every document, regardless of its offset. A single split would
miss short passages and the ends of long ones, so each pair of consecutive non-blank lines is added as an overlapping
chunk. Hashes identify candidate duplicates, and only those are shuffled and compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.documents import KEY_COLUMNS, select_keyed_text, pack_rows
from spendcast.llm.expressions import WHITESPACE_WORD_PATTERN, bind, indices
from spendcast.llm.scratch import ScratchSpace, broadcast_if_small, keep


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A line ends a chunk if the rolling hash of the last `window` lines is divisible by `divisor` and the previous
    line's is not. The second condition enforces a two-line minimum. A segment with no boundary is split every
    `max_lines`. A single leftover line forms an extra chunk with the preceding chunk, so that removing a duplicate
    leaves no trailing line behind.
    """

    window: int = 2
    divisor: int = 2
    max_lines: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or min(self.divisor, self.max_lines) < 2:
            raise ValueError(
                "the window must be 1 to 64 lines, and the divisor and the longest chunk at least 2"
            )


def extract_line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the chunks that contain at least two non-blank lines.

    The output has `KEY_COLUMNS`, zero-based `first_line` and `last_line`, and `chunk`. Each pair of consecutive
    non-blank lines is a chunk, including any blank lines between them. These pairs repeat wherever a longer run does,
    so a content-defined chunk is included only if it extends past them by starting or ending with a blank line.
    """
    chunks = bind(F.split("text", "\n"), lambda lines: _build_chunks(lines, config))
    return select_keyed_text(docs).select(*KEY_COLUMNS, F.inline(chunks))


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove chunks that exactly duplicate an earlier chunk, and add a `removed_lines` column.

    If a repeated run has at least two non-blank lines, all of those lines are removed, regardless of context.
    A chunk is earlier if its document has a smaller id, or if it ends before the duplicate starts in the same document,
    so the first occurrence of a line is kept. Isolated duplicate lines are also kept.

    `removed_lines` holds zero-based line numbers and overwrites any existing column of that name; all other columns
    pass through. Null text stays null, and text with every line removed becomes empty. Rows with the same id and text
    count as one document and are not deduplicated against each other. An empty corpus returns no rows.
    """
    removals = _find_duplicate_lines(docs, config)
    joined = pack_rows(docs).join(
        broadcast_if_small(removals, 4 * F.size("removed")), KEY_COLUMNS, "left"
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.sort_array(
            F.array_except(indices(F.size(lines)), F.col("removed"))
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    text = F.col("row.text")
    cleaned = F.when(F.col("removed").isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )
    row = (
        F.col("row")
        .withField("text", cleaned)
        .withField("removed_lines", F.coalesce("removed", F.array()))
    )
    return joined.select(row.alias("row")).select("row.*")


def _find_duplicate_lines(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the sorted line numbers to remove from each document."""
    chunks = extract_line_chunks(docs, config).withColumn("digest", F.xxhash64("chunk"))
    start, end = (
        F.struct(*KEY_COLUMNS, F.col(name).alias("line"))
        for name in ("first_line", "last_line")
    )
    with ScratchSpace() as scratch:
        duplicate_digests = scratch.store(
            chunks.groupBy("digest").count().filter("count > 1").select("digest"),
            "shared-digests",
        )
        candidates = scratch.store(
            chunks.join(broadcast_if_small(duplicate_digests), "digest", "left_semi"),
            "suspect-chunks",
        )
        first_occurrences = scratch.store(
            candidates.groupBy("digest", "chunk").agg(F.min(end).alias("first")),
            "first-chunks",
        )
        occurrences = candidates.join(
            broadcast_if_small(first_occurrences, F.octet_length("chunk")),
            ["digest", "chunk"],
        )
        line_numbers = F.sort_array(
            F.array_distinct(
                F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
            )
        )
        return keep(
            occurrences.filter(start > F.col("first"))
            .groupBy(*KEY_COLUMNS)
            .agg(line_numbers.alias("removed")),
            "removed-lines",
        )


def _build_chunks(lines: Column, config: ChunkingConfig) -> Column:
    def build_chunk(span: Column) -> Column:
        text = F.array_join(
            F.transform(F.sequence(span.first, span.last), lambda i: lines[i]), "\n"
        )
        return F.struct(
            span.first.alias("first_line"),
            span.last.alias("last_line"),
            text.alias("chunk"),
        )

    def build_spans(has_words: Column) -> Column:
        def filter_non_blank(numbers: Column) -> Column:
            return F.filter(numbers, lambda i: has_words[i])

        def extends_line_pairs(span: Column) -> Column:
            has_blank_edge = ~(has_words[span.first] & has_words[span.last])
            return has_blank_edge & (
                F.size(filter_non_blank(F.sequence(span.first, span.last))) >= 2
            )

        content_spans = bind(
            _find_chunk_boundaries(lines, config),
            lambda bounds: _boundaries_to_spans(bounds, config.max_lines),
        )
        return F.concat(
            F.filter(content_spans, extends_line_pairs),
            bind(filter_non_blank(indices(F.size(lines))), _adjacent_line_spans),
        )

    return F.transform(
        bind(
            F.transform(lines, lambda line: line.rlike(WHITESPACE_WORD_PATTERN)),
            build_spans,
        ),
        build_chunk,
    )


def _adjacent_line_spans(numbers: Column) -> Column:
    """Return a span for each consecutive pair of the given line numbers."""
    return F.transform(
        indices(F.size(numbers) - 1),
        lambda i: F.struct(numbers[i].alias("first"), numbers[i + 1].alias("last")),
    )


def _find_chunk_boundaries(lines: Column, config: ChunkingConfig) -> Column:
    """Return the boundary offsets: 0, the line after each content-defined chunk end, and the line count."""

    def flag_boundary_candidates(hashes: Column) -> Column:
        return F.transform(
            hashes,
            lambda _, i: _rolling_hash(hashes, i, config.window) % config.divisor == 0,
        )

    def find_chunk_starts(flags: Column) -> Column:
        return F.filter(
            indices(F.size(flags)), lambda i: F.get(flags, i - 1) & ~F.get(flags, i - 2)
        )

    flags = bind(
        F.transform(lines, lambda line: F.xxhash64(line)), flag_boundary_candidates
    )
    return F.concat(
        F.array(F.lit(0)), bind(flags, find_chunk_starts), F.array(F.size(lines))
    )


def _rolling_hash(hashes: Column, line_number: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the window ending at `line_number`, rotating each hash by its lag."""
    value = hashes[line_number]
    for lag in range(1, window):
        lagged_hash = F.coalesce(F.get(hashes, line_number - lag), F.lit(0))
        value = value.bitwiseXOR(
            F.shiftleft(lagged_hash, lag).bitwiseOR(
                F.shiftrightunsigned(lagged_hash, 64 - lag)
            )
        )
    return value


def _boundaries_to_spans(bounds: Column, max_lines: int) -> Column:
    def split_segment(segment_index: Column) -> Column:
        end = bounds[segment_index + 1]
        starts = F.sequence(bounds[segment_index], end - 1, F.lit(max_lines))
        return F.transform(
            starts,
            lambda start: F.struct(
                start.alias("first"),
                (F.least(start + max_lines, end) - 1).alias("last"),
            ),
        )

    def extend_single_line_spans(spans: Column) -> Column:
        def extend_span(span: Column, i: Column) -> Column:
            previous_start = F.when(span.first == span.last, F.get(spans, i - 1).first)
            return span.withField("first", F.coalesce(previous_start, span.first))

        return F.transform(spans, extend_span)

    return bind(
        F.flatten(F.transform(indices(F.size(bounds) - 1), split_segment)),
        extend_single_line_spans,
    )
