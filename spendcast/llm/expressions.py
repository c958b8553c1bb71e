"""Text and array expressions using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words delimited by ASCII whitespace, and words delimited by any ASCII character except digits and lowercase letters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. An array lambda would recompute or copy it for each element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_words(text: Column, pattern: str) -> Column:
    """Extract all matches of `pattern`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def window_hashes(items: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of `width` items. Each pass up to doubles the hashed width."""
    hashes = F.transform(items, lambda item: F.xxhash64(item))
    hashed_width = 1
    while hashed_width < width:
        shift = min(hashed_width, width - hashed_width)
        hashes = _combine_shifted_hashes(hashes, shift)
        hashed_width += shift
    return hashes


def covered_length(spans: Column) -> Column:
    """Return the length of the union of half-open `(start, end)` spans, which must be sorted by start."""
    initial = F.struct(
        F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach")
    )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        total = acc.total + max_end - F.greatest(acc.reach, span.start)
        return F.struct(total.alias("total"), max_end.alias("reach"))

    return F.aggregate(spans, initial, merge_span, lambda acc: acc.total)


def _combine_shifted_hashes(hashes: Column, shift: int) -> Column:
    def combine(bound: Column) -> Column:
        count = F.greatest(F.size(bound) - shift, F.lit(0))
        return F.zip_with(
            F.slice(bound, 1, count),
            F.slice(bound, 1 + shift, count),
            lambda a, b: F.xxhash64(a, b),
        )

    return bind(hashes, combine)
