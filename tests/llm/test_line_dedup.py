import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from spendcast.llm.line_dedup import (
    ChunkingConfig,
    extract_line_chunks,
    remove_repeated_chunks,
)
from spendcast.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus,
    generate_text,
    uses_python_execution,
    split_on_whitespace,
    with_clashing_columns,
)


def reference_chunks(lines, chunking):
    """Yield the line ranges of content-defined chunks, updating a rolling hash one line at a time."""

    def rotate_left(value, bits):
        return (value << bits | value >> (64 - bits)) % 2**64

    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling_hash = 0
    prev_is_boundary = True
    prev_start = 0
    start = 0
    for n, incoming_hash in enumerate(hashes):
        outgoing_hash = (
            rotate_left(hashes[n - chunking.window], chunking.window)
            if n >= chunking.window
            else 0
        )
        rolling_hash = rotate_left(rolling_hash, 1) ^ incoming_hash ^ outgoing_hash
        is_boundary = (
            rolling_hash - (rolling_hash >> 63 << 64)
        ) % chunking.divisor == 0
        if (
            (is_boundary and not prev_is_boundary)
            or n + 1 - start == chunking.max_lines
            or n + 1 == len(lines)
        ):
            yield range(prev_start if start == n else start, n + 1)
            prev_start, start = start, n + 1
        prev_is_boundary = is_boundary


def reference_line_dedup(texts, chunking=ChunkingConfig()):
    first_occurrence_ends, results = {}, {}
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), []
        pairs = pairwise(n for n, line in enumerate(lines) if split_on_whitespace(line))
        spans = [
            *reference_chunks(lines, chunking),
            *(range(first, last + 1) for first, last in pairs),
        ]
        for span in sorted(spans, key=min):
            chunk = tuple(lines[n] for n in span)
            is_duplicate = first_occurrence_ends.setdefault(
                chunk, (doc_id, span[-1])
            ) < (doc_id, span[0])
            if (
                is_duplicate
                and sum(bool(split_on_whitespace(line)) for line in chunk) > 1
            ):
                removed = sorted({*removed, *span})
        results[doc_id] = (
            texts[doc_id]
            and "\n".join(x for n, x in enumerate(lines) if n not in removed),
            removed,
        )
    return results


def collect_results(df):
    return {i: (row.text, row.removed_lines) for i, row in collect_by_id(df).items()}


def test_sample_matches_sequential_reference(spark, sample_dir, sample_texts):
    assert collect_results(
        deduplicated_lines(spark, sample_dir)
    ) == reference_line_dedup(sample_texts)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, divisor=5, max_lines=3)]
)
def test_edge_cases_match_sequential_reference(spark, no_broadcasts, chunking):
    rng = random.Random(4)
    random_texts = [
        "\n".join(
            rng.choices(["a", "A", "a ", "é", "", " ", "b\r"], k=rng.randint(1, 25))
        )
        for _ in range(100)
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts, "same\n" * 3000])
    )
    docs = with_clashing_columns(create_corpus(spark, texts))
    deduplicated_df = remove_repeated_chunks(docs, chunking)
    assert deduplicated_df.columns == [*docs.columns, "removed_lines"]
    assert collect_results(deduplicated_df) == reference_line_dedup(texts, chunking)
    assert not uses_python_execution(deduplicated_df) and not uses_python_execution(
        extract_line_chunks(docs)
    )


def test_removes_shifted_passage_and_preserves_surrounding_lines(spark):
    passage = [generate_text(n, 8) for n in range(60)]
    unique_lines = {n: [f"own {n} {k}" for k in range(n + 1)] for n in range(8)}
    texts = {
        n: "\n".join(lines[1:] + passage + lines[:1])
        for n, lines in unique_lines.items()
    }
    actual = collect_by_id(remove_repeated_chunks(create_corpus(spark, texts)))
    assert actual[0].removed_lines == []
    for n in range(1, 8):
        assert len(actual[n].removed_lines) >= 45 and set(unique_lines[n]) <= set(
            actual[n].text.split("\n")
        )


def test_fully_removes_short_duplicate_passages_at_any_offset(spark):
    texts, expected = {}, {}
    for length in range(2, 9):
        passage = [generate_text(10 * length + n, 8) for n in range(length)]
        for offset in range(12):
            doc_id = 100 * length + offset
            unique_lines = [f"own {doc_id} {n}" for n in range(offset + offset % 3)]
            texts[doc_id] = "\n".join(
                unique_lines[:offset] + passage + unique_lines[offset:]
            )
            expected[doc_id] = (
                ("\n".join(unique_lines), list(range(offset, offset + length)))
                if offset
                else (texts[doc_id], [])
            )
    assert (
        collect_results(remove_repeated_chunks(create_corpus(spark, texts))) == expected
    )


def test_removes_nonblank_lines_iff_in_repeated_sequence(spark):
    rng = random.Random(9)
    lines_by_doc = {
        n: rng.choices([*"abcdefghijkl", "", " "], k=rng.randint(1, 20))
        for n in range(80)
    }
    actual = collect_by_id(
        remove_repeated_chunks(
            create_corpus(
                spark, {n: "\n".join(lines) for n, lines in lines_by_doc.items()}
            )
        )
    )
    first_occurrence_ends = {}
    for doc_id, lines in lines_by_doc.items():
        repeated = set()
        for first, last in combinations(range(len(lines)), 2):
            sequence = tuple(lines[first : last + 1])
            if sum(map(str.isalpha, sequence)) > 1 and first_occurrence_ends.setdefault(
                sequence, (doc_id, last)
            ) < (doc_id, first):
                repeated.update(range(first, last + 1))
        assert (
            {n for n in repeated if lines[n].isalpha()}
            <= set(actual[doc_id].removed_lines)
            <= repeated
        )


def test_sequence_overlapping_its_first_occurrence_is_not_a_duplicate(spark):
    actual = collect_results(
        remove_repeated_chunks(create_corpus(spark, {1: "a\na\na", 2: "b\nb\nb\nb\nb"}))
    )
    assert actual == {1: ("a\na\na", []), 2: ("b\nb", [2, 3, 4])}


def test_removes_all_lines_of_duplicate_document(spark):
    texts = {
        n: "\n".join(f"{n % 20} {line}" for line in range(2 + n % 20))
        for n in range(40)
    }
    actual = collect_by_id(remove_repeated_chunks(create_corpus(spark, texts)))
    assert {n: row.text for n, row in actual.items()} == {
        n: text * (n < 20) for n, text in texts.items()
    }


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: (
            F.lit(0) if isinstance(cols[0], str) else original_xxhash64(*cols)
        ),
    )
    actual = collect_results(
        remove_repeated_chunks(create_corpus(spark, {1: "a\nb", 2: "c\nd", 3: "c\nd"}))
    )
    assert actual == {1: ("a\nb", []), 2: ("c\nd", []), 3: ("", [0, 1])}


def test_handles_duplicate_rows_null_ids_and_empty_corpus(spark):
    deduplicated_df = remove_repeated_chunks(
        create_corpus(
            spark, [(None, "a\nb"), (2, "a\nb"), (2, "a\nb"), (3, "a\nb"), (3, "x")]
        )
    )
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        (None, ""): 1,
        (2, "a\nb"): 2,
        (3, ""): 1,
        (3, "x"): 1,
    }
    assert remove_repeated_chunks(create_corpus(spark, [])).collect() == []
