import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm.anchors import find_segments
from spendcast.llm.batches import lengths_to_offsets
from spendcast.llm.queries import repeated_bytes
from spendcast.llm.repeated_spans import remove_repeated_spans
from spendcast.llm.run_length_index import (
    RunLengthIndex,
    flag_repeated_windows,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus,
    generate_text,
    with_clashing_columns,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abcabcab" * 3]), max_size=60
).map(b"".join)


def reference_span_dedup(texts, length):
    """Return the removed spans and remaining bytes for each document, computed by brute force."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", removed_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return results


def collect_results(df):
    return {
        i: (list(map(tuple, row.spans)), bytes(row.kept))
        for i, row in collect_by_id(df).items()
    }


@settings(deadline=None)
@given(data=BYTE_STRINGS, cap=st.integers(1, 30))
def test_matching_statistics_agree_with_naive_suffix_array(data, cap):
    positions, lengths = RunLengthIndex.build(
        np.frombuffer(data, np.uint8), cap
    ).matching_statistics()
    text = data.ljust(len(positions), b"\xff")
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == suffix_array
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        assert positions[start] == prev_start
        assert min(lengths[start], cap) == min(
            len(os.path.commonprefix([text[prev_start:], text[start:]])), cap
        )


@settings(deadline=None)
@given(data=BYTE_STRINGS, length=st.integers(1, 30), step=st.integers(1, 3))
def test_flags_repeated_windows(data, length, step):
    starts = np.arange(0, len(data) - length + 1, step)
    windows = [data[start : start + length] for start in starts]
    expected = [window in windows[:n] for n, window in enumerate(windows)]
    assert (
        flag_repeated_windows(np.frombuffer(data, np.uint8), starts, length).tolist()
        == expected
    )


def test_index_stays_small_for_repetitive_text():
    base_index, repeated_index = (
        RunLengthIndex.build(
            np.frombuffer(generate_text(1, 200).encode() * n, np.uint8), 100
        )
        for n in (1, 50)
    )
    assert len(repeated_index.run_starts) < 1.05 * len(base_index.run_starts)


def test_segments_cover_each_window_once_with_content_defined_anchors():
    texts = [
        generate_text(1, 7000).encode(),
        b"",
        b"short",
        b"ab" * 500,
        b"." + generate_text(1, 7000).encode(),
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    anchor_by_window, covered = {}, []
    for segments in find_segments(np.frombuffer(data, np.uint8), offsets, 100, 33):
        for _, start, length, anchor, periodic in zip(*segments):
            windows = [
                data[pos : pos + 100] for pos in range(start, start + length - 99)
            ]
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            assert periodic or len(set(windows)) == len(windows)
            covered += range(start, start + length - 99)
    assert covered == [
        pos
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for pos in range(doc_start, doc_end - 99)
    ]


def test_repeated_bytes_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = {
        i: (
            i,
            size := len(sample_texts[i].encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for i, (spans, remaining) in reference_span_dedup(sample_texts, 100).items()
    }
    assert {
        i: tuple(row)
        for i, row in collect_by_id(repeated_bytes(spark, sample_dir)).items()
    } == expected


def test_handles_edge_case_texts_and_span_length_boundary(spark):
    shared = generate_text(7, 40)
    boundary_texts = [
        f"1{shared[:100]}1",
        f"2{shared[:99]}2",
        f"3{shared[:100]}3",
        shared[:50],
        shared[50:100],
    ]
    boundary_texts += [
        "é" + shared[100:199],
        "ĩ" + shared[100:199],
        "q" * 100,
        "r" * 101,
        "漢字" * 17 + "漢",
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *boundary_texts, EDGE_CASE_TEXTS[-1]], -3)
    )
    assert collect_results(
        remove_repeated_spans(with_clashing_columns(create_corpus(spark, texts)))
    ) == reference_span_dedup(texts, 100)


@pytest.mark.parametrize("length", [5, 40])
def test_repartitioning_skewed_anchors_preserves_results(spark, no_broadcasts, length):
    rng = random.Random(length)
    parts = [generate_text(n, 20)[: rng.randint(1, length)] for n in range(8)]
    texts = {
        n: "".join(rng.choices(parts, k=rng.randint(0, 15)))
        for n in rng.sample(range(999), 150)
    }
    actual = remove_repeated_spans(
        create_corpus(spark, texts), length, anchor_segments=3
    )
    assert collect_results(actual) == reference_span_dedup(texts, length)


def test_handles_duplicate_rows_null_ids_and_empty_corpus(spark):
    text = generate_text(1, 50)
    actual = remove_repeated_spans(
        create_corpus(spark, [(None, text), (4, text), (4, text)])
    ).collect()
    assert sorted((len(row.kept), row.doc_id) for row in actual) == [
        (0, None),
        (len(text), 4),
        (len(text), 4),
    ]
    assert remove_repeated_spans(create_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("anchor_segments", [1, 100])
def test_duplicate_rows_retain_spans_shared_with_later_document(spark, anchor_segments):
    first_text = f"{generate_text(1, 120)} {'la ' * 80}"
    rows = [
        (1, first_text),
        (2, f"{generate_text(2, 30)} {first_text[150:500]} {generate_text(3, 30)}"),
    ]
    expected = collect_by_id(remove_repeated_spans(create_corpus(spark, rows)))
    actual = remove_repeated_spans(
        create_corpus(spark, rows * 3), anchor_segments=anchor_segments
    ).collect()
    assert sorted((row.doc_id, row.spans) for row in actual) == sorted(
        (i, expected[i].spans) for i, _ in rows * 3
    )
