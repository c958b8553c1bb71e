import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spendcast.llm.decontamination import drop_contaminated, find_contamination
from spendcast.llm.positional_index import PositionalIndex, build_index_rows
from spendcast.llm.queries import benchmark_overlap
from spendcast.sources.tables import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus,
    plain_words,
    generate_text,
    with_clashing_columns,
)


def items(spark, rows):
    return create_small_table(spark, rows, "item_id long, text string")


def reference_contamination(texts, benchmark):
    """Return each document's word count, spans matching benchmark n-grams, and matched benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = plain_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    results = {}
    ngram_sizes = sorted({len(ngram) for ngram in items_by_ngram})
    for doc_id, text in texts.items():
        words = plain_words(text)
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if tuple(words[i : i + n]) in items_by_ngram
        ]
        item_ids = {
            item
            for start, end in spans
            for item in items_by_ngram[tuple(words[start:end])]
        } - {None}
        results[doc_id] = len(words), sorted(spans), sorted(item_ids)
    return results


def test_sample_matches_sliding_window_reference(spark, sample_dir, sample_texts):
    benchmark = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {}
    for doc_id, (n_words, spans, item_ids) in reference_contamination(
        sample_texts, benchmark
    ).items():
        matched_positions = {position for span in spans for position in range(*span)}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc_id] = (
            doc_id,
            n_words,
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )
    assert {
        i: tuple(row)
        for i, row in collect_by_id(benchmark_overlap(spark, sample_dir)).items()
    } == expected


def test_handles_edge_cases_in_corpus_and_benchmark(spark, no_broadcasts):
    words = generate_text(5, 30).split()
    benchmark = [
        (10, " ".join(words)),
        (9, " ".join(words[3:15])),
        (9, " ".join(words[3:15])),
        (None, "ONE"),
    ]
    benchmark += [
        (1, None),
        (2, "?!"),
        (3, "la la"),
        (4, "éé"),
        (5, "漢字かな s"),
        (6, "never seen"),
    ]
    boundary_texts = [
        "-".join(words).upper(),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join(words[20:]),
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *boundary_texts]))
    result_df = find_contamination(
        *map(
            with_clashing_columns,
            (create_corpus(spark, texts), items(spark, benchmark)),
        )
    )
    actual = {
        i: (row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for i, row in collect_by_id(result_df).items()
    }
    assert actual == reference_contamination(texts, benchmark)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_stored_index_returns_minimal_ordered_spans(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = {
        n: rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, 30))
        for n in range(60)
    }
    phrases = [(n, rng.choices("abcdef", k=rng.randint(1, 4))) for n in range(40)]
    index_df = build_index_rows(
        create_corpus(spark, {n: " ".join(words) for n, words in texts.items()}),
        segment_bytes=100,
    )
    index_df.write.parquet(str(tmp_path / "index"))
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    actual = index.search(
        create_small_table(spark, phrases, "phrase_id long, terms array<string>"), slop
    ).collect()

    def contains_subsequence(words, terms):
        remaining = iter(words)
        return all(term in remaining for term in terms)

    expected = [
        (doc_id, phrase_id, start, end)
        for doc_id, words in texts.items()
        for phrase_id, terms in phrases
        for start in range(len(words))
        for end in range(start + 1, min(start + len(terms) + slop, len(words)) + 1)
        if contains_subsequence(words[start:end], terms)
        and not contains_subsequence(words[start + 1 : end], terms)
        and not contains_subsequence(words[start : end - 1], terms)
    ]
    assert (
        sorted((row.doc_key, row.phrase_id, row.start, row.end) for row in actual)
        == expected
    )


def test_drops_contaminated_rows_and_handles_empty_inputs(spark):
    contaminated = generate_text(1, 12)
    clean = generate_text(2, 12)
    docs = with_clashing_columns(
        create_corpus(
            spark,
            [
                (1, contaminated),
                (1, clean),
                (1, clean),
                (None, contaminated),
                (None, None),
            ],
        )
    )
    clean_df = drop_contaminated(docs, items(spark, [(1, contaminated)]))
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == {
        (1, clean): 2,
        (None, None): 1,
    }
    assert drop_contaminated(docs, items(spark, [])).count() == 5
    assert (
        drop_contaminated(
            create_corpus(spark, []), items(spark, [(1, contaminated)])
        ).collect()
        == []
    )
