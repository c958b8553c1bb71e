import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm.components import connected_components
from spendcast.llm.divide_skip import InvertedIndex, merge_skip
from spendcast.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_documents,
)
from spendcast.llm.queries import near_duplicate_components
from spendcast.llm.scratch import ScratchSpace
from spendcast.sources.tables import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
)

SETS = st.lists(st.sets(st.integers(-8, 8), min_size=1), min_size=1, max_size=40)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_similar_pairs(texts, shingle_size, threshold_percent):
    """Return each document's shingle set and the Jaccard similarity of every pair that meets the threshold."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(lowercase_ascii(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    return shingles, {
        (a, b): overlap / len(x | y)
        for (a, x), (b, y) in itertools.combinations(shingles.items(), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_percent * (len(x) + len(y) - overlap)
    }


def reference_duplicate_groups(texts, shingle_size, threshold_percent):
    shingles, edges = reference_similar_pairs(texts, shingle_size, threshold_percent)
    return {
        i: (len(shingles[i]), root)
        for i, root in reference_connected_components(shingles, edges).items()
    }


def collect_groups(df):
    return {
        i: (row.n_shingles, row.component_id) for i, row in collect_by_id(df).items()
    }


@given(sets=SETS, threshold=st.integers(1, 12))
def test_merge_skip_counts_match_full_merge(sets, threshold):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(entry for entry in counts.items() if entry[1] >= threshold)
    assert list(merge_skip([sorted(values) for values in sets], threshold)) == expected


@settings(deadline=None)
@given(
    sets=SETS,
    query=st.sets(st.integers(-9, 9), min_size=1),
    percent=st.integers(1, 100),
)
def test_search_matches_brute_force_jaccard(sets, query, percent):
    index = InvertedIndex([np.array(list(values)) for values in sets])
    batches = index.search(np.array(list(query)), percent, np.ones(len(sets), bool))
    expected = [
        n
        for n, values in enumerate(sets)
        if 100 * len(values & query) >= percent * len(values | query)
    ]
    similarities = [len(sets[n] & query) / len(sets[n] | query) for n in expected]
    assert [match for batch in batches for match in zip(*batch)] == list(
        zip(expected, similarities)
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [*itertools.pairwise(path), *((99, n) for n in range(50, 60)), (70, 70)]
    with ScratchSpace() as scratch:
        actual = dict(
            connected_components(
                create_small_table(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert actual == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(51, 60), 99], 50),
    }


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_groups(
        near_duplicate_components(spark, sample_dir)
    ) == reference_duplicate_groups(sample_texts, 4, 85)


def generate_near_duplicates(seed):
    rng = random.Random(seed)
    versions = [
        (generate_text(9, 50) + " " + generate_text(n, 30)).split() for n in range(3)
    ]
    for _ in range(250):
        words = list(rng.choice(versions))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                ["x", "Y", "y"], k=rng.randint(0, 1)
            )
        versions.append(words)
    return dict(
        zip(rng.sample(range(-500, 500), len(versions)), map(" ".join, versions))
    )


@pytest.mark.parametrize("seed, width, percent", [(1, 4, 85), (2, 2, 70)])
def test_groups_match_brute_force_with_small_blocks(
    spark, no_broadcasts, seed, width, percent
):
    texts = generate_near_duplicates(seed)
    expected = reference_duplicate_groups(texts, width, percent)
    assert 1 < len({root for _, root in expected.values()}) < 150
    assert (
        collect_groups(
            near_duplicate_groups(
                create_corpus(spark, texts), width, percent, block_shingles=300
            )
        )
        == expected
    )


def test_edges_between_equivalence_classes_match_brute_force(spark, no_broadcasts):
    texts = dict(sorted(generate_near_duplicates(3).items())) | dict(
        enumerate(EDGE_CASE_TEXTS * 2, 1000)
    )
    texts[None] = f"{texts[min(texts)]} more"
    shingles, edges = reference_similar_pairs(texts, 4, 85)
    representatives = {}
    degrees = Counter(itertools.chain.from_iterable(edges))
    class_ids = {
        i: representatives.setdefault(
            tuple(split_on_whitespace(lowercase_ascii(text))) or i, i
        )
        for i, text in texts.items()
    }

    rows = [*texts.items(), *itertools.islice(texts.items(), 20)]
    members, pairs = find_similar_documents(
        with_clashing_columns(create_corpus(spark, rows)), 4, 85, block_shingles=300
    )
    assert Counter(
        members.select("doc_id", "n_shingles", "class_id", "n_links").collect()
    ) == Counter((i, len(shingles[i]), class_ids[i], degrees[i]) for i, _ in rows)
    assert Counter(
        pairs.select("left_id", "right_id", "similarity").collect()
    ) == Counter(
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(23)]
    boundary_texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "A  b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *boundary_texts]))
    actual = collect_groups(
        near_duplicate_groups(with_clashing_columns(create_corpus(spark, texts)), 4, 85)
    )
    assert actual == reference_duplicate_groups(texts, 4, 85)
    assert [actual[n][1] for n in (10, 11, 20, 21, 22)] == [10, 11, 20, 20, 22]


def test_keeps_one_row_per_duplicate_group(spark):
    a, b, c = (generate_text(n, 100) for n in range(3))
    rows = [
        (5, a),
        (5, a),
        (7, a + " more"),
        (None, a),
        (7, b),
        (None, c),
        (None, c),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(create_corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, a), (7, b), (None, c), (8, None), (9, None)]
    )


def test_empty_corpus(spark):
    assert drop_near_duplicates(create_corpus(spark, [])).collect() == []
    assert [
        table.collect() for table in find_similar_documents(create_corpus(spark, []))
    ] == [[], []]
