import random
import re
import textwrap

import pytest

from spendcast.llm.license_texts import PHRASES, TEMPLATES
from spendcast.llm.licenses import BLOCK_END, scan_licenses
from spendcast.llm.queries import license_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus,
    plain_words,
    generate_text,
    with_clashing_columns,
)


def mentions(text):
    words = plain_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def matches(text, templates, threshold_percent):
    blocks = [set(plain_words(block)) for block in re.split(BLOCK_END, text or "")]
    template_word_sets = [
        (label, set(plain_words(template))) for label, template in templates
    ]
    return [
        (block_index, template_index, label, len(block & words) / len(words))
        for block_index, block in enumerate(blocks)
        for template_index, (label, words) in enumerate(template_word_sets)
        if 100 * len(block & words) >= threshold_percent * len(words)
    ]


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    actual = collect_by_id(license_labels(spark, sample_dir))
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        phrase_mentions, template_matches = mentions(text), matches(text, TEMPLATES, 90)
        starts = [start for start, _ in phrase_mentions]
        base_labels = {label for _, label in phrase_mentions}
        assert actual[doc_id][1:] == (
            len(plain_words(text)),
            len(phrase_mentions),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | {match[2] for match in template_matches})),
            max((match[3] for match in template_matches), default=0.0),
        )
    assert any(row.labels != row.base_labels for row in actual.values())


@pytest.mark.parametrize("percent", [35, 70, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    words = [f"w{n}" for n in range(25)]

    def generate_line(max_words):
        return (
            " ".join(rng.choices(words, range(25, 0, -1), k=rng.randint(1, max_words)))
            + "."
        )

    templates = [(f"t{n}", generate_line(12)) for n in range(15)]
    texts = {n: "\n".join(generate_line(30) for _ in range(4)) for n in range(80)}
    actual = collect_by_id(
        scan_licenses(create_corpus(spark, texts), templates, {}, percent / 100)
    )
    expected = {n: matches(text, templates, percent) for n, text in texts.items()}
    assert {n: list(map(tuple, row.matches)) for n, row in actual.items()} == expected
    assert any(expected.values())


def test_detects_wrapped_and_reworded_notice_without_license_name(spark):
    notice = textwrap.fill(
        dict(TEMPLATES)["bsd"].replace("permitted", "allowed").upper(), 30
    )
    (row,) = scan_licenses(
        create_corpus(spark, {1: f"{generate_text(1, 22)}\n{notice}"})
    ).collect()
    assert row.mentions == []
    assert [(match.block, match.label) for match in row.matches] == [(1, "bsd")]
    assert 0.9 <= row.matches[0].containment < 1


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc\n\nby: MIT.\nLicense",
        "submit license, mit licenses, cc",
        "cc cc by by",
    ]
    rows = [
        *enumerate(texts),
        (None, "Released under the MIT License."),
        (None, "Released under the MIT License."),
    ]
    result_rows = scan_licenses(
        with_clashing_columns(create_corpus(spark, rows))
    ).collect()
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.mentions)), list(map(tuple, r.matches)))
        for r in result_rows
    ]
    expected = [
        (i, len(plain_words(text)), mentions(text), matches(text, TEMPLATES, 90))
        for i, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert scan_licenses(create_corpus(spark, [])).count() == 0
