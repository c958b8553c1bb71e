"""Detect license notices with an exact set-containment join of text blocks and templates, using Spark built-ins.

A block matches a template if it contains a given fraction of the template's distinct tokens. Tokens are sorted by
ascending corpus frequency, so the prefix, length and positional filters of Xiao et al. (2008) leave few candidate
pairs to verify, with no false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.documents import KEY_COLUMNS, select_keyed_text
from spendcast.llm.expressions import (
    ALNUM_WORD_PATTERN,
    ascii_lower,
    bind,
    find_words,
    indices,
)
from spendcast.llm.license_texts import PHRASES, TEMPLATES
from spendcast.llm.scratch import constant_table, keep

# Limits the size of the token counts collected to the driver and of the broadcast template index.
MAX_TEMPLATE_WORDS = 20_000

# Split blocks at blank lines or line breaks that follow a sentence end, so hard-wrapped sentences stay in one block.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_words`, `mentions` and `matches` for each input row.

    `mentions` lists `(word, label)` for each phrase occurrence, where `word` is its start offset. `matches` lists
    `(block, template, label, containment)` for each block whose containment of a template is at least `threshold`.
    Word, block and template indices are zero-based. Null or empty text yields zero words and two empty arrays.
    Duplicate rows get identical results, an empty corpus yields no rows, and other input columns are ignored. The
    text is scanned once, and only tokens in the template vocabulary are passed downstream.
    """
    token_sets = [set(_tokenize(text)) for _, text in templates]
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if (
        not token_sets
        or not all(token_sets)
        or sum(map(len, token_sets)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates that each have a word, and at most {MAX_TEMPLATE_WORDS} words in all"
        )
    vocabulary = sorted(set().union(*token_sets))

    scanned = keep(_scan(docs, vocabulary, phrases), "license-blocks")
    blocks = scanned.select(
        *KEY_COLUMNS, F.posexplode("blocks").alias("block", "tokens")
    )
    token_counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: -token_counts.get(token, 0)
    )

    tokenized_templates = [
        (label, tokens)
        for (label, _), tokens in zip(templates, token_sets, strict=True)
    ]
    matched_pairs = _containment_join(
        blocks, tokenized_templates, tokens_by_frequency, Fraction(str(threshold))
    )
    match = F.struct("block", "template", "label", "containment")
    matches = matched_pairs.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return scanned.join(matches, KEY_COLUMNS, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        "mentions",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _scan(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Reduce each block to its distinct template tokens, since other tokens cannot contribute to an overlap."""
    blocks = F.split(ascii_lower(F.col("text")), BLOCK_END)
    tokenized = select_keyed_text(docs).withColumn(
        "blocks",
        F.transform(blocks, lambda block: find_words(block, ALNUM_WORD_PATTERN)),
    )

    def filter_to_vocabulary(words: Column) -> Column:
        return F.array_distinct(
            F.filter(words, lambda word: word.isin(list(vocabulary)))
        )

    return tokenized.select(
        "doc_id",
        *KEY_COLUMNS,
        F.aggregate(
            "blocks", F.lit(0).cast("long"), lambda acc, words: acc + F.size(words)
        ).alias("n_words"),
        bind(F.flatten("blocks"), lambda words: _find_mentions(words, phrases)).alias(
            "mentions"
        ),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: Sequence[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return F.forall(
                F.sequence(F.lit(0), F.lit(len(phrase) - 1)),
                lambda k: words[start + k] == phrase_words[k],
            )

        phrase_words = F.array(*map(F.lit, phrase))
        num_starts = F.when(
            F.array_contains(words, phrase[0]), F.size(words) - len(phrase) + 1
        )
        starts = F.filter(indices(num_starts), matches_at)
        return F.transform(
            starts,
            lambda pos: F.struct(
                pos.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )

    mentions = [
        find_occurrences(_tokenize(phrase), label)
        for phrase, label in phrases.items()
        if _tokenize(phrase)
    ]
    return F.sort_array(
        F.concat(F.array().cast("array<struct<word: long, label: string>>"), *mentions)
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, set[str]]],
    tokens_by_frequency: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Return matching block-template pairs, with one row per token shared by their prefixes.

    A token's rank is its 1-based position in `tokens_by_frequency`, so descending ranks put the rarest token first.
    """
    rank_by_token = {token: rank for rank, token in enumerate(tokens_by_frequency, 1)}
    min_overlaps = [math.ceil(threshold * len(tokens)) for _, tokens in templates]
    rows = [
        (
            template_id,
            label,
            sorted((rank_by_token[token] for token in tokens), reverse=True),
            min_overlaps[template_id],
        )
        for template_id, (label, tokens) in enumerate(templates)
    ]
    template_sets = constant_table(
        blocks.sparkSession,
        rows,
        "template int, label string, wanted array<long>, needed int",
    )
    block_size = F.size("held")
    template_size = F.size("wanted")
    min_overlap = F.col("needed")
    prefixes = template_sets.select(
        "template",
        "needed",
        F.explode(F.slice("wanted", 1, template_size - min_overlap + 1)).alias("token"),
    )

    token_order = F.array(*map(F.lit, tokens_by_frequency))
    ranks = F.sort_array(
        F.transform("tokens", lambda token: F.array_position(token_order, token)),
        asc=False,
    )
    probes = (
        blocks.filter(F.size("tokens") >= min(min_overlaps))
        .select(*KEY_COLUMNS, "block", ranks.alias("held"))
        .select(
            "*",
            F.posexplode(F.slice("held", 1, block_size - min(min_overlaps) + 1)).alias(
                "position", "token"
            ),
        )
    )
    length_filter = block_size >= min_overlap
    positional_filter = block_size - F.col("position") >= min_overlap
    overlap = F.size(F.array_intersect("held", "wanted"))
    return (
        probes.join(F.broadcast(prefixes), "token")
        .filter(length_filter & positional_filter)
        .join(F.broadcast(template_sets.drop("needed")), "template")
        .filter(overlap >= min_overlap)
        .select(
            *KEY_COLUMNS,
            "block",
            "template",
            "label",
            (overlap / template_size).alias("containment"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(ALNUM_WORD_PATTERN, text.encode().lower().decode())
