"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule is a labeling function that votes good or bad, or abstains. A label model estimates each rule's reliability
from the whole corpus, and a document is kept if its posterior probability of being good meets a threshold. A single
outlier signal therefore doesn't reject a document, as it would if every rule had to pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.documents import select_keyed_text, without
from spendcast.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    bind,
    covered_length,
    find_words,
    indices,
    window_hashes,
)
from spendcast.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from spendcast.llm.scratch import keep

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# One count per vote pattern is collected to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Signals computed as regex match counts.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_short_words": r"(?<!\S)[\p{Ll}\p{Lo}]{1,3}(?!\S)",
    "n_plain_words": r"(?<!\S)[(\"'\p{Pi}]?\p{L}[\p{L}\p{M}'’-]*+[)\"\p{Pf}]?[.,;:!?]?[)\"'\p{Pf}]?(?!\S)",
}


def vote(good: Column, bad: Column) -> Column:
    """Build a rule's vote column. The rule abstains if neither condition holds, e.g. when its metric is null."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default rules over the columns of `compute_text_signals`.

    No rule needs a word list, so they apply to any script that separates words with spaces.
    """
    symbol_ratio = F.try_divide("n_symbols", "n_words")
    uppercase_ratio = F.try_divide("n_capitals", "word_chars")
    non_letter_ratio = F.try_divide("n_non_letters", "word_chars")
    short_word_ratio = F.try_divide("n_short_words", "n_words")
    plain_word_ratio = F.try_divide("n_plain_words", "n_words")
    mean_word_length = F.try_divide("word_chars", "n_words")
    duplicate_line_ratio = F.when(
        F.col("n_lines") > 1, F.col("n_dup_lines") / F.col("n_lines")
    )
    repeated_word_ratio = F.try_divide("n_repeat_words", "n_words")
    consecutive_repeat_ratio = F.try_divide("n_echo_words", "n_words")
    lexical_diversity = F.try_divide("n_distinct_words", F.sqrt("n_words"))
    return {
        "symbols": vote(good=symbol_ratio < 0.02, bad=symbol_ratio > 0.1),
        "capitals": vote(good=uppercase_ratio < 0.1, bad=uppercase_ratio > 0.3),
        "non_letters": vote(good=non_letter_ratio < 0.1, bad=non_letter_ratio > 0.2),
        "function_words": vote(
            good=short_word_ratio.between(0.15, 0.7), bad=short_word_ratio < 0.08
        ),
        "plain_words": vote(good=plain_word_ratio > 0.85, bad=plain_word_ratio < 0.7),
        "word_length": vote(
            good=mean_word_length.between(3, 10), bad=~mean_word_length.between(2, 15)
        ),
        "duplicate_lines": vote(
            good=duplicate_line_ratio < 0.1, bad=duplicate_line_ratio > 0.3
        ),
        "repeats": vote(good=repeated_word_ratio < 0.05, bad=repeated_word_ratio > 0.3),
        "echoes": vote(
            good=consecutive_repeat_ratio < 0.05, bad=consecutive_repeat_ratio > 0.25
        ),
        "variety": vote(good=lexical_diversity > 4, bad=lexical_diversity < 2.5),
    }


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_key` and the counts used by the rules for each input row. Null text gives all zeros.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines` counts non-blank
    lines that duplicate an earlier line. `n_repeat_words` counts words covered by an 8-gram that occurs at least
    twice in the text, and `n_echo_words` counts words equal to the preceding word.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = select_keyed_text(docs).withColumns(
        {
            "words": find_words(text, WHITESPACE_WORD_PATTERN),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
            ),
        }
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _SIGNAL_PATTERNS.items()
        },
    }
    return tokenized_df.select(
        "doc_id",
        "text_key",
        *(col.cast("long").alias(name) for name, col in signals.items()),
    )


def score_quality(
    docs: DataFrame,
    rules: Callable[[], Mapping[str, Column]] = default_rules,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Score each document and return the scores with the fitted label model.

    Each row has its signals plus `votes`, `quality` (the posterior), `base_failed` and `kept`. A text fails the base
    filter, and is never kept, if it has fewer than 20 words (including null or empty text) or if more than 30% of its
    words are in repeated n-grams. The model is fitted on all rows, including duplicates. An empty corpus returns no
    rows and the prior model. Other input columns are ignored. The texts are read once and never shuffled.
    """
    votes = list(rules().values())
    if not 1 <= len(votes) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_df = keep(compute_text_signals(docs), "quality-signals").withColumn(
        "votes", F.array(*votes)
    )
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(votes))

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scores_df = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return (
        scores_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        ),
        model,
    )


def drop_low_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Drop the rows that `score_quality` rejects, preserving all input columns."""
    scores_df, _ = score_quality(docs, min_probability=min_probability)
    return without(docs, scores_df.filter(~F.col("kept")))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Texts whose n-gram hashes are all distinct short-circuit to 0. Otherwise, sorting makes duplicates adjacent.
    """

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        span = F.struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end"))
        return F.struct(phrase.alias("phrase"), span.alias("span"))

    def get_duplicate_spans(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.phrase == F.get(ngrams, i - 1).phrase) | (
                ngram.phrase == F.get(ngrams, i + 1).phrase
            )

        return F.filter(ngrams, has_duplicate).span

    sorted_ngrams = F.sort_array(
        F.transform(indices(F.size(words) - REPEAT_WINDOW + 1), build_ngram)
    )
    all_distinct = bind(
        window_hashes(words, REPEAT_WINDOW),
        lambda h: F.size(F.array_distinct(h)) == F.size(h),
    )
    return F.when(all_distinct, 0).otherwise(
        covered_length(F.sort_array(bind(sorted_ngrams, get_duplicate_spans)))
    )
