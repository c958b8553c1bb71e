"""Token counting without materializing token sequences.

Texts are split into pre-tokens at boundaries that no token can span. A pre-token known to encode as a single token
counts as 1 without being encoded. The rest are deduplicated and BPE-encoded once per slice of the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import lengths_to_offsets, iter_text_slices
from spendcast.llm.vocabulary import Vocabulary, to_model_input

_SLICE_BYTES = 8 << 20
_MERGE_BYTES = 256 << 10


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the token count of the full text, excluding BOS and EOS tokens, or 0 for null."""

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        single_tokens = pa.array(vocabulary.whole.keys(), pa.large_binary())
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for row_slice in iter_text_slices(texts, _SLICE_BYTES):
                counts[row_slice] = count_slice_tokens(
                    texts[row_slice], vocabulary, single_tokens
                )
            yield pa.array(counts)

    return F.arrow_udf(count_tokens, "long")(to_model_input(text))


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `n_tokens` column without a shuffle.

    Each row is counted independently, regardless of its id or length. Null and empty texts have 0 tokens, and
    special-token strings are treated as ordinary text. An empty corpus returns no rows.
    """
    return docs.withColumn("n_tokens", token_count(F.col("text"), vocabulary))


def count_slice_tokens(
    texts: pa.Array, vocabulary: Vocabulary, single_tokens: pa.Array
) -> np.ndarray:
    """Return the token count of each model input. `single_tokens` lists the strings that encode as one token."""
    pre_tokens, codes, bounds = vocabulary.pre_tokens(texts)
    counts = np.ones(len(pre_tokens), np.int32)
    miss_indices = np.flatnonzero(
        ~pc.is_in(pre_tokens, single_tokens).to_numpy(zero_copy_only=False)
    )
    misses = pre_tokens.take(miss_indices)
    for row_slice in iter_text_slices(misses, _MERGE_BYTES):
        counts[miss_indices[row_slice]] = [
            len(tokens) for tokens in vocabulary.merge(misses[row_slice].to_pylist())
        ]
    return np.diff(lengths_to_offsets(counts[codes])[bounds])
