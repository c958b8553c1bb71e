"""SentencePiece encoding and decoding that distributes large documents across the cluster.

A large text is split into chunks at fixed byte offsets, even inside a word or character. Each chunk yields a transfer
matrix of the paths between its boundary states (`piece_lattice`), a max-plus scan resolves the state at every boundary
(`max_plus`), and each chunk is then backtraced independently. Any other text is a single chunk with known states, so
it is backtraced without a shuffle. Token ids match the SentencePiece library regardless of the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import (
    lengths_to_offsets,
    iter_slices,
    set_default_arrow_batch_size,
    iter_text_slices,
)
from spendcast.llm.documents import KEY_COLUMNS, select_keyed_text
from spendcast.llm.expressions import bind, indices
from spendcast.llm.max_plus import MATRIX_TYPE, boundary_states
from spendcast.llm.piece_lattice import OVERHANG_LIMIT, TEXT_EDGE, Chunk, Lattice
from spendcast.llm.scratch import ScratchSpace, broadcast_if_small, keep
from spendcast.llm.vocabulary import Vocabulary, to_model_input

_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 20
_MATRIX_ARROW_TYPE = pa.list_(
    pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("score", pa.int64())])
)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    decode_again: bool = False,
    giant_bytes: int = 32_768,
    chunk_bytes: int = 4096,
    fan_in: int = 256,
) -> DataFrame:
    """Tokenize each input row, returning `doc_id`, `text_key` and `token_ids` without BOS or EOS tokens.

    `decode_again` adds a `decoded` column with the round-tripped text, without a second Python worker per encoder.
    Texts larger than `giant_bytes` are split every `chunk_bytes`; the tuning parameters do not affect the result.
    Null and empty texts have no tokens, and special-token strings are treated as plain text. Duplicate rows and null
    ids are encoded normally, an empty corpus returns no rows, and other input columns are ignored.
    """
    context_bytes = max(map(len, vocabulary.surfaces))
    if chunk_bytes < context_bytes or giant_bytes < 0 or fan_in < 2:
        raise ValueError(
            f"chunks need at least {context_bytes} bytes, and the scan a fan-in of at least 2"
        )
    set_default_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_text(docs)
    is_large = F.octet_length("text") > giant_bytes
    small_docs = texts.filter(~is_large).select(
        "doc_id", "text_key", to_model_input(F.col("text")).alias("data")
    )
    encoded_small = _backtrace_chunks(small_docs, vocabulary, decode_again)

    chunks = keep(
        _distinct_chunks(texts.filter(is_large), chunk_bytes, context_bytes),
        "text-chunks",
    )
    max_parts = (chunks.agg(F.max("part")).first()[0] or 0) + 1
    with ScratchSpace() as scratch:
        matrices = chunks.select(
            *KEY_COLUMNS,
            "part",
            _transfer_matrix(F.struct(*Chunk._fields), vocabulary).alias("matrix"),
        )
        states = boundary_states(
            scratch.store(matrices, "transfer-matrices"),
            KEY_COLUMNS,
            max_parts,
            TEXT_EDGE,
            fan_in,
        )
        states = keep(states, "boundary-states")

    entry_overhang = F.col("entry") % OVERHANG_LIMIT
    exit_overhang = F.col("exit") % OVERHANG_LIMIT
    aligned_bytes = F.substring(
        F.concat("body", "after"),
        entry_overhang + 1,
        F.length("body") - entry_overhang + exit_overhang,
    )
    ordered_token_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("part", "token_ids"))).token_ids
    )
    chunks_with_states = chunks.join(broadcast_if_small(states), [*KEY_COLUMNS, "part"])
    encoded_large = (
        _backtrace_chunks(
            chunks_with_states.select(
                "doc_id", "text_key", "copies", "part", aligned_bytes.alias("data")
            ),
            vocabulary,
            False,
        )
        .groupBy("doc_id", "text_key", "copies")
        .agg(ordered_token_ids.alias("token_ids"))
    )
    if decode_again:
        encoded_large = encoded_large.withColumn(
            "decoded", decode_tokens(F.col("token_ids"), vocabulary)
        )
    return encoded_small.unionByName(
        encoded_large.withColumn("copy", F.explode(indices(F.col("copies")))).select(
            *encoded_small.columns
        )
    )


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, matching the SentencePiece library.

    Decoding inverts encoding, except that the model treats U+2581 as a space. A null array decodes to an empty string,
    null ids and control tokens produce no output, and each invalid UTF-8 byte becomes U+FFFD. An id outside the
    vocabulary raises an error.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for batch in batches:
            offsets = lengths_to_offsets(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            )
            texts = [
                decoder.decode(batch[rows])
                for rows in iter_slices(offsets, _SLICE_TOKENS)
            ]
            yield pa.chunked_array(texts, pa.string()).combine_chunks()

    return F.arrow_udf(decode, "string")(token_ids)


def _distinct_chunks(
    large_docs: DataFrame, chunk_bytes: int, context_bytes: int
) -> DataFrame:
    """Split documents into chunks spread evenly across tasks.

    Duplicate rows are collapsed and counted in `copies`, so they are encoded only once.
    """

    def split_into_chunks(data: Column) -> Column:
        def build_chunk(part: Column) -> Column:
            start = part * chunk_bytes + 1
            return F.struct(
                part.cast("long").alias("part"),
                F.substring(
                    data,
                    start - context_bytes,
                    F.when(part > 0, context_bytes).otherwise(0),
                ).alias("before"),
                F.substring(data, start, chunk_bytes).alias("body"),
                F.substring(data, start + chunk_bytes, context_bytes).alias("after"),
            )

        return F.transform(
            indices(F.ceil(F.length(data) / chunk_bytes).cast("int")), build_chunk
        )

    chunks = large_docs.select(
        "doc_id",
        *KEY_COLUMNS,
        F.inline(bind(to_model_input(F.col("text")), split_into_chunks)),
    )
    return chunks.groupBy(*chunks.columns).agg(F.count("*").cast("int").alias("copies"))


def _transfer_matrix(chunk: Column, vocabulary: Vocabulary) -> Column:
    def compute_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(vocabulary)
        for batch in batches:
            matrices = []
            for rows in iter_text_slices(batch.field("body"), _SLICE_BYTES):
                chunks = [Chunk(**fields) for fields in batch[rows].to_pylist()]
                unique_chunks = list(dict.fromkeys(chunks))
                matrix_by_chunk = dict(
                    zip(
                        unique_chunks,
                        lattice.transfer_matrices(unique_chunks),
                        strict=True,
                    )
                )
                matrices += [matrix_by_chunk[chunk] for chunk in chunks]
            yield pa.array(matrices, _MATRIX_ARROW_TYPE)

    return F.arrow_udf(compute_matrices, MATRIX_TYPE)(chunk)


def _backtrace_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, decode_again: bool
) -> DataFrame:
    """Replace `data`, which must be aligned to token boundaries, with `token_ids`. Output is streamed in slices."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        decoder = _Decoder(vocabulary) if decode_again else None
        for batch in batches:
            for rows in iter_text_slices(batch["data"], _SLICE_BYTES):
                token_ids = lattice.encode(batch["data"][rows])
                encoded = (
                    batch[rows]
                    .drop_columns("data")
                    .append_column("token_ids", token_ids)
                )
                yield (
                    encoded.append_column("decoded", decoder.decode(token_ids))
                    if decoder
                    else encoded
                )

    added_columns_ddl = (
        "token_ids array<int>, decoded string"
        if decode_again
        else "token_ids array<int>"
    )
    return chunks.mapInArrow(
        encode_batches, f"{chunks.drop('data').schema.toDDL()}, {added_columns_ddl}"
    )


class _Decoder:
    """Concatenates token surface forms, stripping the encoder's leading space from the first non-empty token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._processor = vocabulary.processor
        self._size = len(vocabulary.surfaces)
        self._is_byte = np.isin(np.arange(self._size + 1), vocabulary.byte_ids)
        self._shows = np.array(
            [bool(surface) for surface in vocabulary.surfaces] + [False]
        )
        initial_forms = [
            vocabulary.processor.decode([token]).encode() for token in range(self._size)
        ]
        for token in vocabulary.byte_ids:
            initial_forms[token] = vocabulary.surfaces[token]
        self._forms = pa.array([*vocabulary.surfaces, b"", *initial_forms], pa.binary())

    def decode(self, token_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        )
        flat_ids = pc.list_flatten(token_lists)
        if pc.any(
            pc.or_(pc.less(flat_ids, 0), pc.greater_equal(flat_ids, self._size))
        ).as_py():
            raise ValueError(f"token ids must lie between 0 and {self._size - 1}")
        token_ids = flat_ids.fill_null(self._size).to_numpy()
        form_ids = token_ids.copy()
        visible_positions = np.append(
            np.flatnonzero(self._shows[form_ids]), len(form_ids)
        )
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        form_ids[first_visible[first_visible < offsets[1:]]] += self._size + 1
        surfaces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._forms.take(form_ids)
        )
        if not (~self._shows[token_ids[:-1]] & self._is_byte[token_ids[1:]]).any():
            with suppress(pa.ArrowInvalid):
                return pc.binary_join(surfaces, pa.scalar(b"")).cast(pa.string())
        # Fall back to SentencePiece for byte tokens that are invalid UTF-8 or are interrupted by a control token.
        non_null_tokens = (
            [token for token in tokens or () if token is not None]
            for tokens in token_lists.to_pylist()
        )
        return pa.array(
            [
                self._processor.decode(tokens) if tokens else ""
                for tokens in non_null_tokens
            ],
            pa.string(),
        )
