"""Encode documents to token ids, re-encode incrementally after appends and edits, and decode, all without a shuffle.

All operators treat null text and null ids as empty, never truncate text, and give duplicate rows the same result.
Empty input returns no rows, and result columns overwrite input columns of the same name.
"""

from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, length, lit, struct

from fareline.llm.arrays import lengths_to_offsets
from fareline.llm.bpe import Tokenizer
from fareline.llm.bpe_batches import BatchEncoder
from fareline.llm.columns import empty_if_null
from fareline.llm.edits import (
    EDITS_SCHEMA,
    Edit,
    normalise_edits,
    edited,
    group_overlapping_edits,
)
from fareline.llm.pieces import (
    PRETOKENIZE_PATTERN,
    find_next_boundary,
    find_previous_boundary,
)
from fareline.llm.workers import with_batch_results, with_row_results

EDITABLE_SCHEMA = (
    "text string, last_tokens array<int>, ids array<int>, recomputed_bytes long"
)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `ids`, the token ids of each text. Special token strings are encoded as ordinary text."""
    encoder_bc = docs.sparkSession.sparkContext.broadcast(BatchEncoder(tokenizer))

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [encoder_bc.value.encode(texts.to_pylist())], ["ids"]
        )

    return with_batch_results(
        docs, encode_texts, "ids array<int>", empty_if_null(text_column)
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `decoded`, the bytes decoded from `ids`. It is null if any id is null or out of vocabulary."""
    vocabulary_bc = df.sparkSession.sparkContext.broadcast(_build_vocabulary(tokenizer))

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [_decode_batch(vocabulary_bc.value, id_lists)], ["decoded"]
        )

    return with_batch_results(df, decode_ids, "decoded binary", col("ids"))


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `ids`, `decoded` and `packed_ids` (little-endian 32-bit integers, as stored in training files).

    Both steps share one Python worker, whereas chaining `encode` and `decode` would use one worker each.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(
        (BatchEncoder(tokenizer), _build_vocabulary(tokenizer))
    )

    def round_trip_texts(texts: pa.Array) -> pa.Array:
        encoder, vocabulary = codec_bc.value
        id_lists = encoder.encode(texts.to_pylist())
        ids = id_lists.values.to_numpy().astype("<u4")
        packed = pa.array(
            [
                ids[start:end].tobytes()
                for start, end in pairwise(id_lists.offsets.to_numpy())
            ],
            pa.binary(),
        )
        columns = {
            "ids": id_lists,
            "decoded": _decode_batch(vocabulary, id_lists),
            "packed_ids": packed,
        }
        return pa.record_batch(columns).to_struct_array()

    return with_batch_results(
        docs,
        round_trip_texts,
        "ids array<int>, decoded binary, packed_ids binary",
        empty_if_null(text_column),
    )


def _build_vocabulary(tokenizer: Tokenizer) -> pa.Array:
    return pa.array([token or None for token in tokenizer.tokens], pa.binary())


def _decode_batch(vocabulary: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def encode_editable(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode `text` and store `last_tokens`, the last token of each byte prefix, for later appends and edits."""
    return _apply_edits(
        docs.drop("last_tokens").withColumn("last_tokens", lit(None)),
        tokenizer,
        lit(None),
    )


def append_text(df: DataFrame, tokenizer: Tokenizer, appended_column: str) -> DataFrame:
    """Append text to the output of `encode_editable`. The result matches a full re-encode of the new text."""
    end = length(empty_if_null("text"))
    return _apply_edits(df, tokenizer, array(struct(end, end, appended_column)))


def edit_text(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's `edits` (see `normalise_edits`) to the output of `encode_editable`.

    Returns the updated `text`, `last_tokens` and `ids`. `recomputed_bytes` counts the entries that could not be
    reused: those from an edit to the next stable pre-token boundary. If `last_tokens` does not match the text's byte
    length, it is recomputed from scratch.
    """
    return _apply_edits(df, tokenizer, col("edits"))


def _apply_edits(
    df: DataFrame, tokenizer: Tokenizer, edits_column: Column
) -> DataFrame:
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def reencode_row(
        text: str, last_tokens: list[int] | None, raw_edits: list[dict] | None
    ) -> tuple:
        edits = normalise_edits(raw_edits, len(text))
        new_text = edited(text, edits)
        if last_tokens is None or len(last_tokens) != len(text.encode()):
            text = ""
            last_tokens = []
            edits = [Edit(0, 0, new_text)]
        new_last_tokens, recomputed_bytes = _update_last_tokens(
            tokenizer_bc.value, text, last_tokens, edits
        )
        return (
            new_text,
            new_last_tokens,
            tokenizer_bc.value.ids_of(new_last_tokens),
            recomputed_bytes,
        )

    inputs = (
        empty_if_null("text"),
        col("last_tokens").cast("array<int>"),
        edits_column.cast(EDITS_SCHEMA),
    )
    return with_row_results(df, reencode_row, EDITABLE_SCHEMA, *inputs)


def _update_last_tokens(
    tokenizer: Tokenizer, text: str, last_tokens: list[int], edits: list[Edit]
) -> tuple[list[int], int]:
    affected_spans = [
        (find_previous_boundary(text, edit.start), find_next_boundary(text, edit.end))
        for edit in edits
    ]
    new_last_tokens: list[int] = []
    recomputed_bytes = consumed_chars = consumed_bytes = 0
    for start, end, group in group_overlapping_edits(edits, affected_spans):
        offset = consumed_bytes + len(text[consumed_chars:start].encode())
        new_last_tokens += last_tokens[consumed_bytes:offset]
        old_boundaries = list(
            accumulate(
                (
                    len(piece.encode())
                    for piece in PRETOKENIZE_PATTERN.findall(text[start:end])
                ),
                initial=offset,
            )
        )
        old_ends = dict(pairwise(old_boundaries))
        first_edit_offset = offset + len(text[start : group[0].start].encode())
        for piece in map(
            str.encode, PRETOKENIZE_PATTERN.findall(edited(text, group, start, end))
        ):
            # If a pre-token starts at an old boundary, reuse its entries up to the first changed byte.
            reused = last_tokens[
                offset : min(
                    old_ends.get(offset, offset), offset + len(piece), first_edit_offset
                )
            ]
            new_last_tokens += tokenizer.last_tokens(piece, reused)
            recomputed_bytes += len(piece) - len(reused)
            offset += len(piece)
        consumed_chars = end
        consumed_bytes = old_boundaries[-1]
    return new_last_tokens + last_tokens[consumed_bytes:], recomputed_bytes
