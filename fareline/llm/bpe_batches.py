"""Vectorized computation of the `bpe` prefix tables for a batch of texts, one prefix length at a time."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import lengths_to_offsets
from fareline.llm.bpe import Tokenizer
from fareline.llm.pieces import pretokenize_batch

# One vectorized step costs as much as this many scalar entries, so the last few long pieces use the scalar path.
MIN_PIECES_PER_STEP = 64


class BatchEncoder:
    """Vectorized encoder with the same output as its tokenizer. Computes each distinct piece prefix once per batch."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        tokens = tokenizer.tokens
        ranks = tokenizer.ranks
        suffixes = tokenizer.endings
        self._lengths = np.array([len(token) for token in tokens])
        self._shorter = np.array([suffixes.get(token[1:], -1) for token in tokens])
        self._first_half, self._second_half = np.array(
            [pair or (-1, -1) for pair in tokenizer.halves]
        ).T.copy()
        self._made_at = np.where(self._first_half < 0, -1, np.arange(len(tokens)))

        suffix_ids = {b"": -1, **{suffix: i for i, suffix in enumerate(suffixes)}}
        self._endings = pd.Index(
            [suffix_ids[suffix[1:]] << 8 | suffix[0] for suffix in suffixes]
        )
        self._longest_token = np.array(list(suffixes.values()))
        merges = {
            ranks[token[:split]] * len(tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[split:] in ranks and token[:split] in ranks
        }
        self._merges = pd.Index(merges, dtype="int64")
        self._merge_ranks = np.array([*merges.values(), len(tokens)])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, text_offsets = pretokenize_batch(texts)
        dict_array = pieces.dictionary_encode()
        offsets = lengths_to_offsets(pc.binary_length(dict_array.dictionary).to_numpy())
        table = self._last_tokens(
            np.frombuffer(b"".join(dict_array.dictionary.to_numpy(False)), np.uint8),
            offsets,
        )

        is_used = np.zeros(len(table), bool)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        while len(cursors):
            is_used[cursors] = True
            cursors = cursors - self._lengths[table[cursors]]
            starts, cursors = starts[cursors >= starts], cursors[cursors >= starts]
        ids_by_piece = pa.ListArray.from_arrays(
            lengths_to_offsets(is_used)[offsets], table[is_used].astype(np.int32)
        )
        ordered_ids = ids_by_piece.take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(text_offsets), ordered_ids.values
        )

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        table = np.empty(len(data), np.int64)
        positions = offsets[:-1]
        ends = offsets[1:]
        prefix_ids = np.zeros(len(offsets) - 1, np.int64)
        depth = 0
        while len(positions) >= MIN_PIECES_PER_STEP:
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids << 8 | data[positions]
            )
            representatives = np.empty(len(unique_prefixes), np.int64)
            representatives[prefix_ids] = positions
            table[positions] = self._solve(data, table, representatives, depth)[
                prefix_ids
            ]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            prefix_ids = prefix_ids[active]
            depth = depth + 1
        for position, end in zip(positions, ends):
            span = slice(position - depth, end)
            table[span] = self.tokenizer.last_tokens(
                data[span].tobytes(), table[span.start : position].tolist()
            )
        return table

    def _solve(
        self, data: np.ndarray, table: np.ndarray, positions: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the last token of each prefix of `depth + 1` bytes that ends at one of `positions`."""
        suffix_ids = np.full(len(positions), -1)
        active = np.arange(len(positions))
        for lookback in range(depth + 1):
            extended_ids = self._endings.get_indexer(
                suffix_ids[active] << 8 | data[positions[active] - lookback]
            )
            active = active[extended_ids >= 0]
            if not len(active):
                break
            suffix_ids[active] = extended_ids[extended_ids >= 0]

        last_ids = self._longest_token[suffix_ids]
        pending = np.flatnonzero(self._lengths[last_ids] <= depth)
        while len(pending):
            pending = pending[
                ~self._fit(
                    table[positions[pending] - self._lengths[last_ids[pending]]],
                    last_ids[pending],
                )
            ]
            last_ids[pending] = self._shorter[last_ids[pending]]
        return last_ids

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        vocab_size = len(self._lengths)
        pair_ids, pairs = pd.factorize(left * vocab_size + right)
        left, right = np.divmod(pairs, vocab_size)
        is_valid = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        limit = vocab_size
        while len(pending):
            is_valid[pending] = no_merge = (
                self._merge_ranks[self._merges.get_indexer(left * vocab_size + right)]
                >= limit
            )
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = np.flatnonzero(no_merge & (np.maximum(left_rank, right_rank) >= 0))
            pending = pending[active]
            left = left[active]
            right = right[active]
            undo_left = (left_rank > right_rank)[active]
            limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._second_half[left], left)
            right = np.where(undo_left, right, self._first_half[right])
        return is_valid[pair_ids]
