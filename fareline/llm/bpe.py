"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every byte prefix therefore has one valid last
token: the one compatible with the last token of the preceding prefix. Backtracking through a table of these tokens
gives the encoding of any prefix. No entry depends on later bytes, so entries before an append or edit remain valid.
"""

import base64
import math
import os
from collections.abc import Mapping, Sequence
from functools import lru_cache
from pathlib import Path

from fareline.llm.pieces import PRETOKENIZE_PATTERN

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary is broadcast and uses about 0.5 KB of worker memory per token.
MAX_TOKENS = 500_000


class Tokenizer:
    """BPE tokenizer defined by merge ranks. A token's rank is its id; lower ranks merge first, left to right.

    `halves[token]` is the pair merged to form the token, or None for a single byte. `endings` maps every
    token suffix to the id of the longest token that the suffix ends with.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = {token: rank for token, rank in ranks.items() if token}
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= MAX_TOKENS
        ):
            raise ValueError(
                f"a vocabulary needs a token for every byte, and ranks below {MAX_TOKENS}"
            )
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.halves = [
            self._last_merge(token) if len(token) > 1 else None for token in self.tokens
        ]
        self.endings: dict[bytes, int] = {}
        for suffix in sorted(
            {token[start:] for token in self.ranks for start in range(len(token))},
            key=len,
        ):
            self.endings[suffix] = (
                self.ranks[suffix] if suffix in self.ranks else self.endings[suffix[1:]]
            )

    @staticmethod
    def from_file(path: str | None = None) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Defaults to `DEFAULT_RANKS_FILE` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a ranks file, or set TOKENIZER_DIR to the folder that holds the default one"
            )
        return _parse_ranks(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
            ).read_bytes()
        )

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        rank = self.ranks[token]
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merge_ranks = [
                self.ranks.get(left + right, rank)
                for left, right in zip(parts, parts[1:])
            ]
            i = merge_ranks.index(min(merge_ranks))
            if merge_ranks[i] >= rank:
                raise ValueError(f"token {rank} is not made by merges of lower rank")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _fit(self, left: int, right: int) -> bool:
        """Check if two tokens are compatible by undoing merges in reverse to detect an earlier cross-boundary merge."""
        rank_limit = math.inf
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], rank_limit)
            >= rank_limit
        ):
            left_pair = self.halves[left]
            right_pair = self.halves[right]
            if left_pair and (left > right or not right_pair):
                rank_limit, left = left, left_pair[1]
            elif right_pair:
                rank_limit, right = right + 1, right_pair[0]
            else:
                return True
        return False

    def last_tokens(self, piece: bytes, precomputed: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of `piece`, resuming after the `precomputed` entries."""
        table = list(precomputed)
        for end in range(len(table) + 1, len(piece) + 1):
            start = end - 1
            while start and piece[start - 1 : end] in self.endings:
                start -= 1
            candidate = self.endings[piece[start:end]]
            while (prefix_len := end - len(self.tokens[candidate])) and not self._fit(
                table[prefix_len - 1], candidate
            ):
                candidate = self.endings[self.tokens[candidate][1:]]
            table.append(candidate)
        return table

    def ids_of(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a prefix table to get the token ids. Tables of consecutive pieces may be concatenated."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token ids. `BatchEncoder` is much faster for many texts."""
        return [
            token
            for piece in PRETOKENIZE_PATTERN.findall(text)
            for token in self.ids_of(self.last_tokens(piece.encode()))
        ]


@lru_cache(maxsize=2)
def _parse_ranks(content: bytes) -> Tokenizer:
    return Tokenizer(
        {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
    )
