"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf spans whole pre-tokens between two safe split boundaries, and every node
stores the character and token counts of its subtree. The character counts locate the leaves affected by an edit,
including one character of context on each side, since a boundary depends on both adjacent characters. Only those
leaves are re-encoded, and only their ancestors' sums are updated. The trees are plain array columns, so they can be
stored with the documents.

All operators treat null text as empty, never truncate long texts, give duplicate rows the same result, return no rows
for empty input, and overwrite input columns that have the same name as an output column.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareline.llm.bpe import Tokenizer
from fareline.llm.bpe_batches import BatchEncoder
from fareline.llm.columns import empty_if_null
from fareline.llm.edits import Edit, normalise_edits, edited, group_overlapping_edits
from fareline.llm.pieces import find_next_boundary
from fareline.llm.workers import with_batch_results

TREE_SCHEMA = "n_tokens long, token_tree struct<chars:array<int>,tokens:array<int>>"
EDITED_SCHEMA = f"text string, {TREE_SCHEMA}, reencoded_chars long"

LEAF_CHARS = 256
# Leaves may grow to this multiple of their target size before later leaves have to be shifted.
MAX_GROWTH_FACTOR = 4

Leaf = tuple[int, int]

# Returns sorted, non-overlapping edits for a text.
Editor = Callable[[str], list[Edit]]


class SegmentTree:
    """Sums of characters and tokens in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from (characters, tokens) leaves, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        tree = cls(chars, tokens)
        tree._sum_above(0, width)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> int:
        """Return the index of the leaf containing a character position, clamping the position to the text."""
        node = 1
        position = min(max(position, 0), self.chars[1] - 1)
        while node < self.width:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node - self.width

    def chars_before(self, leaf: int) -> int:
        """Return the character offset at which a leaf starts."""
        if leaf == self.width:
            return self.chars[1]
        node, total = leaf + self.width, 0
        while node > 1:
            total += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return total

    def replace(self, first: int, end: int, leaves: list[Leaf]) -> None:
        """Replace the leaves in [first, end). If the new ones do not fit, shift later leaves, keeping their counts."""
        leaf_slice = slice(self.width + first, self.width + end)
        padding = end - first - len(leaves)
        if padding >= 0:
            self.chars[leaf_slice], self.tokens[leaf_slice] = zip(
                *leaves, *[(0, 0)] * padding
            )
            self._sum_above(first, end)
        else:
            old_leaves = list(zip(self.chars[self.width :], self.tokens[self.width :]))
            rebuilt = self.over(
                [
                    *old_leaves[:first],
                    *leaves,
                    *(leaf for leaf in old_leaves[end:] if leaf[0]),
                ]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _sum_above(self, first: int, end: int) -> None:
        low, high = self.width + first, self.width + end - 1
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                sums[low : high + 1] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(low, high + 1)
                ]


# A tree, its text, and the normalised edits to apply to that text.
Change = tuple[SegmentTree, str, list[Edit]]


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    leaves, start = [], 0
    while start < len(text):
        end = find_next_boundary(text, start + leaf_chars - 1)
        leaves.append(text[start:end])
        start = end
    return leaves


class _Patch(NamedTuple):
    """Replacement texts for a tree's leaves in the range [first, end)."""

    tree: SegmentTree
    first: int
    end: int
    texts: list[str]


def _build_patches(
    tree: SegmentTree, text: str, edits: list[Edit], leaf_chars: int
) -> Iterator[_Patch]:
    leaf_ranges = [
        (tree.leaf_at(edit.start - 1), tree.leaf_at(edit.end) + 1) for edit in edits
    ]
    for first, end, group in group_overlapping_edits(edits, leaf_ranges):
        region = edited(text, group, tree.chars_before(first), tree.chars_before(end))
        avg_chars = -(-len(region) // (end - first))
        can_fit = text and avg_chars <= MAX_GROWTH_FACTOR * leaf_chars
        yield _Patch(
            tree,
            first,
            end,
            _split_into_leaves(
                region, max(avg_chars, leaf_chars) if can_fit else leaf_chars
            ),
        )


def update_token_trees(
    changes: list[Change], encoder: BatchEncoder, leaf_chars: int
) -> list[int]:
    """Apply normalised edits to each tree in place and return the number of characters encoded per tree."""
    patches = [list(_build_patches(*change, leaf_chars)) for change in changes]
    # Apply each tree's patches in reverse so that the leaf indices of the remaining patches stay valid.
    ordered_patches = [
        patch for tree_patches in patches for patch in reversed(tree_patches)
    ]
    encoded = encoder.encode(
        [text for patch in ordered_patches for text in patch.texts]
    )
    counts = iter(encoded.value_lengths().to_numpy().tolist())
    for tree, first, end, texts in ordered_patches:
        tree.replace(first, end, [(len(text), next(counts)) for text in texts])
    return [
        sum(len(text) for patch in tree_patches for text in patch.texts)
        for tree_patches in patches
    ]


def _make_initial_change(text: str) -> Change:
    return SegmentTree.over([]), "", [Edit(0, 0, text)]


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add `n_tokens` and `token_tree` for each `text`, using leaves of `leaf_chars` characters or slightly more."""
    encoder_bc = docs.sparkSession.sparkContext.broadcast(BatchEncoder(tokenizer))

    def count_batch(texts: pa.Array) -> list[tuple]:
        changes = [_make_initial_change(text) for text in texts.to_pylist()]
        update_token_trees(changes, encoder_bc.value, leaf_chars)
        return [(tree.tokens[1], (tree.chars, tree.tokens)) for tree, _, _ in changes]

    return with_batch_results(docs, count_batch, TREE_SCHEMA, empty_if_null("text"))


def recount_edited(
    docs: DataFrame, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's `edits` (see `normalise_edits`) to its `text`, `token_tree` and `n_tokens`.

    `reencoded_chars` reports how many characters were re-encoded. The result can be edited again. A tree that is
    null or does not match the length of its text is rebuilt.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(BatchEncoder(tokenizer))

    def build_change(
        text: str, stored_tree: dict | None, raw_edits: list[dict] | None
    ) -> Change:
        edits = normalise_edits(raw_edits, len(text))
        if stored_tree and stored_tree["chars"][1] == len(text):
            return SegmentTree(**stored_tree), text, edits
        return _make_initial_change(edited(text, edits))

    def recount_batch(*columns: pa.Array) -> list[tuple]:
        changes = list(map(build_change, *(column.to_pylist() for column in columns)))
        return [
            (edited(text, edits), tree.tokens[1], (tree.chars, tree.tokens), reencoded)
            for (tree, text, edits), reencoded in zip(
                changes, update_token_trees(changes, encoder_bc.value, leaf_chars)
            )
        ]

    return with_batch_results(
        docs,
        recount_batch,
        EDITED_SCHEMA,
        empty_if_null("text"),
        col("token_tree"),
        col("edits"),
    )


def count_tokens_with_edits(
    docs: DataFrame,
    tokenizer: Tokenizer,
    editors: Sequence[Editor],
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Build the token tree for each `text`, then apply the editors in order, updating the tree after each.

    Adds the columns of `recount_edited`, plus `n_tokens_before` and `n_edits`. All steps run in one Python worker,
    whereas chained operators would each need their own.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(BatchEncoder(tokenizer))

    def edit_batch(column: pa.Array) -> list[tuple]:
        texts = column.to_pylist()
        changes = list(map(_make_initial_change, texts))
        update_token_trees(changes, encoder_bc.value, leaf_chars)
        trees = [tree for tree, _, _ in changes]
        n_tokens_before, (reencoded, n_edits) = [
            tree.tokens[1] for tree in trees
        ], np.zeros((2, len(texts)), np.int64)
        for editor in editors:
            edits = list(map(editor, texts))
            reencoded += update_token_trees(
                list(zip(trees, texts, edits)), encoder_bc.value, leaf_chars
            )
            n_edits += list(map(len, edits))
            texts = list(map(edited, texts, edits))
        return [
            (text, tree.tokens[1], (tree.chars, tree.tokens), *metrics)
            for text, tree, *metrics in zip(
                texts, trees, reencoded, n_tokens_before, n_edits
            )
        ]

    return with_batch_results(
        docs,
        edit_batch,
        f"{EDITED_SCHEMA}, n_tokens_before long, n_edits long",
        empty_if_null("text"),
    )
