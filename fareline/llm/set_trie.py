"""Join two bounded blocks of weighted sets through a prefix tree.

The sets of one block, with their elements in the global order, are the paths of a compressed trie. All sets of the
other block descend it together. The overlap along an edge is counted once for every set below it, and a probe leaves a
subtree as soon as what remains of either side cannot reach the threshold.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fareline.llm.arrays import lengths_to_offsets


class Block(NamedTuple):
    """Sets in flat arrays. `sizes` also counts the shingles that are in no element."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    offsets: np.ndarray
    ranks: np.ndarray
    weights: np.ndarray


def meets_jaccard_threshold(overlap, first_size, second_size, percent: int):
    """Whether an intersection is at least `percent` of the union; for numbers, arrays and columns alike."""
    return 100 * overlap >= percent * (first_size + second_size - overlap)


def unpack_blocks(*blocks: pa.StructArray) -> list[Block]:
    """Unpack blocks and number their elements jointly, rarest first."""
    parts = [block.field("elements").flatten() for block in blocks]
    joined = pa.concat_arrays(parts)
    frequencies, elements, weights = (
        joined.field(name).to_numpy() for name in ("frequency", "element", "weight")
    )
    _, firsts, numbers = np.unique(elements, return_index=True, return_inverse=True)
    ranks = np.argsort(np.argsort(frequencies[firsts], kind="stable"))[numbers]
    return [
        Block(
            *(block.field(name).to_numpy() for name in ("doc_id", "size", "copies")),
            lengths_to_offsets(block.field("elements").value_lengths().to_numpy()),
            ranks[start:end],
            weights[start:end],
        )
        for block, (start, end) in zip(
            blocks, pairwise(lengths_to_offsets(list(map(len, parts))))
        )
    ]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    shorter = min(len(first), len(second))
    return int(np.append(first[:shorter] != second[:shorter], True).argmax())


class _ProbeIndex:
    """Answers, for many sets at once, what they share with an edge and what they have left from an element on."""

    def __init__(self, block: Block, n_ranks: int) -> None:
        owners = np.repeat(np.arange(len(block.ids)), np.diff(block.offsets))
        self._holds = np.zeros((n_ranks, len(block.ids)), bool)
        self._holds[block.ranks, owners] = True
        self._keys = owners * n_ranks + block.ranks
        self._n_ranks = n_ranks
        self._weight_before = lengths_to_offsets(block.weights)
        self._weight_at_end = self._weight_before[block.offsets[1:]]

    def overlap(
        self, probes: np.ndarray, ranks: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return np.einsum("e,ep->p", weights, self._holds[ranks].take(probes, axis=1))

    def remaining(self, probes: np.ndarray, rank: int) -> np.ndarray:
        passed = np.searchsorted(self._keys, probes * self._n_ranks + rank)
        return self._weight_at_end[probes] - self._weight_before[passed]


def find_similar_sets(
    stored: Block, probing: Block, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Each stored set that a probe reaches, with the probes that are similar to it, all by number in their block.

    In sorted order a node of the trie is a range of paths, and its children part where neighbours share the least.
    """
    paths = [stored.ranks[start:end] for start, end in pairwise(stored.offsets)]
    order = np.array(
        sorted(
            range(len(paths)), key=lambda number: paths[number].astype(">u4").tobytes()
        )
    )
    in_common = np.array(
        [
            _common_prefix_length(paths[first], paths[second])
            for first, second in pairwise(order)
        ],
        int,
    )
    weight_before = lengths_to_offsets(stored.weights)
    path_weights = np.diff(weight_before[stored.offsets])[order]
    sizes = stored.sizes[order]
    probes = _ProbeIndex(probing, max(stored.ranks.max(), probing.ranks.max()) + 1)

    waiting = [
        (
            0,
            len(order),
            0,
            np.arange(len(probing.ids)),
            np.zeros(len(probing.ids), np.int64),
        )
    ]
    while waiting:
        low, high, depth, alive, overlaps = waiting.pop()
        partings = in_common[low : high - 1]
        next_depth = partings.min(initial=len(paths[order[low]]))
        root = stored.offsets[order[low]]
        edge = slice(root + depth, root + next_depth)
        if next_depth > depth:
            left_below = path_weights[low:high].max() - (
                weight_before[edge.start] - weight_before[root]
            )
            at_best = overlaps + np.minimum(
                left_below, probes.remaining(alive, stored.ranks[edge.start])
            )
            hopeful = meets_jaccard_threshold(
                at_best, probing.sizes[alive], sizes[low:high].min(), percent
            )
            if not hopeful.any():
                continue
            alive = alive[hopeful]
            overlaps = overlaps[hopeful] + probes.overlap(
                alive, stored.ranks[edge], stored.weights[edge]
            )
        if high - low == 1:
            yield order[low], alive[
                meets_jaccard_threshold(
                    overlaps, probing.sizes[alive], sizes[low], percent
                )
            ]
        else:
            cuts = [low, *(low + 1 + np.flatnonzero(partings == next_depth)), high]
            waiting += [
                (start, end, next_depth, alive, overlaps)
                for start, end in pairwise(cuts)
            ]


def summarise_links(
    stored: Block, probing: Block, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each linked set of two blocks: its id, the documents it links to, and the smallest id that it reaches here.

    The blocks are disjoint or the same. The summary has a row for each set, however many links there are.
    """
    linked = np.zeros((len(stored.ids), len(probing.ids)), bool)
    for number, partners in find_similar_sets(stored, probing, percent):
        linked[number, partners] = True
    linked &= stored.ids[:, None] != probing.ids

    stored_roots = stored.ids
    probing_roots = probing.ids
    highest = np.iinfo(np.int64).max
    while True:
        probing_roots = np.minimum(
            probing_roots, np.where(linked, stored_roots[:, None], highest).min(axis=0)
        )
        lowered = np.minimum(
            stored_roots, np.where(linked, probing_roots, highest).min(axis=1)
        )
        if (lowered == stored_roots).all():
            break
        stored_roots = lowered

    sides = [(stored.ids, linked @ probing.copies, stored_roots)]
    if stored.ids[0] in probing.ids:
        # Both sides of each link are in the one block, but a root has so far travelled only between the sides.
        roots = dict(zip(probing.ids, probing_roots))
        sides = [
            (
                stored.ids,
                sides[0][1],
                np.minimum(stored_roots, [roots[doc_id] for doc_id in stored.ids]),
            )
        ]
    else:
        sides.append((probing.ids, stored.copies @ linked, probing_roots))
    ids, links, roots = map(np.concatenate, zip(*sides))
    return ids[links > 0], links[links > 0], roots[links > 0]
