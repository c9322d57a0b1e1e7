"""Helpers for ragged arrays: many short sequences stored contiguously in a flat array."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield blocks of about `block_bytes`, split at text boundaries, so that working arrays fit in the CPU cache."""
    lengths = pc.binary_length(texts).to_numpy() + 1
    _, block_starts = np.unique(
        (lengths.cumsum() - lengths) // block_bytes, return_index=True
    )
    for start, end in zip(block_starts, [*block_starts[1:], len(texts)]):
        yield texts[start:end]
