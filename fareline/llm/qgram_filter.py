"""Approximate string matching using the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and Myers, 2006).

If a window of w characters occurs in a text with at most k edits, the two share w + 1 - q(k + 1) q-grams, all on
k + 1 adjacent diagonals. Bands of 2(k + 1) diagonals that overlap by half therefore give no false negatives. Only
bands with that many shared q-grams are aligned, and alignment is restricted to the band.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from fareline.llm.arrays import to_code_points, concatenate_ranges, lengths_to_offsets

_GAP, _SPACE = 0, ord(" ")
# Batch sizes that limit the memory used by intermediate arrays on repetitive texts.
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 1 << 11


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds: `window` characters of an item (or all of a shorter one), within an edit budget.

    An exact passage of that length is found at any offset in the item. Items shorter than `min_chars` are skipped
    because they could match by chance.
    """

    window: int = 100
    edit_percent: int = 10
    min_chars: int = 32
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 2 <= 2 * self.q <= self.min_chars <= self.window
            or self.edit_percent < 0
        ):
            raise ValueError(
                "a window needs at least min_chars, min_chars two q-grams, and edits cannot be negative"
            )

    def edit_budget(self, length: int) -> int:
        """Return `edit_percent` of `length`, capped so that at least q shared q-grams remain for the filter."""
        return min(length * self.edit_percent // 100, (length + 1) // self.q - 2)

    def windows(self, text: str) -> list[str]:
        """Return the distinct sliding windows of the normalised text, including one aligned to its end.

        The stride is twice the edit budget, so any window-length passage is within one budget of a window.
        """
        normalised = (
            normalise([text], gap=1).codes[1:-1].tobytes().decode("utf-32-le").strip()
        )
        last_start = max(len(normalised) - self.window, 0)
        stride = max(2 * self.edit_budget(self.window), 1)
        starts = (
            [*range(0, last_start, stride), last_start]
            if len(normalised) >= self.min_chars
            else []
        )
        return sorted({normalised[start : start + self.window] for start in starts})


class NormalisedTexts(NamedTuple):
    """Gap-separated normalised texts: their code points, and the original offset of each code point and text."""

    codes: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray


@cache
def _build_case_fold_table() -> np.ndarray:
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in chars),
        np.uint32,
    )


def normalise(texts: Sequence[str], gap: int) -> NormalisedTexts:
    """Lowercase the texts and collapse each run of non-alphanumeric characters into a single space."""
    text_starts = gap + lengths_to_offsets([len(text) + gap for text in texts])
    codes = _build_case_fold_table().take(
        to_code_points((" " * gap).join(["", *texts, ""]))
    )
    codes[text_starts[:, None] - np.arange(1, gap + 1)] = _GAP
    source_offsets = np.flatnonzero((codes != _SPACE) | (np.roll(codes, 1) > _SPACE))
    return NormalisedTexts(codes[source_offsets], source_offsets, text_starts)


class WindowMatch(NamedTuple):
    """A match: the text index, window index, code point range in the original text, and edit distance."""

    text: int
    window: int
    start: int
    end: int
    edits: int


class WindowIndex:
    """A q-gram hash index over normalised windows. Collisions only add hits, so they cause no false negatives."""

    def __init__(self, windows: Sequence[str], tolerance: MatchTolerance) -> None:
        self._q = tolerance.q
        self._width = tolerance.window
        self._half_band = tolerance.edit_budget(tolerance.window) + 1
        self._lengths = np.array([len(window) for window in windows], np.int64)
        self._budgets = np.array(
            [tolerance.edit_budget(len(window)) for window in windows], np.int64
        )
        self._needed = self._lengths + 1 - self._q * (self._budgets + 1)
        codes = to_code_points("".join(window.ljust(self._width) for window in windows))
        self._codes = codes.reshape(len(windows), self._width)

        positions = concatenate_ranges(
            np.arange(len(windows)) * self._width, self._lengths + 1 - self._q
        )
        self._bits = (8 * len(positions) + 1).bit_length()
        slots = self._slots(codes)[positions]
        self._slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_offsets) > 0
        # An entry plus a text position gives a diagonal ID. Each window has its own disjoint range of IDs.
        self._range = self._half_band << 32
        window_ids, offsets = np.divmod(positions[np.argsort(slots)], self._width)
        self._entries = window_ids * self._range + 2 * self._width - offsets

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) + 1 - self._q, 0), np.uint32)
        for offset in range(self._q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._bits)

    def search(self, texts: Sequence[str]) -> Iterator[WindowMatch]:
        """Yield the best window match in each band that has one. Adjacent bands may yield duplicates."""
        # The gap exceeds the edit budget, so no match can span two texts.
        codes, source_offsets, text_starts = normalise(texts, gap=self._half_band)
        for bands in self._promising_bands(codes):
            for batch_start in range(0, len(bands), BANDS_PER_BATCH):
                for window_id, start, end, edits in self._align(
                    codes, bands[batch_start : batch_start + BANDS_PER_BATCH]
                ):
                    text_id = (
                        int(
                            np.searchsorted(
                                text_starts, source_offsets[(start + end) // 2], "right"
                            )
                        )
                        - 1
                    )
                    start, last = (
                        source_offsets.take([start, end - 1], mode="clip")
                        - text_starts[text_id]
                    )
                    yield WindowMatch(
                        text_id,
                        window_id,
                        max(int(start), 0),
                        min(int(last) + 1, len(texts[text_id])),
                        edits,
                    )

    def _promising_bands(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        slots = self._slots(codes)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions]
        slot_starts = self._slot_offsets.take(slots)
        counts = self._slot_offsets.take(slots + 1) - slot_starts
        hit_offsets, start = lengths_to_offsets(counts), 0
        while start < len(positions):
            stop = min(
                np.searchsorted(hit_offsets, hit_offsets[start] + HITS_AT_ONCE),
                len(positions),
            )
            # Extend the batch by the maximum match length so all hits of a match starting in it are counted together.
            batch = slice(
                start,
                np.searchsorted(
                    positions, positions[stop - 1] + self._width + self._half_band
                ),
            )
            entries = self._entries.take(
                concatenate_ranges(slot_starts[batch], counts[batch])
            )
            yield self._full_bands(
                np.sort(
                    (entries + np.repeat(positions[batch], counts[batch]))
                    // self._half_band
                )
            )
            start = stop

    def _full_bands(self, half_bands: np.ndarray) -> np.ndarray:
        """Given the hits' sorted half-band IDs, return the first half-band of each band meeting the q-gram threshold."""
        run_ends = half_bands[self._needed.min() - 1 :]
        run_starts = half_bands[: len(run_ends)]
        dense_half_bands = np.unique(run_starts[run_ends - run_starts <= 1])
        bands = np.union1d(dense_half_bands - 1, dense_half_bands)
        hit_counts = np.searchsorted(half_bands, bands + 2) - np.searchsorted(
            half_bands, bands
        )
        return bands[hit_counts >= self._needed[bands * self._half_band // self._range]]

    def _align(self, codes: np.ndarray, bands: np.ndarray) -> list[list[int]]:
        """Run vectorised banded alignment and return [window, start, end, edits] for matches within the edit budget.

        Each cell stores edit distance * band width + starting diagonal, which avoids a traceback.
        """
        window_ids, band_starts = np.divmod(bands * self._half_band, self._range)
        band_starts -= 2 * self._width
        band_width = 2 * self._half_band
        text_codes = codes.take(
            band_starts + np.arange(self._width + band_width)[:, None], mode="clip"
        )
        lengths = self._lengths[window_ids]
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonals, len(bands), axis=1)
        for row, chars in enumerate(self._codes[window_ids].T):
            next_cells = cells + np.int32(band_width) * (
                text_codes[row : row + band_width] != chars
            )
            np.minimum(next_cells[:-1], cells[1:] + band_width, out=next_cells[:-1])
            next_cells = (
                np.minimum.accumulate(next_cells - band_width * diagonals)
                + band_width * diagonals
            )
            cells = np.where(row < lengths, next_cells, cells)
        edits, start_diagonals = np.divmod(cells.min(axis=0), band_width)
        matches = np.column_stack(
            [
                window_ids,
                band_starts + start_diagonals,
                band_starts + cells.argmin(axis=0) + lengths,
                edits,
            ]
        )
        return matches[edits <= self._budgets[window_ids]].tolist()
