"""Text edits produced by redaction and consumed by the token operators."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

EDITS_SCHEMA = "array<struct<start:int,end:int,replacement:string>>"


class Edit(NamedTuple):
    """A replacement for the code points from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    replacement: str


def normalise_edits(
    edits: Iterable[Mapping | None] | None, text_length: int
) -> list[Edit]:
    """Return sorted, non-overlapping edits. All offsets refer to the original text.

    Null edits and edits with a null offset are ignored, and a null replacement is a deletion. Offsets are clamped to
    [0, `text_length`]. The sort is stable, and an edit that starts inside an earlier one is dropped.
    """
    clamped = []
    for edit in edits or ():
        if edit and edit["start"] is not None and edit["end"] is not None:
            start = min(max(edit["start"], 0), text_length)
            clamped.append(
                Edit(
                    start,
                    min(max(edit["end"], start), text_length),
                    edit["replacement"] or "",
                )
            )
    non_overlapping: list[Edit] = []
    for edit in sorted(clamped, key=lambda edit: (edit.start, edit.end)):
        if not non_overlapping or edit.start >= non_overlapping[-1].end:
            non_overlapping.append(edit)
    return non_overlapping


def edited(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return `text[start:end]` with normalised edits applied. The slice must contain all the edits."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join(parts) + text[start:end]


def group_overlapping_edits(
    edits: list[Edit], affected_spans: Iterable[tuple[int, int]]
) -> list[tuple[int, int, list[Edit]]]:
    """Group normalised edits whose affected spans overlap, returning (start, end, edits) for each group."""
    regions: list[tuple[int, int, list[Edit]]] = []
    for edit, (start, end) in zip(edits, affected_spans):
        group = []
        if regions and (start < regions[-1][1] or start == regions[-1][0]):
            start, _, group = regions.pop()
        group.append(edit)
        regions.append((start, end, group))
    return regions
