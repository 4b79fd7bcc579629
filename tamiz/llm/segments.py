"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive index range from `first` to `last`, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores `before` and `after` it.

    `lower` is the index of the nearest earlier candidate with a smaller `before`, or -1 if there is none.
    """

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], gap_cost: float
) -> list[Segment]:
    """Return, left to right, the segments that outscore all their subsegments and are not part of a larger such segment.

    `hits` are `(position, score)` pairs with ascending positions and positive scores.
    Every other position scores `-gap_cost`.
    """
    candidates: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        first = position
        before = total - gap_cost * (position - prev_position - 1)
        total, prev_position = before + score, position
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            first = merged.first
            before = merged.before
            lower = merged.lower
        candidates.append(_Candidate(first, position, before, total, lower))
    return [
        Segment(candidate.first, candidate.last, candidate.after - candidate.before)
        for candidate in candidates
    ]
