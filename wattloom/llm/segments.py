"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _Segment(NamedTuple):
    first: int
    last: int
    # The running total before and after the segment.
    before: float
    after: float
    # Index of the nearest preceding segment with a lower starting total, or -1 if there is none.
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], gap_score: float
) -> list[tuple[int, int, float]]:
    """Return, in order, the disjoint segments (first, last, score) that trimming or extending cannot improve.

    ``positive_scores`` contains (position, score) pairs in ascending position order. All other positions score
    ``gap_score``, which must be negative, so the gaps do not need to be scanned.
    """
    segments: list[_Segment] = []
    total, prev_position = 0.0, -1
    for position, score in positive_scores:
        start = position
        start_total = total + gap_score * (position - prev_position - 1)
        total = start_total + score
        prev_position = position
        lower_index = len(segments) - 1
        while True:
            while lower_index >= 0 and segments[lower_index].before >= start_total:
                lower_index = segments[lower_index].lower
            if lower_index < 0 or segments[lower_index].after >= total:
                break
            to_merge = segments[lower_index]
            del segments[lower_index:]
            start = to_merge.first
            start_total = to_merge.before
            lower_index = to_merge.lower
        segments.append(_Segment(start, position, start_total, total, lower_index))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in segments
    ]
