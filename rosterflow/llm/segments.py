"""Maximal scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment, its bounding prefix sums, and the index of the nearest earlier one with a lower ``before``."""

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments, in order and in linear time. End indices are exclusive.

    The segment with the highest sum is maximal, and the rest are defined recursively on either side of it.
    No segment has a prefix or suffix with a non-positive sum. See Ruzzo and Tompa, "A linear time algorithm for
    finding all maximal scoring subsequences" (1999).
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for i, before, after in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, lower = i, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= after:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            before = merged.before
            lower = merged.lower
        candidates.append(_Candidate(start, i + 1, before, after, lower))
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in candidates
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of the maximum segment score, following Karlin and Altschul (1990).

    Segments scoring at least ``threshold`` occur at ``rate`` per item, and their excess is exponential with
    rate ``decay``. The maximum then follows a Gumbel distribution whose location depends on sequence length.
    """

    threshold: float
    rate: float
    decay: float

    @classmethod
    def fit(
        cls, threshold: float, num_items: int, num_segments: int, total_excess: float
    ) -> "ExtremeValues":
        """Fit to the count and total excess score of the segments found in ``num_items`` background items.

        Smooths with one pseudo-segment with an excess of 1, the expected value for exact log-odds.
        """
        return cls(
            threshold,
            (num_segments + 1) / (num_items + 1),
            (num_segments + 1) / (total_excess + 1),
        )

    def surprise(self, scores: Iterable[float], num_items: int) -> np.ndarray:
        """Return the negative log p-value of each score for a background sequence of length ``num_items``."""
        log_expected = np.log(max(num_items, 1) * self.rate) - self.decay * (
            np.fromiter(scores, float) - self.threshold
        )
        # Clip to avoid underflow. Far in the tail, the p-value equals the expected count.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
