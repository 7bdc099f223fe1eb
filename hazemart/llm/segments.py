"""Maximal scoring segments of a sequence and their statistical significance."""

from dataclasses import dataclass

import numpy as np

# Added to every length, because the asymptotic distribution overstates significance in very short sequences.
_LENGTH_OFFSET = 100


def find_maximal_segments(
    scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and totals of all maximal scoring segments in integer sequences delimited by ``offsets``.

    Implements the linear-time algorithm of Ruzzo and Tompa (1999). A segment must start and end on a positive score,
    so only those positions are visited. ``prev_lower`` points to the most recent segment that starts at a lower
    cumulative score, which lets the search skip all segments in between.
    """
    cumsum = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    sequence_starts = offsets[np.searchsorted(offsets, positive_indices, "right") - 1]
    starts = []
    ends = []
    lows = []
    highs = []
    prev_lower = []
    scan_inputs = (
        positive_indices,
        sequence_starts,
        cumsum[positive_indices],
        cumsum[positive_indices + 1],
    )
    for position, sequence_start, low, high in zip(
        *(values.tolist() for values in scan_inputs)
    ):
        start = position
        prev = len(starts) - 1 if starts and starts[-1] >= sequence_start else -1
        while prev >= 0:
            if lows[prev] >= low:
                prev = prev_lower[prev]
            elif highs[prev] < high:
                merge_from = prev
                start = starts[prev]
                low = lows[prev]
                prev = prev_lower[prev]
                del (
                    starts[merge_from:],
                    ends[merge_from:],
                    lows[merge_from:],
                    highs[merge_from:],
                    prev_lower[merge_from:],
                )
            else:
                break
        starts.append(start)
        ends.append(position + 1)
        lows.append(low)
        highs.append(high)
        prev_lower.append(prev)
    starts = np.array(starts, np.int64)
    ends = np.array(ends, np.int64)
    return starts, ends, cumsum[ends] - cumsum[starts]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    The expected number of segments scoring at least s in n random tokens (the E-value) is K n exp(-rate * s).
    """

    rate: float = 1.0
    log_k: float = 0.0

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment score."""
        return self.rate * scores - self.log_k - np.log(lengths + _LENGTH_OFFSET)

    @classmethod
    def fit(cls, max_scores: np.ndarray, lengths: np.ndarray) -> "ExtremeValueLaw":
        """Fit a Gumbel distribution by maximum likelihood to the top scores of one or more background sequences.

        Scores at or below the median are censored, since the distribution only models the tail. If too few
        uncensored scores remain, the rate defaults to 1, the theoretical value for true log-odds scores.
        """
        threshold = np.median(max_scores)
        tail = max_scores[max_scores > threshold]
        rates = np.geomspace(0.05, 20, 300) if len(tail) >= 5 else np.ones(1)
        log_n = np.log(lengths + _LENGTH_OFFSET)
        censored = np.maximum(max_scores, threshold)
        log_k = np.log(max(len(tail), 1)) - np.array(
            [np.logaddexp.reduce(log_n - rate * censored) for rate in rates]
        )
        best_index = np.argmax(len(tail) * (np.log(rates) + log_k) - rates * tail.sum())
        return cls(float(rates[best_index]), float(log_k[best_index]))
