"""Optimal labelling of a sequence of days, with a penalty for each label change."""

import numpy as np

# Tolerance within which total scores are treated as tied.
_TIE = 1e-9


def find_optimal_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Select a column per row of ``scores`` to maximize the total, minus ``penalty`` per change.

    Uses exact dynamic programming, linear in the number of rows. Ties go to the solution with the
    lower column index at the first row where they differ.
    """
    suffix_scores = scores.astype(float)
    for row in range(len(suffix_scores) - 2, -1, -1):
        suffix_scores[row] += np.maximum(
            suffix_scores[row + 1] - suffix_scores[row + 1].max(), -penalty
        )

    labels = np.empty(len(suffix_scores), int)
    columns = np.arange(scores.shape[1])
    slack = _TIE
    for row, totals in enumerate(suffix_scores):
        if row:
            totals = totals - penalty * (columns != labels[row - 1])
        score_gaps = totals.max() - totals
        labels[row] = np.argmax(score_gaps <= slack)
        slack -= score_gaps[labels[row]]
    return labels
