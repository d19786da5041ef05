"""Batched inference for a linear-chain conditional random field (CRF)."""

import numpy as np

# Floor for scores relative to a word's best score, so that products do not underflow to zero.
_MIN_SCORE = -50.0


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per position and the expected transition counts.

    `scores` has one row per position and one column per label. Sequence `i` spans rows
    `offsets[i]:offsets[i + 1]`. Each time step is vectorised across all sequences.
    """
    lengths = np.diff(offsets)
    rows_by_step = [
        offsets[:-1][lengths > step] + step for step in range(lengths.max(initial=0))
    ]
    shifted_scores = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(np.maximum(shifted_scores, _MIN_SCORE), dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    ones = np.ones(len(transitions))

    forward = np.empty_like(emissions)
    scale = np.empty(len(emissions))
    for step, rows in enumerate(rows_by_step):
        unscaled = (
            emissions[rows] * (forward[rows - 1] @ exp_transitions)
            if step
            else emissions[rows]
        )
        scale[rows] = unscaled @ ones
        forward[rows] = unscaled / scale[rows, None]

    backward = np.ones_like(emissions)
    transition_sums = np.zeros_like(exp_transitions)
    for rows in reversed(rows_by_step[1:]):
        weighted_backward = emissions[rows] * backward[rows] / scale[rows, None]
        backward[rows - 1] = weighted_backward @ exp_transitions.T
        transition_sums += forward[rows - 1].T @ weighted_backward
    return forward * backward, transition_sums * exp_transitions
