"""A linear-chain conditional random field (CRF) over emission scores of shape (time, label, batch).

The transition from label 0 to itself has zero cost, and every other transition has a learned cost. The best path
therefore leaves label 0 only where the emission scores outweigh that cost, so decoding can skip most of a typical text.
"""

from __future__ import annotations

import numpy as np


def transition_scores(transitions: np.ndarray) -> np.ndarray:
    trans_scores = -np.logaddexp(0, transitions)
    trans_scores[0, 0] = 0
    return trans_scores


def loss_and_gradient(
    scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss for ``labels`` (time, batch) and its gradients with respect to ``scores`` and ``transitions``.

    The loss is the sequence negative log-likelihood plus a per-position cross-entropy term. The second term gives
    label 0 a wide margin in ordinary text, where otherwise only the transition cost would keep the path on label 0.
    """
    trans_scores = transition_scores(transitions.astype(np.float64))
    logits = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    potentials = np.exp(logits)
    trans_potentials = np.exp(trans_scores)

    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    norms = np.empty(labels.shape)
    for t in range(len(scores)):
        unnormalized = (
            potentials[t] * (trans_potentials.T @ forward[t - 1])
            if t
            else potentials[0]
        )
        norms[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / norms[t]
    weighted_backward = potentials / norms[:, None]
    for t in reversed(range(1, len(scores))):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = trans_potentials @ weighted_backward[t]

    one_hot = (labels[:, None] == np.arange(len(trans_scores))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = (forward[:-1] @ weighted_backward[1:].mT).sum(
        axis=0
    ) * trans_potentials
    local_norms = potentials.sum(axis=1, keepdims=True)
    loss = (
        np.log(norms).sum()
        + np.log(local_norms).sum()
        - 2 * (logits * one_hot).sum()
        - (trans_scores * observed_counts).sum()
    )
    d_scores = forward * backward + potentials / local_norms - 2 * one_hot
    return (
        loss,
        d_scores.astype(scores.dtype),
        (expected_counts - observed_counts) * np.expm1(trans_scores),
    )


def find_candidate_positions(margins: np.ndarray) -> np.ndarray:
    """Return the positions where the best path can have a nonzero label, given each one's best margin over label 0.

    A span of nonzero labels whose margins sum to less than zero would score higher with label 0, so it can be pruned.
    """
    prefix_sums = np.concatenate(([0], np.cumsum(margins, dtype=np.float64)))
    return np.flatnonzero(
        np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        >= np.minimum.accumulate(prefix_sums[:-1])
    )


def viterbi_decode(
    positions: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode ascending ``positions`` from their ``scores`` (position, label). All others have label 0.

    Runs of consecutive positions are independent, so they are decoded as one batch, sorted by descending length.
    """
    trans_scores = transition_scores(transitions)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    run_lengths = np.diff(run_starts, append=len(positions))
    run_starts = run_starts[np.argsort(-run_lengths, kind="stable")]
    active_counts = len(run_starts) - np.cumsum(np.bincount(run_lengths))[:-1]

    best_scores = scores.astype(np.float64)
    best_scores[run_starts] += trans_scores[0]
    for step in range(1, len(active_counts)):
        idx = run_starts[: active_counts[step]] + step
        best_scores[idx] += (best_scores[idx - 1, :, None] + trans_scores).max(axis=1)

    labels = np.zeros(len(positions), np.int64)
    next_labels = np.zeros(len(run_starts), np.int64)
    for step, count in reversed(list(enumerate(active_counts))):
        idx = run_starts[:count] + step
        labels[idx] = next_labels[:count] = (
            best_scores[idx] + trans_scores.T[next_labels[:count]]
        ).argmax(axis=1)
    return labels
