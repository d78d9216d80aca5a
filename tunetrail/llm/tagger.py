"""A character-level bidirectional LSTM with a CRF output layer for span tagging.

The architecture follows Lample et al., "Neural Architectures for Named Entity Recognition". Gates and cells use
clipping instead of tanh, which makes a pass over every character of a corpus several times cheaper.
Labels use BIO encoding: 0 is outside any span, and ``2k + 1`` and ``2k + 2`` begin and continue a span of kind ``k``.

Arrays are time-major with the batch dimension last, so each step operates on long contiguous rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tunetrail.llm import chain_crf
from tunetrail.llm.batches import code_points, expand_ranges, sizes_to_offsets
from tunetrail.llm.learning import Weights, minimize_adam

# All digits share one symbol and letters are lowercased. All non-ASCII characters share one extra symbol.
_ALPHABET = "\n 0" + string.ascii_lowercase + string.punctuation
_SYMBOL_IDS = np.array(
    [
        max(_ALPHABET.find("0" if chr(code).isdigit() else chr(code).lower()), 0)
        for code in range(128)
    ]
    + [len(_ALPHABET)],
    np.uint8,
)

# Each window scores only its core; the margin on either side provides context.
_CORE, _MARGIN = 320, 32
_INFERENCE_BATCH_SIZE = 640
_TEXT_BOUNDARY_SCORE = -1e4


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


class _LSTMStep(NamedTuple):
    """The activations of both LSTM directions at one time step."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class Tagger:
    kinds: Sequence[str]
    weights: Weights

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans of each text, in order.

        Texts are split into overlapping windows. Each character takes its label scores from the window whose core
        contains it, and Viterbi decoding over the whole text keeps labels consistent across window boundaries.
        """
        lengths = np.array([len(text) for text in texts])
        padded_lengths = (lengths + _MARGIN) // _CORE * _CORE + _CORE
        pad = "\n" * _MARGIN
        symbols = _encode_text(
            "".join(
                [
                    pad,
                    *(text.ljust(n, "\n") for text, n in zip(texts, padded_lengths)),
                    pad,
                ]
            )
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, _CORE + 2 * _MARGIN
        )[::_CORE]

        text_starts = sizes_to_offsets(padded_lengths)
        score_margins = np.concatenate(
            [(s[:, 1:].max(axis=1) - s[:, 0]).T.ravel() for s in self._score(windows)]
        )
        score_margins[
            expand_ranges(text_starts[:-1] + lengths, padded_lengths - lengths)
        ] = _TEXT_BOUNDARY_SCORE
        positions = chain_crf.find_candidate_positions(score_margins)
        positions = positions[score_margins[positions] > _TEXT_BOUNDARY_SCORE]

        # Rescoring the few windows with candidate positions uses less memory than caching every window's scores.
        spans: list[list[Span]] = [[] for _ in texts]
        if len(positions):
            window_ids, inverse = np.unique(positions // _CORE, return_inverse=True)
            scores = np.concatenate(list(self._score(windows[window_ids])), axis=2)[
                positions % _CORE, :, inverse
            ]
            labels = chain_crf.viterbi_decode(
                positions, scores, self.weights["transitions"]
            )
            text_indices = np.searchsorted(text_starts, positions, "right") - 1
            for first, last in _iter_span_bounds(positions, labels):
                start, end = (
                    positions[[first, last]] - text_starts[text_indices[first]]
                ).tolist()
                spans[text_indices[first]].append(
                    Span(self.kinds[(labels[first] - 1) // 2], start, end + 1)
                )
        return spans

    def _score(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the label scores of the window cores, one batch of windows at a time."""
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            symbols = np.ascontiguousarray(
                windows[start : start + _INFERENCE_BATCH_SIZE].T
            )
            yield _compute_label_scores(
                self.weights, _run_bilstm(self.weights, symbols), *symbols.shape
            )[_MARGIN:-_MARGIN]


def train_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    hidden_size: int = 10,
    embedding_dim: int = 7,
    steps: int = 500,
    batch_size: int = 48,
    window_size: int = 72,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> Tagger:
    """Train a tagger by maximising the likelihood of the labelled spans on random windows of the examples."""
    symbols, labels = _encode_examples(examples, kinds, window_size)
    rng = np.random.default_rng(seed)

    def compute_gradient(weights: Weights) -> Weights:
        indices = (
            rng.integers(len(symbols) - window_size + 1, size=batch_size)
            + np.arange(window_size)[:, None]
        )
        grads = loss_and_gradient(weights, symbols[indices], labels[indices])[1]
        norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        return {name: grad / max(norm, batch_size) for name, grad in grads.items()}

    initial_weights = init_weights(rng, 2 * len(kinds) + 1, hidden_size, embedding_dim)
    return Tagger(
        tuple(kinds),
        minimize_adam(initial_weights, compute_gradient, steps, learning_rate),
    )


def init_weights(
    rng: np.random.Generator, n_labels: int, hidden_size: int, embedding_dim: int
) -> Weights:
    """Initialize the model weights.

    ``gates`` maps (hidden state, embedding, 1) to the input, forget and output gates and the candidate cell state.
    """
    gates = rng.normal(0, 0.08, (2, 4, hidden_size, hidden_size + embedding_dim + 1))
    gates[..., -1] = np.array([0.4, 0.75, 0.6, 0.0])[:, None]
    weights = {
        "embedding": rng.normal(0, 0.6, (embedding_dim, len(_ALPHABET) + 1)),
        "gates": gates.reshape(2, 4 * hidden_size, -1),
        "output": rng.normal(0, 1, (2, n_labels, hidden_size)),
        "output_bias": 2 * np.eye(n_labels, 1) - 2 * (np.arange(n_labels)[:, None] % 2),
        "transitions": 1 - 4 * np.eye(n_labels),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the CRF loss and its gradient using backpropagation through time."""
    steps = [
        step._replace(inputs=step.inputs.copy())
        for step in _run_bilstm(weights, symbols)
    ]
    scores = _compute_label_scores(weights, steps, *symbols.shape)
    loss, d_scores, d_transitions = chain_crf.loss_and_gradient(
        scores, weights["transitions"], labels
    )

    inputs, gates, prev_cell, cell, hidden = (
        np.stack(values) for values in zip(*steps)
    )
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    hidden_size = hidden.shape[2]
    d_scores_by_direction = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden = weights["output"].mT @ d_scores_by_direction
    gates_unclipped = (gates < 1) & (gates > np.array([0, 0, 0, -1])[:, None, None])
    d_gates = (
        np.stack([candidate, prev_cell, cell, input_gate], axis=2) * gates_unclipped
    )
    d_inputs = np.zeros_like(inputs)
    d_cell = np.zeros_like(cell[0])
    cell_unclipped = np.abs(cell) < 1
    for t in reversed(range(len(steps))):
        d_output = d_hidden[t] + d_inputs[(t + 1) % len(steps), :, :hidden_size]
        d_cell = (d_cell + d_output * output_gate[t]) * cell_unclipped[t]
        d_gates[t] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
        d_inputs[t] = weights["gates"].mT @ d_gates[t].reshape(2, 4 * hidden_size, -1)
        d_cell *= forget_gate[t]

    d_embedded = np.moveaxis(
        d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1], 1, 0
    )
    return loss, {
        "embedding": np.array(
            [
                np.bincount(symbols.ravel(), row.ravel(), len(_ALPHABET) + 1)
                for row in d_embedded
            ]
        ),
        "gates": (d_gates.reshape(len(steps), 2, 4 * hidden_size, -1) @ inputs.mT).sum(
            axis=0
        ),
        "output": (d_scores_by_direction @ hidden.mT).sum(axis=0),
        "output_bias": d_scores.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_IDS.take(code_points(text), mode="clip")


def _encode_examples(
    examples: Sequence[Example], kinds: Sequence[str], min_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the examples as one newline-separated sequence, padded to ``min_len``, and return symbols and labels."""
    symbols = _encode_text(
        "".join(f"{example.text}\n" for example in examples).ljust(min_len, "\n")
    )
    labels = np.zeros(len(symbols), np.int64)
    for example, offset in zip(
        examples, sizes_to_offsets([len(example.text) + 1 for example in examples])
    ):
        for kind, start, end in example.spans:
            labels[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            labels[offset + start] -= 1
    return symbols, labels


def _run_bilstm(weights: Weights, symbols: np.ndarray) -> Iterator[_LSTMStep]:
    """Run both LSTM directions in lockstep. Direction 0 reads the windows forward and direction 1 backward."""
    hidden_size = weights["output"].shape[2]
    dtype = weights["gates"].dtype
    inputs = np.ones((2, weights["gates"].shape[2], symbols.shape[1]), dtype)
    hidden = cell = np.zeros((2, hidden_size, symbols.shape[1]), dtype)
    embedded = weights["embedding"].take(symbols, axis=1)
    for t in range(len(symbols)):
        (
            inputs[:, :hidden_size],
            inputs[0, hidden_size:-1],
            inputs[1, hidden_size:-1],
        ) = (hidden, embedded[:, t], embedded[:, -1 - t])
        gates = (weights["gates"] @ inputs).reshape(2, 4, hidden_size, -1)
        gates[:, :3].clip(0, 1, out=gates[:, :3])
        gates[:, 3].clip(-1, 1, out=gates[:, 3])
        prev_cell, cell = cell, gates[:, 0] * gates[:, 3]
        cell += gates[:, 1] * prev_cell
        cell.clip(-1, 1, out=cell)
        hidden = gates[:, 2] * cell
        yield _LSTMStep(inputs, gates, prev_cell, cell, hidden)


def _compute_label_scores(
    weights: Weights, steps: Iterable[_LSTMStep], seq_len: int, batch_size: int
) -> np.ndarray:
    scores = np.tile(weights["output_bias"], (seq_len, 1, batch_size))
    for t, step in enumerate(steps):
        forward, backward = weights["output"] @ step.hidden
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def _iter_span_bounds(
    positions: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return an iterator over the first and last index of each span."""
    continues_span = (np.diff(positions) == 1) & (
        labels[1:] == labels[:-1] + labels[:-1] % 2
    )
    is_boundary = np.concatenate(([True], ~continues_span, [True]))[: len(labels) + 1]
    return zip(
        np.flatnonzero(is_boundary[:-1] & (labels > 0)),
        np.flatnonzero(is_boundary[1:] & (labels > 0)),
    )
