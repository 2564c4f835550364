"""Linear-chain conditional random fields over many sequences at once, in numpy.

Sequences lie one after another in flat arrays; ``starts`` and ``lengths`` tell
them apart. Every step handles one position of all sequences that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Weights of features per label, and scores of one label following another."""

    weights: np.ndarray
    transitions: np.ndarray


def _steps(starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each position, the flat indexes of the sequences that reach it, longest first."""
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = starts[order], lengths[order]
    for t in range(int(sizes[0]) if len(sizes) else 0):
        yield begins[: np.searchsorted(-sizes, -t)] + t


def marginals(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each position's label probabilities, and the expected number of each label pair."""
    here = np.exp(scores - scores.max(1, keepdims=True))
    follow = np.exp(transitions)
    forward, backward, scale = np.empty_like(here), np.ones_like(here), np.ones((len(here), 1))
    steps = list(_steps(starts, lengths))
    for t, at in enumerate(steps):
        now = here[at] if t == 0 else (forward[at - 1] @ follow) * here[at]
        scale[at] = now.sum(1, keepdims=True)
        forward[at] = now / scale[at]
    pairs = np.zeros_like(follow)
    for at in steps[:0:-1]:
        ahead = here[at] * backward[at] / scale[at]
        backward[at - 1] = ahead @ follow.T
        pairs += follow * (forward[at - 1].T @ ahead)
    return forward * backward, pairs


def best_labels(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi: the labels of the best path through each sequence."""
    best, back = scores.copy(), np.zeros(scores.shape, np.int8)
    steps = list(_steps(starts, lengths))
    for at in steps[1:]:
        options = best[at - 1][:, :, None] + transitions
        back[at] = options.argmax(1)
        best[at] += options.max(1)
    labels = np.zeros(len(scores), np.int8)
    last = starts[lengths > 0] + lengths[lengths > 0] - 1
    labels[last] = best[last].argmax(1)
    for at in steps[:0:-1]:
        labels[at - 1] = back[at, labels[at]]
    return labels


def fit(features: np.ndarray, labels: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_labels: int, penalty: float = 1e-3, steps: int = 200, rate: float = 0.1) -> Chain:
    """Maximum likelihood weights with a quadratic penalty, by Adam steps over all sequences."""
    truth = np.eye(n_labels)[labels]
    inner = np.ones(len(labels), bool)
    inner[starts[lengths > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((n_labels, n_labels))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    values = [np.zeros((features.shape[1], n_labels)), np.zeros((n_labels, n_labels))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        found, pairs = marginals(features @ values[0], values[1], starts, lengths)
        for k, slope in enumerate((features.T @ (truth - found), seen - pairs)):
            slope = slope / max(1, len(labels)) - penalty * values[k]
            means[k] += 0.1 * (slope - means[k])
            squares[k] += 0.01 * (slope**2 - squares[k])
            values[k] += rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return Chain(*values)
