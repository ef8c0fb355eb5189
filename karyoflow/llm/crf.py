"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each time step is vectorized across the batch. Sequences are sorted by descending length, so the active
sequences at any step form a prefix of the batch and no padding is needed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from karyoflow.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from karyoflow.llm.fitting import minimize


class TimeMajorLayout:
    """A time-major token ordering: the first token of every sequence, then the second, and so on."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        bounds = counts_to_offsets(n_active)
        self.order = offsets[longest_first][
            concat_ranges(np.zeros_like(n_active), n_active)
        ] + segment_ids(bounds)
        self.first = slice(0, int(n_active[0]) if len(n_active) else 0)
        # (current, previous) token slices for each time step after the first.
        self.later = [
            (slice(start, end), slice(prev_start, prev_start + end - start))
            for (prev_start, start), (_, end) in pairwise(pairwise(bounds.tolist()))
        ]


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with (feature, label) emission and (previous, next label) transition weights. The start label is 0."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and label. Each row of ``features`` holds one feature per token."""
        total = self.emissions.take(features[0], axis=0)
        for row in features[1:]:
            total += self.emissions.take(row, axis=0)
        return total

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label path for each sequence using Viterbi decoding."""
        layout = TimeMajorLayout(offsets)
        best_scores = np.ascontiguousarray(
            self.scores(features).take(layout.order, axis=0).T
        )
        best_scores[:, layout.first] += self.transitions[0][:, None]
        transitions = self.transitions[:, :, None]
        for curr, prev in layout.later:
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )
        path = best_scores.argmax(axis=0)
        for curr, prev in reversed(layout.later):
            path[prev] = (
                best_scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[layout.order] = path
        return labels

    def margins(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        """Return each span's per-token score margin over an all-zero labeling, assuming label 0 on both sides."""
        offsets = counts_to_offsets(last - first + 1)
        tokens = concat_ranges(first, np.diff(offsets))
        span_labels = labels[tokens]
        scores = self.scores(features[:, tokens])
        prev_labels = np.roll(span_labels, 1)
        prev_labels[offsets[:-1]] = 0
        trans_gains = self.transitions - self.transitions[0, 0]
        gains = (
            scores[np.arange(len(span_labels)), span_labels]
            - scores[:, 0]
            + trans_gains[prev_labels, span_labels]
        )
        return (segment_sums(gains, offsets) + trans_gains[labels[last], 0]) / np.diff(
            offsets
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
    max_steps: int,
) -> LinearChainCrf:
    """Fit a CRF by maximum likelihood with an L2 ``penalty``. ``shape`` is (n_features, n_labels)."""
    layout, (n_features, n_labels) = TimeMajorLayout(offsets), shape
    features, labels = features[:, layout.order], labels[layout.order]
    prev_labels = np.zeros_like(labels)
    for curr, prev in layout.later:
        prev_labels[curr] = labels[prev]
    observed = np.zeros((n_features + n_labels, n_labels))
    np.add.at(observed, (np.vstack([features, n_features + prev_labels]), labels), 1)

    def build_model(weights: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(*np.split(weights.reshape(-1, n_labels), [n_features]))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, marginals, transition_counts = _forward_backward(
            build_model(weights), features, layout
        )
        counts = [
            np.bincount(features.ravel(), np.tile(probs, len(features)), n_features)
            for probs in marginals.T
        ]
        gradient = np.vstack([np.column_stack(counts), transition_counts]) - observed
        loss = (
            log_partition
            - observed.ravel() @ weights
            + penalty * (weights @ weights) / 2
        )
        return loss, gradient.ravel() + penalty * weights

    return build_model(
        minimize(objective, np.zeros(observed.size), max_steps).astype(np.float32)
    )


def _forward_backward(
    crf: LinearChainCrf, features: np.ndarray, layout: TimeMajorLayout
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, per-token label marginals and expected transition counts."""
    scores = crf.scores(features)
    max_scores = scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(crf.transitions)

    forward = exp_emissions.copy()
    scales = np.ones_like(max_scores)
    for curr, prev in [(layout.first, None), *layout.later]:
        forward[curr] *= forward[prev] @ exp_transitions if prev else exp_transitions[0]
        scales[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= scales[curr]

    backward = np.ones_like(forward)
    transition_counts = np.zeros_like(exp_transitions)
    for curr, prev in reversed(layout.later):
        weighted_backward = backward[curr] * exp_emissions[curr] / scales[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        transition_counts += forward[prev].T @ weighted_backward * exp_transitions
    marginals = forward * backward
    transition_counts[0] += marginals[layout.first].sum(axis=0)
    return np.log(scales).sum() + max_scores.sum(), marginals, transition_counts
