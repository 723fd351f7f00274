"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the candidate segments of a text.

A labelling splits the tokens into typed candidate segments and non-entity runs. Its score is the sum of each
segment's feature weights for its type and a transition weight for each pair of adjacent labels.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0


class Segment(NamedTuple):
    """The token range ``[first, stop)`` and its span-level features. All segments have the same number of features."""

    first: int
    stop: int
    features: tuple[str, ...]


class SemiCrf(NamedTuple):
    """Per-label feature weights and transition weights. Label 0 is the outside label; row 0 is for unknown features."""

    kinds: Sequence[str]
    feature_rows: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def could_be_chosen(self, segments: Sequence[Segment]) -> np.ndarray:
        """Return a mask of segments that outscore the outside label for some choice of label and neighbours.

        No other segment can appear in an optimal labelling, so a decoder can prune the rest.
        """
        scores = self.weights[_build_feature_matrix(segments, self.feature_rows)].sum(
            axis=1
        )
        return ((scores + self.best_gains())[:, 1:] > 0).any(axis=1)

    def best_gains(self) -> np.ndarray:
        """Return each label's maximum gain from incoming and outgoing transitions, relative to the outside label."""
        incoming_gain = (self.transitions - self.transitions[:, [OUTSIDE_LABEL]]).max(
            axis=0
        )
        outgoing_gain = (self.transitions - self.transitions[OUTSIDE_LABEL]).max(axis=1)
        return incoming_gain + outgoing_gain


class Lattice:
    """A DAG with segment boundaries as nodes and segments as edges, plus an outside edge between adjacent nodes."""

    def __init__(self, segments: Sequence[Segment], feature_rows: Mapping[str, int]):
        starts, stops, _ = zip(*segments)
        self.features = _build_feature_matrix(segments, feature_rows)
        boundaries, nodes = np.unique(starts + stops, return_inverse=True)
        self.size = len(boundaries)
        self.sources = np.append(nodes[: len(segments)], np.arange(self.size - 1))
        self.targets = np.append(nodes[len(segments) :], np.arange(1, self.size))

    def best(self, model: SemiCrf) -> list[tuple[int, int]]:
        """Run Viterbi decoding and return the index and label of each selected segment, in text order."""
        scores = self._scores(model)
        incoming_edges = self._edges_at(self.targets)
        end_scores, entry_scores = self._sweep(
            scores, model.transitions, self.sources, incoming_edges, np.maximum
        )
        node = self.size - 1
        label = OUTSIDE_LABEL
        path = []
        while node:
            label = int((end_scores[node] + model.transitions[:, label]).argmax())
            edges = incoming_edges[node]
            edge = int(
                edges[
                    (
                        entry_scores[self.sources[edges], label] + scores[edges, label]
                    ).argmax()
                ]
            )
            if label != OUTSIDE_LABEL:
                path.append((edge, label))
            node = self.sources[edge]
        return path[::-1]

    def expectations(
        self, model: SemiCrf, gold_labels: Mapping[int, int] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-segment label marginals and expected transition counts with the forward-backward algorithm.

        If ``gold_labels`` (segment index to label) is given, count only the labelling with exactly those segments.
        """
        scores, last = self._scores(model), self.size - 1
        if gold_labels is not None:
            scores[: len(self.features)] = -np.inf
            for edge, label in gold_labels.items():
                scores[edge, label] = 0
                scores[len(self.features) :][
                    self.sources[edge] : self.targets[edge]
                ] = -np.inf
        alpha_end, alpha_entry = self._sweep(
            scores, model.transitions, self.sources, self._edges_at(self.targets)
        )
        backward = self._sweep(
            scores,
            model.transitions.T,
            last - self.targets,
            self._edges_at(last - self.sources),
        )
        beta_start, beta_exit = (values[::-1] for values in backward)
        log_partition = alpha_entry[last, OUTSIDE_LABEL]
        label_marginals = np.exp(
            alpha_entry[self.sources] + scores + beta_exit[self.targets] - log_partition
        )
        pair_marginals = np.exp(
            alpha_end[:, :, None]
            + model.transitions
            + beta_start[:, None, :]
            - log_partition
        )
        return label_marginals[: len(self.features)], pair_marginals.sum(axis=0)

    def _scores(self, model: SemiCrf) -> np.ndarray:
        scores = np.full((len(self.sources), len(model.transitions)), -np.inf)
        scores[: len(self.features), 1:] = sum(
            model.weights[column, 1:] for column in self.features.T
        )
        scores[len(self.features) :, OUTSIDE_LABEL] = 0
        return scores

    def _edges_at(self, nodes: np.ndarray) -> list[np.ndarray]:
        return np.split(
            np.argsort(nodes, kind="stable"), np.cumsum(np.bincount(nodes))[:-1]
        )

    def _sweep(
        self, scores, transitions, sources, incoming_edges, combine=np.logaddexp
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores per node and label, for paths ending in that label and paths transitioning into it."""
        end_scores, entry_scores = np.full((2, self.size, len(transitions)), -np.inf)
        end_scores[0, OUTSIDE_LABEL], entry_scores[0] = 0, transitions[OUTSIDE_LABEL]
        for node in range(1, self.size):
            end_scores[node] = combine.reduce(
                entry_scores[sources[incoming_edges[node]]]
                + scores[incoming_edges[node]]
            )
            entry_scores[node] = combine.reduce(end_scores[node][:, None] + transitions)
        return end_scores, entry_scores


def fit_semi_crf(
    examples: Iterable[tuple[Sequence[Segment], Mapping[int, str]]],
    *,
    epochs: int = 2,
    learning_rate: float = 0.4,
    l2: float = 1e-4,
) -> SemiCrf:
    """Fit a semi-CRF by maximising the conditional likelihood with AdaGrad.

    Each example pairs its candidate segments with a mapping from gold segment index to entity kind.
    """
    examples = [(segments, entities) for segments, entities in examples if segments]
    kinds = [
        "",
        *sorted({kind for _, entities in examples for kind in entities.values()}),
    ]
    feature_names = sorted(
        {
            name
            for segments, _ in examples
            for segment in segments
            for name in segment.features
        }
    )
    feature_rows = {name: row for row, name in enumerate(feature_names, start=1)}
    model = SemiCrf(
        kinds,
        feature_rows,
        np.zeros((len(feature_rows) + 1, len(kinds))),
        np.zeros((len(kinds), len(kinds))),
    )
    lattices = [Lattice(segments, feature_rows) for segments, _ in examples]
    weight_grad_sq_sum = np.full_like(model.weights, 0.1)
    transition_grad_sq_sum = np.full_like(model.transitions, 0.1)
    for index in np.tile(np.random.default_rng(0).permutation(len(examples)), epochs):
        lattice, entities = lattices[index], examples[index][1]
        gold_counts = lattice.expectations(
            model, {edge: kinds.index(kind) for edge, kind in entities.items()}
        )
        segment_grad, transition_grad = (
            gold - expected
            for gold, expected in zip(gold_counts, lattice.expectations(model))
        )
        active_rows, inverse = np.unique(lattice.features, return_inverse=True)
        weight_grad = -l2 * model.weights[active_rows]
        for label, column in enumerate(segment_grad.T):
            weight_grad[:, label] += np.bincount(
                inverse.ravel(), np.repeat(column, lattice.features.shape[1])
            )
        weight_grad_sq_sum[active_rows] += weight_grad**2
        model.weights[active_rows] += (
            learning_rate * weight_grad / np.sqrt(weight_grad_sq_sum[active_rows])
        )
        # Keep the outside-to-outside weight at zero so one edge can represent a non-entity run of any length.
        transition_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] += (
            learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model


def _build_feature_matrix(
    segments: Sequence[Segment], feature_rows: Mapping[str, int]
) -> np.ndarray:
    return np.array(
        [
            [feature_rows.get(name, 0) for name in segment.features]
            for segment in segments
        ]
    )
