"""Weighted finite-state transducers (FSTs) that emit one output symbol per input symbol.

Arcs and final states store feature names rather than numeric weights, so a composed transducer can be refitted
without being rebuilt. A path's weight is the sum of its feature weights, and the best path has the highest weight.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

Features = tuple[str, ...]


class Arc(NamedTuple):
    """A transition on an input symbol, with its target state, output symbol and features."""

    target: Hashable
    output: str
    features: Features = ()


class Transducer(NamedTuple):
    """``arcs`` maps a state and symbol to transitions; ``final`` maps a state to its features, or None if non-accepting."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], Features | None]


def union(*fsts: Transducer) -> Transducer:
    """Return the union of the given transducers. The result never accepts empty input."""

    def arcs(state: Hashable, symbol: str) -> list[Arc]:
        active = [state] if state else enumerate(fst.start for fst in fsts)
        return [
            arc._replace(target=(i, arc.target))
            for i, substate in active
            for arc in fsts[i].arcs(substate, symbol)
        ]

    return Transducer(
        None, arcs, lambda state: state and fsts[state[0]].final(state[1])
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and concatenating their features."""

    def arcs(state: Hashable, symbol: str) -> list[Arc]:
        return [
            Arc(
                (first_arc.target, second_arc.target),
                second_arc.output,
                first_arc.features + second_arc.features,
            )
            for first_arc in first.arcs(state[0], symbol)
            for second_arc in second.arcs(state[1], first_arc.output)
        ]

    def final(state: Hashable) -> Features | None:
        first_features = first.final(state[0])
        second_features = second.final(state[1])
        return (
            None
            if first_features is None or second_features is None
            else first_features + second_features
        )

    return Transducer((first.start, second.start), arcs, final)


def compile_transducer(fst: Transducer, alphabet: Sequence[str]) -> Transducer:
    """Number the reachable states and precompute a transition table, so each step is a single lookup."""
    states = [fst.start]
    state_ids = {fst.start: 0}
    table = []
    for state in states:
        transitions = {symbol: list(fst.arcs(state, symbol)) for symbol in alphabet}
        for target in (arc.target for arcs in transitions.values() for arc in arcs):
            if target not in state_ids:
                state_ids[target] = len(states)
                states.append(target)
        table.append(
            {
                symbol: [arc._replace(target=state_ids[arc.target]) for arc in arcs]
                for symbol, arcs in transitions.items()
            }
        )
    final_features = [fst.final(state) for state in states]
    return Transducer(
        0,
        lambda state, symbol: table[state][symbol],
        lambda state: final_features[state],
    )


def best_path(
    fst: Transducer, tokens: Iterable[tuple[str, str]], weights: Mapping[str, float]
) -> tuple[float, Features] | None:
    """Return the weight and features of the highest-weight accepting path (Viterbi), or None if there is none.

    Each token is a (symbol, term) pair; ``{}`` in a feature name is replaced with the term.
    Features missing from ``weights`` default to 0.
    """

    def extend_path(
        path: tuple[float, Features], features: Features, term: str = ""
    ) -> tuple[float, Features]:
        feature_names = tuple(feature.format(term) for feature in features)
        return (
            path[0] + sum(weights.get(feature, 0.0) for feature in feature_names),
            path[1] + feature_names,
        )

    paths = {fst.start: (0.0, ())}
    for symbol, term in tokens:
        next_paths = {}
        for state, path in paths.items():
            for target, _, features in fst.arcs(state, symbol):
                candidate = extend_path(path, features, term) if features else path
                next_paths[target] = max(next_paths.get(target, candidate), candidate)
        paths = next_paths
    final_paths = ((path, fst.final(state)) for state, path in paths.items())
    return max(
        (
            extend_path(path, features)
            for path, features in final_paths
            if features is not None
        ),
        default=None,
    )
