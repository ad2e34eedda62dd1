"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# The symbol that a state emits to end a string.
END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton starting at state 0. Each state maps symbols to (next state, log2 probability)."""

    states: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, string: str) -> float:
        """Return the log2 probability of ``string``, or negative infinity if it can't be emitted."""
        state, total = 0, 0.0
        for symbol in (*string, END_SYMBOL):
            if symbol not in self.states[state]:
                return -math.inf
            state, log_prob = self.states[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    emitted: Counter = field(default_factory=Counter)
    after: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Merge prefix tree states of ``examples`` whose suffix distributions don't differ at the ``significance`` level.

    The most frequent candidate is processed first and merged into the compatible state with the highest likelihood.
    As a result, a fixed prefix stays a chain of states, while a random body collapses into a loop over its alphabet.
    """
    states = [_build_prefix_tree(examples)]
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, symbol)
        for state in states
        for symbol, child in state.after.items()
        if child not in states
    ]:
        parent, symbol = max(
            frontier, key=lambda edge: edge[0].after[edge[1]].emitted.total()
        )
        candidate = parent.after[symbol]
        if compatible_states := [
            state for state in states if _are_compatible(state, candidate, bound_factor)
        ]:
            parent.after[symbol] = max(
                compatible_states, key=lambda state: _log_likelihood(state, candidate)
            )
            _merge_subtree(parent.after[symbol], candidate)
        else:
            states.append(candidate)
    return Automaton([_build_transitions(state, states) for state in states])


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.emitted[symbol] += 1
            state = state.after.setdefault(symbol, _State())
        state.emitted[END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, subtree: _State, bound_factor: float) -> bool:
    """Return whether the symbol frequencies of both states and their descendants agree within the Hoeffding bound."""
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n_left, n_right = left.emitted.total(), right.emitted.total()
        bound = bound_factor * (n_left**-0.5 + n_right**-0.5)
        if bound < 1:
            symbols = left.emitted.keys() | right.emitted.keys()
            if any(
                abs(left.emitted[symbol] / n_left - right.emitted[symbol] / n_right)
                > bound
                for symbol in symbols
            ):
                return False
            pairs += [
                (left.after[symbol], child)
                for symbol, child in right.after.items()
                if symbol in left.after
            ]
    return True


def _log_likelihood(state: _State, candidate: _State) -> float:
    total = state.emitted.total()
    return sum(
        count * math.log((state.emitted[symbol] + 0.01) / total)
        for symbol, count in candidate.emitted.items()
    )


def _merge_subtree(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.emitted.update(source.emitted)
        for symbol, child in source.after.items():
            if target.after.setdefault(symbol, child) is not child:
                pairs.append((target.after[symbol], child))


def _build_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[int, float]]:
    total = state.emitted.total()
    return {
        symbol: (states.index(state.after.get(symbol, state)), math.log2(count / total))
        for symbol, count in state.emitted.items()
    }
