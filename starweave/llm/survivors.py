"""Online Viterbi decoding that emits each transition as soon as no later input can change it.

The minimum-cost path to a state is its *survivor path*. Survivor paths share their prefixes in a
reference-counted backpointer tree. Branches that no survivor uses are pruned, and the prefix above
the first branch point is common to all survivors and therefore final. Only the unresolved suffixes
below that point are kept in memory (Sramek, Brejova and Vinar, 2007).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A transition to ``target``. Labels order a state's transitions and break cost ties."""

    label: Any
    target: Hashable
    cost: int


@dataclass(eq=False, slots=True)
class _Node:
    move: Transition | None
    parent: _Node | None
    children: list[_Node] = field(default_factory=list)
    references: int = 1


class SurvivorPaths:
    """Tracks the minimum-cost paths from ``start``, breaking ties by smallest label sequence.

    Survivors are kept in lexicographic order of their label sequences. Comparing two positions in
    that order thus compares two entire unresolved suffixes, however long they have been tied.

    A survivor whose cost exceeds the best by more than ``margin`` is pruned. If no later input can
    make up that margin, pruning does not affect the result, and it stops a state that can never
    catch up from preventing the other paths from coalescing.
    """

    def __init__(self, start: Hashable, margin: float) -> None:
        self._margin = margin
        self._root = _Node(None, None)
        self._tips = {start: self._root}
        self.costs = {start: 0}
        self.node_count = 1

    def advance(
        self, transitions: Mapping[Hashable, Iterable[Transition]]
    ) -> list[Transition]:
        """Advance one step and return the newly finalized transitions.

        Each state's ``transitions`` must be in ascending label order.
        """
        candidates: dict[Hashable, tuple[int, _Node, Transition]] = {}
        for state, leaf in self._tips.items():
            for transition in transitions.get(state, ()):
                cost = self.costs[state] + transition.cost
                if (
                    transition.target not in candidates
                    or cost < candidates[transition.target][0]
                ):
                    # Candidates arrive in label order; reinsert to keep the dict in that order.
                    candidates.pop(transition.target, None)
                    candidates[transition.target] = cost, leaf, transition
        max_cost = min(cost for cost, _, _ in candidates.values()) + self._margin
        previous_leaves, self._tips, self.costs = self._tips, {}, {}
        for state, (cost, parent, transition) in candidates.items():
            if cost <= max_cost:
                self._tips[state], self.costs[state] = (
                    self._grow(parent, transition),
                    cost,
                )
        return self._release(previous_leaves.values())

    def finish(self, state: Hashable) -> list[Transition]:
        """End decoding in ``state`` and return its path's transitions not yet emitted."""
        discarded_leaves = [
            leaf for other_state, leaf in self._tips.items() if other_state != state
        ]
        self._tips, self.costs = {state: self._tips[state]}, {state: self.costs[state]}
        return self._release(discarded_leaves)

    def _grow(self, parent: _Node, transition: Transition) -> _Node:
        parent.children.append(_Node(transition, parent))
        parent.references += 1
        self.node_count += 1
        return parent.children[-1]

    def _release(self, leaves: Iterable[_Node]) -> list[Transition]:
        for node in leaves:
            node.references -= 1
            while not node.references:
                node.parent.children.remove(node)
                node = node.parent
                node.references -= 1
                self.node_count -= 1
        finalized = []
        while self._root.references == len(self._root.children) == 1:
            self._root = self._root.children.pop()
            self._root.parent = None
            self.node_count -= 1
            finalized.append(self._root.move)
        return finalized
