"""Online Viterbi decoding that emits each label as soon as all survivor paths agree on it.

Survivor paths form a tree of reference-counted backpointers. A branch is pruned when no survivor
descends from it, and the prefix common to all paths is emitted. Only the unresolved suffixes stay
in memory (Sramek, Brejova and Vinar, 2007).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """An outgoing state transition whose ``label`` is recorded in the path."""

    label: Any
    cost: int
    target: int


class _Node:
    """A backpointer node, referenced by its children and by the survivor path that ends at it."""

    __slots__ = ("label", "parent", "references")

    def __init__(self, label: Any, parent: _Node | None):
        self.label = label
        self.parent = parent
        self.references = 1
        if parent:
            parent.references += 1

    def release(self) -> None:
        node = self
        while node:
            node.references -= 1
            node = None if node.references else node.parent


class ViterbiDecoder:
    """Decoder for the minimum-cost path from ``start``, with ties broken by transition order.

    ``catch_up(other_state, state)`` bounds the extra cost of following any continuation of
    ``state`` from ``other_state`` instead. A survivor that trails by more than this bound can never
    be optimal and would only delay output, so it is pruned.
    """

    def __init__(self, start: int, catch_up: Callable[[int, int], int]):
        self._catch_up = catch_up
        # Survivors stay ordered by their full unresolved suffixes. Later transitions cannot change
        # that order, so it breaks ties no matter how early two paths diverged.
        self._survivors = {start: (0, _Node(None, None))}
        self._unresolved: deque[list[_Node]] = deque()

    @property
    def costs(self) -> dict[int, int]:
        """The cost of each surviving state, in path order."""
        return {state: cost for state, (cost, _) in self._survivors.items()}

    @property
    def n_unresolved(self) -> int:
        """The number of steps that are still buffered."""
        return len(self._unresolved)

    def step(self, transitions: Mapping[int, Sequence[Transition]]) -> list:
        """Advance one step using each state's ``transitions`` and return the newly resolved labels.

        If all transitions have the same target, every buffered step is resolved.
        """
        best: dict[int, tuple[int, Any, _Node]] = {}
        for state, (path_cost, node) in self._survivors.items():
            for label, cost, target in transitions.get(state, ()):
                if target not in best or path_cost + cost < best[target][0]:
                    best.pop(target, None)
                    best[target] = (path_cost + cost, label, node)
        survivors = {
            state: (cost, _Node(label, parent))
            for state, (cost, label, parent) in best.items()
            if all(
                cost <= best[other][0] + self._catch_up(other, state) for other in best
            )
        }
        for _, node in self._survivors.values():
            node.release()
        self._survivors = survivors
        self._unresolved.append([node for _, node in survivors.values()])
        return self._emit_trunk()

    def _emit_trunk(self) -> list:
        labels = []
        while self._unresolved:
            ancestor, *others = (
                node for node in self._unresolved[0] if node.references
            )
            if others:
                break
            self._unresolved.popleft()
            ancestor.parent = None
            labels.append(ancestor.label)
        return labels
