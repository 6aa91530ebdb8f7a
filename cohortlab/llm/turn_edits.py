"""Minimum-cost edits that make a conversation's roles alternate, for use inside tasks.

A conversation is well-formed if it is empty, or has an optional system turn followed by alternating
user and assistant turns, ending with the assistant. Its rows are encoded as a *pattern* with one
character per row: ``s``, ``u`` or ``a`` for a role with that initial and ``o`` for any other, in
upper case if the text is truncated, or ``-`` for a row that must be deleted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import chain, count, pairwise

from cohortlab.llm.viterbi import ViterbiDecoder, Transition

DELETE, INSERT, KEEP, REROLE = "DIKR"
DISCARD_SYMBOL = "-"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_END_STATE = len(STATES)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but retaining a ``truncated`` one costs extra.

    Ties between equal-cost repairs are broken by the ASCII order of their edit codes.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"costs must be positive: {self}")

    def repair(
        self, pattern: str, entry_state: int = START, exit_state: int | None = None
    ) -> tuple[int, list[tuple]]:
        """Return the minimum cost and its ``(edit, row, new role)`` edits between two states.

        Without ``exit_state`` the conversation ends with these rows. Insertions have no row index.
        """
        final_transitions = (
            self._closing
            if exit_state is None
            else {exit_state: [Transition((), 0, _END_STATE)]}
        )
        decoder = ViterbiDecoder(entry_state, self.catch_up)
        row_indices = count()
        edits = []
        for transitions in chain(map(self.moves.get, pattern), [final_transitions]):
            for edit, role in chain.from_iterable(decoder.step(transitions)):
                edits.append(
                    (edit, None if edit == INSERT else next(row_indices), role)
                )
        return decoder.costs[_END_STATE], edits

    def crossings(self, pattern: str) -> list[tuple[int, int, int]]:
        """Return ``(entry, exit, cost)`` for each unpruned path, in ASCII order of edit codes."""
        paths = []
        for entry_state in STATES:
            decoder = ViterbiDecoder(entry_state, self.catch_up)
            for symbol in pattern:
                decoder.step(self.moves[symbol])
            paths += [
                (entry_state, *exit_and_cost) for exit_and_cost in decoder.costs.items()
            ]
        return paths

    def route(self, parts: Iterable[tuple[int, Iterable[tuple]]]) -> Iterator[tuple]:
        """Decode a conversation's ordered ``(part, crossings)`` into ``(part, entry, exit)``.

        This is the same Viterbi decoding with one step per part. The last part has no exit state.
        """

        def decode_entry_states() -> Iterator[tuple]:
            decoder = ViterbiDecoder(START, self.catch_up)
            for part, paths in parts:
                transitions = defaultdict(list)
                for entry_state, exit_state, cost in paths:
                    transitions[entry_state].append(
                        Transition((part, entry_state), cost, exit_state)
                    )
                yield from decoder.step(transitions)
            final_transitions = self._closing.items()
            yield from decoder.step(
                {
                    state: [final._replace(label=(None, None))]
                    for state, (final,) in final_transitions
                }
            )

        return (
            (part, entry_state, exit_state)
            for (part, entry_state), (_, exit_state) in pairwise(decode_entry_states())
        )

    def catch_up(self, other_state: int, state: int) -> int:
        """Bound the extra cost of continuing from ``other_state`` instead of ``state``."""
        if other_state == state:
            return 0
        if AFTER_USER in (other_state, state):
            insertions = 1
        else:
            insertions = 2 if other_state == AFTER_SYSTEM else 0
        return insertions * self.insert + (self.delete if state == START else 0)

    @cached_property
    def moves(self) -> dict[str, dict[int, list[Transition]]]:
        """The transition table, keyed by pattern symbol and then by source state."""
        symbols = f"suaoSUAO{DISCARD_SYMBOL}"
        return {
            symbol: {state: [*self._moves(state, symbol)] for state in STATES}
            for symbol in symbols
        }

    def _moves(self, state: int, symbol: str) -> Iterator[Transition]:
        """Yield the transitions from ``state`` on ``symbol``, in ASCII order of edit codes.

        Insertions can be deferred until the next retained row, where at most one is needed.
        """
        yield Transition(((DELETE, None),), self.delete, state)
        if symbol != DISCARD_SYMBOL:
            role, state_after_insert = _expected_transition(state)
            for edits, cost, next_state in self._staying(state_after_insert, symbol):
                yield Transition(
                    ((INSERT, role), *edits), self.insert + cost, next_state
                )
            yield from self._staying(state, symbol)

    def _staying(self, state: int, symbol: str) -> Iterator[Transition]:
        role_code = symbol.lower()
        cost = self.truncated * symbol.isupper()
        role, next_state = _expected_transition(state)
        if state == START and role_code == "s":
            yield Transition(((KEEP, None),), cost, AFTER_SYSTEM)
        if role_code == role[0]:
            yield Transition(((KEEP, None),), cost, next_state)
        else:
            yield Transition(((REROLE, role),), cost + self.rerole, next_state)

    @cached_property
    def _closing(self) -> dict[int, list[Transition]]:
        missing_roles = {AFTER_SYSTEM: ["user", "assistant"], AFTER_USER: ["assistant"]}
        edits = {
            state: [(INSERT, role) for role in missing_roles.get(state, [])]
            for state in STATES
        }
        return {
            state: [Transition(inserts, len(inserts) * self.insert, _END_STATE)]
            for state, inserts in edits.items()
        }


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the next expected role and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )
