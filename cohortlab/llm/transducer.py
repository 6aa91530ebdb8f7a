"""Deterministic transducers that read bytes and emit counts, vectorized within a task.

The input is split into chunks that advance in lockstep, one table lookup per byte. Each chunk
yields a map from its possible entry states to an exit state and a count, and a prefix scan
composes those maps (Ladner and Fischer, 1980; Mytkowicz, Musuvathi and Schulte, 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

CHUNK_BYTES = 64
MAX_STATES = 2**17
_WARM_UP_BYTES = 16
_COUNT_BITS = 10
_COUNT_MASK = 2**_COUNT_BITS - 1
# A run key packs a chunk index and a state id into one integer; this is the stride between chunks.
_NEXT_CHUNK = 2**32
_START_STATE = 1


class Transducer:
    """A lazily compiled transition table for ``step(state, byte) -> (state, count)``.

    Each state takes 1 KiB. If the table exceeds ``max_states``, it is reset before the next run.
    """

    def __init__(
        self,
        start: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        max_states: int = MAX_STATES,
    ):
        self.start = start
        self._step = step
        self._max_states = max_states
        self._forget()

    def run(self, symbols: np.ndarray, state: Hashable) -> tuple[np.ndarray, Hashable]:
        """Return the inclusive cumulative count at each byte, and the final state."""
        if len(self._states) > self._max_states:
            self._forget()
        chunks = np.pad(symbols, (0, -len(symbols) % CHUNK_BYTES), "edge").reshape(
            -1, CHUNK_BYTES
        )
        successors, transitions = self._chunk_maps(chunks, self._number(state))
        run_totals = np.cumsum(transitions & _COUNT_MASK, axis=1, dtype=np.int32)
        run_indices, prefix_sums = prefix_scan(
            successors, run_totals[:, -1], len(chunks)
        )
        totals = (run_totals[run_indices] + prefix_sums[:, None]).ravel()[
            : len(symbols)
        ]
        last_transition = transitions[run_indices[-1], (len(symbols) - 1) % CHUNK_BYTES]
        return totals, self._states[last_transition >> _COUNT_BITS]

    def _chunk_maps(
        self, chunks: np.ndarray, entry_state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the successor index and transitions of each run (one chunk from one entry state).

        Each chunk is first run from the state predicted by the preceding bytes, then from any other
        exit state of the previous chunk, until none is missing. When a misprediction persists, as
        in periodic text, each pass tries the new state on more chunks at once.
        """
        end_key = len(chunks) * _NEXT_CHUNK
        warm_up = self._walk(
            chunks[:-1, -_WARM_UP_BYTES:], np.full(len(chunks) - 1, _START_STATE)
        )
        pending_keys = np.arange(0, end_key, _NEXT_CHUNK) + np.append(
            entry_state, warm_up[:, -1] >> _COUNT_BITS
        )
        run_keys = np.empty(0, np.int64)
        successor_keys = []
        transitions = []
        while len(pending_keys):
            chunk_indices, states = np.divmod(pending_keys, _NEXT_CHUNK)
            run_keys = np.append(run_keys, pending_keys)
            transitions.append(self._walk(chunks[chunk_indices], states))
            successor_keys.append(
                (chunk_indices + 1) * _NEXT_CHUNK
                + (transitions[-1][:, -1] >> _COUNT_BITS)
            )
            missing_keys = _set_difference(
                successor_keys[-1][successor_keys[-1] < end_key], run_keys
            )
            lookahead = min(
                4 ** (len(successor_keys) - 1),
                len(chunks) // max(len(missing_keys), 1) + 1,
            )
            candidate_keys = (
                missing_keys[:, None] + np.arange(lookahead) * _NEXT_CHUNK
            ).ravel()
            pending_keys = _set_difference(
                candidate_keys[candidate_keys < end_key], run_keys
            )
        order = np.argsort(run_keys)
        positions = np.searchsorted(
            run_keys, np.concatenate(successor_keys), sorter=order
        )
        return order.take(positions, mode="clip"), np.concatenate(transitions)

    def _walk(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return each chunk's per-byte transitions: state id in the high bits, count in the low."""
        transitions = np.empty(chunks.shape[::-1], np.uint32)
        states = states.astype(np.uint32)
        for step_transitions, symbols in zip(
            transitions, np.ascontiguousarray(chunks.T)
        ):
            indices = states << 8 | symbols
            if not self._table.take(indices, out=step_transitions, mode="clip").all():
                self._compile(set(indices[step_transitions == 0].tolist()))
                self._table.take(indices, out=step_transitions, mode="clip")
            states = step_transitions >> _COUNT_BITS
        return transitions.T

    def _compile(self, indices: set[int]) -> None:
        for index in indices:
            next_state, count = self._step(self._states[index >> 8], index & 0xFF)
            if count > _COUNT_MASK:
                raise OverflowError(f"a transition cannot emit {count}")
            transition = self._number(next_state) << _COUNT_BITS | count
            self._table[index] = transition

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if 256 * state_id == len(self._table):
                old_table, self._table = self._table, np.zeros(
                    2 * len(self._table), np.uint32
                )
                self._table[: len(old_table)] = old_table
        return state_id

    def _forget(self) -> None:
        """Reset the transition table. State id 0 is reserved to mark uncompiled transitions."""
        self._states, self._numbers = [None, self.start], {self.start: _START_STATE}
        self._table = np.zeros(256 * 2 * self._max_states, np.uint32)


def prefix_scan(
    successors: np.ndarray, counts: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's run index and exclusive prefix sum of counts, starting from run 0.

    Each step composes every map with its successor, doubling the number of chunks it spans.
    """
    run_indices = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, counts.dtype)
    while len(run_indices) < n_chunks:
        prefix_sums = np.append(prefix_sums, prefix_sums + counts[run_indices])
        run_indices = np.append(run_indices, successors[run_indices])
        successors, counts = successors[successors], counts + counts[successors]
    return run_indices[:n_chunks], prefix_sums[:n_chunks]


def _set_difference(values: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` that are not in ``excluded``, which must be non-empty."""
    sorted_excluded = np.sort(excluded)
    nearest = sorted_excluded.take(
        np.searchsorted(sorted_excluded, values), mode="clip"
    )
    return np.unique(values[nearest != values])
