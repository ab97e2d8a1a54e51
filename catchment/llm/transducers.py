"""Deterministic finite-state transducers that process all input chunks in parallel.

A chunk's entry state is not known in advance, so each chunk gets a state map from every possible exit state of the
previous chunk to its own exit state and outputs. Map composition is associative, so a prefix scan finds every
chunk's actual entry state in a logarithmic number of steps. See Ladner and Fischer, "Parallel prefix
computation" (1980), and Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines" (2014).
"""

from collections.abc import Callable, Hashable

import numpy as np

from catchment.llm.batches import sorted_unique

SYMBOLS_PER_CHUNK = 64

# A table entry packs the next state (high bits) and a biased output (low bits). Zero means not yet compiled.
_OUTPUT_BITS = 9
_OUTPUT_BIAS = 1 << (_OUTPUT_BITS - 1)
# A state map row key packs the chunk index (high bits) and the entry state (low bits).
_STATE_BITS = 32


class Transducer:
    """Transition table for a ``step`` function that maps (state, symbol) to (state, small integer output).

    Transitions are compiled lazily on first use. If the table exceeds ``max_states``, it is cleared before the
    next input, which bounds memory usage without affecting the output.
    """

    def __init__(
        self, step: Callable, start: Hashable, n_symbols: int, max_states: int = 1 << 16
    ):
        self._step = step
        self._start = start
        self._n_symbols = n_symbols
        self._max_states = max_states
        self._clear()

    def outputs(self, symbols: np.ndarray) -> np.ndarray:
        """Run the transducer from its start state and return the output for each symbol."""
        if not len(symbols):
            return np.zeros(0, np.int16)
        if len(self._states) > self._max_states:
            self._clear()
        chunks = np.pad(symbols, (0, -len(symbols) % SYMBOLS_PER_CHUNK)).reshape(
            -1, SYMBOLS_PER_CHUNK
        )
        next_rows, row_outputs = self._state_maps(chunks)
        return row_outputs[_prefix_scan(next_rows, len(chunks))].ravel()[: len(symbols)]

    def _state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build one row per chunk and possible entry state, and return each row's successor index and outputs."""
        row_keys = np.zeros(0, np.int64)
        next_keys = []
        row_outputs = []
        pending_keys = np.arange(len(chunks)) << _STATE_BITS
        while len(pending_keys):
            chunk_idx, entry_states = np.divmod(pending_keys, 1 << _STATE_BITS)
            exit_states, outputs = self._run(entry_states, chunks[chunk_idx])
            row_keys = np.concatenate([row_keys, pending_keys])
            next_keys.append(
                np.where(
                    chunk_idx + 1 < len(chunks),
                    (chunk_idx + 1) << _STATE_BITS | exit_states,
                    pending_keys,
                )
            )
            row_outputs.append(outputs)
            pending_keys = np.setdiff1d(
                sorted_unique(next_keys[-1]), row_keys, assume_unique=True
            )
        sort_order = np.argsort(row_keys)
        return sort_order[
            np.searchsorted(row_keys[sort_order], np.concatenate(next_keys))
        ], np.concatenate(row_outputs)

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their entry states, and return their exit states and outputs."""
        transitions = np.empty(chunks.shape[::-1], np.int32)
        for position, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            table_indices = states * self._n_symbols + symbols
            entries = self._table[table_indices]
            if not entries.all():
                self._compile(sorted_unique(table_indices[entries == 0]))
                entries = self._table[table_indices]
            transitions[position] = entries
            states = entries >> _OUTPUT_BITS
        return states, (
            (transitions.T & (1 << _OUTPUT_BITS) - 1) - _OUTPUT_BIAS
        ).astype(np.int16, order="C")

    def _compile(self, table_indices: np.ndarray) -> None:
        for table_idx in table_indices.tolist():
            state_id, symbol = divmod(table_idx, self._n_symbols)
            next_state, output = self._step(self._states[state_id], symbol)
            if next_state not in self._numbers:
                self._numbers[next_state] = len(self._states)
                self._states.append(next_state)
            self._table[table_idx] = (
                self._numbers[next_state] << _OUTPUT_BITS | output + _OUTPUT_BIAS
            )
        if len(self._table) < len(self._states) * self._n_symbols:
            self._table.resize(
                len(self._states) * 9 // 8 * self._n_symbols, refcheck=False
            )

    def _clear(self) -> None:
        self._states, self._numbers = [self._start], {self._start: 0}
        self._table = np.zeros(self._n_symbols, np.int32)


def _prefix_scan(next_rows: np.ndarray, n_chunks: int) -> np.ndarray:
    """Return each chunk's row on the path from row 0, using pointer jumping to double the path length per step."""
    path = np.zeros(1, np.int64)
    while len(path) < n_chunks:
        path = np.concatenate([path, next_rows[path]])
        next_rows = next_rows[next_rows]
    return path[:n_chunks]
