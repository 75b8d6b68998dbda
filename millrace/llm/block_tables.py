"""Find minimum-cost edits that make a conversation's role sequence valid, using the Four-Russians method.

A valid conversation is either empty or an optional system turn followed by pairs of user and assistant turns.
This is a four-state automaton in which each row is one *symbol*. The *cost vector* before a row holds the
minimum remaining cost from each state. After subtracting their minimum, these costs are bounded, so only a few
dozen distinct vectors exist (Masek and Paterson, 1980). Lookup tables map each block of symbols and the vector
after it to the vector before it and the increase in the minimum, so costs take one lookup per block.

Ties between repairs of equal cost are broken by the ASCII order of their edit codes. Ties must be resolved
front to back, which requires the cost of the entire suffix, so each block is expanded backwards from its
looked-up vector, and the trace then picks the first edit at each row that preserves the optimal cost.
"""

from dataclasses import astuple, dataclass
from itertools import product

import numpy as np

# A symbol is the index of the role's initial in this string (3 for any other role), plus TRUNCATED if it applies.
ROLE_INITIALS = "sua"
TRUNCATED = 4
MUST_DELETE = 8
BLOCK_LENGTH = 4

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# No-op symbol that pads the last block to full length.
_PADDING = 9
_N_SYMBOLS = 10
_MAX_TABLE_CELLS = 8_000_000


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; ``truncated`` is the penalty for keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if (
            not all(
                isinstance(cost, int) and 0 <= cost <= 1000 for cost in astuple(self)
            )
            or not self.insert
        ):
            raise ValueError(
                "Costs must be whole numbers from 0 to 1000, and an insertion must cost something"
            )


def _next_turn(state: int) -> tuple[str, int]:
    """Return the initial of the next expected role (user or assistant) and the resulting state."""
    return ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)


def _row_edits(
    costs: EditCosts, state: int, symbol: int | None
) -> list[tuple[int, str, str, int]]:
    """List a row's candidate edits as (cost, edit code, assigned role initial, next state). None means end of input."""
    if symbol is None:
        return [(0, "", "", state)] if state in (START, _AFTER_ASSISTANT) else []
    edits, (role, next_state) = [(costs.delete, "D", "-", state)], _next_turn(state)
    if symbol != MUST_DELETE:
        initial = f"{ROLE_INITIALS}?"[symbol % TRUNCATED]
        penalty = costs.truncated * (symbol >= TRUNCATED)
        edits.append((penalty + costs.rerole, "R", role, next_state))
        if initial == role or (initial, state) == ("s", START):
            edits.append(
                (
                    penalty,
                    "K",
                    initial,
                    next_state if initial == role else _AFTER_SYSTEM,
                )
            )
    return edits


def _transitions(
    costs: EditCosts, state: int, symbol: int | None
) -> list[tuple[int, str, str, int]]:
    """List the ``_row_edits`` after zero, one or two insertions. A third would reach the same state as the first."""
    if symbol == _PADDING:
        return [(0, "", "", state)]
    transitions, inserted_roles = [], ""
    for n_inserted in range(3):
        for cost, edit_code, role, next_state in _row_edits(costs, state, symbol):
            transitions.append(
                (
                    n_inserted * costs.insert + cost,
                    "I" * n_inserted + edit_code,
                    inserted_roles + role,
                    next_state,
                )
            )
        role, state = _next_turn(state)
        inserted_roles += role
    return transitions


class BlockTables:
    """Lookup tables for a set of edit costs. Cost vectors have integer IDs; ``FINAL`` is the one after the last row."""

    FINAL = 0

    def __init__(
        self, costs: EditCosts = EditCosts(), block_length: int = BLOCK_LENGTH
    ) -> None:
        self._length = block_length
        self._endings = [min(_transitions(costs, state, None)) for state in _STATES]
        self._vectors = [tuple(cost for cost, *_ in self._endings)]
        transitions = {
            (state, symbol): _transitions(costs, state, symbol)
            for state, symbol in product(_STATES, range(_N_SYMBOLS))
        }
        vector_ids = {self._vectors[0]: self.FINAL}
        prev_ids = []
        cost_deltas = []
        self._choices = []
        for vector in self._vectors:
            for symbol in range(_N_SYMBOLS):
                best = [
                    min(
                        (cost + vector[edit[-1]], *edit)
                        for cost, *edit in transitions[state, symbol]
                    )
                    for state in _STATES
                ]
                min_cost = min(total for total, *_ in best)
                normalised = tuple(total - min_cost for total, *_ in best)
                if vector_ids.setdefault(normalised, len(vector_ids)) == len(
                    self._vectors
                ):
                    self._vectors.append(normalised)
                prev_ids.append(vector_ids[normalised])
                cost_deltas.append(min_cost)
                self._choices.append([choice[1:] for choice in best])
            if (
                block_length < 1
                or len(vector_ids) * _N_SYMBOLS**block_length > _MAX_TABLE_CELLS
            ):
                raise ValueError(
                    "The tables would be too large or empty; change the block length or use smaller costs"
                )
        self._earlier = np.array(prev_ids, np.min_scalar_type(len(vector_ids))).reshape(
            -1, _N_SYMBOLS
        )
        cost_deltas = np.array(
            cost_deltas, np.min_scalar_type(block_length * max(cost_deltas))
        ).reshape(-1, _N_SYMBOLS)
        self._block_earlier = self._earlier.T
        self._block_rises = cost_deltas.T
        for _ in range(block_length - 1):
            # Prepend one symbol as the most significant digit of the block code.
            self._block_rises = (
                cost_deltas.T[:, self._block_earlier] + self._block_rises
            ).reshape(-1, len(vector_ids))
            self._block_earlier = self._earlier.T[:, self._block_earlier].reshape(
                -1, len(vector_ids)
            )
        self._exits = np.array(
            [[next_state for *_, next_state in choices] for choices in self._choices],
            np.uint8,
        )

    def _blocks(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split segments into padded blocks. Return each block's symbols and code, and the segments' block offsets."""
        lengths = np.diff(bounds)
        padded = np.insert(
            symbols, np.repeat(bounds[1:], -lengths % self._length), _PADDING
        )
        blocks = padded.reshape(-1, self._length).astype(np.int64)
        codes = blocks @ _N_SYMBOLS ** np.arange(self._length)[::-1]
        return blocks, codes, np.append(0, np.cumsum(-(-lengths // self._length)))

    def _expand(self, blocks: np.ndarray, exit_vectors: np.ndarray) -> np.ndarray:
        """Return each symbol's index into ``_choices``, given the vector after each block. Preserves leading axes."""
        choice_indices = np.empty((*exit_vectors.shape, self._length), np.int32)
        for column in reversed(range(self._length)):
            choice_indices[..., column] = (
                exit_vectors.astype(np.int32) * _N_SYMBOLS + blocks[:, column]
            )
            exit_vectors = self._earlier[exit_vectors, blocks[:, column]]
        return choice_indices

    def summarise(self, symbols: np.ndarray) -> bytes:
        """Summarise one segment of a longer conversation, independently of the surrounding segments.

        For each possible vector after the segment, store the vector before it and the exit state for each entry state.
        """
        blocks, codes, _ = self._blocks(symbols, np.array([0, len(symbols)]))
        vectors = np.arange(len(self._vectors))
        exit_vectors = np.empty((len(vectors), len(codes)), self._earlier.dtype)
        for block_idx in reversed(range(len(codes))):
            exit_vectors[:, block_idx], vectors = (
                vectors,
                self._block_earlier[codes[block_idx]][vectors],
            )
        exit_states = self._exits[
            self._expand(blocks, exit_vectors).reshape(len(vectors), -1)
        ]
        while (n_maps := exit_states.shape[1]) > 1:
            composed = np.take_along_axis(
                exit_states[:, 1::2], exit_states[:, : n_maps - 1 : 2], axis=2
            )
            exit_states = np.concatenate(
                [composed, exit_states[:, n_maps - n_maps % 2 :]], axis=1
            )
        return (
            np.column_stack([vectors, exit_states[:, 0]])
            .astype(self._earlier.dtype)
            .tobytes()
        )

    def _maps(self, summaries: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(summaries), self._earlier.dtype).reshape(
            len(summaries), len(self._vectors), -1
        )

    def combine(self, summaries: list[bytes]) -> bytes:
        """Merge the summaries of consecutive segments into a single summary."""
        *preceding, merged = self._maps(summaries)
        for summary in reversed(preceding):
            summary = summary[merged[:, 0]]
            merged = np.column_stack(
                [
                    summary[:, 0],
                    np.take_along_axis(merged[:, 1:], summary[:, 1:], axis=1),
                ]
            )
        return merged.tobytes()

    def connect(
        self, summaries: list[bytes], entry_state: int, exit_vector: int
    ) -> tuple[list[int], list[int]]:
        """Propagate the overall entry state and exit vector of consecutive segments to each individual segment."""
        maps = self._maps(summaries)
        entry_states = [entry_state]
        exit_vectors = [exit_vector]
        for next_summary in maps[:0:-1]:
            exit_vectors.append(next_summary.item(exit_vectors[-1], 0))
        exit_vectors.reverse()
        for summary, vector in zip(maps[:-1], exit_vectors):
            entry_states.append(summary.item(vector, 1 + entry_states[-1]))
        return entry_states, exit_vectors

    def trace(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        states: list[int],
        vectors: list[int],
        is_last: list[bool],
    ) -> list[tuple[int, str, str]]:
        """Return each segment's share of the cost, its edit codes, and the role initial assigned by each edit.

        ``symbols`` holds the concatenated segments. For each segment, ``states`` gives the entry state, ``vectors``
        the cost vector after it, and ``is_last`` whether it ends its conversation.
        """
        blocks, codes, block_bounds = self._blocks(symbols, bounds)
        spans = list(
            zip(block_bounds[:-1].tolist(), block_bounds[1:].tolist(), strict=True)
        )
        code_list = codes.tolist()
        exit_vectors = [0] * len(codes)
        entry_vectors = []
        for (start, stop), vector in zip(spans, vectors, strict=True):
            for block_idx in range(stop - 1, start - 1, -1):
                exit_vectors[block_idx], vector = vector, self._block_earlier.item(
                    code_list[block_idx], vector
                )
            entry_vectors.append(self._vectors[vector])
        exit_vectors = np.array(exit_vectors, np.int64)
        prefix_costs = np.append(
            0, np.cumsum(self._block_rises[codes, exit_vectors], dtype=np.int64)
        ).tolist()
        choice_indices = self._expand(blocks, exit_vectors).ravel().tolist()
        results = []
        for (start, stop), entry_vector, state, is_last_segment in zip(
            spans, entry_vectors, states, is_last, strict=True
        ):
            cost = prefix_costs[stop] - prefix_costs[start] + entry_vector[state]
            edits = []
            roles = []
            for choice_idx in choice_indices[
                start * self._length : stop * self._length
            ]:
                edit_codes, assigned_roles, state = self._choices[choice_idx][state]
                edits.append(edit_codes)
                roles.append(assigned_roles)
            cost -= self._vectors[exit_vectors[stop - 1]][state]
            ending_cost, edit_codes, assigned_roles, _ = (
                self._endings[state] if is_last_segment else (0, "", "", state)
            )
            results.append(
                (
                    cost + ending_cost,
                    "".join(edits) + edit_codes,
                    "".join(roles) + assigned_roles,
                )
            )
        return results
