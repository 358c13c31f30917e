"""Finite automata for BPE tokenization.

`MergeAutomaton` reads tokens and accepts exactly the sequences that BPE produces (Berglund, Martens and van der Merwe,
"Constructing a BPE tokenization DFA", 2024). Every word therefore has a unique path whose labels concatenate to it.
`ByteTransducer` finds that path with one table lookup per byte.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

_STATE_BITS = 20
_STATE_MASK = (1 << _STATE_BITS) - 1
_ARC_SET_CACHE_SIZE = 2048
_MAX_VECTORIZED_LENGTH = 256


class MergeAutomaton:
    """A token-level DFA, built by applying merges one at a time to a single state that accepts every byte.

    A merge (u, v) adds a shortcut `-uv-> t` for every path `-u-> s -v-> t`, and redirects the arcs labelled u to a copy
    of s that excludes v. All arcs with the same label therefore end in one state, `target[label]`. A state that
    excludes v never gains a later shortcut starting with v, and labels can be ordered so that those directly follow v.
    Each state is therefore stored as the state it was copied from plus one additional range of excluded labels.

    Label IDs start at 0: the 256 bytes, then one per merge.
    """

    START = 0

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.labels = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in merges
        ]
        merge_pairs = _index_merges(merges, self.labels)
        self._place, range_ends = _order_labels(merge_pairs)
        self.target = [self.START] * 256
        self._copy_of = [self.START]
        self._lacks = [slice(0, 0)]
        self._used = np.ones(len(self.labels), bool)
        for merged, (left, right) in enumerate(merge_pairs, 256):
            middle_state = self.target[left]
            self._used[merged] = self._used[left] and self.has_arc(middle_state, right)
            self.target.append(self.target[right])
            self.target[left] = len(self._copy_of)
            self._copy_of.append(middle_state)
            self._lacks.append(slice(int(self._place[right]), range_ends[merged]))

    def has_arc(self, state: int, label: int) -> bool:
        position = int(self._place[label])
        return self._used[label] and not any(
            gap.start <= position < gap.stop for gap in self._gaps(state)
        )

    def arcs(self, state: int) -> np.ndarray:
        """Return a boolean mask of the labels that have an outgoing arc from `state`."""
        allowed = np.ones(len(self.labels), bool)
        for gap in self._gaps(state):
            allowed[gap] = False
        return allowed[self._place] & self._used

    def _gaps(self, state: int) -> Iterator[slice]:
        while state != self.START:
            yield self._lacks[state]
            state = self._copy_of[state]


def _index_merges(
    merges: Sequence[tuple[bytes, bytes]], labels: list[bytes]
) -> list[tuple[int, int]]:
    label_ids = {label: i for i, label in enumerate(labels)}
    merge_pairs = [
        (label_ids.get(left, len(labels)), label_ids.get(right, len(labels)))
        for left, right in merges
    ]
    if len(label_ids) < len(labels) or any(
        max(pair) >= merged for merged, pair in enumerate(merge_pairs, 256)
    ):
        raise ValueError(
            "every merge must make a new token out of bytes or of the tokens of earlier merges"
        )
    return merge_pairs


def _order_labels(
    merge_pairs: list[tuple[int, int]],
) -> tuple[np.ndarray, dict[int, int]]:
    """Return each label's preorder position, treating a merge as a child of its left token, latest merge first.

    Also return, for each merge, the end of the range of labels built on its right token by this or a later merge.
    """
    subtree_sizes = [1] * (256 + len(merge_pairs))
    for merged in reversed(range(256, len(subtree_sizes))):
        subtree_sizes[merge_pairs[merged - 256][0]] += subtree_sizes[merged]
    free_ends = np.cumsum(subtree_sizes[:256]).tolist()
    positions = [end - size for end, size in zip(free_ends, subtree_sizes)]
    range_ends = {}
    for merged, (left, right) in enumerate(merge_pairs, 256):
        range_ends[merged] = free_ends[right]
        free_ends.append(free_ends[left])
        free_ends[left] -= subtree_sizes[merged]
        positions.append(free_ends[left])
    return np.array(positions), range_ends


# A partially matched arc: the number of bytes consumed, the lexicographic index of the first candidate label, and a
# bitmask of the candidate labels starting at that index.
PartialMatch = tuple[int, int, int]


class ByteTransducer:
    """A `MergeAutomaton` with its arcs expanded into bytes, determinized by subset construction.

    A state holds the label of the arc completed by the input so far, and the longer arcs that are partially matched,
    each with the number of tokens since it started. Each transition carries the change in the word's token count,
    which is zero or negative if the byte causes tokens to merge.

    The full transition table would have billions of rows, but real text visits few, so it is populated lazily. It is
    reset when it reaches `max_states` rows, at 1 KB each. This limit does not affect results.
    """

    def __init__(self, automaton: MergeAutomaton, max_states: int = 1 << 17):
        self._automaton = automaton
        self._alphabetical = np.array(
            sorted(range(len(automaton.labels)), key=automaton.labels.__getitem__)
        )
        self._spellings = [automaton.labels[label] for label in self._alphabetical]
        self._max_states = max_states
        self._states: list[tuple[int, ...]] = []

    def __getstate__(self) -> dict:
        """Exclude the transition table from pickling. Each process builds its own."""
        pickled_attrs = ("_automaton", "_alphabetical", "_spellings", "_max_states")
        return {name: vars(self)[name] for name in pickled_attrs} | {"_states": []}

    def token_counts(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the change in token count at each byte of the words `data[start:end]`."""
        token_deltas = np.zeros(len(data), np.int16)
        for positions, transitions in self._run(data, starts, ends):
            token_deltas[positions] = transitions >> _STATE_BITS
        return token_deltas

    def last_labels(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """For each byte of the words `data[start:end]`, return the last label of the word prefix ending there."""
        labels = np.zeros(len(data), np.int32)
        for positions, transitions in self._run(data, starts, ends):
            labels[positions] = self._label_of_state.take(transitions & _STATE_MASK)
        return labels

    def _run(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Process words in vectorized batches, yielding the byte positions read and the transitions taken."""
        if not self._states:
            self._clear()
        is_long = ends - starts > _MAX_VECTORIZED_LENGTH
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            yield from self._run_alone(data, start, end)
        starts = starts[~is_long]
        ends = ends[~is_long]
        batch_size = self._max_states // 8
        for offset in range(0, len(starts), batch_size):
            positions = starts[offset : offset + batch_size]
            end = ends[offset : offset + batch_size]
            states = np.zeros(len(positions), np.int32)
            while len(positions):
                transitions = self._transitions(
                    states, data.take(positions).astype(np.int32)
                )
                yield positions, transitions
                positions = positions + 1
                active = np.flatnonzero(positions < end)
                positions = positions.take(active)
                end = end.take(active)
                states = transitions.take(active) & _STATE_MASK

    def _run_alone(
        self, data: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Process a very long word in a scalar loop, which is far faster than a batch with only one active word."""
        state, buffer = 0, []
        for position, byte in enumerate(data[start:end].tobytes(), start):
            if not (transition := self._table.item(state << 8 | byte)):
                # Compiling may renumber the states, so flush the buffered transitions first.
                yield np.arange(position - len(buffer), position), np.array(
                    buffer, np.int32
                )
                buffer = []
                transition = self._transitions(
                    np.array([state]), np.array([byte])
                ).item()
            buffer.append(transition)
            state = transition & _STATE_MASK
        yield np.arange(end - len(buffer), end), np.array(buffer, np.int32)

    def _transitions(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        if len(self._states) + len(states) > self._max_states:
            states = self._start_afresh(states)
        indices = states << 8 | input_bytes
        cached = self._table.take(indices)
        if cached.all():
            return cached
        for index in np.unique(indices[cached == 0]).tolist():
            self._table[index] = self._compile(*divmod(index, 256))
        return self._table.take(indices)

    def _compile(self, state: int, byte: int) -> int:
        """Compute the transition for `byte`. Exactly one pending arc completes, as the input has a unique path."""
        label, *pending = self._states[state]
        still_pending = []
        for partial_id, tokens_spanned in (
            *zip(pending[::2], pending[1::2]),
            (~label, 0),
        ):
            if (result := self._spelled.get(partial_id << 8 | byte)) is None:
                result = self._spelled[partial_id << 8 | byte] = self._spell(
                    partial_id, byte
                )
            next_partial_id, completed_label = result
            if completed_label is not None:
                next_state = [completed_label]
                token_delta = 1 - tokens_spanned
            if next_partial_id is not None:
                still_pending.append((next_partial_id, tokens_spanned))
        for next_partial_id, tokens_spanned in still_pending:
            next_state += next_partial_id, tokens_spanned + token_delta
        return token_delta << _STATE_BITS | self._state_number(tuple(next_state))

    def _spell(self, partial_id: int, byte: int) -> tuple[int | None, int | None]:
        """Advance a partial match by `byte`, returning the next partial match ID and the completed label, if any.

        Pass `~label` as `partial_id` to start a new match after that label.
        """
        consumed, base, candidates = (
            self._partials[partial_id]
            if partial_id >= 0
            else (0, 0, self._arcs_after(~partial_id))
        )
        prefix = self._spellings[base][:consumed] + bytes([byte])
        low = bisect_left(self._spellings, prefix, base)
        high = bisect_left(
            self._spellings, True, low, key=lambda token: not token.startswith(prefix)
        )
        candidates = candidates >> low - base & (1 << high - low) - 1
        completed_label = None
        if candidates & 1 and self._spellings[low] == prefix:
            completed_label = int(self._alphabetical[low])
            candidates = candidates - 1
        if not candidates:
            return None, completed_label
        trailing_zeros = (candidates & -candidates).bit_length() - 1
        return (
            self._partial_number(
                (consumed + 1, low + trailing_zeros, candidates >> trailing_zeros)
            ),
            completed_label,
        )

    def _arcs_after(self, label: int) -> int:
        state = (
            self._automaton.target[label]
            if label < len(self._spellings)
            else MergeAutomaton.START
        )
        if state not in self._arcs:
            if len(self._arcs) >= _ARC_SET_CACHE_SIZE:
                self._arcs.clear()
            bits = np.packbits(
                self._automaton.arcs(state)[self._alphabetical], bitorder="little"
            )
            self._arcs[state] = int.from_bytes(bits, "little")
        return self._arcs[state]

    def _state_number(self, state: tuple[int, ...]) -> int:
        state_id = self._state_numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._label_of_state[state_id] = state[0]
        return state_id

    def _partial_number(self, partial: PartialMatch) -> int:
        partial_id = self._partial_numbers.setdefault(partial, len(self._partials))
        if partial_id == len(self._partials):
            self._partials.append(partial)
        return partial_id

    def _start_afresh(self, active_states: np.ndarray) -> np.ndarray:
        """Evict all states except `active_states` and return their new IDs."""
        old_states = self._states
        old_partials = self._partials
        self._clear()
        new_ids = []
        for state_id in active_states.tolist():
            state = list(old_states[state_id])
            state[1::2] = [
                self._partial_number(old_partials[partial_id])
                for partial_id in state[1::2]
            ]
            new_ids.append(self._state_number(tuple(state)))
        return np.array(new_ids, np.int32)

    def _clear(self) -> None:
        """Reset the table and caches. No transition leads to start state 0, so 0 marks an entry as not yet compiled."""
        self._table = np.zeros(256 * self._max_states, np.int32)
        self._label_of_state = np.zeros(self._max_states, np.int32)
        self._states, self._state_numbers = [], {}
        self._partials, self._partial_numbers = [], {}
        self._spelled, self._arcs = {}, {}
        self._state_number((len(self._spellings),))
