"""The byte-level BPE pre-tokenization regex as a deterministic transducer, evaluated with a parallel prefix scan.

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each chunk of text maps an entry state to an exit state. There are few distinct state maps, so each gets an id and
composing two is a single table lookup. An up-sweep that composes adjacent chunks and a down-sweep that propagates
states give the state at every byte in a logarithmic number of array operations (Ladner and Fischer, "Parallel prefix
computation", 1980).
"""

import sys
from itertools import chain, product

import numpy as np

# Character classes. The first five are letters; TRAILING is a UTF-8 continuation byte.
_CHAR_CLASSES = range(11)
LETTER, S_T_M_D, R_V, E, L, DIGIT, SYMBOL, QUOTE, SPACE, BLANK, TRAILING = _CHAR_CLASSES
_SPECIAL_CHAR_CLASSES = {
    "stmd": S_T_M_D,
    "rv": R_V,
    "e": E,
    "l": L,
    "'": QUOTE,
    " ": SPACE,
}

# States describe what has been read of the current word. GAP_* means two or more whitespace characters.
_STATES = range(11)
(
    START,
    LETTERS,
    DIGITS,
    SYMBOLS,
    QUOTED,
    WANTS_E,
    WANTS_L,
    ONE_SPACE,
    ONE_BLANK,
    GAP_SPACE,
    GAP_BLANK,
) = _STATES

# Boundary flags emitted by a transition: a word starts at the current character, the previous one, or both.
CUT_HERE, CUT_BEFORE = 1, 2


class WordSplitter:
    """Compiled transducer tables. An input symbol is a character class, offset by the class count at a text's start."""

    def __init__(self) -> None:
        self._kind_of = _classify_code_points()
        self._kind_of_byte = np.concatenate(
            [self._kind_of[:0x80], np.full(0x80, TRAILING, np.uint8)]
        ).tobytes()
        transitions = [
            [_transition(state, char_class) for state in _STATES]
            for char_class in _CHAR_CLASSES
        ]
        transitions += [
            [_start_transition(state, char_class) for state in _STATES]
            for char_class in _CHAR_CLASSES
        ]
        symbol_maps = [
            tuple(next_state for next_state, _ in row) for row in transitions
        ]
        map_ids = {
            state_map: map_id
            for map_id, state_map in enumerate(_composition_closure(symbol_maps))
        }

        self._map_of_symbol = bytes(
            map_ids[state_map] for state_map in symbol_maps
        ).ljust(256, b"\0")
        self._emitted, self._applied, self._composed = np.zeros((3, 256, 256), np.uint8)
        self._emitted[: len(transitions), : len(_STATES)] = [
            [flags for _, flags in row] for row in transitions
        ]
        self._applied[: len(map_ids), : len(_STATES)] = list(map_ids)
        for first, second in product(map_ids, repeat=2):
            self._composed[map_ids[second], map_ids[first]] = map_ids[
                _compose_state_maps(first, second)
            ]

    def word_starts(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        """Return a word-start mask over the bytes of `data` and its end position. Texts are split independently."""
        symbols = self._kinds(data + b" ")
        symbols[np.append(text_starts, len(data))] += len(_CHAR_CLASSES)
        map_ids = np.frombuffer(
            symbols.tobytes().translate(self._map_of_symbol), np.uint8
        )
        flags = _look_up(self._emitted, symbols, self._entry_states(map_ids))
        is_word_start = (flags & CUT_HERE).view(bool)
        prev_char_idx = np.flatnonzero(flags >= CUT_BEFORE) - 1
        for _ in range(3):
            prev_char_idx -= symbols[prev_char_idx] == TRAILING
        is_word_start[prev_char_idx] = True
        return is_word_start

    def _entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        """Compute the entry state of each consecutive chunk from the chunks' state maps."""
        if len(map_ids) == 1:
            return np.array([START], np.uint8)
        padded = np.append(map_ids, map_ids[:1]) if len(map_ids) % 2 else map_ids
        states = np.empty(len(padded), np.uint8)
        states[0::2] = pair_states = self._entry_states(
            self._composed.take(padded.view("<u2"))
        )
        states[1::2] = _look_up(self._applied, padded[0::2], pair_states)
        return states[: len(map_ids)]

    def _kinds(self, data: bytes) -> np.ndarray:
        char_classes = np.frombuffer(
            data.translate(self._kind_of_byte), np.uint8
        ).copy()
        values = np.frombuffer(data, np.uint8)
        lead_idx = np.flatnonzero(values >= 0xC0)
        lead_bytes = values[lead_idx].astype(np.int32)
        n_trailing = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x3F >> n_trailing)
        for i in range(1, n_trailing.max(initial=0) + 1):
            code_points = np.where(
                i <= n_trailing,
                code_points << 6 | values.take(lead_idx + i, mode="clip") & 0x3F,
                code_points,
            )
        char_classes[lead_idx] = self._kind_of[code_points]
        return char_classes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and flags for the word boundaries that this character confirms."""
    if char_class == TRAILING:
        return state, 0
    if state in (WANTS_E, WANTS_L):
        if char_class == (E if state == WANTS_E else L):
            return START, 0
        next_state, flags = _transition(LETTERS, char_class)
        return next_state, flags | CUT_BEFORE
    if state == QUOTED:
        contraction_states = {S_T_M_D: START, R_V: WANTS_E, L: WANTS_L}
        return (
            (contraction_states[char_class], 0)
            if char_class in contraction_states
            else _transition(SYMBOLS, char_class)
        )
    if char_class in (SPACE, BLANK):
        if state in (ONE_SPACE, ONE_BLANK, GAP_SPACE, GAP_BLANK):
            return (GAP_SPACE if char_class == SPACE else GAP_BLANK), 0
        return (ONE_SPACE if char_class == SPACE else ONE_BLANK), CUT_HERE

    run_state = {DIGIT: DIGITS, SYMBOL: SYMBOLS, QUOTE: SYMBOLS}.get(
        char_class, LETTERS
    )
    gap_end_flag = CUT_BEFORE if state in (GAP_SPACE, GAP_BLANK) else 0
    if state in (run_state, ONE_SPACE, GAP_SPACE):
        return run_state, gap_end_flag
    return (QUOTED if char_class == QUOTE else run_state), CUT_HERE | gap_end_flag


def _start_transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the transition for the first character of a text, which also terminates the previous text."""
    return _transition(START, char_class)[0], CUT_HERE | (
        CUT_BEFORE if state in (WANTS_E, WANTS_L) else 0
    )


def _compose_state_maps(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(symbol_maps: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of `symbol_maps` under composition, i.e. the state maps of all possible chunks."""
    closure = list(dict.fromkeys(symbol_maps))
    for state_map in closure:
        closure.extend(
            sorted(
                {
                    _compose_state_maps(state_map, next_map) for next_map in symbol_maps
                }.difference(closure)
            )
        )
    return closure


def _classify_code_points() -> np.ndarray:
    """Classify code points by probing `tokenizers`, since letter and digit categories depend on the Unicode version."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": LETTER, "1": DIGIT, "!": SYMBOL, "\t": BLANK}
    char_classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    # Skip surrogates, which are not characters, and the higher planes, which have no letters, digits or whitespace.
    for plane in (
        chain(range(0xD800), range(0xE000, 0x10000)),
        *(range(n << 16, n + 1 << 16) for n in (1, 2, 3)),
    ):
        characters = "".join(map(chr, plane)).replace(" ", "")
        for _, (start, end) in split(characters):
            first, last = characters[start], characters[end - 1]
            char_classes[ord(first) : ord(last) + 1] = next(
                c for probe, c in probes.items() if len(split(probe + first)) == 1
            )
    for characters, char_class in _SPECIAL_CHAR_CLASSES.items():
        char_classes[list(characters.encode())] = char_class
    return char_classes
