r"""Regex-free pre-tokenization for byte-level BPE.

Pre-token boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class, and the two lookahead cases get dedicated classes. This
reduces the pattern to a finite automaton in which each class is a state transition function. Function composition
is associative, so a prefix scan computes the state at every position in a logarithmic number of array operations.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.words import SPACE, to_binary_array

# Character classes. The last whitespace before non-whitespace is split off; if a space, it prefixes the next word.
# An apostrophe starts a short contraction ('s, 't, 'm, 'd) or a long one ('re, 've, 'll) if those letters follow.
LETTER, DIGIT, SIGN, WHITE, LAST_SPACE, LAST_WHITE, SHORT_QUOTE, LONG_QUOTE = range(8)
_CLASSES = 8

# Automaton states. The first four continue a run of the character class with the same value.
IN_LETTERS, IN_DIGITS, IN_SIGNS, IN_WHITE, BETWEEN, AFTER_LEAD, ONE_TO_GO, TWO_TO_GO = (
    range(8)
)
_STATES = 8


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a pre-token."""
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_LEAD if char_class == LAST_SPACE else BETWEEN), True
    if char_class in (SHORT_QUOTE, LONG_QUOTE):
        if state in (IN_SIGNS, AFTER_LEAD):
            return IN_SIGNS, False
        return (ONE_TO_GO if char_class == SHORT_QUOTE else TWO_TO_GO), True
    return char_class, state not in (char_class, AFTER_LEAD)


class _Automaton:
    """Index of every transition function a sequence of character classes can produce, with a composition table.

    A class offset by ``_CLASSES`` marks the first character of a text, which resets the state.
    """

    def __init__(self):
        transitions = [
            [
                _transition(BETWEEN if is_first else state, char_class)
                for state in range(_STATES)
            ]
            for is_first in (False, True)
            for char_class in range(_CLASSES)
        ]
        class_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(class_functions))
        for function in functions:
            functions += {
                self._compose(function, second) for second in class_functions
            }.difference(functions)
        ids = {function: i for i, function in enumerate(functions)}

        self.size = len(functions)
        self.of_class = np.array(
            [ids[function] for function in class_functions], np.uint16
        )
        self.composed = np.array(
            [ids[self._compose(a, b)] for a in functions for b in functions], np.uint16
        )
        self.state_after = np.array(
            [function[BETWEEN] for function in functions], np.uint8
        )
        self.cuts = np.array(
            [is_boundary for row in transitions for _, is_boundary in row]
        )

    @staticmethod
    def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """Return every prefix composition by recursively scanning adjacent pairs, then filling in even positions."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self.scan(
            self.composed.take(functions[:-1:2] * self.size + functions[1::2])
        )
        prefixes[2::2] = self.composed.take(
            prefixes[1:-1:2] * self.size + functions[2::2]
        )
        return prefixes

    def cuts_before(self, classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token."""
        states_before = np.roll(
            self.state_after.take(self.scan(self.of_class.take(classes))), 1
        )
        return self.cuts.take(classes * _STATES + states_before)


_get_automaton = cache(_Automaton)


def pretoken_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token in concatenated UTF-8 texts, followed by the end offset."""
    positions, points = _code_points(data)
    starts_text = np.zeros(len(points) + 2, bool)
    starts_text[np.searchsorted(positions, text_offsets)] = True
    classes = _class_table().take(points)

    last_whitespace = np.flatnonzero(
        (classes[:-1] == WHITE) & (classes[1:] != WHITE) & ~starts_text[1:-2]
    )
    classes[last_whitespace] = np.where(
        points[last_whitespace] == SPACE, LAST_SPACE, LAST_WHITE
    )

    quotes = np.flatnonzero(points == ord("'"))
    second, third = (
        np.where(starts_text[quotes + i], 0, points.take(quotes + i, mode="clip"))
        for i in (1, 2)
    )
    classes[quotes[np.isin(second, list(b"stmd"))]] = SHORT_QUOTE
    for first_letter, last_letter in (b"re", b"ve", b"ll"):
        classes[quotes[(second == first_letter) & (third == last_letter)]] = LONG_QUOTE

    classes[starts_text[:-2]] += _CLASSES
    return np.append(
        positions[np.flatnonzero(_get_automaton().cuts_before(classes))], len(data)
    )


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and code point of each character in a UTF-8 buffer."""
    return np.flatnonzero(data & 0xC0 != 0x80), np.frombuffer(
        str(data, "utf-8").encode("utf-32-le"), np.int32
    )


@cache
def _class_table() -> np.ndarray:
    """Build the lookup table from code point to character class, using Arrow's Unicode tables."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = 0
    data = np.frombuffer(str(points, "utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_code_points(data)[0], len(data))
    ).cast(pa.large_string())
    table = np.full(len(points), SIGN, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (DIGIT, pc.utf8_is_numeric),
        (WHITE, pc.utf8_is_space),
    ):
        table[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode's White_Space property does not.
    table[0x1C:0x20] = SIGN
    return table
