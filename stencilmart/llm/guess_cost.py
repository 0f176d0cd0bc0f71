"""Password strength estimation by minimum-cost segmentation into common patterns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from math import inf, log2

# Common passwords and placeholder values, most likely first.
COMMON_WORDS = tuple(
    "password admin secret welcome login test letmein changeme default root user guest pass key "
    "token example sample dummy placeholder redacted hidden required optional none null true false "
    "empty your here api string value iloveyou love hello master monkey dragon sunshine princess "
    "football baseball shadow summer winter spring autumn freedom whatever computer internet "
    "access change insert enter replace todo unknown undefined invalid incorrect expired reset "
    "correct horse battery staple".split()
)

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row_index, 2 * column + row_index)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row_index, row in enumerate(rows)
    for column, key in enumerate(row)
}

# Maps leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
_DATE_PATTERNS = (
    (re.compile(_YEAR), log2(200)),
    (re.compile(f"{_DAY_AND_MONTH}[-./]?[0-9]{{2}}"), log2(100 * 366 * 2)),
    (re.compile(f"{_DAY_AND_MONTH}[-./]?{_YEAR}"), log2(200 * 366 * 2)),
    (re.compile(f"{_YEAR}[-./]?{_MONTH}[-./]?{_DAY}"), log2(200 * 366)),
)
_REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)

_SEGMENT_BITS = 1.0
_MIN_WALK_LENGTH = 4
_WALK_START_BITS = log2(len(_KEY_POSITIONS))
_TURN_BITS = log2(6)

Match = tuple[int, int, str, float]
"""A pattern match as ``(start, end, kind, cost in bits)``."""


def _brute_force_bits(char: str) -> float:
    if not char.isascii():
        return log2(100)
    return log2(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _find_date_matches(value: str) -> Iterator[Match]:
    for start in (index for index, char in enumerate(value) if char.isdigit()):
        for pattern, bits in _DATE_PATTERNS:
            if match := pattern.match(value, start):
                yield start, match.end(), "date", bits


def _get_key_direction(first: str, second: str) -> tuple[int, int] | None:
    """Return the direction from one key to another, or None if they are not adjacent."""
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    dy = _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0]
    dx = _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1]
    return (dy, dx) if (abs(dy), abs(dx)) in ((0, 2), (1, 1)) else None


def _find_keyboard_walks(value: str) -> Iterator[Match]:
    start, turns, prev_direction = 0, 0, None
    for end, direction in enumerate(
        [*map(_get_key_direction, value, value[1:]), None], start=1
    ):
        if direction:
            turns = turns + (direction != prev_direction)
            prev_direction = direction
            continue
        if end - start >= _MIN_WALK_LENGTH:
            yield start, end, "walk", _WALK_START_BITS + turns * _TURN_BITS + log2(
                end - start
            )
        start, turns, prev_direction = end, 0, None


class GuessModel:
    """Estimates guessing cost for an attacker who knows a ranked word list and common patterns."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        ranked = reversed(list(enumerate(words, start=2)))
        self._word_bits: Mapping[str, float] = {
            word.lower(): log2(rank) for rank, word in ranked
        }
        self._prefixes = {
            word[:end] for word in self._word_bits for end in range(len(word))
        }

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return log2 of the estimated guess count for ``value``, and the kind of each segment.

        Uses dynamic programming over prefixes, each of which ends in a word, a date, a repeat,
        a keyboard walk or a brute-forced character. Runs in time linear in the value's length.
        """
        matches_by_end: dict[int, list[Match]] = {}
        for matcher in (
            self._words,
            _find_date_matches,
            self._repeats,
            _find_keyboard_walks,
        ):
            for match in matcher(value):
                matches_by_end.setdefault(match[1], []).append(match)
        best = [(0.0, 0, "")] + [(inf, 0, "")] * len(value)
        for end, char in enumerate(value, start=1):
            best[end] = (best[end - 1][0] + _brute_force_bits(char), end - 1, "brute")
            for start, _, kind, bits in matches_by_end.get(end, ()):
                best[end] = min(
                    best[end], (best[start][0] + bits + _SEGMENT_BITS, start, kind)
                )
        kinds, end = [], len(value)
        while end:
            _, end, kind = best[end]
            if kind != "brute" or kinds[-1:] != ["brute"]:
                kinds.append(kind)
        return best[-1][0], kinds[::-1]

    def _words(self, value: str) -> Iterator[Match]:
        lowercased = "".join(char.lower()[0] for char in value)
        for variant in {lowercased, lowercased.translate(_LEET_TRANSLATION)}:
            for start in range(len(value)):
                end = start
                while end < len(value) and variant[start:end] in self._prefixes:
                    end += 1
                    if (word := variant[start:end]) in self._word_bits:
                        substitutions = sum(map(str.__ne__, word, value[start:end]))
                        yield start, end, "word", self._word_bits[word] + substitutions

    def _repeats(self, value: str) -> Iterator[Match]:
        for match in _REPEAT.finditer(value):
            repeat_count = len(match[0]) // len(match[1])
            yield *match.span(), "repeat", self.cheapest(match[1])[0] + log2(
                repeat_count
            )
