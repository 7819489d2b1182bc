"""Estimate password strength from the minimum-cost segmentation into patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). All costs are log10
guess counts, so the costs of consecutive segments are additive.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

MAX_CHUNK_LENGTH = 4096
MAX_REPEAT_UNIT_LENGTH = 16
MAX_WALK_LENGTH = 32
MIN_PATTERN_LENGTH = 3
# The attacker also has to guess which of the five patterns comes next.
SEGMENT_COST = math.log10(5)
YEAR_GUESSES = 200

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
KEY_POSITIONS = {
    key: complex(indent + column, row)
    for row, (unshifted, shifted, indent) in enumerate(KEYBOARD_ROWS)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in KEYBOARD_ROWS))
ADJACENT_KEY_OFFSETS = frozenset({1, -1, 0.5 + 1j, -0.5 + 1j, 0.5 - 1j, -0.5 - 1j})
# Normalizes uppercase letters and common leetspeak substitutions to lowercase letters.
LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ4@31!05$7", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)
# Character classes for a brute-force search, as (regex, class size).
CHARACTER_CLASSES = (
    (r"[0-9]", 10),
    (r"[a-z]", 26),
    (r"[A-Z]", 26),
    (r"[^0-9a-zA-Z]", 33),
)

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_FULL_YEAR = "(?:19|20)[0-9]{2}"
_YEAR = f"(?:{_FULL_YEAR}|[0-9]{{2}})"
DATE_PATTERNS = (
    (re.compile(f"(?=({_FULL_YEAR}))"), YEAR_GUESSES),
    *(
        (re.compile(rf"(?=({first}([-./_]?){second}\2{third}))"), 365 * YEAR_GUESSES)
        for first, second, third in (
            (_YEAR, _MONTH, _DAY),
            (_DAY, _MONTH, _YEAR),
            (_MONTH, _DAY, _YEAR),
        )
    ),
)

# (start, end, pattern, cost)
Segment = tuple[int, int, str, float]


class GuessEstimator:
    """An attacker who tries ``words`` in their order, dates, repeats, keyboard walks, then all."""

    def __init__(self, words: Iterable[str]):
        self.ranks: dict[str, int] = {}
        for word in words:
            self.ranks.setdefault(word.translate(LEET_TRANSLATION), len(self.ranks) + 1)
        self.prefixes = {
            word[:end] for word in self.ranks for end in range(len(word) + 1)
        }

    def price(self, value: str) -> tuple[float, list[str]]:
        """Return the cost of a value of any length and the distinct patterns it uses.

        Long values are processed in chunks of ``MAX_CHUNK_LENGTH`` characters to bound memory use.
        """
        starts = range(0, len(value), MAX_CHUNK_LENGTH)
        total_cost, used_patterns = -SEGMENT_COST, {}
        for chunk, count in Counter(
            value[i : i + MAX_CHUNK_LENGTH] for i in starts
        ).items():
            cost, patterns = self.cheapest(chunk)
            total_cost += count * (cost + SEGMENT_COST)
            used_patterns.update(dict.fromkeys(patterns))
        return max(total_cost, 0.0), list(used_patterns)

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return the minimum cost of ``value`` and the pattern of each segment, in linear time."""
        segments_by_end = defaultdict(list)
        for segment in self.segments(value):
            segments_by_end[segment[1]].append(segment)
        cost_per_char = brute_force_cost(value)
        # Optimal segmentation of each prefix, as (cost, last segment start, last segment pattern).
        best = [(-SEGMENT_COST, 0, "")]
        best_brute_force = (math.inf, 0)
        for end in range(1, len(value) + 1):
            cost, start = min(best_brute_force, (best[-1][0] + SEGMENT_COST, end - 1))
            best_brute_force = cost + cost_per_char, start
            candidates = [
                (best[start][0] + SEGMENT_COST + cost, start, pattern)
                for start, _, pattern, cost in segments_by_end.pop(end, ())
            ]
            best.append(min([(*best_brute_force, "brute force"), *candidates]))
        patterns, end = [], len(value)
        while end:
            _, end, pattern = best[end]
            patterns.append(pattern)
        return max(best[-1][0], 0.0), patterns[::-1]

    def segments(self, value: str) -> Iterator[Segment]:
        """Yield the segments of ``value`` that match a pattern."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches, scored by word rank.

        Guesses double for each uppercase letter or substitution, or once for an all-uppercase word.
        """
        normalized = value.translate(LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + MIN_PATTERN_LENGTH
            while (
                end <= len(value) and (word := normalized[start:end]) in self.prefixes
            ):
                if word in self.ranks:
                    raw = value[start:end]
                    n_changes = (
                        1 if raw == word.upper() else sum(map(str.__ne__, raw, word))
                    )
                    yield start, end, "word", math.log10(
                        self.ranks[word] * 2**n_changes
                    )
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Yield repeat matches, scored by the cost of the repeated unit and the repeat count."""
        for size in range(1, min(MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
            for match in re.finditer(rf"(?s)(.{{{size}}})\1++", value):
                unit, (start, end) = match[1], match.span()
                if (
                    end - start >= MIN_PATTERN_LENGTH
                    and unit not in (unit + unit)[1:-1]
                ):
                    cost = self.cheapest(unit)[0] + math.log10((end - start) // size)
                    yield start, end, "repeat", cost


def brute_force_cost(value: str) -> float:
    """Return the per-character cost of brute-forcing the character classes used in ``value``."""
    return math.log10(
        sum(size for regex, size in CHARACTER_CLASSES if re.search(regex, value)) or 1
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for regex, guesses in DATE_PATTERNS:
        for match in regex.finditer(value):
            yield *match.span(1), "date", math.log10(guesses)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift toggles."""
    positions = [KEY_POSITIONS.get(key, math.nan) for key in value]
    for start in range(len(value)):
        guesses, direction = len(KEY_POSITIONS), None
        for last in range(start + 1, min(start + MAX_WALK_LENGTH, len(value))):
            step = positions[last] - positions[last - 1]
            if step not in ADJACENT_KEY_OFFSETS:
                break
            guesses *= 1 if step == direction else len(ADJACENT_KEY_OFFSETS)
            guesses *= 1 + (
                (value[last] in SHIFTED_KEYS) != (value[last - 1] in SHIFTED_KEYS)
            )
            direction, length = step, last + 1 - start
            if length >= MIN_PATTERN_LENGTH:
                yield start, last + 1, "keyboard walk", math.log10(guesses * length)
