"""Estimate the number of guesses needed to crack a password from its minimum-cost segmentation (Wheeler, 2016).

The model assumes an attacker tries words, dates, repeats and keyboard walks before brute force. Costs are
log10 guess counts, so segment costs are additive and dynamic programming finds the minimum in linear time.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise
from typing import NamedTuple

WORD = "word"
DATE = "date"
REPEAT = "repeat"
WALK = "walk"
BRUTE_FORCE = "brute_force"

# Per-segment overhead for choosing one of the five pattern types.
SEGMENT_COST = math.log10(5)
WORD_LENGTHS = range(3, 25)

_LONGEST_REPEATED_UNIT = 16
_MIN_KEYBOARD_WALK_LENGTH = 4
_NUM_YEARS = 140

# Maps leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@3!10$57", "aaeiiosst")
# US keyboard rows as (starting column, unshifted keys, shifted keys).
_KEYBOARD_ROWS = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (1, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (1, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (1, "zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: complex(row, column)
    for row, (start_column, *layers) in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer, start_column)
}
_ADJACENT_KEY_OFFSETS = {1j, -1j, -1, -1 + 1j, 1, 1 - 1j}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_FULL_YEAR = "(?:19[0-9]|20[0-3])[0-9]"
_DATE_PATTERNS = [(re.compile(f"(?=({_FULL_YEAR})())"), _NUM_YEARS)] + [
    (re.compile(rf"(?=({first}([-./_]?){second}\2{third}))"), 366 * _NUM_YEARS)
    for year in (_FULL_YEAR, "[0-9]{2}")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{{length}}})\1++", re.DOTALL)
    for length in range(1, _LONGEST_REPEATED_UNIT + 1)
]


class Segment(NamedTuple):
    """A span `[start, end)` of a string, with its pattern type and guess cost."""

    start: int
    end: int
    kind: str
    cost: float


def character_cost(character: str) -> float:
    """Return a character's brute-force cost by class: digit, lowercase letter, any letter, or any printable character."""
    return math.log10(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isalpha() else 95
    )


def _match_dictionary_words(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    lowercased = "".join(character.lower()[0] for character in value)
    for variant in dict.fromkeys([lowercased, lowercased.translate(_LEET_TRANSLATION)]):
        for start in range(len(value)):
            for end in range(
                start + WORD_LENGTHS.start,
                min(start + WORD_LENGTHS.stop, len(value) + 1),
            ):
                if rank := word_ranks.get(variant[start:end]):
                    token = value[start:end]
                    case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
                    leet_bits = sum(
                        map(str.__ne__, lowercased[start:end], variant[start:end])
                    )
                    yield Segment(
                        start, end, WORD, math.log10(rank << case_bits + leet_bits)
                    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, num_guesses in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(
                *match.span(1), DATE, math.log10(num_guesses * (4 if match[2] else 1))
            )


def _match_repeats(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    for pattern in _REPEAT_PATTERNS[: len(value) // 2]:
        for match in pattern.finditer(value):
            if len(match[0]) > 2:
                unit_cost = (
                    total_cost(find_min_cost_segmentation(match[1], word_ranks))
                    - SEGMENT_COST
                )
                yield Segment(
                    *match.span(),
                    REPEAT,
                    unit_cost + math.log10(len(match[0]) // len(match[1])),
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    key_offsets = [
        _KEY_POSITIONS.get(second, math.nan) - _KEY_POSITIONS.get(first, math.nan)
        for first, second in pairwise(value)
    ]
    start = 0
    for is_walk, run in groupby(key_offsets, _ADJACENT_KEY_OFFSETS.__contains__):
        run = list(run)
        if is_walk and len(run) + 1 >= _MIN_KEYBOARD_WALK_LENGTH:
            num_directions = sum(1 for _ in groupby(run))
            cost = math.log10(
                len(_KEY_POSITIONS) * len(run)
            ) + num_directions * math.log10(len(_ADJACENT_KEY_OFFSETS))
            yield Segment(start, start + len(run) + 1, WALK, cost)
        start += len(run)


def find_guessable_segments(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Find every word, date, repeat and keyboard walk in `value`; `word_ranks` maps lowercase words to 1-based ranks."""
    return chain(
        _match_dictionary_words(value, word_ranks),
        _match_dates(value),
        _match_repeats(value, word_ranks),
        _match_keyboard_walks(value),
    )


def total_cost(segments: list[Segment]) -> float:
    """Return the total guess cost of the segments, including the per-segment overhead."""
    return sum(segment.cost + SEGMENT_COST for segment in segments)


def find_min_cost_segmentation(
    value: str, word_ranks: Mapping[str, int]
) -> list[Segment]:
    """Return the segments that cover `value` with the lowest `total_cost`, ordered left to right."""
    segments_by_end = defaultdict(list)
    for segment in find_guessable_segments(value, word_ranks):
        segments_by_end[segment.end].append(segment)
    min_costs, backpointers = [0.0], [None]
    brute_force_start, brute_force_cost = 0, 0.0
    for position, character in enumerate(value):
        if min_costs[position] < min_costs[brute_force_start] + brute_force_cost:
            brute_force_start = position
            brute_force_cost = 0.0
        brute_force_cost += character_cost(character)
        candidates = [
            *segments_by_end.pop(position + 1, ()),
            Segment(brute_force_start, position + 1, BRUTE_FORCE, brute_force_cost),
        ]
        best_segment = min(
            candidates, key=lambda segment: min_costs[segment.start] + segment.cost
        )
        min_costs.append(
            min_costs[best_segment.start] + best_segment.cost + SEGMENT_COST
        )
        backpointers.append(best_segment)
    segments = []
    while segment := backpointers[segments[-1].start if segments else -1]:
        segments.append(segment)
    return segments[::-1]
