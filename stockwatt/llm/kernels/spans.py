"""Utilities for half-open spans within a text."""

from collections.abc import Iterable, Iterator
from typing import AnyStr


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def around(text: AnyStr, spans: Iterable[tuple[int, int]]) -> Iterator[AnyStr]:
    """Yield the text before, between and after ``spans``, which must be sorted and merged."""
    position = 0
    for start, end in spans:
        yield text[position:start]
        position = end
    yield text[position:]
