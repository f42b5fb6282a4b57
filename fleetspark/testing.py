"""Helpers for comparing a Spark result with rows from another engine.

Values are normalised (decimals and floats to rounded floats, arrays to tuples) and rows
are compared as multisets, or in order when the result's order is part of its meaning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame


def normalise(value: Any, digits: int = 6) -> Any:
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    return value


def normalise_rows(rows: Iterable[Sequence[Any]], digits: int = 6) -> list[tuple]:
    return [tuple(normalise(v, digits) for v in row) for row in rows]


def _sort_key(row: tuple) -> str:
    return repr(row)


def diff_rows(
    left: Iterable[Sequence[Any]],
    right: Iterable[Sequence[Any]],
    ordered: bool = False,
    digits: int = 6,
) -> tuple[list[tuple], list[tuple]]:
    """Rows only in ``left`` and rows only in ``right`` (multiset difference)."""
    a = normalise_rows(left, digits)
    b = normalise_rows(right, digits)
    if ordered:
        if a == b:
            return [], []
        return [r for r, s in zip(a, b) if r != s][:5] or a[len(b):], [
            s for r, s in zip(a, b) if r != s
        ][:5] or b[len(a):]
    counts: dict[tuple, int] = {}
    for r in a:
        counts[r] = counts.get(r, 0) + 1
    only_right = []
    for r in b:
        if counts.get(r, 0):
            counts[r] -= 1
        else:
            only_right.append(r)
    only_left = [r for r, n in counts.items() for _ in range(n)]
    return sorted(only_left, key=_sort_key), sorted(only_right, key=_sort_key)


def collect(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
