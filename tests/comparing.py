"""Comparing rows of results regardless of their order."""

import math


def canonical(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits)
    return value


def multiset(rows, digits=6):
    """Rows as a sorted list of canonical tuples (NaN equal to NaN, doubles rounded)."""
    out = [tuple(canonical(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))
