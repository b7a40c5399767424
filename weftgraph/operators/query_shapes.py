"""Queries that are equal up to variable names and the order of their patterns.

Each query gets a canonical text: variables are numbered by the places in which they stand, and
where places alone cannot tell them apart, every numbering that could matter is tried and the
smallest text wins. A query has a handful of patterns, so this is a small helper for each query;
grouping the log by the texts is one shuffle.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Patterns = frozenset[tuple[str, str, str]]


def _is_var(term: str) -> bool:
    return term.startswith("?")


def _refined(patterns: Patterns, color: dict[str, int]) -> dict[str, int]:
    """Split groups of variables with one color until all members stand in places of the same kind."""
    while True:
        def end(term: str, of: str) -> tuple[int, int, str]:
            return (0, 0, "") if term == of else (1, color[term], "") if _is_var(term) else (2, 0, term)

        kind = {
            v: (color[v], sorted((p, s == v, o == v, end(s, v), end(o, v)) for s, p, o in patterns if v in (s, o)))
            for v in color
        }
        ranks = sorted(map(repr, kind.values()))
        new = {v: ranks.index(repr(kind[v])) for v in color}
        if len(set(new.values())) == len(set(color.values())):
            return new
        color = new


def _renamed(patterns: Patterns, names: dict[str, str]) -> Patterns:
    return frozenset((names.get(s, s), p, names.get(o, o)) for s, p, o in patterns)


def canonical_text(patterns: Patterns) -> str:
    """One text for all pattern sets that a one-to-one renaming of variables turns into each other."""

    def smallest(color: dict[str, int]) -> str:
        color = _refined(patterns, color)
        groups: dict[int, list[str]] = {}
        for v in sorted(color):
            groups.setdefault(color[v], []).append(v)
        tied = next((groups[c] for c in sorted(groups) if len(groups[c]) > 1), None)
        if tied is None:
            return repr(sorted(_renamed(patterns, {v: f"?{c}" for v, c in color.items()})))
        # Of variables that can change places without changing the query, one is enough.
        tried: list[str] = []
        for v in tied:
            if not any(_renamed(patterns, {v: w, w: v}) == patterns for w in tried):
                tried.append(v)
        return min(smallest({w: 2 * c - (w == v) for w, c in color.items()}) for v in tried)

    return smallest({t: 0 for s, _, o in patterns for t in (s, o) if _is_var(t)})
