"""Leaving out triples that are part of no answer before patterns are joined.

A join chain carries rows that a later pattern drops. Here patterns form a tree in which each shares its
common variables with its parent. Semi-joins run from the leaves to the root and back; after that every
triple left of a tree's pattern is part of an answer, so no row of the joins is a dead end. Patterns on
a cycle have no place in the tree: they only lose what the branches that hang on them rule out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.terms import var_name
from weftgraph.operators.bgp import Pattern, bgp, normalize_patterns, pattern_filter, pattern_frame, pattern_variables
from weftgraph.session import cut_lineage


def join_tree(patterns: Sequence[Pattern]) -> list[tuple[int, int]]:
    """(pattern, parent) from the leaves inward; roots and patterns on cycles have no entry of their own."""
    left = {i: set(pattern_variables(p)) for i, p in enumerate(patterns)}
    edges: list[tuple[int, int]] = []

    def leaf() -> tuple[int, int] | None:
        for i, own in left.items():
            others = {j: v for j, v in left.items() if j != i}
            common = own & set().union(*others.values())
            parents = [j for j, v in others.items() if common and common <= v]
            if parents:
                return i, parents[0]
        return None

    while edge := leaf():
        edges.append(edge)
        del left[edge[0]]
    return edges


def triples_in_answers(triples: DataFrame, patterns: Sequence[Sequence[str]]) -> dict[int, DataFrame]:
    """For each pattern that has a neighbour in the join tree, its triples without dead ends, stored."""
    pats = normalize_patterns(patterns)
    tree = join_tree(pats)
    kept = {i: pattern_filter(triples, pats[i]) for edge in tree for i in edge}

    def meeting(i: int, j: int) -> DataFrame:
        """Triples kept for pattern i that agree with one kept for j."""
        own = {var_name(t): column for t, column in zip((pats[i][0], pats[i][2]), "so") if t in pattern_variables(pats[i])}
        shared = [v for v in own if f"?{v}" in pattern_variables(pats[j])]
        others = pattern_frame(kept[j], pats[j]).select(*(F.col(v).alias(own[v]) for v in shared)).distinct()
        return kept[i].join(others, [own[v] for v in shared], "left_semi").select("s", "p", "o")

    narrowed = set()
    for i, parent in tree:
        if i in narrowed:  # read again below; a leaf is only a filter on the triples
            kept[i] = cut_lineage(kept[i], "narrowed")
        kept[parent] = meeting(parent, i)
        narrowed.add(parent)
    for root in narrowed - {i for i, _ in tree}:
        kept[root] = cut_lineage(kept[root], "narrowed")
    for i, parent in reversed(tree):
        kept[i] = cut_lineage(meeting(i, parent), "narrowed")
    return kept


def reduced_bgp(triples: DataFrame, patterns: Sequence[Sequence[str]]) -> DataFrame:
    """The answers of ``bgp``, joined from triples without dead ends.

    Worth its extra passes where a selective pattern is far from large ones. ``triples`` are read
    several times; store them first.
    """
    return bgp(triples, patterns, sources=triples_in_answers(triples, patterns))
