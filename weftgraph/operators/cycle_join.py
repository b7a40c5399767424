"""Graph patterns with cycles, matched without listing all paths through a hot vertex.

A join chain reaches the last variable of a cycle from one side and only then tests the other: with a
vertex of n edges on the way it lists n * n paths, most of which never close. Here every row looks
up how many triples each side offers for the new variable, takes the shorter list and tests its
values against the other sides. A triangle over m triples then expands at most about m * sqrt(m)
rows, whatever the degrees. All steps are equi-joins, so no task has to hold a part of the graph.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.terms import var_name
from weftgraph.operators.bgp import bgp, join_order, normalize_patterns, pattern_frame, pattern_variables, variables_of
from weftgraph.session import cut_lineage


def with_offers(found: DataFrame, sides: Mapping[str, DataFrame]) -> DataFrame:
    """``found`` with ``_offers``: per side, how many of its rows agree with the row's bound variable.

    ``sides`` maps a bound variable to its pattern's rows. Rows to which a side offers nothing are left out.
    """
    for i, (bound, side) in enumerate(sides.items()):
        found = found.join(side.groupBy(bound).agg(F.count("*").alias(f"_offer{i}")), bound)
    offers = [f"_offer{i}" for i in range(len(sides))]
    return found.withColumn("_offers", F.array(*offers)).drop(*offers)


def _rows_after(found: DataFrame, bound: str, side: DataFrame) -> float:
    """Number of rows of ``found`` joined with ``side`` on ``bound``, from counts per value."""
    counts = found.groupBy(bound).agg(F.count("*").cast("double").alias("_n"))
    counts = counts.join(side.groupBy(bound).agg(F.count("*").alias("_m")), bound)
    return counts.agg(F.sum(F.col("_n") * F.col("_m"))).first()[0] or 0


def _closed(found: DataFrame, new: str, sides: Mapping[str, DataFrame]) -> DataFrame:
    """``found`` joined with all ``sides``, each a (bound variable, ``new``) table, from the shortest side of each row."""
    shortest = F.array_position("_offers", F.array_min("_offers")) - 1
    routed = cut_lineage(with_offers(found, sides).withColumn("_side", shortest).drop("_offers"), "routed")
    parts = []
    for i, (bound, side) in enumerate(sides.items()):
        part = routed.where(F.col("_side") == i).drop("_side").join(side, bound)
        for other, test in sides.items():
            if other != bound:
                part = part.join(test, [other, new], "left_semi")
        parts.append(part.select(*found.columns, new))
    closed = parts[0]
    for part in parts[1:]:
        closed = closed.union(part)
    return closed


def cyclic_bgp(triples: DataFrame, patterns: Sequence[Sequence[str]]) -> DataFrame:
    """The answers of ``bgp`` for patterns that hang together by shared variables, one variable at a time.

    ``triples`` are distinct and read several times; store them first. Where variables are added along a
    chain, exact counts per value choose the next one, so that a hot vertex comes last.
    """
    pats = normalize_patterns(patterns)
    order = join_order(pats)
    if len(order) != 1 or len(order[0]) != len(pats):
        raise ValueError("the patterns must have variables and hang together by them")

    frames = [(pattern_frame(triples, pats[i]), [var_name(v) for v in pattern_variables(pats[i])]) for i in order[0]]
    found, first = frames.pop(0)
    bound = list(first)
    while frames:
        # patterns that bring nothing new only filter
        for frame, names in [f for f in frames if set(f[1]) <= set(bound)]:
            found = found.join(frame, names, "left_semi")
        frames = [f for f in frames if not set(f[1]) <= set(bound)]
        links: dict[str, dict[str, DataFrame]] = {}
        for frame, names in frames:
            if known := [v for v in names if v in bound]:
                new = next(v for v in names if v not in bound)
                # a second pattern between the same two variables filters in the next turn
                links.setdefault(new, {}).setdefault(known[0], frame)
        if not links:
            break
        new = max(links, key=lambda v: len(links[v]))
        if len(links) > 1 and len(links[new]) == 1:
            # no cycle closes yet: take the variable that adds the fewest rows
            found = cut_lineage(found, "found")
            new = min(links, key=lambda v: _rows_after(found, *next(iter(links[v].items()))))
        sides = links[new]
        if len(sides) > 1:
            found = _closed(found, new, sides)
        else:
            known, side = next(iter(sides.items()))
            found = found.join(side, known)
        bound.append(new)
        frames = [f for f in frames if not any(f[0] is side for side in sides.values())]
    return found.select(*(var_name(v) for v in variables_of(pats)))


def bgp_in_parts(triples: DataFrame, parts: Sequence[Sequence[Sequence[str]]]) -> DataFrame:
    """The answers of ``bgp`` for the patterns of all ``parts``, each part answered on its own.

    The parts' answers are joined on all variables they share. For a cycle cut into two paths these are
    both ends, so no row follows a path that does not close.
    """
    found = bgp(triples, parts[0])
    for part in parts[1:]:
        answers = bgp(triples, part)
        found = found.join(answers, [c for c in found.columns if c in answers.columns])
    return found.select(*(var_name(v) for v in variables_of([p for part in parts for p in part])))
