"""Candidate matching: which triples can fill which pattern of a workload.

A *candidate* (match set) is ``(pattern_id, s, p, o)`` for a triple that matches one
pattern: same predicate, equal constants, equal terms for a repeated variable. One triple
may be a candidate of several patterns. Its *binding* maps the pattern's variables to the
triple's terms. Candidates are the starting state of vertex-centric matching: grouped by
their subject they are each vertex's own match sets, and their triples form the pruned
graph on which messages travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.terms import is_var_text
from weftgraph.operators.bgp import Pattern, normalize_patterns, pattern_filter


def _binding(pattern: Pattern) -> Column:
    s, _, o = pattern
    parts: list[Column] = []
    if is_var_text(s):
        parts.append(F.concat(F.lit(s + "="), F.col("s")))
    if is_var_text(o) and o != s:
        parts.append(F.concat(F.lit(o + "="), F.col("o")))
    if not parts:
        return F.lit("")
    return F.concat_ws("\t", *parts)


def candidates(triples: DataFrame, patterns: Sequence[Sequence[str]]) -> DataFrame:
    """Distinct candidates ``(pattern_id, s, p, o, binding)`` of a workload.

    ``binding`` lists the pattern's variables in s, o order as ``?var=term`` joined by tabs.
    Each pattern is a filter on the (distinct) triple table, so the union is distinct too;
    every filter is pushed to the scan of its own predicate.
    """
    pats = normalize_patterns(patterns)
    frames = [
        pattern_filter(triples, pat).select(
            F.lit(i).cast("int").alias("pattern_id"), "s", "p", "o", _binding(pat).alias("binding")
        )
        for i, pat in enumerate(pats)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pruned_edges(cands: DataFrame) -> DataFrame:
    """Triples that are a candidate of at least one pattern (the pruned graph's edges)."""
    return cands.select("s", "p", "o").distinct()


def pruned_sources(cands: DataFrame) -> DataFrame:
    """Vertices that are the subject of a matching edge, as ``v``."""
    return cands.select(F.col("s").alias("v")).distinct()


def own_state(cands: DataFrame) -> DataFrame:
    """Each vertex's own match sets ``(v, pattern_id, s, o)``: candidates at their subject."""
    return cands.select(F.col("s").alias("v"), "pattern_id", "s", "o")


def matches_by_vertex(cands: DataFrame) -> DataFrame:
    """Per subject vertex: number of candidates and the sorted 'pattern_id|p|o' list.

    The list is a row of the result, so a vertex's list is gathered in one task; its size is
    the vertex's candidate count. The count itself is a map-side combined aggregate.
    """
    item = F.concat_ws("|", F.col("pattern_id").cast("string"), "p", "o")
    return cands.groupBy(F.col("s").alias("v")).agg(
        F.count("*").alias("n_matches"),
        F.array_join(F.sort_array(F.collect_list(item)), "\t").alias("matches"),
    )
