"""Maximal partial matches of a BGP, labelled complete or incomplete.

For each connected subset S of the patterns (connected through shared variables), the
solutions of S that no candidate of a neighbouring pattern (outside S, sharing a variable
with S) can extend are reported with the variables outside S left null and
``matched_patterns = |S|``; S = all patterns gives the complete answers. Every subset is a
join chain followed by anti joins, all unioned in one plan, whose size follows the number of
connected subsets: about n^2 / 2 for a chain of n patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.terms import var_name
from weftgraph.operators.bgp import (
    Pattern,
    bgp,
    ground_exists,
    join_order,
    normalize_patterns,
    pattern_frame,
    pattern_variables,
    variables_of,
)
from weftgraph.operators.match_subsets import connected_subsets


def _component_partials(triples: DataFrame, pats: list[Pattern], comp: list[int]) -> DataFrame:
    comp_vars = [var_name(v) for v in variables_of([pats[i] for i in comp])]
    parts = []
    comp = sorted(comp)
    for members in connected_subsets([set(pattern_variables(pats[i])) for i in comp]):
        subset, size = [comp[k] for k in members], len(members)
        sub = [pats[i] for i in subset]
        rows = bgp(triples, sub)
        bound = set().union(*(pattern_variables(p) for p in sub))
        for j in comp:
            if j in subset:
                continue
            shared = [var_name(v) for v in pattern_variables(pats[j]) if v in bound]
            if shared:
                neighbour = pattern_frame(triples, pats[j]).select(*shared).distinct()
                rows = rows.join(neighbour, shared, "left_anti")
        cols = [
            (F.col(n) if f"?{n}" in bound else F.lit(None).cast("string")).alias(n)
            for n in comp_vars
        ]
        parts.append(rows.select(*cols, F.lit(size).cast("int").alias("matched_patterns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partial_bgp(triples: DataFrame, patterns: Sequence[Sequence[str]]) -> DataFrame:
    """Complete and maximal partial matches: variables (nullable), matched_patterns, is_complete.

    Patterns in different connected components combine as a product of their components'
    partial matches; a component with no match at all contributes null variables. Fully
    constant patterns count as matched in every row when the triple exists.
    """
    pats = normalize_patterns(patterns)
    names = [var_name(v) for v in variables_of(pats)]
    spark = triples.sparkSession
    components = join_order(pats)
    result = None
    for comp in components:
        part = _component_partials(triples, pats, comp)
        comp_vars = [c for c in part.columns if c != "matched_patterns"]
        # A component without any match still lets the others report: one all-null row.
        none_row = spark.range(1).select(
            *[F.lit(None).cast("string").alias(n) for n in comp_vars],
            F.lit(0).cast("int").alias("matched_patterns"),
        )
        part = part.unionByName(none_row.join(part.select(F.lit(1).alias("_any")).limit(1), how="left_anti"))
        if result is None:
            result = part
        else:
            result = result.withColumnRenamed("matched_patterns", "_m").crossJoin(part).select(
                *[c for c in result.columns if c != "matched_patterns"],
                *comp_vars,
                (F.col("_m") + F.col("matched_patterns")).alias("matched_patterns"),
            )
    ground = [p for p in pats if not pattern_variables(p)]
    if result is None:
        result = spark.range(1).select(F.lit(0).cast("int").alias("matched_patterns"))
    for pat in ground:
        hit = ground_exists(triples, pat).select(F.lit(1).alias("_g"))
        result = result.join(F.broadcast(hit), how="left").select(
            *[c for c in result.columns if c != "matched_patterns"],
            (F.col("matched_patterns") + F.coalesce(F.col("_g"), F.lit(0))).alias("matched_patterns"),
        )
    n = len(pats)
    return result.filter(F.col("matched_patterns") > 0).select(
        *names,
        F.col("matched_patterns").cast("int").alias("matched_patterns"),
        (F.col("matched_patterns") == n).alias("is_complete"),
    )


def best_matches(partial: DataFrame) -> DataFrame:
    """Rows whose ``matched_patterns`` is the largest present (none if ``partial`` is empty)."""
    top = partial.agg(F.max("matched_patterns").alias("_top"))
    # One row, so broadcasting it is bounded.
    return partial.join(F.broadcast(top), F.col("matched_patterns") == F.col("_top")).drop("_top")
