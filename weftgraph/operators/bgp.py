"""Basic graph pattern (BGP) evaluation as a chain of DataFrame equi-joins.

A BGP is a list of ``(s, p, o)`` patterns whose subject and object may be ``?variables``.
Its answer is the set of all assignments of terms to variables such that every pattern,
with the variables replaced, is a triple of the graph (textbook BGP semantics: one triple
may serve several patterns, variables may take equal values).

Plan shape. Every pattern becomes a filter on the triple table (constant predicate, constant
subject/object, ``s = o`` for a repeated variable) projected to its variables. Patterns are
then joined on their shared variables in a connected order: start at the pattern with the
most constants, then always add a pattern that shares a variable with those already joined,
preferring constant-rich ones; unrelated components are combined by a cross join only at the
end, and fully constant patterns are existence tests applied as semi joins. Catalyst pushes
every filter to the scan and prunes columns; Spark (and AQE at run time) chooses broadcast or
sort-merge per join from measured sizes, and AQE splits skewed join keys.

Because predicates are constants and the triple table is distinct, each pattern frame is
distinct over its variables and so is every join of them: no final ``distinct`` is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.terms import is_var_text, var_name

Pattern = tuple[str, str, str]


def normalize_patterns(patterns: Sequence[Sequence[str]]) -> list[Pattern]:
    """Validate a pattern list: at least one pattern, three terms each, constant predicates."""
    out = [tuple(p) for p in patterns]
    if not out:
        raise ValueError("a basic graph pattern needs at least one triple pattern")
    for pat in out:
        if len(pat) != 3:
            raise ValueError(f"a triple pattern has three terms, got {pat!r}")
        if is_var_text(pat[1]):
            raise ValueError(f"variable predicates are not supported: {pat!r}")
    return out  # type: ignore[return-value]


def pattern_variables(pattern: Pattern) -> list[str]:
    """Variables of one pattern in s, o order, without repeats."""
    s, _, o = pattern
    out: list[str] = []
    for t in (s, o):
        if is_var_text(t) and t not in out:
            out.append(t)
    return out


def variables_of(patterns: Sequence[Sequence[str]]) -> list[str]:
    """Variables of a BGP in order of first appearance (pattern order, then s before o)."""
    seen: list[str] = []
    for pat in normalize_patterns(patterns):
        for v in pattern_variables(pat):
            if v not in seen:
                seen.append(v)
    return seen


def pattern_filter(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """Triples matching one pattern: constant predicate, constants, repeated variable."""
    s, p, o = pattern
    cond = F.col("p") == F.lit(p)
    if not is_var_text(s):
        cond = cond & (F.col("s") == F.lit(s))
    if not is_var_text(o):
        cond = cond & (F.col("o") == F.lit(o))
    if is_var_text(s) and s == o:
        cond = cond & (F.col("s") == F.col("o"))
    return triples.filter(cond)


def pattern_frame(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """Rows of one pattern projected to its variables, one column per variable."""
    s, _, o = pattern
    cols = []
    if is_var_text(s):
        cols.append(F.col("s").alias(var_name(s)))
    if is_var_text(o) and o != s:
        cols.append(F.col("o").alias(var_name(o)))
    return pattern_filter(triples, pattern).select(*cols)


def _selectivity(pattern: Pattern, stats: Mapping[str, int] | None) -> tuple:
    s, p, o = pattern
    # Constant subjects are the most selective, then constant objects, then repeated variables.
    constants = (0 if is_var_text(s) else 2) + (0 if is_var_text(o) else 1)
    loop = 1 if (is_var_text(s) and s == o) else 0
    size = stats.get(p, 0) if stats else 0
    return (-constants, -loop, size)


def join_order(patterns: Sequence[Pattern], stats: Mapping[str, int] | None = None) -> list[list[int]]:
    """Connected components of the patterns, each in a greedy connected join order.

    ``stats`` optionally maps predicates to triple counts (see ``predicate_profile``) and
    breaks ties toward smaller inputs.
    """
    remaining = [i for i, pat in enumerate(patterns) if pattern_variables(pat)]
    components: list[list[int]] = []
    while remaining:
        start = min(remaining, key=lambda i: (_selectivity(patterns[i], stats), i))
        order = [start]
        bound = set(pattern_variables(patterns[start]))
        remaining.remove(start)
        while True:
            linked = [i for i in remaining if bound & set(pattern_variables(patterns[i]))]
            if not linked:
                break
            nxt = min(linked, key=lambda i: (_selectivity(patterns[i], stats), i))
            order.append(nxt)
            bound |= set(pattern_variables(patterns[nxt]))
            remaining.remove(nxt)
        components.append(order)
    return components


def _join_component(
    triples: DataFrame,
    patterns: Sequence[Pattern],
    order: list[int],
    sources: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    def source(i: int) -> DataFrame:
        return sources[i] if sources and i in sources else triples

    acc = pattern_frame(source(order[0]), patterns[order[0]])
    bound = set(pattern_variables(patterns[order[0]]))
    for i in order[1:]:
        frame = pattern_frame(source(i), patterns[i])
        shared = [var_name(v) for v in pattern_variables(patterns[i]) if v in bound]
        acc = acc.join(frame, on=shared, how="inner")
        bound |= set(pattern_variables(patterns[i]))
    return acc


def ground_exists(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """At most one row when a fully constant pattern is a triple of the graph."""
    return pattern_filter(triples, pattern).select(F.lit(1).alias("_present")).limit(1)


def bgp(
    triples: DataFrame,
    patterns: Sequence[Sequence[str]],
    stats: Mapping[str, int] | None = None,
    sources: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    """All solutions of a BGP over a distinct ``(s, p, o)`` triple table.

    Returns one string column per variable (name without '?'), in order of first
    appearance. A BGP without variables returns one row ``matched = 1`` when every pattern is
    a triple, and no rows otherwise. No match is an empty frame with the right columns.

    ``sources`` optionally maps a pattern's index to another triple table that this one
    pattern reads instead of ``triples`` (incremental maintenance joins a delta this way).
    """
    pats = normalize_patterns(patterns)
    names = [var_name(v) for v in variables_of(pats)]
    components = join_order(pats, stats)

    if components:
        result = _join_component(triples, pats, components[0], sources)
        for comp in components[1:]:
            # No shared variable: every pair of solutions combines.
            result = result.crossJoin(_join_component(triples, pats, comp, sources))
        result = result.select(*names)
    else:
        spark = triples.sparkSession
        result = spark.range(1).select(F.lit(1).cast("int").alias("matched"))

    for i, pat in enumerate(pats):
        if pattern_variables(pat):
            continue
        source = sources[i] if sources and i in sources else triples
        # Existence tests: at most one row each, so broadcasting them is bounded.
        result = result.join(F.broadcast(ground_exists(source, pat)), how="left_semi")
    return result
