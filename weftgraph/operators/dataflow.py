"""Vertex-centric matching steps as DataFrame joins.

Pattern matching by message passing keeps, at every vertex, the match sets found so far.
One superstep sends each vertex's state along its matching out-edges; a receiver merges what
it received with its own state, and two match sets of different patterns that meet at one
vertex and agree on their shared variables combine into a larger table. Here every step is a
relational operator over rows ``(v, pattern_id, s, o)``: sending is a join of edges with
state on the edge source, merging is a union, combining is a self-join on the vertex and the
shared variable. State stays in row form (never one array per vertex), so a hot vertex is
spread over join partitions by AQE rather than held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.terms import is_var_text, var_name
from weftgraph.operators.bgp import (
    Pattern,
    join_order,
    normalize_patterns,
    pattern_frame,
    pattern_variables,
    variables_of,
)
from weftgraph.session import cut_lineage


def send_to_neighbours(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Inbox ``(v, pattern_id, s, o)``: every state row of a source, sent along each out-edge.

    ``edges`` are ``(s, p, o)`` triples; parallel edges between two vertices deliver once.
    """
    links = edges.select(F.col("s").alias("_src"), F.col("o").alias("_dst")).distinct()
    sent = links.join(state, links["_src"] == state["v"]).select(
        F.col("_dst").alias("v"), "pattern_id", "s", "o"
    )
    return sent.distinct()


def with_own_state(inbox: DataFrame, own: DataFrame) -> DataFrame:
    """Receivers with their own state ``(v, own_pattern_id, own_o)``; stateless ones get nulls."""
    receivers = inbox.select("v").distinct()
    mine = own.select("v", F.col("pattern_id").alias("own_pattern_id"), F.col("o").alias("own_o"))
    return receivers.join(mine, "v", "left").distinct()


def terminal_vertices(cands: DataFrame) -> DataFrame:
    """Objects of matching edges that are never the subject of a matching edge, as ``v``."""
    objects = cands.select(F.col("o").alias("v")).distinct()
    return objects.join(cands.select(F.col("s").alias("v")), "v", "left_anti")


def induced_edges(edges: DataFrame, live: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both in ``live`` (a frame with column ``v``)."""
    alive = live.select("v").distinct()
    out = edges.join(alive.withColumnRenamed("v", "s"), "s", "left_semi")
    return out.join(alive.withColumnRenamed("v", "o"), "o", "left_semi").select("s", "p", "o").distinct()


def merge_states(inbox: DataFrame, own: DataFrame) -> DataFrame:
    """Each vertex's own match sets united with those it received."""
    cols = ["v", "pattern_id", "s", "o"]
    return inbox.select(*cols).unionByName(own.select(*cols)).distinct()


def seed_tables(inbox: DataFrame, own: DataFrame) -> DataFrame:
    """Starting tables: own match sets, or the received ones for vertices without their own."""
    cols = ["v", "pattern_id", "s", "o"]
    stateless = inbox.select(*cols).join(own.select("v").distinct(), "v", "left_anti")
    return own.select(*cols).unionByName(stateless).distinct()


def _bound(state: DataFrame, pattern_id: int, pattern: Pattern) -> DataFrame:
    s, _, o = pattern
    rows = state.filter(F.col("pattern_id") == pattern_id)
    cols = [F.col("v")]
    if is_var_text(s):
        cols.append(F.col("s").alias(var_name(s)))
    if is_var_text(o) and o != s:
        cols.append(F.col("o").alias(var_name(o)))
    if is_var_text(s) and s == o:
        rows = rows.filter(F.col("s") == F.col("o"))
    return rows.select(*cols)


def extend_at_vertex(
    merged: DataFrame, patterns: Sequence[Sequence[str]], i: int = 0, j: int = 1
) -> DataFrame:
    """Co-located extension: at each vertex, a pattern-i and a pattern-j match set that agree
    on their shared variables combine. Returns ``(v, variables of i and j…)``, distinct."""
    pats = normalize_patterns(patterns)
    left = _bound(merged, i, pats[i])
    right = _bound(merged, j, pats[j])
    vi, vj = pattern_variables(pats[i]), pattern_variables(pats[j])
    shared = ["v"] + [var_name(v) for v in vi if v in vj]
    names = ["v"] + [var_name(v) for v in variables_of([pats[i], pats[j]])]
    return left.join(right, shared, "inner").select(*names).distinct()


def message_passing_bgp(triples: DataFrame, patterns: Sequence[Sequence[str]]) -> DataFrame:
    """All solutions of a connected BGP, found by supersteps of table growth.

    Tables start as the candidates of the most selective pattern, held at the vertex of
    their last bound term. In each superstep every table travels along the candidate edges
    of one further pattern that touch a vertex it has bound (a join on that vertex and any
    other shared variable) and grows by that edge. Tables that cannot grow are dropped;
    when none grows the run stops. Each superstep is cut from lineage by a checkpoint, so a
    lost executor recomputes one step, not the whole chain. Every table grows from every
    edge it meets, so no solution is lost for lack of a message.
    """
    pats = normalize_patterns(patterns)
    components = join_order(pats)
    if len(components) != 1 or any(not pattern_variables(p) for p in pats):
        raise ValueError("message passing needs one connected pattern set with variables in every pattern")
    order = components[0]
    names = [var_name(v) for v in variables_of(pats)]
    tables = pattern_frame(triples, pats[order[0]])
    bound = set(pattern_variables(pats[order[0]]))
    for step, i in enumerate(order[1:], start=1):
        edges = pattern_frame(triples, pats[i])
        meet = [var_name(v) for v in pattern_variables(pats[i]) if v in bound]
        grown = tables.join(edges, meet, "inner")
        bound |= set(pattern_variables(pats[i]))
        tables = cut_lineage(grown)
        if step < len(order) - 1 and tables.isEmpty():
            # No table grew: nothing can complete, the answer is empty.
            empty = ", ".join(f"`{n}` string" for n in names)
            return triples.sparkSession.createDataFrame([], empty)
    return tables.select(*names)
