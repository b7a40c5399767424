"""Cyclic patterns against plain joins over small made-up graphs, one of them with a hot vertex."""

from __future__ import annotations

import pytest
from helpers import rows
from pyspark.sql import functions as F
from test_bgp import SCHEMA, SHAPES, random_graph

from weftgraph import bgp
from weftgraph.operators.bgp import pattern_frame
from weftgraph.operators.cycle_join import bgp_in_parts, cyclic_bgp, with_offers

CYCLES = {
    "five": [("?a", "<p>", "?b"), ("?b", "<q>", "?c"), ("?d", "<p>", "?c"), ("?d", "<q>", "?e"), ("?e", "<p>", "?a")],
    "four_with_chord": [("?a", "<p>", "?b"), ("?b", "<p>", "?c"), ("?c", "<q>", "?d"), ("?d", "<p>", "?a"), ("?a", "<q>", "?c")],
    "two_patterns_between_two": [("?a", "<p>", "?b"), ("?a", "<q>", "?b"), ("?b", "<p>", "?c"), ("?a", "<p>", "?c")],
    "branch_and_constant": [*SHAPES["triangle"], ("?z", "<q>", "?w"), ("?w", "<p>", "<n1>")],
}


def test_answers_equal_plain_joins(spark):
    triples = spark.createDataFrame(random_graph(5, n=22), SCHEMA)
    for name, patterns in (SHAPES | CYCLES).items():
        if name != "disconnected" and any(t.startswith("?") for p in patterns for t in p):
            assert rows(cyclic_bgp(triples, patterns)) == rows(bgp(triples, patterns)), name


def test_parts_of_a_cycle_meet_at_both_ends(spark):
    triples = spark.createDataFrame(random_graph(5, n=22), SCHEMA)
    five = CYCLES["five"]
    found = bgp_in_parts(triples, [five[:3], five[3:]])
    assert found.columns == bgp(triples, five).columns
    assert rows(found) == rows(bgp(triples, five)) != []
    # the last join tests both shared variables at once
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert joins[0].count(" = ") == 2


def test_unrelated_patterns_are_refused(spark):
    with pytest.raises(ValueError):
        cyclic_bgp(spark.createDataFrame([], SCHEMA), SHAPES["disconnected"])


def test_hot_vertex_is_not_expanded(spark):
    # 300 edges lead into the hub and 300 out of it: 90,000 paths, of which 3 close.
    data = [(f"<i{i}>", "<p>", "<hub>") for i in range(300)] + [("<hub>", "<p>", f"<o{i}>") for i in range(300)]
    data += [(f"<i{i}>", "<p>", f"<o{i}>") for i in range(3)]
    triples = spark.createDataFrame(data, SCHEMA)
    triangle = SHAPES["triangle"]
    assert rows(cyclic_bgp(triples, triangle)) == [(f"<i{i}>", "<hub>", f"<o{i}>") for i in range(3)]
    first, second, third = (pattern_frame(triples, p) for p in triangle)
    offers = with_offers(first, {"y": second, "x": third})
    assert offers.agg(F.sum(F.array_min("_offers"))).first()[0] <= len(data)
