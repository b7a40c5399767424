"""Semi-join reduction against plain joins over small made-up graphs."""

from __future__ import annotations

from helpers import rows
from test_bgp import SCHEMA, SHAPES, random_graph

from weftgraph import bgp
from weftgraph.operators.bgp import pattern_frame, variables_of
from weftgraph.operators.semi_join import join_tree, reduced_bgp, triples_in_answers


def test_trees_of_chains_stars_and_cycles():
    chain = [("?a", "<p>", "?b"), ("?b", "<p>", "?c"), ("?c", "<p>", "?d")]
    assert sorted(i for i, _ in join_tree(chain)) in ([0, 1], [0, 2], [1, 2])
    assert join_tree([*chain[:2], ("?c", "<p>", "?a")]) == []
    assert join_tree([("?a", "<p>", "?b"), ("?x", "<p>", "?y")]) == []
    branch = [*chain[:2], ("?c", "<p>", "?a"), ("?a", "<q>", "?z")]
    assert [i for i, _ in join_tree(branch)] == [3]


def test_reduced_answers_equal_plain_joins(spark):
    triples = spark.createDataFrame(random_graph(8), SCHEMA)
    shapes = SHAPES | {"branch_on_cycle": [("?a", "<p>", "?b"), ("?b", "<p>", "?c"), ("?c", "<q>", "?a"), ("?a", "<q>", "?z")]}
    for name, patterns in shapes.items():
        assert rows(reduced_bgp(triples, patterns)) == rows(bgp(triples, patterns)), name


def test_no_triple_left_is_a_dead_end(spark):
    # One of 200 people leads to the department, so plain joins would carry all the others.
    data = [(f"<x{i}>", "<knows>", f"<y{i}>") for i in range(200)] + [(f"<y{i}>", "<takes>", f"<c{i % 50}>") for i in range(200)]
    data += [("<t>", "<teaches>", "<c7>"), ("<u>", "<teaches>", "<c8>"), ("<t>", "<heads>", "<d>")]
    patterns = [("?x", "<knows>", "?y"), ("?y", "<takes>", "?c"), ("?t", "<teaches>", "?c"), ("?t", "<heads>", "?d")]
    triples = spark.createDataFrame(data, SCHEMA)
    kept = triples_in_answers(triples, patterns)
    answers = reduced_bgp(triples, patterns)
    assert {i: t.count() for i, t in kept.items()} == {0: 4, 1: 4, 2: 1, 3: 1} and answers.count() == 4
    for i, pattern in enumerate(patterns):
        names = [v[1:] for v in variables_of([pattern])]
        assert rows(pattern_frame(kept[i], pattern)) == rows(answers.select(*names).distinct())
