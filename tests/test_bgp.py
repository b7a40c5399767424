"""BGP evaluation against a brute-force enumeration over small made-up graphs."""

from __future__ import annotations

import itertools
import random

import pytest
from helpers import rows

from weftgraph import bgp, variables_of
from weftgraph.operators.bgp import join_order

SCHEMA = "s string, p string, o string"


def brute_force(triples, patterns):
    """Every assignment of graph terms to variables that turns each pattern into a triple."""
    names = variables_of(patterns)
    tset = set(triples)
    terms = sorted({t for s, _, o in triples for t in (s, o)})
    out = set()
    for values in itertools.product(terms, repeat=len(names)):
        env = dict(zip(names, values))
        if all((env.get(s, s), p, env.get(o, o)) in tset for s, p, o in patterns):
            out.add(tuple(env[v] for v in names))
    return sorted(out)


def random_graph(seed, n_nodes=6, preds=("<p>", "<q>"), n=18):
    rnd = random.Random(seed)
    nodes = [f"<n{i}>" for i in range(n_nodes)]
    return sorted({(rnd.choice(nodes), rnd.choice(preds), rnd.choice(nodes)) for _ in range(n)})


SHAPES = {
    "single": [("?x", "<p>", "?y")],
    "path2": [("?x", "<p>", "?y"), ("?y", "<q>", "?z")],
    "star": [("?x", "<p>", "?y"), ("?x", "<q>", "?z")],
    "objobj": [("?a", "<p>", "?n"), ("?b", "<q>", "?n")],
    "same_pred": [("?x", "<p>", "?y"), ("?y", "<p>", "?z")],
    "triangle": [("?x", "<p>", "?y"), ("?y", "<p>", "?z"), ("?x", "<p>", "?z")],
    "cycle": [("?x", "<p>", "?y"), ("?y", "<q>", "?z"), ("?z", "<p>", "?x")],
    "const_obj": [("?x", "<p>", "<n1>")],
    "const_subj": [("<n1>", "<q>", "?y"), ("?y", "<p>", "?z")],
    "self_loop": [("?x", "<p>", "?x")],
    "self_loop_joined": [("?x", "<p>", "?x"), ("?x", "<q>", "?y")],
    "disconnected": [("?x", "<p>", "?y"), ("?a", "<q>", "<n2>")],
    "snowflake": [
        ("?x", "<p>", "?y"),
        ("?y", "<q>", "?z"),
        ("?x", "<q>", "?w"),
        ("?w", "<p>", "?z"),
    ],
}


@pytest.mark.parametrize("shape", sorted(SHAPES))
@pytest.mark.parametrize("seed", [1, 2])
def test_bgp_equals_brute_force(spark, shape, seed):
    triples = random_graph(seed)
    patterns = SHAPES[shape]
    got = rows(bgp(spark.createDataFrame(triples, SCHEMA), patterns))
    assert got == brute_force(triples, patterns)


def test_columns_follow_first_appearance(spark):
    t = spark.createDataFrame([("<a>", "<p>", "<b>"), ("<b>", "<q>", "<c>")], SCHEMA)
    out = bgp(t, [("?z", "<q>", "?w"), ("?y", "<p>", "?z")])
    assert out.columns == ["z", "w", "y"]
    assert rows(out) == [("<b>", "<c>", "<a>")]


def test_answers_do_not_depend_on_pattern_order(spark):
    triples = random_graph(5)
    t = spark.createDataFrame(triples, SCHEMA)
    pats = SHAPES["snowflake"]
    names = [v[1:] for v in variables_of(pats)]
    base = rows(bgp(t, pats))
    for perm in itertools.permutations(pats):
        assert rows(bgp(t, list(perm)).select(*names)) == base


def test_ground_pattern_is_an_existence_test(spark):
    t = spark.createDataFrame([("<a>", "<p>", "<b>")], SCHEMA)
    assert rows(bgp(t, [("<a>", "<p>", "<b>")])) == [(1,)]
    assert rows(bgp(t, [("<a>", "<p>", "<c>")])) == []
    # A ground pattern alongside variables filters the whole answer.
    assert rows(bgp(t, [("?x", "<p>", "?y"), ("<a>", "<p>", "<b>")])) == [("<a>", "<b>")]
    assert rows(bgp(t, [("?x", "<p>", "?y"), ("<a>", "<p>", "<zz>")])) == []


def test_no_match_keeps_columns(spark):
    t = spark.createDataFrame([("<a>", "<p>", "<b>")], SCHEMA)
    out = bgp(t, [("?x", "<nosuch>", "?y")])
    assert out.columns == ["x", "y"] and out.count() == 0


def test_invalid_patterns_raise(spark):
    t = spark.createDataFrame([("<a>", "<p>", "<b>")], SCHEMA)
    with pytest.raises(ValueError):
        bgp(t, [])
    with pytest.raises(ValueError):
        bgp(t, [("?x", "?p", "?y")])


def test_join_order_is_connected(spark):
    pats = [("?a", "<p>", "?b"), ("?c", "<p>", "?d"), ("?b", "<q>", "?c"), ("<k>", "<p>", "?a")]
    (order,) = join_order(pats)
    assert order[0] == 3
    seen = set()
    for i in order:
        vs = {t for t in (pats[i][0], pats[i][2]) if t.startswith("?")}
        assert not seen or seen & vs
        seen |= vs


def test_patterns_read_the_stored_graph_not_the_raw_lines(spark, small_dir):
    from weftgraph.plans.patterns import bgp_snowflake

    read = bgp_snowflake(spark, small_dir).inputFiles()
    assert read and not any("nt_lines" in path for path in read)
