"""Maximal partial matches and the vertex-centric steps, against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from helpers import rows

from weftgraph import bgp, variables_of
from weftgraph.operators import candidates as cd
from weftgraph.operators import dataflow as dfo
from weftgraph.operators.partial import best_matches, partial_bgp

SCHEMA = "s string, p string, o string"


def random_graph(seed, n_nodes=6, n=16):
    rnd = random.Random(seed)
    nodes = [f"<n{i}>" for i in range(n_nodes)]
    return sorted({(rnd.choice(nodes), rnd.choice(("<p>", "<q>")), rnd.choice(nodes)) for _ in range(n)})


def solutions(triples, patterns):
    names = variables_of(patterns)
    tset = set(triples)
    terms = sorted({t for s, _, o in triples for t in (s, o)})
    out = set()
    for values in itertools.product(terms, repeat=len(names)):
        env = dict(zip(names, values))
        if all((env.get(s, s), p, env.get(o, o)) in tset for s, p, o in patterns):
            out.add(tuple(sorted(env.items())))
    return out


def pvars(p):
    return {t for t in (p[0], p[2]) if t.startswith("?")}


def connected(subset):
    if not subset:
        return False
    seen = set(pvars(subset[0]))
    rest = list(subset[1:])
    while rest:
        nxt = [p for p in rest if pvars(p) & seen]
        if not nxt:
            return False
        seen |= pvars(nxt[0])
        rest.remove(nxt[0])
    return True


def brute_partial(triples, patterns):
    """Maximal partial matches of one connected BGP by enumerating subsets."""
    names = variables_of(patterns)
    out = set()
    for size in range(1, len(patterns) + 1):
        for subset in itertools.combinations(range(len(patterns)), size):
            sub = [patterns[i] for i in subset]
            if not connected(sub):
                continue
            bound = set().union(*(pvars(p) for p in sub))
            for sol in solutions(triples, sub):
                env = dict(sol)
                extendable = False
                for j, pat in enumerate(patterns):
                    if j in subset or not (pvars(pat) & bound):
                        continue
                    for s, p, o in triples:
                        if p != pat[1]:
                            continue
                        cand = {pat[0]: s, pat[2]: o}
                        if pat[0] == pat[2] and s != o:
                            continue
                        if not pat[0].startswith("?") and pat[0] != s:
                            continue
                        if not pat[2].startswith("?") and pat[2] != o:
                            continue
                        if all(env[k] == v for k, v in cand.items() if k in env):
                            extendable = True
                            break
                    if extendable:
                        break
                if not extendable:
                    out.add((tuple(env.get(v) for v in names), size, size == len(patterns)))
    return out


PARTIAL_SHAPES = [
    [("?x", "<p>", "?y"), ("?y", "<q>", "?z")],
    [("?x", "<p>", "?y"), ("?y", "<q>", "?z"), ("?z", "<p>", "?w")],
    [("?x", "<p>", "?y"), ("?x", "<q>", "<n1>")],
]


@pytest.mark.parametrize("shape", range(len(PARTIAL_SHAPES)))
def test_partial_matches_equal_brute_force(spark, shape):
    triples = random_graph(11 + shape)
    pats = PARTIAL_SHAPES[shape]
    got = partial_bgp(spark.createDataFrame(triples, SCHEMA), pats)
    n = len(variables_of(pats))
    have = {(tuple(r[:n]), r.matched_patterns, r.is_complete) for r in got.collect()}
    assert have == brute_partial(triples, pats)
    complete = {vals for vals, _, c in have if c}
    names = [v[1:] for v in variables_of(pats)]
    assert complete == set(rows(bgp(spark.createDataFrame(triples, SCHEMA), pats).select(*names)))


def test_best_matches_keep_the_largest(spark):
    triples = [("<a>", "<p>", "<b>"), ("<c>", "<q>", "<d>")]
    pats = PARTIAL_SHAPES[0]
    best = best_matches(partial_bgp(spark.createDataFrame(triples, SCHEMA), pats))
    assert sorted(r.matched_patterns for r in best.collect()) == [1, 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_message_passing_equals_bgp(spark, seed):
    triples = random_graph(seed, n=20)
    t = spark.createDataFrame(triples, SCHEMA)
    for pats in PARTIAL_SHAPES[:2]:
        assert rows(dfo.message_passing_bgp(t, pats)) == rows(bgp(t, pats))


def test_message_passing_keeps_fan_in_answers(spark):
    # Every ?y has one <q> edge; one ?z receives one message, another receives two.
    triples = [
        ("<x1>", "<p>", "<y1>"),
        ("<x2>", "<p>", "<y2>"),
        ("<x3>", "<p>", "<y3>"),
        ("<y1>", "<q>", "<z1>"),
        ("<y2>", "<q>", "<z2>"),
        ("<y3>", "<q>", "<z2>"),
    ]
    t = spark.createDataFrame(triples, SCHEMA)
    pats = [("?x", "<p>", "?y"), ("?y", "<q>", "?z")]
    assert len(rows(dfo.message_passing_bgp(t, pats))) == 3


def test_constant_object_with_many_subjects(spark):
    triples = [(f"<s{i}>", "<type>", "<C>") for i in range(5)]
    t = spark.createDataFrame(triples, SCHEMA)
    assert len(rows(bgp(t, [("?x", "<type>", "<C>")]))) == 5


def test_dataflow_steps(spark):
    triples = [("<a>", "<p>", "<b>"), ("<b>", "<q>", "<c>"), ("<d>", "<p>", "<b>"), ("<c>", "<q>", "<e>")]
    pats = [("?x", "<p>", "?y"), ("?y", "<q>", "?z")]
    t = spark.createDataFrame(triples, SCHEMA)
    cands = cd.candidates(t, pats)
    assert cands.count() == 4
    own = cd.own_state(cands)
    inbox = dfo.send_to_neighbours(cd.pruned_edges(cands), own)
    # <b> receives the two <p> match sets; <c> receives <b>'s <q> match set.
    assert rows(inbox.select("v", "pattern_id", "s", "o")) == sorted(
        [("<b>", 0, "<a>", "<b>"), ("<b>", 0, "<d>", "<b>"), ("<c>", 1, "<b>", "<c>"), ("<e>", 1, "<c>", "<e>")]
    )
    assert {r.v for r in dfo.terminal_vertices(cands).collect()} == {"<e>"}
    merged = dfo.merge_states(inbox, own)
    ext = rows(dfo.extend_at_vertex(merged, pats, 0, 1))
    assert ext == [("<b>", "<a>", "<b>", "<c>"), ("<b>", "<d>", "<b>", "<c>")]
    seed = dfo.seed_tables(inbox, own)
    assert {r.v for r in seed.collect()} == {"<a>", "<b>", "<c>", "<d>", "<e>"}
    induced = dfo.induced_edges(cd.pruned_edges(cands), inbox)
    assert rows(induced) == [("<b>", "<q>", "<c>"), ("<c>", "<q>", "<e>")]
    by_v = {r.v: r.n_matches for r in cd.matches_by_vertex(cands).collect()}
    assert by_v == {"<a>": 1, "<b>": 1, "<c>": 1, "<d>": 1}
