"""Query-log parsing and one-job evaluation of every logged query."""

from __future__ import annotations

import random

from helpers import rows
from weftgraph.sources.query_log import parse_query_log, query_variables, term_kinds

LOG_SCHEMA = "query_id long, line_no int, line string"
SCHEMA = "s string, p string, o string"

# Made-up stored queries in the shapes the log holds, including unsupported ones.
QUERIES = {
    1: [
        "# students and advisors",
        "PREFIX ex: <http://ex/>",
        "SELECT ?x ?y WHERE {",
        "  ?x ex:advisor ?y .",
        "\t?y ex:worksFor ?d",
        "}",
    ],
    2: ["prefix ex: <http://ex/>\r", "SELECT * WHERE\r", "{\r", "?x ex:advisor ex:prof1 .\r", "}\r", ""],
    3: ["SELECT ?x WHERE {", "?x <http://ex/advisor> ?y .", "FILTER (?x > 3)", "}"],
    4: ["SELECT ?x WHERE {", "?x ?p ?y .", "}"],
    5: ["SELECT ?x WHERE {", "?x zz:advisor ?y .", "}"],
    6: ["SELECT ?x WHERE {", "}"],
    7: ["SELECT ?x WHERE {", "?x sh:advisor ?y .", "?y sh:worksFor ?d .", "}"],
    8: ["SELECT ?s WHERE { ", "?s <http://ex/worksFor> <http://ex/nodept> .", "}"],
}
SHARED_PREFIXES = [("sh", "http://ex/"), ("s", "http://other/")]


def _log(spark):
    data = [(q, i + 1, line) for q, lines in QUERIES.items() for i, line in enumerate(lines)]
    data.append((1, 4, "  ?x ex:advisor ?y ."))  # a stored copy of one line
    return spark.createDataFrame(data, LOG_SCHEMA)


def _parsed(spark):
    prefixes = spark.createDataFrame(SHARED_PREFIXES, "prefix string, iri string")
    return parse_query_log(_log(spark), prefixes)


def test_patterns_and_rejections(spark):
    parsed = _parsed(spark)
    assert dict(rows(parsed.rejected)) == {
        3: "unsupported_line",
        4: "variable_predicate",
        5: "unknown_prefix",
        6: "no_patterns",
    }
    pats = rows(parsed.patterns)
    assert pats == [
        (1, 0, "?x", "<http://ex/advisor>", "?y"),
        (1, 1, "?y", "<http://ex/worksFor>", "?d"),
        (2, 0, "?x", "<http://ex/advisor>", "<http://ex/prof1>"),
        (7, 0, "?x", "<http://ex/advisor>", "?y"),
        (7, 1, "?y", "<http://ex/worksFor>", "?d"),
        (8, 0, "?s", "<http://ex/worksFor>", "<http://ex/nodept>"),
    ]
    exp = {(q, t, e) for q, t, e in rows(parsed.expansions)}
    assert (5, "zz:advisor", None) in exp and (7, "sh:worksFor", "<http://ex/worksFor>") in exp


def test_variables_and_kinds(spark):
    pats = _parsed(spark).patterns
    got = rows(query_variables(pats).filter("query_id = 1"))
    assert got == [(1, 0, "x"), (1, 1, "y"), (1, 2, "d")]
    kinds = {(r.query_id, r.pattern_id): (r.s_is_var, r.o_is_var, r.n_constants) for r in term_kinds(pats).collect()}
    assert kinds[(2, 0)] == (True, False, 2)


def random_graph(seed):
    rnd = random.Random(seed)
    people = [f"<http://ex/prof{i}>" for i in range(3)] + [f"<http://ex/st{i}>" for i in range(5)]
    depts = ["<http://ex/d0>", "<http://ex/d1>"]
    t = {(rnd.choice(people), "<http://ex/advisor>", rnd.choice(people)) for _ in range(12)}
    t |= {(rnd.choice(people), "<http://ex/worksFor>", rnd.choice(depts)) for _ in range(6)}
    return sorted(t)


def test_canonical_text_is_equal_exactly_for_renamed_queries():
    from itertools import permutations, product

    from weftgraph.operators.query_shapes import canonical_text

    def alike(a, b):
        names = [sorted({t for s, _, o in x for t in (s, o) if t.startswith("?")}) for x in (a, b)]
        maps = (dict(zip(names[0], order)) for order in permutations(names[1]))
        return len(names[0]) == len(names[1]) and any(
            {(m.get(s, s), p, m.get(o, o)) for s, p, o in a} == b for m in maps
        )

    rnd = random.Random(5)
    queries = [
        frozenset((f"?{rnd.choice('abcd')}", rnd.choice(["<p>", "<p>", "<q>"]), rnd.choice(["?a", "?b", "?c", "?d", "<k>"])) for _ in range(n))
        for n in (1, 2, 3, 4, 5) for _ in range(12)
    ]
    # two triangles and one hexagon: all variables stand in places of the same kind
    rings = [["abc", "def"], ["bdf", "ace"], ["abcdef"], ["fdbace"]]
    queries += [frozenset((f"?{a}", "<p>", f"?{b}") for r in ring for a, b in zip(r, r[1:] + r[0])) for ring in rings]
    texts = [canonical_text(q) for q in queries]
    for (a, x), (b, y) in product(zip(queries, texts), repeat=2):
        assert (x == y) == alike(a, b), (a, b)
    star = [frozenset(("?x", "<p>", f"?{name}{i}") for i in range(12)) for name in "yz"]
    assert canonical_text(star[0]) == canonical_text(star[1])


def _small_folder(spark, path):
    """Made-up dump lines in three files, changes to them and a query log."""
    triples = random_graph(6)
    rnd = random.Random(6)
    lines = [(f"f{rnd.randrange(3)}", i, " ".join(t) + " .") for i, t in enumerate(triples + triples[:5])]
    frame = spark.createDataFrame([(i, f, i, line) for f, i, line in lines], "line_id long, file_name string, line_no int, line string")
    frame.write.parquet(f"{path}/nt_lines.parquet")
    changes = [(i, i, "delete", " ".join(t) + " .") for i, t in enumerate(triples[::4])]
    changes += [(90 + i, 90 + i, "add", f"<http://ex/st{i}> <http://ex/advisor> <http://ex/prof1> .") for i in range(3)]
    frame = spark.createDataFrame(changes, "change_id long, at long, op string, statement string")
    times = ["timestamp_seconds(at) changed_at", "timestamp_seconds(at) received_at"]
    frame.selectExpr("change_id", "op", "statement", *times).write.parquet(f"{path}/triple_changes.parquet")
    _log(spark).write.parquet(f"{path}/query_lines.parquet")
    spark.createDataFrame(SHARED_PREFIXES, "prefix string, iri string").write.parquet(f"{path}/prefixes.parquet")
    return lines
