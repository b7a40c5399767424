"""The N-Triples line grammar: statements, skipped lines and rejected lines."""

from __future__ import annotations

from helpers import bag, rows
from pyspark.sql import functions as F

from weftgraph.plans.loading import load_text_dumps
from weftgraph.session import cut_lineage, remove_intermediates
from weftgraph.sources import ntriples
from weftgraph.sources.ntriples import (
    distinct_triples,
    parsed_lines,
    read_statements,
    rejected_lines,
    triples_by_subject,
    triples_from_lines,
)

# Made-up dump lines covering the spacing and term forms the loader must accept or reject.
LINES = [
    (1, "<a> <p> <b> .", ("<a>", "<p>", "<b>")),
    (2, "<a>\t<p>\t<b>\t.", ("<a>", "<p>", "<b>")),
    (3, "<a>  <p>  <b>.", ("<a>", "<p>", "<b>")),
    (4, "<a> <p> <b> .\r", ("<a>", "<p>", "<b>")),
    (5, '<a> <name> "Univ of X 0" .', ("<a>", "<name>", '"Univ of X 0"')),
    (6, '<a> <name> "say \\"hi\\" now"@en .', ("<a>", "<name>", '"say \\"hi\\" now"@en')),
    (7, '<a> <age> "21"^^<http://x#integer> .', ("<a>", "<age>", '"21"^^<http://x#integer>')),
    (8, "_:addr1 <city> \"Oslo\" .", ("_:addr1", "<city>", '"Oslo"')),
    (9, "<a> <address> _:addr1 .", ("<a>", "<address>", "_:addr1")),
    (10, '<a> <t> "line\\nbreak" . ', ("<a>", "<t>", '"line\\nbreak"')),
    (11, '<a> <t> "caf\\u00E9" .', ("<a>", "<t>", '"caf\\u00E9"')),
    (12, '<a> <t> "café" .', ("<a>", "<t>", '"café"')),
    (13, "  <a> <p> <b> .  ", ("<a>", "<p>", "<b>")),
]
SKIPPED = [(20, "# a comment"), (21, ""), (22, "   \t "), (23, "\r"), (24, "  # indented comment")]
REJECTED = [
    (30, "<a> <p> ."),
    (31, '<a> <p> "unterminated .'),
    (32, "<a> <p <b> ."),
    (33, "<a> <p> <b>"),
    (34, '"lit" <p> <b> .'),
    (35, "<a> _:b <c> ."),
    (36, "<a> <p> <b> <c> ."),
]


def _frame(spark, items):
    data = [(i, "f.nt", i, line) for i, line, *_ in items]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no int, line string")


def test_statements_are_parsed_exactly(spark):
    got = {r.line_id: (r.s, r.p, r.o) for r in read_statements(_frame(spark, LINES)).collect()}
    assert got == {i: spo for i, _, spo in LINES}


def test_every_line_gets_one_kind(spark):
    frame = _frame(spark, LINES + SKIPPED + REJECTED)
    kinds = {r.line_id: r.kind for r in parsed_lines(frame).collect()}
    assert {i for i, k in kinds.items() if k == "statement"} == {i for i, *_ in LINES}
    assert {i for i, k in kinds.items() if k == "skipped"} == {i for i, _ in SKIPPED}
    assert {i for i, k in kinds.items() if k == "rejected"} == {i for i, _ in REJECTED}


def test_rejected_lines_keep_their_text(spark):
    frame = _frame(spark, LINES + SKIPPED + REJECTED)
    got = rows(rejected_lines(frame).select("line_id", "line"))
    assert got == sorted(REJECTED)


def test_a_task_compares_few_statements_of_a_large_graph(spark, monkeypatch):
    monkeypatch.setattr(ntriples, "TASK_LINES", 100)
    lines = spark.range(10_000).selectExpr("concat('<s', id % 9000, '> <p> <o> .') as line")
    triples = ntriples.triples_from_lines(lines)
    per_task = triples.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_task[0] == 9000 and per_task[1] < 200


def test_distinct_triples_merge_spacing_variants(spark):
    triples = distinct_triples(read_statements(_frame(spark, LINES)))
    got = rows(triples)
    assert len(got) == len({spo for _, _, spo in LINES})
    # The escaped and the raw letter stay different terms.
    objects = {o for _, _, o in got}
    assert '"caf\\u00E9"' in objects and '"café"' in objects


def test_predicate_restricted_read(spark):
    got = rows(read_statements(_frame(spark, LINES), ["<name>"]).select("s", "p", "o"))
    assert got == sorted([LINES[4][2], LINES[5][2]])


def test_long_literal_parses(spark):
    title = '"' + ("word \\\" " * 3000) + '"'
    frame = _frame(spark, [(1, f"<a> <title> {title} .")])
    got = read_statements(frame).collect()
    assert len(got) == 1 and got[0].o == title


def test_text_dumps_load_with_line_numbers_and_replace_an_earlier_load(spark, tmp_path):
    # made-up dump files, read in parts of a few bytes, with each kind of line end
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.nt").write_bytes(b"<a> <p> <b> .\n# note\n\nbroken one\n" + b"<a> <p> <c> .\r\n" * 9 + b"broken two")
    (tmp_path / "in" / "more" / "b.nt").write_bytes(b"<a> <p> <b> .\r<a> <q> <b> .\n<a> <p>\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        got = load_text_dumps(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    finally:
        spark.conf.set(key, before)
    assert rows(got) == [("<a>", "<p>", "<b>"), ("<a>", "<p>", "<c>"), ("<a>", "<q>", "<b>")]
    bad = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    found = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in bad)
    assert found == [("a.nt", 4, "broken one"), ("a.nt", 14, "broken two"), ("b.nt", 3, "<a> <p>")]
    again = load_text_dumps(spark, str(tmp_path / "in" / "more"), str(tmp_path / "out"))
    assert rows(again) == [("<a>", "<p>", "<b>"), ("<a>", "<q>", "<b>")]


def test_intermediate_tables_are_removed_on_request(spark):
    from pathlib import Path

    stored = cut_lineage(spark.range(3), "short-lived")
    folder = Path(stored.inputFiles()[0].removeprefix("file://")).parent
    assert folder.exists() and remove_intermediates(spark) >= 1
    assert not folder.exists() and remove_intermediates(spark) == 0


def test_triples_by_subject_are_whole_and_in_order(spark):
    statements = [f"<s{i * 7 % 50}>{' ' * (1 + i % 2)}<p> <o{i * 7 % 100}> ." for i in range(400)] + [f"<hot> <p> <o{i}> ." for i in range(400)]
    lines = spark.createDataFrame([(line,) for line in statements], "line string")
    triples = triples_by_subject(lines)
    assert bag(triples) == bag(triples_from_lines(lines))
    parts = [part for part in triples.rdd.glom().collect() if part]
    assert [tuple(row) for part in parts for row in part] == rows(triples)
    assert sum(any(row.s == "<hot>" for row in part) for part in parts) > 1
