"""Loading, storing and profiling the graph of a data folder.

``load_ntriples`` is the load job of the service: it parses every line of every dump file,
quarantines rejected lines with their file and line number, drops repeated statements and
writes the triple table. The profiling jobs read the same parsed triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators import graph as g
from weftgraph.plans.inputs import RDF_TYPE, graph, table
from weftgraph.plans.sql import STATEMENTS_CTE, STATEMENT_RE2, SKIPPED_RE2
from weftgraph.session import cut_lineage, fresh_dir
from weftgraph.sources.ntriples import (
    REJECTED,
    STATEMENT,
    distinct_triples,
    parsed_lines,
    read_statements,
    read_text_files,
    read_triple_table,
    rejected_lines,
    together,
    triples_by_subject,
    with_line_numbers,
    write_triple_table,
)


def load_graph_store(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rejected lines under ``out_dir/rejected`` and write T to ``out_dir/triples``.

    ``lines`` has the column line; any others (file name, line number) go into the quarantine with
    it. Every line is parsed once. Returns the stored triple table, read back.
    """
    parsed = cut_lineage(parsed_lines(lines), "parsed")
    return _store_parsed(spark, parsed, parsed, out_dir)


def _store_parsed(spark: SparkSession, parsed: DataFrame, numbered: DataFrame, out_dir: str) -> DataFrame:
    rejected = numbered.filter(F.col("kind") == REJECTED).drop("s", "p", "o", "kind")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    triples = distinct_triples(parsed.filter(F.col("kind") == STATEMENT), parsed.count())
    write_triple_table(triples, f"{out_dir}/triples")
    return read_triple_table(spark, f"{out_dir}/triples")


def load_text_dumps(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all N-Triples text files below ``folder`` into a triple table, which is returned.

    Writes ``triples`` and ``rejected`` (file_name, line_no, line) below ``out_dir``, replacing an
    earlier load; without ``out_dir`` into a new folder.
    """
    parsed = cut_lineage(parsed_lines(read_text_files(spark, folder)), "parsed")
    return _store_parsed(spark, parsed, with_line_numbers(parsed), out_dir or fresh_dir(spark, "graph"))


def load_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all lines into the distinct triple set and store it as the graph table."""
    return load_graph_store(spark, table(spark, data_dir, "nt_lines"), fresh_dir(spark, "graph"))


def read_ntriple_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted statement line with its position; repeats stay separate rows."""
    return read_statements(table(spark, data_dir, "nt_lines"))


def rejected_ntriple_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither statements nor blank or comment lines, for quarantine."""
    return rejected_lines(table(spark, data_dir, "nt_lines"))


def triple_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct triples."""
    return g.triple_count(graph(spark, data_dir))


def node_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject and object terms."""
    return g.node_set(graph(spark, data_dir))


def node_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense byte-order ids of all nodes."""
    return g.node_dictionary(g.node_set(graph(spark, data_dir)))


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge list ``(src, dst, p)`` of the graph."""
    triples = cut_lineage(triples_by_subject(table(spark, data_dir, "nt_lines")), "graph")
    return g.encode_edges(triples, g.node_dictionary(g.node_set(triples)))


def decode_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded edges decorated back with both endpoint terms (round-trips to T)."""
    triples = cut_lineage(triples_by_subject(table(spark, data_dir, "nt_lines")), "graph")
    dictionary = g.node_dictionary(g.node_set(triples))
    return g.decode_triplets(g.encode_edges(triples, dictionary), dictionary)


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples, distinct subjects and distinct objects per predicate."""
    return g.predicate_profile(graph(spark, data_dir))


def predicate_join_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that each pair of predicates shares: statistics for ordering the joins of a query."""
    return g.predicate_join_selectivity(graph(spark, data_dir))


def subject_predicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which predicates occur together on the same subjects, and how often: the graph's structure as it is."""
    return g.subject_predicate_sets(graph(spark, data_dir))


def approx_predicate_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct subjects and objects per predicate."""
    return g.approx_predicate_distincts(read_statements(table(spark, data_dir, "nt_lines")))


def terminal_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that are only ever objects."""
    return g.terminal_vertices(graph(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-degree of every node."""
    return g.vertex_degrees(graph(spark, data_dir))


def class_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instances per rdf:type class."""
    return g.class_instance_counts(graph(spark, data_dir, [RDF_TYPE]), RDF_TYPE)


def write_triples_by_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store T split by predicate (replacing an earlier copy) and return it read back."""
    out = f"{fresh_dir(spark, 'triples-by-predicate')}/triples"
    write_triple_table(graph(spark, data_dir), out, partition_by_predicate=True)
    return read_triple_table(spark, out)


def repeated_statement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements written on two or more accepted lines: how many lines and files."""
    lines = table(spark, data_dir, "nt_lines")
    return (
        together(read_statements(lines).select("s", "p", "o", "file_name"), lines.count())
        .groupBy("s", "p", "o")
        .agg(F.count("*").alias("n_lines"), F.countDistinct("file_name").alias("n_files"))
        .filter(F.col("n_lines") >= 2)
    )


def file_line_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus actual line count of every delivered file.

    The declaration of a file is that of its latest delivery (ties: the larger count). The
    actual count includes blank and comment lines.
    """
    files = table(spark, data_dir, "graph_files")
    latest = files.groupBy("file_name").agg(
        F.max(F.struct("received_at", "declared_lines")).alias("_latest")
    )
    declared = latest.select("file_name", F.col("_latest.declared_lines").cast("long").alias("declared"))
    actual = table(spark, data_dir, "nt_lines").groupBy("file_name").agg(F.count("*").alias("actual"))
    out = declared.join(actual, "file_name", "left").select(
        "file_name", "declared", F.coalesce("actual", F.lit(0)).cast("long").alias("actual")
    )
    status = (
        F.when(F.col("declared").isNull(), F.lit("missing"))
        .when(F.col("declared") == F.col("actual"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return out.withColumn("status", status)


# Reference SQL.
TRIPLES_SQL = f"with {STATEMENTS_CTE}\nselect s, p, o from t"
STATEMENTS_SQL = f"with {STATEMENTS_CTE}\nselect line_id, file_name, line_no, s, p, o from stmts"
REJECTED_LINES_SQL = f"""
select line_id, file_name, line_no, line from nt_lines
where regexp_extract(line, '{STATEMENT_RE2}', 1) = ''
  and not regexp_matches(line, '{SKIPPED_RE2}')"""
TRIPLES_IN_ARRIVAL_LOG_SQL = f"""with {STATEMENTS_CTE}
select distinct s, p, o from stmts where file_name in (select file_name from graph_files)"""
TRIPLE_COUNT_SQL = f"with {STATEMENTS_CTE}\nselect count(*) as n from t"
NODE_SET_SQL = f"with {STATEMENTS_CTE}\nselect s as term from t union select o from t"
NODE_DICTIONARY_SQL = f"""with {STATEMENTS_CTE},
nodes as (select s as term from t union select o from t)
select (row_number() over (order by term) - 1)::bigint as id, term from nodes"""
ENCODE_EDGES_SQL = f"""with {STATEMENTS_CTE},
nodes as (select s as term from t union select o from t),
ids as (select (row_number() over (order by term) - 1)::bigint as id, term from nodes)
select a.id as src, b.id as dst, t.p from t join ids a on a.term = t.s join ids b on b.term = t.o"""
DECODE_TRIPLETS_SQL = f"""with {STATEMENTS_CTE},
nodes as (select s as term from t union select o from t),
ids as (select (row_number() over (order by term) - 1)::bigint as id, term from nodes)
select a.id as src, t.s, t.p, b.id as dst, t.o from t join ids a on a.term = t.s join ids b on b.term = t.o"""
PREDICATE_PROFILE_SQL = f"""with {STATEMENTS_CTE}
select p, count(*) as n_triples, count(distinct s) as n_subjects, count(distinct o) as n_objects
from t group by p"""
PREDICATE_JOINS_SQL = f"""with {STATEMENTS_CTE},
sp as (select distinct s as term, p from t),
op as (select distinct o as term, p from t),
pairs as (
  select a.p as p1, b.p as p2, 1 as ss, 0 as oo, 0 as os from sp a join sp b using (term)
  union all select a.p, b.p, 0, 1, 0 from op a join op b using (term)
  union all select a.p, b.p, 0, 0, 1 from op a join sp b using (term))
select p1, p2, sum(ss)::bigint as shared_subjects, sum(oo)::bigint as shared_objects, sum(os)::bigint as path_nodes
from pairs group by p1, p2"""
PREDICATE_SETS_SQL = f"""with {STATEMENTS_CTE},
sets as (select s, string_agg(distinct p, ' ' order by p) as predicates from t group by s)
select predicates, p, count(distinct s) as n_subjects, count(*) as n_triples
from t join sets using (s) group by predicates, p"""
TERMINAL_VERTICES_SQL = f"""with {STATEMENTS_CTE}
select distinct o as v from t where o not in (select s from t)"""
VERTEX_DEGREES_SQL = f"""with {STATEMENTS_CTE},
nodes as (select s as term from t union select o from t)
select n.term,
  (select count(*) from t where t.s = n.term) as out_degree,
  (select count(*) from t where t.o = n.term) as in_degree
from nodes n"""
CLASS_INSTANCE_COUNTS_SQL = f"""with {STATEMENTS_CTE}
select o as class, count(distinct s) as instances from t
where p = '{RDF_TYPE}' group by o"""
REPEATED_STATEMENTS_SQL = f"""with {STATEMENTS_CTE}
select s, p, o, count(*) as n_lines, count(distinct file_name) as n_files
from stmts group by s, p, o having count(*) >= 2"""
FILE_LINE_COUNT_SQL = """
with latest as (
  select file_name, declared_lines from (
    select *, row_number() over (partition by file_name
      order by received_at desc, declared_lines desc nulls last) as rk from graph_files) where rk = 1),
actual as (select file_name, count(*) as actual from nt_lines group by file_name)
select l.file_name, l.declared_lines::bigint as declared, coalesce(a.actual, 0)::bigint as actual,
  case when l.declared_lines is null then 'missing'
       when l.declared_lines = coalesce(a.actual, 0) then 'ok' else 'mismatch' end as status
from latest l left join actual a on a.file_name = l.file_name"""
