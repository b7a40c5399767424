"""Jobs over the stored query log: parsing, validation, and answering every query at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from weftgraph.plans.inputs import graph, table
from weftgraph.session import cut_lineage, fresh_dir, store_tables
from weftgraph.sources.ntriples import read_statements, together
from weftgraph.sources.query_log import ParsedLog
from weftgraph.sources.query_log import parse_query_log as _parse
from weftgraph.sources.query_log import query_variables as _variables
from weftgraph.sources.query_log import term_kinds


def parsed_log(spark: SparkSession, data_dir: str, log: str = "query_lines") -> ParsedLog:
    """The parsed query log of ``data_dir`` with the shared prefix table."""
    return _parse(table(spark, data_dir, log), table(spark, data_dir, "prefixes"))


def _log_inputs(
    spark: SparkSession, data_dir: str, triples: DataFrame | None = None, patterns: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The graph and the pattern table of all supported queries, each parsed once and stored.

    Only triples whose predicate some query uses are kept. ``triples`` takes
    the place of the graph; its columns beside s, p and o are kept. ``patterns`` takes the place of
    those of the query log.
    """
    patterns = cut_lineage(parsed_log(spark, data_dir).patterns if patterns is None else patterns, "patterns")
    triples = graph(spark, data_dir) if triples is None else triples
    return cut_lineage(triples.join(patterns.select("p").distinct(), "p", "left_semi"), "graph"), patterns


def parse_query_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pattern table of every supported query: (query_id, pattern_id, s, p, o).

    Written to ``patterns`` below ``out`` (a new folder without one), beside ``rejected``: the
    unsupported queries with their reasons.
    """
    log = parsed_log(spark, data_dir)
    tables = {"rejected": log.rejected, "patterns": log.patterns}
    return store_tables(spark, tables, out or fresh_dir(spark, "query-log"))["patterns"]


def rejected_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries that cannot run as basic graph patterns, with the first reason that applies."""
    return parsed_log(spark, data_dir).rejected


def prefixed_name_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefixed name of a pattern line with its full IRI (null when unresolved)."""
    return parsed_log(spark, data_dir).expansions


def pattern_term_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable/constant flags of each supported pattern's subject and object."""
    return term_kinds(parsed_log(spark, data_dir).patterns)


def query_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supported query's variables in order of first appearance."""
    return _variables(parsed_log(spark, data_dir).patterns)
