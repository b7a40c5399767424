"""Input tables of a data folder and the university vocabulary used by the stock jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weftgraph.operators.bgp import bgp, normalize_patterns
from weftgraph.session import intermediate_dir
from weftgraph.sources.ntriples import read_triple_table, triples_from_lines, write_triple_table

# Namespaces of the university knowledge graph.
UNI = "http://onto.example/uni#"
RDF_TYPE = "<http://vocab.example/rdf#type>"


def un(local: str) -> str:
    """Full IRI of a term of the university ontology, e.g. ``un('advisor')``."""
    return f"<{UNI}{local}>"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def graph(spark: SparkSession, data_dir: str, predicates: Iterable[str] | None = None) -> DataFrame:
    """The distinct triple table T parsed from ``nt_lines`` (optionally only some predicates)."""
    return triples_from_lines(table(spark, data_dir, "nt_lines"), predicates)


def stored_graph(spark: SparkSession, data_dir: str, predicates: Iterable[str] | None = None) -> DataFrame:
    """``graph``, parsed once and stored split by predicate, for jobs that read it more than once.

    Every pattern with a constant predicate then scans only that predicate's folder.
    """
    path = intermediate_dir(spark, "graph")
    write_triple_table(graph(spark, data_dir, predicates), path)
    return read_triple_table(spark, path)


def answer(spark: SparkSession, data_dir: str, patterns: Sequence[Sequence[str]]) -> DataFrame:
    """Solutions of one BGP over the graph of ``data_dir``; its predicates are parsed once."""
    pats = normalize_patterns(patterns)
    load = stored_graph if len(pats) > 1 else graph
    return bgp(load(spark, data_dir, {p for _, p, _ in pats}), pats)
