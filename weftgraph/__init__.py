"""weftgraph: basic graph pattern matching over RDF N-Triples, written as Spark DataFrame jobs.

The library loads N-Triples text into a distinct ``(s, p, o)`` triple table, builds a node
dictionary and an id-encoded edge list, evaluates basic graph patterns (lists of
subject-predicate-object patterns with ``?variables``) as chains of equi-joins, reports
maximal partial matches, exposes the vertex-centric steps of pattern matching (candidate
match sets, pruning, neighbour messages, co-located extension) as DataFrame operators, and
keeps the triple table current from a change feed, in batch or as a stream.

Subpackages:
    functions  Column expressions: the N-Triples term grammar, variable tests, prefixes.
    sources    Readers and writers: N-Triples lines, change feeds, query logs, answer files.
    operators  DataFrame operators: graph construction, candidates, BGP joins, dataflow.
    plans      Named jobs over a folder of input tables, one function per job.
    streaming  Structured Streaming versions of loading, change application and answering.
"""

from weftgraph.operators.bgp import bgp, variables_of

__all__ = ["bgp", "variables_of"]
