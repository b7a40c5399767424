"""The answers of every logged query, kept current while the change feed streams in.

Each micro-batch marks the triples that it adds or removes and looks for the answers that use one of
them, for all queries at once. An answer whose marked triples are all new is added, one whose marked
triples are all gone is retracted, and one with both kinds held neither before nor after. The answer
log gets both with the micro-batch's number; the latest entry of an answer says whether it holds.

Queries that are equal up to variable names share the answers of the first of them. Only the result
has rows for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from weftgraph.session import cut_lineage

ANSWER_SCHEMA = "query_id long, keys string, vals string, op string"
