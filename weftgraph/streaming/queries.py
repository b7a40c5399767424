"""Stored queries answered as their lines arrive on a stream.

Each micro-batch of ``query_lines`` is appended to a line store (its own folder per batch).
A query is *complete* once its closing ``}`` line and every line before it are present.
Complete queries not answered before are parsed, validated and answered together, as one
workload job against the stored graph; their answers go to the micro-batch's answer
folder, unsupported queries to the quarantine with their reason, and their ids to the
done list, so a query is answered once even when the stream restarts. When a run ends,
queries still lacking a closing line are answered as they stand into a separate folder
that each run replaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from weftgraph.sources.query_log import parse_query_log

LINE_SCHEMA = "query_id long, line_no int, line string"
ANSWER_SCHEMA = "query_id long, keys string, vals string"
REJECTED_SCHEMA = "query_id long, reason string"


@dataclass
class QueryStreamPaths:
    """Where a query stream keeps lines, answers, quarantine and progress."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def answers(self) -> str:
        return f"{self.root}/answers"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def done(self) -> str:
        return f"{self.root}/done"

    @property
    def open_answers(self) -> str:
        return f"{self.root}/open_answers"

    @property
    def open_rejected(self) -> str:
        return f"{self.root}/open_rejected"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def complete_query_ids(lines: DataFrame) -> DataFrame:
    """Ids of queries whose closing ``}`` line and all lines before it are present."""
    cleaned = F.regexp_replace(F.col("line"), r"^[ \t\r]+|[ \t\r]+$", "")
    close = F.min(F.when(cleaned == "}", F.col("line_no"))).over(Window.partitionBy("query_id"))
    marked = lines.dropDuplicates(["query_id", "line_no"]).withColumn("_close", close)
    # All of 1.._close present: the number of distinct line numbers up to _close is _close.
    upto = marked.filter((F.col("line_no") >= 1) & (F.col("line_no") <= F.col("_close")))
    counted = upto.groupBy("query_id", "_close").agg(F.count("*").alias("_n"))
    return counted.filter(F.col("_n") == F.col("_close")).select("query_id")
