"""N-Triples lines ingested as a stream into a duplicate-free triple table.

Two streaming queries read the same line source, each with its own checkpoint:

* **triples**: parse each line (a narrow projection), keep statements, and drop every
  triple already written (streaming ``dropDuplicates`` on ``(s, p, o)``: the state store is
  the index of written triples, hash-partitioned across tasks) into a parquet file sink.
  The file sink commits each micro-batch once through its metadata log, so a restart from
  the checkpoint neither repeats nor loses triples.
* **quarantine**: rejected lines with file and line number, appended to a second file sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weftgraph.sources.ntriples import read_statements, rejected_lines
from weftgraph.streaming.common import run_to_end, use_rocksdb_state


@dataclass
class StreamLoadPaths:
    """Where a streaming load keeps its tables and progress."""

    root: str

    @property
    def triples(self) -> str:
        return f"{self.root}/triples"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_stream_load(lines: DataFrame, paths: StreamLoadPaths, available_now: bool = True):
    """Start the two queries over a streaming line frame ``(line_id, file_name, line_no, line)``."""
    use_rocksdb_state(lines.sparkSession)
    triples = read_statements(lines).select("s", "p", "o").dropDuplicates(["s", "p", "o"])
    rejected = rejected_lines(lines)

    def start(df: DataFrame, path: str, name: str):
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", paths.checkpoint(name)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.queryName(f"{name}-{abs(hash(paths.root))}").start()

    return start(triples, paths.triples, "triples"), start(rejected, paths.rejected, "rejected")


def stream_load(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Consume everything available now and return the triple table written so far."""
    paths = StreamLoadPaths(root)
    run_to_end(*start_stream_load(lines, paths))
    return spark.read.schema("s string, p string, o string").parquet(paths.triples)
