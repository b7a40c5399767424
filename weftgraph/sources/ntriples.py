"""N-Triples lines to statements and the distinct triple table.

Input is a DataFrame of raw lines ``(line_id, file_name, line_no, line)`` as it arrives from
dump files (or ``spark.read.text`` plus ids). Parsing is one projection with built-in regex
expressions, so it is a narrow, vectorised map over the scan; the only shuffle of a load is
the de-duplication of triples.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.functions.terms import is_skipped, mark_statement, parts_of_marked, statement_parts

STATEMENT = "statement"
SKIPPED = "skipped"
REJECTED = "rejected"

#: Lines whose statements one task compares with each other; it bounds the task's memory.
TASK_LINES = 500_000


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``s, p, o`` (null unless a statement) and ``kind``: statement, skipped or rejected.

    Only rejected lines keep their text in ``line``.
    """
    marked = lines.withColumn("_m", mark_statement(F.col("line")))
    parsed = marked.withColumn("_parts", parts_of_marked(F.col("line"), F.col("_m")))
    kind = (
        F.when(F.col("_parts").isNotNull(), F.lit(STATEMENT))
        .when(is_skipped(F.col("line")), F.lit(SKIPPED))
        .otherwise(F.lit(REJECTED))
    )
    terms = [F.col("_parts")[i].alias(name) for i, name in enumerate("spo")]
    parsed = parsed.select(*lines.columns, *terms, kind.alias("kind"))
    return parsed.withColumn("line", F.when(F.col("kind") == REJECTED, F.col("line")))


def _mentions_any(line: Column, predicates: Iterable[str]) -> Column:
    cond = None
    for pred in sorted(set(predicates)):
        c = F.instr(line, pred) > 0
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def read_statements(
    lines: DataFrame, predicates: Iterable[str] | None = None, keep: Iterable[str] = ("line_id", "file_name", "line_no")
) -> DataFrame:
    """Accepted statement lines ``(line_id, file_name, line_no, s, p, o)``, repeats kept; ``keep`` names other columns.

    With ``predicates`` only statements using one of those predicate IRIs are returned; a
    substring test runs before the regex so lines of other predicates cost one ``instr``.
    """
    if predicates is not None:
        predicates = list(predicates)
        lines = lines.filter(_mentions_any(F.col("line"), predicates))
    keep = [c for c in keep if c in lines.columns]
    # The regex runs once per line in the projection; the generator then emits one row for a
    # statement and none otherwise, and later filters on s/p/o stay above it.
    marked = lines.select(*keep, "line", mark_statement(F.col("line")).alias("_m"))
    parts = parts_of_marked(F.col("line"), F.col("_m"))
    out = marked.select(*keep, F.explode(F.when(parts.isNotNull(), F.array(parts))).alias("_t")).select(
        *keep, F.col("_t")[0].alias("s"), F.col("_t")[1].alias("p"), F.col("_t")[2].alias("o")
    )
    if predicates is not None:
        out = out.filter(F.col("p").isin(predicates))
    return out


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither statements nor blank/comment lines, text unchanged (quarantine)."""
    return lines.filter(statement_parts(F.col("line")).isNull() & ~is_skipped(F.col("line"))).select(
        "line_id", "file_name", "line_no", "line"
    )


def _n_tasks(spark: SparkSession, n_lines: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-n_lines // TASK_LINES))


def together(statements: DataFrame, n_lines: int) -> DataFrame:
    """``statements`` of ``n_lines`` lines, those of one triple in one partition, TASK_LINES or so in each.

    Few statements are repeated. Combining them before the shuffle would keep nearly all that a task
    reads in its memory; here a task's memory stays the same however large the graph is.
    """
    return statements.repartition(_n_tasks(statements.sparkSession, n_lines), "s", "p", "o")


def distinct_triples(statements: DataFrame, n_lines: int | None = None) -> DataFrame:
    """The distinct ``(s, p, o)`` set; repeated statements, in any file or spacing, count once.

    ``n_lines`` is how many lines they come from; without it they are counted.
    """
    n_lines = statements.count() if n_lines is None else n_lines
    return together(statements.select("s", "p", "o"), n_lines).dropDuplicates(["s", "p", "o"])


def triples_by_subject(lines: DataFrame) -> DataFrame:
    """The triple table T in order of s, p, o: a subject's triples lie side by side.

    Jobs that store T and then join it by its terms move less this way, as neighbours share most of
    their text. Lines are parsed twice, first for the bounds of the partitions, which split a subject with very many triples.
    """
    statements = read_statements(lines, keep=[])
    n = _n_tasks(statements.sparkSession, lines.count())
    return statements.repartitionByRange(n, *"spo").dropDuplicates().sortWithinPartitions(*"spo")


def triples_from_lines(lines: DataFrame, predicates: Iterable[str] | None = None) -> DataFrame:
    """Parse lines and de-duplicate: the triple table T (optionally only some predicates).

    The lines are counted first, which for a parquet table reads no more than its footers.
    """
    return distinct_triples(read_statements(lines, predicates), lines.count())


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """All text files below ``path`` as (file_name, block, at, line), one row per text line.

    ``block`` is where a line's part of the file starts and ``at`` grows from line to line within
    it; ``with_line_numbers`` makes line numbers of them. Large files are read in parts, in parallel.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """``lines`` with line_no, from 1 in each file, in place of block and at.

    ``lines`` are all lines of ``read_text_files``, stored, since a second read may number them
    differently. One row for each part of a file is all that is sorted.
    """
    parts = lines.groupBy("file_name", "block").agg(F.min("at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    line_no = (F.col("_before") + F.col("at") - F.col("_first") + 1).alias("line_no")
    kept = [c for c in lines.columns if c not in ("file_name", "block", "at")]
    return lines.join(parts, ["file_name", "block"]).select("file_name", line_no, *kept)


def write_triple_table(triples: DataFrame, path: str, partition_by_predicate: bool = True) -> None:
    """Store the triple table as parquet, replacing an earlier copy.

    Split by predicate (``partitionBy('p')``) a pattern scan with a constant predicate reads
    only its own folder: Spark prunes partitions from the filter on ``p``.
    """
    writer = triples.write.mode("overwrite")
    if partition_by_predicate:
        # Bring each predicate's rows together, in few files per folder; Spark splits large predicates.
        triples = triples.hint("rebalance", "p")
        writer = triples.write.mode("overwrite").partitionBy("p")
    writer.parquet(path)


def read_triple_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored triple table back in ``(s, p, o)`` column order."""
    return spark.read.parquet(path).select("s", "p", "o")
