"""Result shaping: long-form answers and the status / names / values text layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values(cols: Sequence[str]) -> Column:
    # Unbound (null) variables print as empty strings so positions stay aligned.
    return F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def to_long(answers: DataFrame, variables: Sequence[str]) -> DataFrame:
    """One row per (answer, variable): ``answer`` = values joined by tabs, ``variable`` = '?name'."""
    keyed = answers.select(_values(variables).alias("answer"), *variables)
    pairs = F.explode(
        F.array(*[F.struct(F.lit("?" + v).alias("variable"), F.col(v).alias("value")) for v in variables])
    )
    return keyed.select("answer", pairs.alias("_kv")).select("answer", "_kv.variable", "_kv.value")


def answer_blocks(answers: DataFrame, variables: Sequence[str], complete: Column | None = None) -> DataFrame:
    """``(status, keys, vals)`` per answer: 'Complete query' / 'Incomplete query', names, values."""
    is_complete = complete if complete is not None else F.lit(True)
    status = F.when(is_complete, F.lit("Complete query")).otherwise(F.lit("Incomplete query"))
    keys = "\t".join("?" + v for v in variables)
    return answers.select(status.alias("status"), F.lit(keys).alias("keys"), _values(variables).alias("vals"))


def match_blocks(matches: DataFrame, variables: Sequence[str]) -> DataFrame:
    """``(status, keys, vals)`` per match of ``partial_bgp``; unbound variables are in neither list."""
    status = F.when(F.col("is_complete"), "Complete query").otherwise("Incomplete query")
    keys = F.concat_ws("\t", *(F.when(F.col(v).isNotNull(), F.lit(f"?{v}")) for v in variables))
    return matches.select(status.alias("status"), keys.alias("keys"), F.concat_ws("\t", *variables).alias("vals"))


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Write each block as three lines of text, status, names and values, replacing an earlier output."""
    blocks.select(F.concat_ws("\n", "status", "keys", "vals")).write.mode("overwrite").text(path)


TSV_OPTIONS = {"sep": "\t", "header": "true", "quote": '"', "escape": '"', "nullValue": ""}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write tab-separated files with a header, replacing an earlier output folder.

    Values holding the separator or quotes are quoted CSV-style (quotes doubled), so
    literals with quotes and backslashes read back unchanged with :func:`read_tsv`.
    """
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)


def read_tsv(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a folder written by :func:`write_tsv` with all columns as strings."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**TSV_OPTIONS).schema(schema).csv(path)
