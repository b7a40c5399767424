"""A bounded, repeatable sample of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, label) of about ``rows`` documents at most, chosen by a hash of doc_id.

    Rows with a null in either column are left out; a doc_id with several labels counts with the
    highest. The result is small enough to broadcast.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("double").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
