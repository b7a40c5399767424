"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes (spark, docs, data folder) and returns a table; all but the last return the
columns of ``documents``. ``run`` stores what a stage returns and reads it back for the next one,
so a stage that fails can start again from its stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm import personal_data, queries, simhash
from weftgraph.llm.quality import fit_quality
from weftgraph.llm.toxicity import fit_toxicity
from weftgraph.session import cut_lineage


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model takes for good ones."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs).where("score >= 0.5").select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not take for toxic ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs, only_below=0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked; n_chars follows the new text."""
    found = personal_data.personal_spans(docs)
    text = personal_data.masked(F.col("row.text"), F.col("spans")).alias("clean")
    found = found.select("row", text, F.size("spans").alias("n"))
    row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n") > 0, F.length("clean")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars.cast("long"))
    return found.select(row.alias("row")).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return docs
