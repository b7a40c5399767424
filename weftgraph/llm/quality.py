"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

A factorisation machine weighs every pair of features by the product of two low-rank vectors; the
sum over all pairs follows from the squares of sums, in time linear in the features of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.sampling import labelled_sample
from weftgraph.session import cut_lineage

WORD_FEATURES = 1 << 14
SIGN_FEATURES = 1 << 9


def _share(text: Column, kept: str) -> Column:
    """Part of a text's characters that are of the regex class ``kept``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")) / F.greatest(F.length(text), F.lit(1))


def structure(text: Column, words: Column, declared_length: Column) -> Column:
    """Names of the steps in which a text's statistics and metadata fall, as an array."""
    stats = {
        "capital": _share(text, r"\p{Lu}") * 20,
        "digit": _share(text, r"\p{N}") * 20,
        "sign": _share(text, r"\p{P}\p{S}") * 20,
        "break": _share(text, r"\n") * 100,
        "echo": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s\1(?!\S))")) / F.greatest(F.size(words), F.lit(1)) * 50,
        "fresh": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)) * 10,
        "word": F.length(text) / F.greatest(F.size(words), F.lit(1)),
        "length": F.log2(F.length(text) + F.lit(1.0)),
        "declared": F.log2(F.greatest(declared_length, F.lit(0)) + F.lit(1.0)),
    }
    step = {k: F.coalesce(F.least(F.ceil(v), F.lit(20)).cast("string"), F.lit("none")) for k, v in stats.items()}
    return F.array(*(F.concat(F.lit(f"{k} "), v) for k, v in step.items()))


def _features(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and the vector ``features``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    rows = docs.select(F.struct("*").alias("row"), text.alias("body"), length.alias("declared"))
    rows = rows.withColumn("words", F.split(F.lower("body"), r"\s+"))
    rows = rows.withColumn("signs", structure(F.col("body"), F.col("words"), F.col("declared")))
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="shares", p=1.0),
        HashingTF(inputCol="signs", outputCol="steps", numFeatures=SIGN_FEATURES, binary=True),
        VectorAssembler(inputCols=["shares", "steps"], outputCol="features"),
    ]
    return PipelineModel(stages).transform(rows).select("row", "features")


@dataclass
class QualityModel:
    """A fitted machine or, if the labels did not hold both classes, one score for every text."""

    machine: FMClassificationModel | None
    constant: float = 0.5

    def score(self, docs: DataFrame) -> DataFrame:
        """``row`` (all columns of ``docs``) and ``score``: how likely label 1 is, from 0 to 1.

        Needs the column text, null counting as empty; uses n_chars, the declared length, if there.
        """
        if self.machine is None:
            return docs.select(F.struct("*").alias("row"), F.lit(self.constant).alias("score"))
        scored = self.machine.transform(_features(docs))
        return scored.select("row", vector_to_array("probability")[1].alias("score"))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> QualityModel:
    """Fit on about ``rows`` labelled documents at most.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good). Null labels are left out.
    """
    sample = F.broadcast(labelled_sample(labels, "quality", rows))
    used = [c for c in ("text", "n_chars") if c in docs.columns]
    known = docs.select("doc_id", *used).join(sample, "doc_id").select(*used, F.col("label").alias("known"))
    training = cut_lineage(_features(known).select("features", F.col("row.known").alias("label")), "training")
    n, good = training.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return QualityModel(None, ((good or 0) + 1) / (n + 2))
    machine = FMClassifier(factorSize=4, maxIter=50, stepSize=0.05, regParam=1e-2, initStd=0.02, seed=7)
    return QualityModel(machine.fit(training))
