"""Named jobs over a folder of tables: documents, labels, embeddings and pages."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm import exact_search, merkle, nearest, packing, personal_data, phrases, simhash
from weftgraph.llm import token_store, url_filter, vector_dedup, word_table
from weftgraph.llm.quality import fit_quality
from weftgraph.llm.subword import tokenizer_file
from weftgraph.llm.toxicity import fit_toxicity
from weftgraph.session import fresh_dir

#: Host and path rules of the crawl, with their verdicts.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, n: int) -> Column:
    """Which of ``n`` folds a document is in, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def _only(kind: str) -> Callable[[Column], Column]:
    return lambda k: F.when(k == kind, k)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds; the third is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    scores = model.score(docs).select(F.col("row.doc_id").alias("doc_id"), "score")
    return _judged(scores, F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds; the fifth is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return _judged(model.score(docs), F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token shards, read them back and report each document's place and checksum."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), path)
    ids = token_store.read_tokens(spark, path)
    n = (F.octet_length("ids") / 4).cast("long")
    return ids.select("doc_id", "start", n.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best inner products of every 50th vector with all others, on a grid of 1/256."""
    vectors = _table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", exact_search.whole_steps(F.col("embedding")).alias("embedding"))
    return exact_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        F.size(F.array_compact(F.transform(kinds, _only(kind)))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.PATTERNS
    ]
    digest = F.sha2(personal_data.listed(base), 256).alias("base_sha256")
    return found.select("row.doc_id", *counts, digest, personal_data.listed(F.col("spans")).alias("spans"))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report length and digests of both."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    encoded = word_table.encode(_table(spark, data_dir, "documents"), tokenizer)
    decoded = word_table.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vector_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packed(_table(spark, data_dir, "documents"), tokenizer_dir)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed into sequences of 1024 tokens, with a checksum for the ids of each piece."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    found = packing.place_pieces(pieces)
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, in a tree for each source, checked against a spot-check of altered texts.

    For one of five folds the proof is checked with the text in lower case, which shows that a proof
    fails exactly where a text has changed.
    """
    docs = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = merkle.leaf_digest(*(F.col(f) for f in fields[:-1]), changed)
    return merkle.manifest(docs, "source", "doc_id", fields, F.when(fold(F.col("doc_id"), 5) == 0, altered))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine that hashing finds for every 50th vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most above chance."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
