"""BPE encoding over a table of distinct words, and decoding over a table of pieces.

Words are counted across the corpus. Those that make up most of it are encoded once, for all
tasks; their number is bounded, so every task gets their table. The ids go back into each text by
the positions of its words. The many words that hardly repeat are encoded once for each
group of texts that has them, which spares the corpus a shuffle of every word's position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.subword import WordEncoder, binary_rows, groups, word_encoder
from weftgraph.session import cut_lineage

#: Words in the table that all tasks share.
TABLE_WORDS = 100_000


def word_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(word, n) over all texts of ``docs``, as the tokenizer file splits them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for a, b in groups(batch.column(0)):
                words, _ = encoder.split(batch.column(0).slice(a, b - a))
                counts = words.flatten().value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])

    found = docs.select("text").where("text is not null").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, tokenizer: str, most: int = TABLE_WORDS) -> DataFrame:
    """(word, ids) of the most frequent words, ``most`` at most: all with a count above the least that fits."""
    counts = cut_lineage(word_counts(docs, tokenizer).where("n > 1"), "words")
    total, least = 0, 2
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        total += words
        if total > most:
            least = n + 1
            break

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = binary_rows(*word_encoder(tokenizer).encode_words(batch.column(0)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["word", "ids"])

    return counts.where(F.col("n") >= least).select("word").mapInArrow(run, "word string, ids binary")


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), ids as little-endian unsigned 32-bit integers.

    Equal to the library's ``encode(text, add_special_tokens=False)``; null and empty texts have no
    ids. Repeated rows each get a row; other columns are ignored; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, tokenizer).toArrow())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, shared.value)
        for batch in batches:
            for a, b in groups(batch.column(1)):
                ids = binary_rows(*encoder.encode(batch.column(1).slice(a, b - a)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, every id replaced by its piece.

    Equal to the library's ``decode(ids, skip_special_tokens=False)``. The table of pieces has one
    row for each id of the vocabulary, so each task holds it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array([encoder.decode(x.as_py()) for x in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
