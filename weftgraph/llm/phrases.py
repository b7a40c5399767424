"""Phrases whose words stand together more often than chance, by best-first growth.

Phrases grow word by word from their beginnings. However a phrase goes on, its score can't pass
1000 * (words in all) / (count of its first word), so beginnings are expanded in the order of this
bound, a step of it in each pass over the texts, until no beginning left could still reach a place
in its language's list. Counts are exact, and nothing that could count is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage, intermediate_dir

LONGEST = 5
#: Phrases that one pass over the texts expands, at most; they are sent to every task.
BATCH = 250_000
#: Each pass goes on to first words this many times as frequent as the pass before.
STEP = 4
#: Bits of the map that tells tasks which words are frequent. A word may wrongly count as frequent
#: there, which costs rows but changes no result.
WORD_BITS = 1 << 25
#: Bytes of text whose phrases are counted together.
CHUNK = 1 << 23

BREAK = b"\xff"  # no UTF-8 text has this byte
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def words_of(texts: list[bytes]) -> list[bytes]:
    """Words of texts with A-Z in lower case, and a BREAK wherever a phrase can't go on."""
    return BREAK.join(texts).lower().translate(ENDS).replace(BREAK, b" \xff ").split()


class Numbers(dict):
    """Numbers for words, given at first sight; a BREAK has 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` (lang, text) as numbers: (lang, words, numbers), stored, a CHUNK in each row.

    A word's number is its place in the row's ``words``, counted from 1; 0 stands where a phrase can't
    go on, and at both ends.
    """

    def row(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        words, number = words_of(texts), Numbers({BREAK: 0})
        found = np.zeros(len(words) + LONGEST + 1, np.uint32)
        found[1 : len(words) + 1] = np.fromiter(map(number.__getitem__, words), np.uint32, len(words))
        columns = [[lang], [[w.decode("utf-8", "replace") for w in number][1:]], [found.tobytes()]]
        kinds = [pa.string(), pa.list_(pa.string()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, kinds)], ["lang", "words", "numbers"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: Counter[str] = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                held.setdefault(lang, []).append(text.as_py() or b"")
                size[lang] += len(held[lang][-1])
                if size[lang] > CHUNK:
                    yield row(lang, held.pop(lang))
                    size[lang] = 0
        for lang, texts in held.items():
            yield row(lang, texts)

    path = intermediate_dir(docs.sparkSession, "numbers")
    found = docs.mapInArrow(run, "lang string, words array<string>, numbers binary")
    found.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """(lang, words, numbers) of each row; the first of ``words`` is empty and stands for a BREAK."""
    for batch in batches:
        for lang, words, numbers in zip(*batch.columns):
            words = pa.concat_arrays([pa.array([""]), words.values.cast(pa.string())])
            yield lang.as_py(), words, np.frombuffer(numbers.as_buffer(), np.uint32).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, n) for every word of ``texts`` (``numbered``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _chunks(batches):
            n = pa.array(np.bincount(numbers, minlength=len(words))[1:])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), words[1:], n], ["lang", "phrase", "n"])

    found = texts.mapInArrow(run, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame) -> bytes:
    """A map of WORD_BITS bits with those set that the hashes of ``words`` (phrase) point to."""
    place = F.pmod(F.xxhash64("phrase"), F.lit(WORD_BITS)) + 1
    rows = words.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
    rows = rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = bytearray(WORD_BITS // 8)
    for row in rows:  # at most one for each 32,768 bits
        found[(row.bucket - 1) * 4096 : row.bucket * 4096] = row.bits
    return bytes(found)


@dataclass
class Beginnings:
    """Phrases to look for, as a tree: an edge leads from a node over a word to the next node."""

    words: dict[str, int]
    roots: dict[str, int]
    edges: np.ndarray  # node * 2^32 + word, ascending
    nodes: np.ndarray  # where each edge leads
    wanted: np.ndarray  # the phrase that ends at each node, or -1

    @classmethod
    def of(cls, langs: list[str], phrases: list[str]) -> Beginnings:
        words: dict[str, int] = {}
        roots = {lang: i for i, lang in enumerate(sorted(set(langs)))}
        tree: dict[int, int] = {}
        ends = []
        for lang, phrase in zip(langs, phrases):
            node = roots[lang]
            for word in phrase.split(" "):
                edge = node << 32 | words.setdefault(word, len(words))
                node = tree.setdefault(edge, len(roots) + len(tree))
            ends.append(node)
        wanted = np.full(len(roots) + len(tree), -1, np.int64)
        wanted[ends] = np.arange(len(ends))
        edges, nodes = (np.fromiter(x, np.int64, len(tree)) for x in (tree.keys(), tree.values()))
        order = np.argsort(edges)
        return cls(words, roots, edges[order], nodes[order], wanted)

    def next(self, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node that each word leads to, or -1."""
        edge = node << 32 | word
        at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
        return np.where(self.edges[at] == edge, self.nodes[at], -1)


def may_be_frequent(words: pa.Array, bits: bytes) -> np.ndarray:
    """For each of ``words`` whether the map of frequent words has it; the first one, a BREAK, is not."""
    from xxhash import xxh64_intdigest

    place = np.fromiter((xxh64_intdigest(w, 42) % WORD_BITS for w in words.to_pylist()), np.int64, len(words))
    found = (np.frombuffer(bits, np.uint8)[place >> 3] >> (place & 7)) & 1 == 1
    found[0] = False
    return found


def expanded(texts: DataFrame, phrases: pa.Table, bits: bytes) -> DataFrame:
    """(id, side, word, n): how often each of ``phrases`` (lang, phrase) occurs, and with which neighbours.

    ``id`` is the phrase's row; side is 0 for the phrase alone, 1 for a frequent word after it and -1
    for one before it. Words before a single word are left out. ``texts`` are ``numbered``.
    """
    tree = Beginnings.of(phrases["lang"].to_pylist(), phrases["phrase"].to_pylist())
    shared = texts.sparkSession.sparkContext.broadcast((tree, bits))

    def counted(side: int, pairs: np.ndarray, words: pa.Array) -> pa.RecordBatch:
        pair, n = np.unique(pairs, return_counts=True)
        columns = [pa.array(x, pa.int64()) for x in (pair >> 32, np.full(len(pair), side), n)]
        found = [*columns, words.take(pa.array(pair & 0xFFFFFFFF))]
        return pa.RecordBatch.from_arrays(found, ["id", "side", "n", "word"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, bits = shared.value
        for lang, words, numbers in _chunks(batches):
            if lang not in tree.roots:
                continue
            frequent = may_be_frequent(words, bits)
            known = np.fromiter((tree.words.get(w, -1) for w in words.to_pylist()), np.int64, len(words))
            known[0] = -1
            first = np.where(known < 0, -1, tree.next(np.full(len(words), tree.roots[lang]), known))
            at = np.flatnonzero((first >= 0)[numbers])
            node = first[numbers[at]]
            for size in range(1, LONGEST):
                if size > 1:
                    word = known[numbers[at + size - 1]]
                    node = np.where(word < 0, -1, tree.next(node, word))
                    at, node = at[node >= 0], node[node >= 0]
                phrase = tree.wanted[node]
                start, phrase = at[phrase >= 0], phrase[phrase >= 0] << 32
                yield counted(0, phrase, words)
                for side, near in ((1, numbers[start + size]), (-1, numbers[start - 1])):
                    if side == 1 or size > 1:
                        kept = frequent[near]
                        yield counted(side, phrase[kept] | near[kept], words)

    found = texts.mapInArrow(run, "id long, side long, n long, word string")
    return found.groupBy("id", "side", "word").agg(F.sum("n").alias("n"))


def scored(known: DataFrame, totals: DataFrame) -> DataFrame:
    """Every known phrase of two words or more, with its lowest cut and the parts that have no count yet.

    ``lowest`` (score, cut, l, r) is null as long as no cut has both counts.
    """

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = known.where("size > 1").select("lang", "phrase", "size", "a", "alone", cut)
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("size"))})
    for side, name in (("left", "l"), ("right", "r")):
        counts = known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
        cuts = cuts.join(counts, ["lang", side], "left")
    whole = {name: f"cast({name} as decimal(38, 0))" for name in ("a", "n", "l", "r")}  # products may pass 64 bits
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**whole))
    lowest = F.min(F.when(score.isNotNull(), F.struct(score.alias("score"), "cut", "l", "r")))
    missing = F.array(*(F.when(F.col(n).isNull(), F.col(side)) for side, n in (("left", "l"), ("right", "r"))))
    return cuts.join(totals, "lang").groupBy("lang", "phrase", "size", "a", "alone", "n").agg(
        lowest.alias("lowest"), F.flatten(F.collect_list(F.array_compact(missing))).alias("missing")
    )


def frontier(known: DataFrame, scores: DataFrame, totals: DataFrame, first: int) -> DataFrame:
    """(lang, phrase, count) of all phrases that must be expanded before the ``first`` of each language are settled.

    That is every beginning whose bound reaches the last settled place, with the ``count`` of its first
    word, and every part whose count a phrase in reach of that place lacks, with 0.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("lowest.score")))
    settled = scores.where("alone and size(missing) = 0").select("lang", "lowest.score", place.alias("place"))
    reach = settled.where(F.col("place") == first).select("lang", F.col("score").alias("reach"))
    heads = known.where("size = 1").join(totals, "lang")
    bound = F.expr("1000 * n div a").alias("bound")
    heads = heads.select("lang", F.col("phrase").alias("head"), F.col("a").alias("count"), bound)
    growing = known.where("alone is null").withColumn("head", F.substring_index("phrase", " ", 1))
    growing = growing.join(heads, ["lang", "head"]).join(reach, "lang", "left").where("reach is null or bound >= reach")
    parts = scores.join(reach, "lang", "left").where("reach is null or lowest is null or lowest.score >= reach")
    parts = parts.select("lang", F.explode("missing").alias("phrase")).distinct().withColumn("count", F.lit(0))
    return growing.select("lang", "phrase", "count").union(parts)


def collocations(docs: DataFrame, least: int = 100, first: int = 2000) -> DataFrame:
    """The ``first`` best phrases of 2 to 5 words in each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang (null: ``und``) and text (null: empty). Words are in lower case (A-Z only) and
    end at spaces and tabs; phrases don't run over ``.,;:!?`` or line ends. ``a`` counts a phrase's
    occurrences, overlapping ones too, and must be ``least`` or more; ``n`` counts the language's words.
    The score is floor(1000 * a * n / (l * r)) for the cut into two parts, with counts l and r, that
    makes it lowest. A phrase that only ever occurs inside one longer phrase is left out. Ties go to
    the larger ``a``, then to the phrase that sorts first. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    texts = numbered(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text"))
    words = cut_lineage(word_counts(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    bits = frequent_words(words)
    alone = F.lit(None).cast("boolean").alias("alone")  # known once a phrase has been expanded
    known = cut_lineage(words.select("lang", "phrase", F.lit(1).alias("size"), F.col("n").alias("a"), alone), "known")
    count = least
    while True:
        scores = cut_lineage(scored(known, totals), "scores")
        ahead = cut_lineage(frontier(known, scores, totals, first), "frontier")
        lowest = ahead.agg(F.min("count")).first()[0]
        if lowest is None:
            break
        count = max(count, lowest) * STEP
        ahead = ahead.where(F.col("count") <= count).orderBy("count", "lang", "phrase").limit(BATCH)
        batch = ahead.select("lang", "phrase").toArrow()
        known = cut_lineage(_grown(spark, known, batch, expanded(texts, batch, bits), least), "known")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    found = scores.where("alone").select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return found.where(F.col("rank") <= first).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _grown(spark: SparkSession, known: DataFrame, batch: pa.Table, counts: DataFrame, least: int) -> DataFrame:
    """``known`` with the phrases of ``batch`` expanded, and with their continuations."""
    counts = cut_lineage(counts, "counts")
    batch = batch.append_column("id", pa.array(np.arange(batch.num_rows)))
    asked = spark.createDataFrame(batch).withColumn("size", F.size(F.split("phrase", " ")))
    own, near = (F.max(F.when(side, F.col("n"))) for side in (F.col("side") == 0, F.col("side") != 0))
    done = counts.groupBy("id").agg(own.alias("a"), (own > F.coalesce(near, F.lit(0))).alias("alone"))
    done = asked.join(done, "id").select("lang", "phrase", "size", "a", "alone")
    more = counts.where((F.col("side") == 1) & (F.col("n") >= least)).join(asked, "id")
    more = more.select(
        "lang",
        F.concat_ws(" ", "phrase", "word").alias("phrase"),
        (F.col("size") + 1).alias("size"),
        F.col("n").alias("a"),
        F.when(F.col("size") + 1 == LONGEST, True).alias("alone"),
    )
    key = ["lang", "phrase"]
    before = known.join(asked, key, "left_anti")
    return before.union(done).union(more.join(known, key, "left_anti").join(asked, key, "left_anti"))
