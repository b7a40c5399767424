"""Graph construction and profiling over the triple table ``(s, p, o)``.

Nodes are the distinct subjects and objects; the dictionary numbers them densely in byte
order of their text; edges are triples with both endpoints replaced by ids. Profiles
(predicate statistics, degrees, class sizes) are single aggregations with map-side partial
aggregation, so hot terms such as a popular class IRI are combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weftgraph.session import cut_lineage


def node_set(triples: DataFrame) -> DataFrame:
    """Every distinct term used as subject or object, as ``term``."""
    return (
        triples.select(F.col("s").alias("term"))
        .union(triples.select(F.col("o").alias("term")))
        .distinct()
    )


def node_dictionary(nodes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Dense ids ``(id, term)``: id = number of nodes whose term is smaller in byte order.

    Distributed dense ranking without a single-partition window: terms are range
    partitioned and sorted, and each row records its range number and its index inside the
    range; that table is stored once, so counts and rows come from the same split even when
    executors are lost. The running sum of per-range counts (one row per range, broadcast)
    then offsets each index.
    """
    spark = nodes.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = nodes.select("term").repartitionByRange(n, F.col("term")).sortWithinPartitions("term")
    part = F.spark_partition_id()
    indexed = cut_lineage(
        ranged.select(
            "term",
            part.alias("_part"),
            (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_idx"),
        ),
        "dictionary",
    )
    counts = indexed.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return indexed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_idx")).alias("id"), "term"
    )


def encode_edges(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Edge list ``(src, dst, p)``: subject and object replaced by their dictionary ids."""
    subj = dictionary.select(F.col("term").alias("s"), F.col("id").alias("src"))
    obj = dictionary.select(F.col("term").alias("o"), F.col("id").alias("dst"))
    return triples.join(subj, "s").join(obj, "o").select("src", "dst", "p")


def decode_triplets(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Triplet view ``(src, s, p, dst, o)``: edges decorated with both endpoint terms."""
    subj = dictionary.select(F.col("id").alias("src"), F.col("term").alias("s"))
    obj = dictionary.select(F.col("id").alias("dst"), F.col("term").alias("o"))
    return edges.join(subj, "src").join(obj, "dst").select("src", "s", "p", "dst", "o")


def triple_count(triples: DataFrame) -> DataFrame:
    """One row ``n``: the number of triples."""
    return triples.agg(F.count("*").alias("n"))


def predicate_profile(triples: DataFrame) -> DataFrame:
    """Per predicate: triples, distinct subjects, distinct objects."""
    return triples.groupBy("p").agg(
        F.count("*").alias("n_triples"),
        F.countDistinct("s").alias("n_subjects"),
        F.countDistinct("o").alias("n_objects"),
    )


def predicate_join_selectivity(triples: DataFrame) -> DataFrame:
    """Per ordered pair of predicates: the terms they share as subjects, as objects, and from object to subject.

    Columns p1, p2, shared_subjects, shared_objects, path_nodes; pairs that share nothing are left
    out. Each term is reduced to its uses: the predicates it is a subject of (s<p>) and those it is an
    object of (o<p>). Terms with the same uses are counted first, so pairs are formed per kind of term,
    not per term, and all three counts come from one pass over the terms.
    """
    uses = [triples.select(F.col(end).alias("term"), F.concat(F.lit(end), "p").alias("use")) for end in "so"]
    terms = uses[0].union(uses[1]).groupBy("term").agg(F.sort_array(F.collect_set("use")).alias("uses"))
    kinds = terms.groupBy("uses").agg(F.count("*").alias("n"))
    pairs = kinds.select("n", "uses", F.explode("uses").alias("use1")).select("n", "use1", F.explode("uses").alias("use2"))
    ends = F.concat(F.left("use1", F.lit(1)), F.left("use2", F.lit(1)))
    p1, p2 = (F.substr(use, F.lit(2)).alias(p) for use, p in (("use1", "p1"), ("use2", "p2")))
    counts = {"shared_subjects": "ss", "shared_objects": "oo", "path_nodes": "os"}
    sums = (F.sum(F.when(ends == pair, F.col("n")).otherwise(0)).alias(c) for c, pair in counts.items())
    return pairs.where(ends.isin(*counts.values())).groupBy(p1, p2).agg(*sums)


def subject_predicate_sets(triples: DataFrame) -> DataFrame:
    """Predicate sets of subjects: (predicates, p, n_subjects, n_triples), a row for each predicate of each set.

    ``n_subjects`` have exactly the set ``predicates`` (in byte order, joined by spaces), and
    ``n_triples`` of their triples have the predicate p. A subject's triples are counted by predicate
    before they meet, so a subject with very many of them is one short list.
    """
    counts = triples.groupBy("s", "p").agg(F.count("*").alias("n"))
    sets = counts.groupBy("s").agg(F.sort_array(F.collect_list(F.struct("p", "n"))).alias("own"))
    each = sets.select(F.array_join("own.p", " ").alias("predicates"), F.inline("own"))
    return each.groupBy("predicates", "p").agg(F.count("*").alias("n_subjects"), F.sum("n").alias("n_triples"))


def approx_predicate_distincts(triples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per predicate, HyperLogLog++ estimates of distinct subjects and objects.

    One pass with fixed-size sketches per predicate: no distinct shuffle of (p, s) pairs.
    ``rsd`` is the relative standard deviation of the estimates.
    """
    return triples.groupBy("p").agg(
        F.approx_count_distinct("s", rsd).alias("n_subjects"),
        F.approx_count_distinct("o", rsd).alias("n_objects"),
    )


def terminal_vertices(triples: DataFrame) -> DataFrame:
    """Terms that are an object of some triple and the subject of none, as ``v``."""
    ends = _ends(triples).groupBy(F.col("term").alias("v")).agg(F.max("out").alias("out"))
    return ends.where(F.col("out") == 0).select("v")


def _ends(triples: DataFrame) -> DataFrame:
    """Both ends of every triple: (term, out, in), with out = 1 for its subject and in = 1 for its object."""
    ends = [F.struct(F.col(c).alias("term"), F.lit(n).alias("out"), F.lit(1 - n).alias("in")) for c, n in (("s", 1), ("o", 0))]
    return triples.select(F.inline(F.array(*ends)))


def vertex_degrees(triples: DataFrame) -> DataFrame:
    """Out- and in-degree of every node (a self-loop counts once in each)."""
    return _ends(triples).groupBy("term").agg(F.sum("out").alias("out_degree"), F.sum("in").alias("in_degree"))


def class_instance_counts(triples: DataFrame, type_predicate: str) -> DataFrame:
    """Distinct instances per class named by ``type_predicate`` statements.

    The triple table is distinct, so each (instance, class) pair is one row and a plain
    count per class is the distinct count, combined map-side for hot classes.
    """
    return (
        triples.filter(F.col("p") == F.lit(type_predicate))
        .groupBy(F.col("o").alias("class"))
        .agg(F.count("*").alias("instances"))
    )
