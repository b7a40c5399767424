"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space by random directions at the median of a sample; vectors near a split go
to both sides, so close vectors part only if every tree cuts between them. A leaf that is still large
gets a tree of its own, fitted on a sample of that leaf, so leaves stay small however many vectors
there are. Vectors are compared within leaves, and each pair is verified by its exact cosine.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.components import components, smallest_labels
from weftgraph.session import cut_lineage

TREES = 4
#: Vectors on one leaf, roughly; leaves of more than PART vectors are compared in parts.
LEAF, PART = 1000, 2048
#: Distance from a split, for vectors of length 1 in 64 dimensions, within which a vector goes to both sides.
SPILL = 0.025
#: Vectors from which the trees are fitted, at most.
SAMPLE = 20_000
#: Vectors of a large leaf from which its own tree is fitted, and those that one task sorts into that tree.
LEAF_SAMPLE, ROUTED = 4000, 50_000


class Tree:
    """A tree of random splits; leaves are numbered from ``first`` on."""

    def __init__(
        self, sample: np.ndarray, share: float, first: int, rng: np.random.Generator, size: int, most: float = 0.9
    ):
        """share: vectors in all for each one of the sample; size: vectors on one leaf, roughly.

        A split is only made if neither side gets ``most`` of the vectors or more.
        """
        self.splits: list[tuple[np.ndarray, float, int, int]] = []
        self.spill = SPILL * (64 / max(1, sample.shape[1])) ** 0.5
        self.leaves, self.size, self.most = first, size, most
        self.root = self._grow(sample, share, rng)

    def _grow(self, sample: np.ndarray, share: float, rng: np.random.Generator) -> int:
        """Index of a split, or -1 - number for a leaf."""
        for _ in range(3 if len(sample) * share > self.size and len(sample) >= 8 else 0):
            direction = rng.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample @ direction
            middle = float(np.median(along))
            low, high = sample[along <= middle + self.spill], sample[along >= middle - self.spill]
            if max(len(low), len(high)) < self.most * len(sample):
                self.splits.append((direction, middle, 0, 0))
                k = len(self.splits) - 1
                self.splits[k] = (direction, middle, self._grow(low, share, rng), self._grow(high, share, rng))
                return k
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each vector reaches."""
        found, todo = [], [(self.root, np.arange(len(vectors)))]
        while todo:
            k, rows = todo.pop()
            if k < 0:
                found.append((rows, np.full(len(rows), -1 - k)))
            elif len(rows):
                direction, middle, low, high = self.splits[k]
                along = vectors[rows] @ direction
                todo += [(low, rows[along <= middle + self.spill]), (high, rows[along >= middle - self.spill])]
        return tuple(np.concatenate(x) for x in zip(*found))


def grow_forest(vectors: DataFrame, seed: int = 11) -> dict[int, list[Tree]]:
    """TREES trees for each vector length in ``vectors`` (vec_id, v), from a sample of SAMPLE at most."""
    n = max(1, vectors.count())
    share = min(1.0, SAMPLE / n)
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    chosen = vectors.where(chosen).select("v").limit(2 * SAMPLE)
    by_length: dict[int, list[np.ndarray]] = {}
    for v in chosen.toArrow().column(0).to_pylist():
        by_length.setdefault(len(v), []).append(np.array(v))
    forest, leaves, rng = {}, 0, np.random.default_rng(seed)
    for length, rows in sorted(by_length.items()):
        sample, forest[length] = unit(np.array(rows, float)), []
        for _ in range(TREES):
            forest[length].append(Tree(sample, 1 / share, leaves, rng, LEAF))
            leaves = forest[length][-1].leaves
    return forest


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that squares stay in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and one that is not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(ids, copies, part, vectors, leaves, leaf: int, parts: tuple[int, int], least: float):
    """(vec_id, links, smallest vec_id of its chain) for the vectors that meet in one task.

    With two different parts only pairs across them count. A pair counts on the first leaf, by
    number, that its vectors share; the others leave it out, so links add up over all leaves.
    """
    vectors = unit(vectors)
    close = vectors @ vectors.T >= least
    np.fill_diagonal(close, False)
    if parts[0] != parts[1]:
        close &= part[:, None] != part[None, :]
    row, column = np.nonzero(close)
    if not len(row):
        return ids[:0], copies[:0], ids[:0]
    size = np.array([len(x) for x in leaves])
    owner, flat = np.repeat(np.arange(len(ids)), size), np.concatenate(leaves)
    owner, flat = owner[flat < leaf], flat[flat < leaf]
    names, place = np.unique(flat, return_inverse=True)
    on = np.zeros((len(ids), len(names)), np.float32)
    on[owner, place] = 1
    fresh = close & (on @ on.T == 0)
    links = fresh @ copies
    label = smallest_labels(len(ids), row, column)
    low = ids.copy()
    np.minimum.at(low, label, ids)
    met = close.any(axis=1)
    return ids[met], links[met], low[label][met]


def split_large_leaves(placed: DataFrame) -> DataFrame:
    """``placed`` (row, v, leaves, ...) with smaller leaves in place of those of more than 4 * LEAF vectors.

    Repeated until no large leaf can be split; vectors too close to each other for that stay together.
    """
    size = LEAF

    def vectors_of(table: pa.Table) -> np.ndarray:
        return unit(table.column("v").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(float))

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        leaf, count = (x.as_py() for x in key)
        # vectors near splits are stored twice, so sides of nearly all vectors would multiply them
        tree = Tree(vectors_of(table), count / table.num_rows, 0, np.random.default_rng(leaf % 2**63), size, most=0.65)
        found = pa.table({"leaf": [leaf], "n": [count], "tree": [pickle.dumps(tree)]})
        return found if tree.splits else found.slice(1)

    def route(table: pa.Table, trees: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, ["row", "leaf", "side"])
        row, side = pickle.loads(trees.column("tree")[0].as_py()).leaves_of(vectors_of(table))
        found = [table.column("row").to_numpy()[row], table.column("leaf").to_numpy()[row], side.astype(np.int64)]
        return pa.table([pa.array(x) for x in found], ["row", "leaf", "side"])

    while True:
        members = placed.select("row", "v", F.explode("leaves").alias("leaf"))
        large = members.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > 4 * size)
        large = cut_lineage(large, "large-leaves")
        if large.isEmpty():
            return placed
        sample = members.join(large, "leaf").where(F.pmod(F.xxhash64("row", "leaf"), F.col("n")) < LEAF_SAMPLE)
        trees = cut_lineage(sample.groupBy("leaf", "n").applyInArrow(fit, "leaf long, n long, tree binary"), "leaf-trees")
        if trees.isEmpty():
            return placed
        parts = F.ceil(F.col("n") / ROUTED)
        members = members.join(large, "leaf").join(trees.select("leaf"), "leaf", "left_semi")
        members = members.withColumn("part", F.pmod(F.xxhash64("row"), parts))
        copies = trees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        sides = members.groupBy("leaf", "part").cogroup(copies.groupBy("leaf", "part"))
        sides = sides.applyInArrow(route, "row long, leaf long, side long")
        finer = sides.groupBy("row").agg(
            F.collect_set("leaf").alias("_old"), F.collect_set(F.xxhash64("leaf", "side")).alias("_new")
        )
        leaves = F.coalesce(F.array_union(F.array_except("leaves", "_old"), "_new"), "leaves")
        placed = placed.join(finer, "row", "left").withColumn("leaves", leaves).drop("_old", "_new")
        placed = cut_lineage(placed, "placed")


def on_leaves(vectors: DataFrame) -> DataFrame:
    """``vectors`` (v, vec_id, copies) with a row number and the leaves that each reaches, over all trees."""
    forest = grow_forest(vectors)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column(0)).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                v = unit(part.column(0).flatten().to_numpy().reshape(-1, length).astype(float))
                alone = [(np.arange(len(v)), np.full(len(v), -length))]  # a length that the sample missed
                found = [tree.leaves_of(v) for tree in shared.value.get(length, ())] or alone
                row, leaf = (np.concatenate(x) for x in zip(*found))
                leaf = leaf[np.lexsort((leaf, row))]
                ends = np.concatenate(([0], np.bincount(row, minlength=len(v)).cumsum())).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns, leaves], [*batch.schema.names, "leaves"])

    kind = dict(vectors.dtypes)["v"]
    placed = vectors.mapInArrow(place, f"v {kind}, vec_id long, copies long, leaves array<long>")
    return split_large_leaves(cut_lineage(placed.withColumn("row", F.monotonically_increasing_id()), "placed"))


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors link if their cosine is ``least`` or more. ``n_links``: other vectors linked directly;
    ``component_id``: the smallest vec_id reachable over links; ``kept``: whether that is its own.
    Null vectors, those with null or non-finite components and those of zeros link with nothing,
    nor do vectors of different length. Equal vectors are compared once, as one with their count.
    Rows that repeat a vec_id act as one vector. Other columns are ignored.
    """
    v = F.when(usable(F.col("embedding")), F.col("embedding")).alias("v")
    rows = vectors.select(F.col("vec_id").cast("long"), v)
    equal = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    equal = cut_lineage(equal, "vectors")
    placed = on_leaves(equal)
    size = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
    size = cut_lineage(size.select("leaf", F.ceil(F.col("count") / PART).cast("int").alias("parts")), "leaves")
    dealt = placed.withColumn("leaf", F.explode("leaves")).join(size, "leaf")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.withColumn("other", other)
    dealt = dealt.withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")})

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leaf, a, b = (x.as_py() for x in key)
        table = table.combine_chunks()
        ids, copies, part = (table.column(c).to_numpy() for c in ("vec_id", "copies", "part"))
        v = np.array(table.column("v").to_pylist(), float)
        leaves = [np.array(x) for x in table.column("leaves").to_pylist()]
        found = _compare(ids, copies, part, v, leaves, leaf, (a, b), least)
        return pa.table([pa.array(x) for x in found], ["a", "links", "b"])

    dealt = dealt.select("leaf", "a", "b", "part", "vec_id", "copies", "v", "leaves")
    found = dealt.groupBy("leaf", "a", "b").applyInArrow(compare, "a long, links long, b long")
    found = cut_lineage(found, "links")
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    classes = equal.join(links, "vec_id", "left").join(
        components(found).withColumnRenamed("node", "vec_id"), "vec_id", "left"
    )
    classes = cut_lineage(
        classes.select(
            "v",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "classes",
    )
    found = rows.join(classes, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
