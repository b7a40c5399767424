"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over) turns a unit vector,
and its hash is the signed axis it then lies nearest to. Several tables with rotations of their own
hold every vector; a query looks into the buckets of several of its nearest axes in each. What it
meets there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage

TABLES = 4
#: Share of a sample's true neighbours that must be found before a number of probes is taken.
RECALL = 0.96
#: Vectors and queries from which the number of probes is fitted, at most.
SAMPLE, SAMPLE_QUERIES = 4000, 400
#: Vectors of one bucket for which another axis is added to the hashes.
BUCKET = 200_000
#: Vectors and queries that one task compares; larger buckets are cut into parts.
PART = 8192


def hadamard(x: np.ndarray) -> np.ndarray:
    """Each row times the Hadamard matrix; the number of columns is a power of two."""
    rows, dim = x.shape
    step = 1
    while step < dim:
        pairs = x.reshape(rows, dim // (2 * step), 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows, dim)
        step *= 2
    return x / dim**0.5


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows after a pseudo-rotation; columns are filled up to a power of two."""
    dim = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, dim - x.shape[1])))
    rng = np.random.default_rng(seed)
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], dim))
    return x


def nearest_axes(x: np.ndarray, table: int, axes: int, probes: int) -> np.ndarray:
    """For each unit vector its ``probes`` best buckets of a table, nearest first.

    With several ``axes`` a bucket is one signed axis of each of several rotations, and counts as near
    by the sum of the vector's lengths along them.
    """
    total, bucket = np.zeros((len(x), 1)), np.zeros((len(x), 1), np.int64)
    for k in range(axes):
        turned = rotated(x, 1000 * table + k)
        along = np.concatenate((turned, -turned), axis=1)
        most = np.argsort(-along, axis=1, kind="stable")[:, :probes]
        total = (total[:, :, None] + np.take_along_axis(along, most, 1)[:, None, :]).reshape(len(x), -1)
        bucket = (bucket[:, :, None] * along.shape[1] + most[:, None, :]).reshape(len(x), -1)
        best = np.argsort(-total, axis=1, kind="stable")[:, :probes]
        total, bucket = np.take_along_axis(total, best, 1), np.take_along_axis(bucket, best, 1)
    return bucket


def scaled(x: np.ndarray) -> np.ndarray:
    """Rows times a power of two that keeps their squares in range; this changes no cosine."""
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])


def unit(x: np.ndarray) -> np.ndarray:
    """Rows at length 1."""
    x = scaled(x)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fitted_probes(sample: np.ndarray, axes: int, k: int) -> int:
    """Fewest probes (of 1, 1.5, 2, 3, 4, ...) that find RECALL of the sample's true neighbours.

    Neighbours in a sample are farther away than in the whole table, so this errs towards more.
    """
    x = unit(sample)
    own = np.arange(min(len(x), SAMPLE_QUERIES))
    cosine = x[own] @ x.T
    cosine[own, own] = -2
    true = np.argsort(-cosine, axis=1)[:, : min(k, len(x) - 1)]
    homes = [nearest_axes(x, table, axes, 1)[:, 0] for table in range(TABLES)]
    buckets = (2 << max(0, x.shape[1] - 1).bit_length()) ** axes
    probes = 1
    while probes < buckets:
        met = np.zeros(true.shape, bool)
        for table, home in enumerate(homes):
            met |= (nearest_axes(x[own], table, axes, probes)[:, :, None] == home[true][:, None, :]).any(axis=1)
        if met.mean() >= RECALL:
            return probes
        probes = probes * 3 // 2 if probes & (probes - 1) == 0 and probes > 1 else 1 << probes.bit_length()
    return buckets


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(plain & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class Index:
    """How many tables hold the vectors, how many axes make a hash, and how many buckets a query looks into."""

    tables: int
    axes: int
    probes: int

    def entries(self, rows: DataFrame, probing: bool) -> DataFrame:
        """(bucket, vec_id, v) for the buckets that hold each of ``rows``, or that it looks into if ``probing``."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
                x = unit(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1))
                for table in range(self.tables):
                    found = nearest_axes(x, table, self.axes, self.probes if probing else 1)
                    taken = batch.take(pa.array(np.repeat(np.arange(len(x)), found.shape[1])))
                    bucket = pa.array(found.ravel() * self.tables + table)
                    yield pa.RecordBatch.from_arrays([bucket, *taken.columns], ["bucket", "vec_id", "v"])

        return rows.select("vec_id", "v").mapInArrow(run, "bucket long, vec_id long, v array<double>")


def best_cosines(q: np.ndarray, own: np.ndarray, v: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """(query_id, vec_id, score) of the ``k`` best of ``v`` for each row of ``q``, by exact cosine.

    A matrix product finds which can be among the best; those are computed again one by one, so that
    equal vectors have equal scores wherever they are compared.
    """
    q, v = scaled(q), scaled(v)
    length = [np.sqrt((x * x).sum(axis=1)) for x in (q, v)]
    rough = (q / length[0][:, None]) @ (v / length[1][:, None]).T
    rough[own[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    row, column = np.nonzero((rough >= least[:, None] - 1e-9) & np.isfinite(rough))
    score = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):
        i, j = row[at : at + (1 << 16)], column[at : at + (1 << 16)]
        score[at : at + (1 << 16)] = (q[i] * v[j]).sum(axis=1) / (length[0][i] * length[1][j])
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return [own[row[kept]], ids[column[kept]], score[kept]]


def search(index: Index, queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the ``k`` best that each query meets in each bucket; both have (vec_id, v)."""
    held = cut_lineage(index.entries(vectors, probing=False), "buckets")
    asked = cut_lineage(index.entries(queries, probing=True), "probes")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / PART).alias(name))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one part of their own side, once for every part of the other side."""
        one = F.pmod(F.xxhash64("vec_id"), f"of_{own}").alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"of_{other}") - 1)).alias(other)
        return rows.join(sizes, "bucket").select("bucket", one, every, "vec_id", "v").groupBy("bucket", "held", "asked")

    def compare(rows: pa.Table, of: pa.Table) -> pa.Table:
        (ids, v), (own, q) = (
            (x["vec_id"].to_numpy(), np.concatenate([c.flatten().to_numpy() for c in x["v"].chunks]).reshape(x.num_rows, -1))
            for x in (rows, of)
        )
        found = [best_cosines(q[at : at + 1024], own[at : at + 1024], v, ids, k) for at in range(0, len(q), 1024)]
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    sizes = cut_lineage(parts(held, "of_held").join(parts(asked, "of_asked"), "bucket"), "sizes")
    pairs = dealt(held, "held", "asked").cogroup(dealt(asked, "asked", "held"))
    return pairs.applyInArrow(_whole(compare), "query_id long, vec_id long, score double")


def _whole(compare: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """``compare``, with no result where one side has no rows."""
    empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
    return lambda a, b: compare(a, b) if a.num_rows and b.num_rows else pa.table(empty)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id, score, the cosine.

    Both tables have vec_id and embedding. Vectors that are null, empty or all zero, or that hold a null
    or non-finite component, take no part, nor does a vector with the query's own vec_id. Shorter
    vectors count as filled up with zeros. A vec_id that repeats counts once, with the vector that sorts
    first. Ties go to the smaller vec_id. Other columns are ignored; empty tables give an empty result.

    The number of probes is fitted on a sample of at most SAMPLE vectors; every vector is in every table.
    A query that meets fewer than ``k`` vectors is compared with all.
    """

    def prepared(table: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        rows = table.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), v.alias("v"))
        return cut_lineage(rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")

    queries, vectors = prepared(queries), prepared(vectors)
    n = vectors.count()
    dim = vectors.select("v").union(queries.select("v")).agg(F.max(F.size("v"))).first()[0] or 1
    full = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(dim) - F.size("v"))).alias("v")
    queries, vectors = queries.select("vec_id", full), vectors.select("vec_id", full)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()["v"]
    buckets = 2 << max(0, dim - 1).bit_length()
    axes = 1
    while n / buckets**axes > BUCKET:
        axes += 1
    probes = buckets
    if len(sample) > k + 1:
        rows = np.concatenate([c.flatten().to_numpy() for c in sample.chunks]).reshape(-1, dim)
        probes = fitted_probes(rows, axes, k)
    found = cut_lineage(search(Index(TABLES, axes, probes), queries, vectors, k), "found")

    enough = found.groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).where(F.col("n") >= k)
    few = queries.join(enough, queries.vec_id == enough.query_id, "left_anti")
    rest = search(Index(1, 1, buckets), few, vectors, k)
    found = found.union(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
