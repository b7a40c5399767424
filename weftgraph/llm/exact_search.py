"""Exact top-k search: tiled matrix products of query blocks and vector shards.

Each tile keeps its k best per query. These lists merge as a tree: MERGE shards' lists into one, then
MERGE of those, so that no task sorts all that the shards have found for a query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE = 2048
SHARD_TILE = 16384
#: Columns of a shard that one matrix product takes; with QUERY_TILE it bounds a task's memory.
STRIPE = 4096
#: Lists of one query that are merged at a time.
MERGE = 64


def whole_steps(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x), as double; null if one is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(scaled) > 0), F.transform(scaled, lambda x: F.floor(x).cast("double")))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows with whole numbers; beyond 64 bits the nearest long."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return a @ b.T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k best scores; ids ascend, so ties go to the smaller one."""
    lowest = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    other = ids[None, :] != own[:, None]
    scores = np.where(other, scores, lowest)
    least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    row, column = np.nonzero((scores >= least[:, None]) & other)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def once_each(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids with one column for each of the ascending ``ids``: its highest scores."""
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    if len(first) == len(ids):
        return scores, ids
    return np.maximum.reduceat(scores, first, axis=1), ids[first]


def runs(batch: pa.RecordBatch, n: int) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """The stretches of ``batch`` with equal whole numbers in its first ``n`` columns, and these numbers."""
    keys = np.stack([batch.column(i).to_numpy() for i in range(n)], axis=1)
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else []
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield tuple(keys[start].tolist()), batch.slice(start, end - start)


def best_in_shard(
    shard: int, own: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """query_id, shard, vec_id, score: for each stripe of the shard, the k best of every query ``q``."""
    for at in range(0, len(ids), STRIPE):
        # an id in two stripes is merged later; each has its k best ids, so none is lost
        scores, near = once_each(products(q, v[at : at + STRIPE]), ids[at : at + STRIPE])
        row, column = best_of(scores, near, own, k)
        found = [own[row], np.full(len(row), shard), near[column], scores[row, column].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "shard", "vec_id", "score"])


def merged(found: DataFrame, shards: int, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k best of ``found`` (query_id, shard, vec_id, score)."""
    list_of = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
    while True:
        found = found.withColumn("shard", F.floor(F.col("shard") / MERGE)).repartition("query_id", "shard")
        found = found.groupBy("query_id", "shard", "vec_id").agg(F.max("score").alias("score"))
        found = found.withColumn("rank", F.row_number().over(list_of)).where(F.col("rank") <= k)
        shards = -(-shards // MERGE)
        if shards <= 1:
            return found.select("query_id", "rank", "vec_id", "score")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding, an array of whole numbers as doubles (``whole_steps``);
    null and empty vectors take no part, nor do vectors of another length than the query's or with
    its vec_id. Ties go to the smaller vec_id; all candidates come back if there are fewer than
    ``k``. Rows that repeat a vec_id count once, with their highest score. Other columns are ignored.

    Vectors are dealt into shards, and every query meets every shard: a shard's vectors come first in
    its partition and the queries stream past them, so memory is bounded by the tile sizes, work by
    queries times vectors. Rows only move by a shuffle; no table is gathered on the driver.
    """
    n_shard = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // SHARD_TILE))

    def rows(table: DataFrame, shard: Column, asks: int) -> DataFrame:
        kept = table.select(F.col("vec_id").cast("long"), F.col("embedding").alias("v")).where("size(v) > 0")
        return kept.select(shard.alias("shard"), F.size("v").alias("dim"), F.lit(asks).alias("asks"), "vec_id", "v")

    own_shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shard)).cast("int")
    met = rows(vectors, own_shard, 0).union(rows(queries, F.explode(F.sequence(F.lit(0), F.lit(n_shard - 1))), 1))
    met = met.repartition(n_shard, "shard").sortWithinPartitions("shard", "dim", "asks", "vec_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, []
        for batch in batches:
            for (shard, dim, asks), part in runs(batch, 3):
                ids, v = part.column(3).to_numpy(), part.column(4).flatten().to_numpy().reshape(-1, dim)
                if not asks:
                    if tile != (shard, dim):
                        tile, held = (shard, dim), []
                    held.append((ids, v))
                elif tile == (shard, dim):
                    held = [tuple(np.concatenate(x) for x in zip(*held))] if len(held) > 1 else held
                    for at in range(0, len(ids), QUERY_TILE):
                        yield from best_in_shard(shard, ids[at : at + QUERY_TILE], v[at : at + QUERY_TILE], *held[0], k)

    return merged(met.mapInArrow(run, "query_id long, shard long, vec_id long, score long"), n_shard, k)
