"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces of one length need the same of each, so the packing is found for the counts by
length, whose number is bounded by the sequence length, and then dealt out to all pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.llm.subword import byte_encoder, groups
from weftgraph.session import cut_lineage

PIECE = "doc_id long, piece int, start long, length long, ids binary, part int, place long"
#: Weights of free tokens, documents and attention cost (as shares of a whole sequence) in the norm.
WEIGHTS = (1.0, 1e-3, 1e-3)


def best_fit(
    counts: dict[int, int], capacity: Sequence[int], weights: Sequence[float] = WEIGHTS
) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` (length to number of pieces) into few sequences.

    ``capacity``: tokens, documents and attention cost of a sequence. Longest pieces first, each to
    the open sequence that can hold it under all three capacities and has the smallest weighted
    residual norm afterwards; a new sequence only if none can. Equal sequences are handled together.
    Returns rows (length, rank, n, sequence, offset): the ``n`` pieces of this length from number
    ``rank`` on go to the sequences from ``sequence`` on, one to each, at ``offset``.
    """
    whole, weight = np.array(capacity, float), np.array(weights, float)
    free, size, first = np.zeros((0, 3)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, rank, left = np.array([length, 1, length * length], float), 0, counts[length]
        if (need > whole).any():
            raise ValueError(f"a piece of {length} tokens exceeds a whole sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                norm = (weight * ((free[fits] - need) / whole) ** 2).sum(axis=1)
                k = fits[norm.argmin()]
            else:  # new sequences, as many as these pieces fill
                each = int((whole // need).min())
                k, n = len(size), -(-left // each)
                free, size, first = np.vstack((free, whole)), np.append(size, n), np.append(first, sequences)
                sequences += n
            n = int(min(left, size[k]))
            rows.append((length, rank, n, int(first[k]), int(whole[0] - free[k, 0])))
            if n < size[k]:  # the others of this kind stay as they are
                free, size, first = np.vstack((free, free[k])), np.append(size, size[k] - n), np.append(first, first[k] + n)
                size[k] = n
            free[k] -= need
            rank, left = rank + n, left - n
        open_ = free[:, :2].min(axis=1) >= 1
        free, size, first = free[open_], size[open_], first[open_]
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text), written once to the checkpoint folder.

    Columns: doc_id, piece (from 0), start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit), and part and place, which number the pieces of each length.
    ``end_id`` follows each document; a null or empty text has only that. Documents longer than
    ``length`` are cut into whole sequences, with the remainder as first piece.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = byte_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        names = [x.split()[0] for x in PIECE.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for a, b in groups(batch.column("text"), 1_000_000):
                rows, texts = [], [t or "" for t in batch.column("text").slice(a, b - a).to_pylist()]
                for doc_id, ids in zip(doc_ids[a:b], encoder.encode(texts)):
                    raw, n = ids.tobytes() + end_id.to_bytes(4, "little"), len(ids) + 1
                    cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                    for piece, (x, y) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, x, y - x, raw[4 * x : 4 * y], part, seen[y - x]))
                        seen[y - x] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return cut_lineage(rows.mapInArrow(run, PIECE), "pieces")


def place_pieces(
    pieces: DataFrame, length: int = 1024, max_docs: int | None = None, max_attention: int | None = None
) -> DataFrame:
    """``pieces`` with their sequence_id and offset instead of part and place.

    Needs the columns length, part and place of ``token_pieces``; any others are kept. Without
    ``max_docs`` and ``max_attention`` only the tokens bound a sequence. Only counts by length,
    at most ``length`` rows, reach the driver. An empty table gives an empty result.
    """
    counts = cut_lineage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(best_fit(by_length, (length, max_docs or length, max_attention or length * length)), np.int64)
    plan = plan.reshape(-1, 5)[np.lexsort((plan.reshape(-1, 5)[:, 1], plan.reshape(-1, 5)[:, 0]))]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(piece_length, rank):
        import pandas as pd

        of, at = piece_length.to_numpy(), rank.to_numpy()
        key = np.array([(plan[:, 0] << 44) + plan[:, 1]])[0]
        row = plan[np.searchsorted(key, (of << 44) + at, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + at - row[:, 1], "offset": row[:, 4]})

    found = pieces.join(cut_lineage(ranks, "ranks"), ["length", "part"])
    found = found.withColumn("_place", placed("length", F.col("before") + F.col("place")))
    kept = [c for c in pieces.columns if c not in ("part", "place")]
    return found.select(*kept, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the ids of each sequence, from pieces with their places."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda ids, x: F.concat(ids, x["ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))
