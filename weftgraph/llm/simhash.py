"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every pair of fingerprints that differ in few bits agrees in whole blocks of bits, so the index's
top nodes are patterns under masks of blocks; Spark shuffles the fingerprints to those nodes. The
masks widen with the number of fingerprints, so that nodes keep their size. Inside a node they are sorted by Gray rank, runs of neighbours share longer masked patterns, and
whole runs are skipped once their shared bits differ too much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.components import components, smallest_labels
from weftgraph.session import cut_lineage

SEED = 42
#: Fingerprints of one node that one task compares; larger nodes are cut into parts that meet in pairs.
PART = 1024
#: Fingerprints of one node, roughly.
NODE = 512
FAN_OUT = 8


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    from xxhash import xxh64_digest

    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    spans = zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.frombuffer(b"".join([xxh64_digest(line[a:b], SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)], axis=1)
        whole = len(bits) // 255 * 255  # a byte holds the sum of 255 bits
        counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(key, doc_id, fingerprint) for every row of ``docs`` (key, doc_id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), words) for t in batch.column(2)], pa.int64())
            columns = [batch.column(0), batch.column(1), found]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "fingerprint"])

    docs = docs.select("key", F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "key long, doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_search(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of Gray-ordered codes that differ in at most ``max_bits`` bits."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        pattern, mask = levels[-1]
        first = np.arange(0, len(pattern), FAN_OUT)
        same = np.bitwise_and.reduceat(mask, first)
        same &= ~(np.bitwise_or.reduceat(pattern, first) ^ np.bitwise_and.reduceat(pattern, first))
        levels.append((pattern[first] & same, same))
    i, j = np.triu_indices(len(levels[-1][0]))
    for depth, (pattern, mask) in reversed(list(enumerate(levels))):
        near = np.bitwise_count((pattern[i] ^ pattern[j]) & mask[i] & mask[j]) <= max_bits
        i, j = i[near], j[near]
        if depth:
            below, step = len(levels[depth - 1][0]), np.arange(FAN_OUT)
            i, j = np.broadcast_arrays(i[:, None, None] * FAN_OUT + step[:, None], j[:, None, None] * FAN_OUT + step)
            inside = (i <= j) & (j < below)
            i, j = i[inside], j[inside]
    return i[i < j], j[i < j]


def _linked(node: np.ndarray, code: np.ndarray, doc: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc, smallest doc of its chain) for the fingerprints of whole nodes that link inside them."""
    order = np.lexsort((gray_rank(code), node))
    node, code, doc = node[order], code[order], doc[order]
    first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    size = np.diff(np.append(first, len(node)))
    low = doc.copy()
    for at, n in zip(first[size > 1], size[size > 1]):
        i, j = index_search(code[at : at + n], max_bits)
        if len(i):
            label, docs = smallest_labels(n, i, j), doc[at : at + n]
            np.minimum.at(low, at + label, docs)
            low[at : at + n] = low[at + label]
    return doc[doc != low], low[doc != low]


def node_masks(n: int, max_bits: int) -> list[int]:
    """Masks with about NODE of ``n`` codes for each pattern; codes within ``max_bits`` bits agree under one of them.

    Cut into max_bits + m blocks, two such codes agree in m of them at least.
    """
    bits = max(0, n // NODE).bit_length()
    m = 1
    while m * (64 // (max_bits + m)) < bits:
        m += 1
    if not bits:
        return [0]
    blocks = [((1 << -(-bits // m)) - 1) << (64 // (max_bits + m) * i) for i in range(max_bits + m)]
    return [sum(chosen) for chosen in combinations(blocks, m)]


def links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all distinct ``codes`` (fingerprint, doc_id) within ``max_bits`` bits.

    Two near fingerprints meet at the node of one of the ``node_masks`` at least. A chain of links inside a node comes
    back as one link for each member. A node with more than PART members is dealt out: its parts
    meet in pairs, each pair in a task of its own.
    """
    masks = node_masks(codes.count(), max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    entries = codes.select("fingerprint", "doc_id", F.explode(nodes).alias("node"))
    large = entries.groupBy("node").count().where(F.col("count") > PART)
    large = cut_lineage(large.select("node", F.ceil(F.col("count") / PART).cast("int").alias("parts")), "nodes")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.xxhash64("node", F.least(j, part), F.greatest(j, part))
    )
    met = F.when(F.col("parts").isNull(), F.array("node")).otherwise(met)
    entries = entries.join(large, "node", "left").select(F.explode(met).alias("node"), "fingerprint", "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros((3, 0), np.int64)]

        def search(rows: np.ndarray) -> pa.RecordBatch:
            pair = _linked(rows[0], rows[1].view(np.uint64), rows[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in pair], ["a", "b"])

        for batch in batches:  # sorted by node: all but the last node of the rows so far are whole
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            if sum(x.shape[1] for x in held) >= 200_000 and held[-1][0, 0] != held[-1][0, -1]:
                rows = np.concatenate(held, axis=1)
                whole = np.searchsorted(rows[0], rows[0, -1])
                held = [rows[:, whole:]]
                yield search(np.ascontiguousarray(rows[:, :whole]))
        rows = np.concatenate(held, axis=1)
        if rows.shape[1]:
            yield search(np.ascontiguousarray(rows))

    dealt = entries.repartition("node").sortWithinPartitions("node")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _groups(codes: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, first) of all ``codes`` (key, doc_id, fingerprint).

    ``component`` is the smallest key reachable over links, ``first`` the component's row with the
    smallest doc_id, as (no_id, doc_id, key); rows without a doc_id come last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    distinct = codes.groupBy("fingerprint").agg(F.min("key").alias("key"), F.min(row).alias("first"))
    distinct = cut_lineage(distinct, "codes")
    found = components(links(distinct.select("fingerprint", F.col("key").alias("doc_id")), max_bits))
    labelled = distinct.join(found, distinct.key == found.node, "left").select(
        "fingerprint", F.coalesce("component", "key").alias("component"), "first"
    )
    labelled = cut_lineage(labelled, "labelled")
    first = cut_lineage(labelled.groupBy("component").agg(F.min("first").alias("first")), "first")
    return labelled.drop("first").join(first, "component")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is a signed 64-bit integer. Documents link if their fingerprints differ in at
    most ``max_bits`` bits; ``component_id`` is the smallest doc_id reachable over links. Null and
    empty texts have fingerprint 0 and link like any other. Rows that repeat a doc_id each get a
    row, as do rows without one; a group of only such rows has no component_id. Other columns are
    ignored; an empty table gives an empty result.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text")
    codes = cut_lineage(fingerprints(keyed, words), "fingerprints")
    classes = _groups(codes, max_bits).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return codes.join(cut_lineage(classes, "classes"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by a key of their own, so texts that share a doc_id, or have none, all count.
    """
    keyed = cut_lineage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")
    codes = cut_lineage(fingerprints(keyed.select("key", "row.doc_id", "row.text"), words), "fingerprints")
    kept = cut_lineage(_groups(codes, max_bits).select("first.key").distinct(), "kept")
    return keyed.join(kept, "key", "left_semi").select("row.*")
