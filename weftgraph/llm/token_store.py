"""Token ids of a corpus as compressed shard files, each a wavelet matrix.

A shard keeps the ids of neighbouring documents as bit planes, highest bit first. Every plane is
stored in the order that the planes above it give: ids with a zero bit first, then those with a one.
Bit counts at fixed steps make a token's value, its count before a place and its k-th place a walk
over the planes, so a shard answers such questions without being unpacked into ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.llm.subword import binary_rows, groups, word_encoder

#: A shard is closed once it holds this many tokens, which bounds a task's memory.
SHARD_TOKENS = 2_000_000
#: One file of the store; ``no_id`` has a byte for each document, 1 if its doc_id is null.
SHARD = "shard long, doc_ids binary, no_id binary, lengths binary, n_tokens long, planes binary"


class WaveletMatrix:
    """``n`` integers below 2 ** ``bits``, held as bit planes."""

    def __init__(self, planes: np.ndarray, n: int):
        """planes: one row of packed bits (np.packbits) for each bit, padded to whole 8 bytes."""
        self.planes, self.n = planes, n
        counts = np.bitwise_count(planes.view(np.uint64)).astype(np.int64)
        self.ones = np.concatenate((np.zeros((len(planes), 1), np.int64), counts.cumsum(axis=1)), axis=1)
        self.zeros = n - self.ones[:, -1]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = np.zeros((bits, -(-len(values) // 64) * 8), np.uint8)
        for k in range(bits):
            bit = (values >> (bits - 1 - k)) & 1 == 1
            packed = np.packbits(bit)
            planes[k, : len(packed)] = packed
            values = np.concatenate((values[np.flatnonzero(~bit)], values[np.flatnonzero(bit)]))
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        return self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, n: int) -> WaveletMatrix:
        width = -(-n // 64) * 8
        planes = np.frombuffer(data, np.uint8).reshape(-1, width) if width else np.zeros((0, 0), np.uint8)
        return cls(planes, n)

    def _ones_before(self, k: int, i: int) -> int:
        word, bit = divmod(i, 64)
        rest = int.from_bytes(self.planes[k, word * 8 : word * 8 + 8].tobytes(), "big") >> (64 - bit) if bit else 0
        return int(self.ones[k, word]) + rest.bit_count()

    def access(self, i: int) -> int:
        """The value at place ``i``."""
        value = 0
        for k in range(len(self.planes)):
            one = self._ones_before(k, i)
            bit = self.planes[k, i >> 3] >> (7 - (i & 7)) & 1
            value = value * 2 + int(bit)
            i = int(self.zeros[k]) + one if bit else i - one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before place ``end`` lie below the last plane."""
        start = 0
        for k in range(len(self.planes)):
            a, b = self._ones_before(k, start), self._ones_before(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before place ``end`` (in all places without one)."""
        if value >> len(self.planes):
            return 0
        start, end = self._range(value, self.n if end is None else end)
        return end - start

    def find(self, value: int, k: int) -> int:
        """Place of the occurrence number ``k`` (from 0) of ``value``; -1 if there are fewer."""
        if k >= self.count(value):
            return -1
        i = self._range(value, self.n)[0] + k
        for plane in reversed(range(len(self.planes))):
            one = bool(value >> (len(self.planes) - 1 - plane) & 1)
            want = i - int(self.zeros[plane]) if one else i
            low, high = 0, self.n - 1  # the place whose bit is the one number ``want`` of its kind
            while low < high:
                mid = (low + high) // 2
                ones = self._ones_before(plane, mid + 1)
                if (ones if one else mid + 1 - ones) > want:
                    high = mid
                else:
                    low = mid + 1
            i = low
        return i

    def values(self) -> np.ndarray:
        """All values in order, undoing one plane after the other from the lowest up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for k in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[k], count=self.n).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~bit)] = out[: self.zeros[k]]
            above[np.flatnonzero(bit)] = out[self.zeros[k] :] | kind(1 << (len(self.planes) - 1 - k))
            out = above
        return out


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order as shard files below ``path``.

    ``end_id`` follows every document; a null or empty text has only that. Rows that repeat a
    doc_id are kept, ordered by text; rows without one come first. The rows are sorted across the cluster by doc_id, so shards
    are ranges of doc_id and their numbers ascend with it. Other columns are ignored; an empty
    table gives a store without shards.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        bits = max(len(encoder.pieces) - 1, end_id).bit_length()
        shard, held = TaskContext.get().partitionId() << 32, []

        def close() -> pa.RecordBatch:
            doc_ids, no_id, lengths, ids = (np.concatenate(x) for x in zip(*held))
            row = {
                "shard": shard,
                "doc_ids": doc_ids.astype("<i8").tobytes(),
                "no_id": no_id.tobytes(),
                "lengths": lengths.astype("<i8").tobytes(),
                "n_tokens": len(ids),
                "planes": WaveletMatrix.build(ids, bits).to_bytes(),
            }
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for a, b in groups(batch.column("text")):
                ids, lengths = encoder.encode(batch.column("text").slice(a, b - a))
                ids = np.insert(ids.astype(np.uint16 if bits <= 16 else np.uint32), lengths.cumsum(), end_id)
                doc_id = batch.column("doc_id").slice(a, b - a)
                no_id = doc_id.is_null().to_numpy(zero_copy_only=False)
                held.append((doc_id.fill_null(0).to_numpy(), no_id, lengths + 1, ids))
                if sum(len(x[-1]) for x in held) >= SHARD_TOKENS:
                    yield close()
                    shard, held = shard + 1, []
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = dealt.mapInArrow(run, SHARD)
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a store.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit
    integers. The table of shard starts is broadcast: it has 16 bytes for each SHARD_TOKENS tokens.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, no_id, lengths, n, planes, start = (batch.column(k)[row].as_py() for k in range(1, 7))
                ids = WaveletMatrix.from_bytes(planes, n).values()
                lengths = np.frombuffer(lengths, "<i8")
                begins = lengths.cumsum() - lengths
                doc_ids = pa.array(np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(no_id, bool))
                columns = [doc_ids, pa.array(begins + start), binary_rows(ids, lengths)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return shards.join(F.broadcast(starts), "shard").mapInArrow(run, "doc_id long, start long, ids binary")
