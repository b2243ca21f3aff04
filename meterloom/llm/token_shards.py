"""Token ids in wavelet-matrix shards: compressed, yet open to access, counting and search.

A shard stores the bits of its tokens plane by plane, highest bit first; before the next plane all
tokens with a 0 bit move ahead of those with a 1 bit. With ones counted per block of a plane, any
token can be read, any id counted up to a position and its k-th occurrence found in one step per
plane, without decoding the rest. Shards are rows of a Parquet table, in ascending document order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.store import read_documents
from meterloom.llm.tokens import encoder, read_tokenizer, tokenizer_path
from meterloom.llm.words import slices
from meterloom.session import scratch_path

END_ID = 1
SHARD_TOKENS = 1 << 20
BLOCK = 512  # bits between two stored counts of ones
SHARD_COLUMNS = "task int, start long, tokens long, doc_ids array<long>, doc_ends array<long>, planes array<binary>, ranks array<binary>"


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], ranks: list[np.ndarray], size: int):
        """`planes` hold packed bits, `ranks` the ones before each block of a plane."""
        self.planes, self.ranks, self.size = planes, ranks, size
        self.zeros = [size - self._ones(k, size) for k in range(len(planes))]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        planes, ranks = [], []
        bits = max(1, int(tokens.max(initial=0)).bit_length())
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            one = (tokens >> level & 1).astype(bool)
            planes.append(np.packbits(one, bitorder="little"))
            padded = np.zeros(-(-len(one) // BLOCK) * BLOCK // 8, np.uint8)
            padded[:len(planes[-1])] = planes[-1]
            full = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            ranks.append(np.concatenate([[0], np.cumsum(full)]).astype(np.uint32))
            tokens = np.concatenate([tokens[~one], tokens[one]])
        return cls(planes, ranks, len(tokens))

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the plane's first `end` bits."""
        block = end // BLOCK
        rest = self.planes[plane][block * BLOCK // 8:(end + 7) // 8]
        return int(self.ranks[plane][block]) + int(np.unpackbits(rest, count=end - block * BLOCK, bitorder="little").sum())

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane][at // 8]) >> at % 8 & 1

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for k in range(len(self.planes)):
            bit, ones = self._bit(k, at), self._ones(k, at)
            token, at = token << 1 | bit, self.zeros[k] + ones if bit else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of `token` before `end` lie after the last plane."""
        first = 0
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            a, b = self._ones(k, first), self._ones(k, end)
            one = token >> len(self.planes) - 1 - k & 1
            first, end = (self.zeros[k] + a, self.zeros[k] + b) if one else (first - a, end - b)
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position `end` (by default all)."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def locate(self, token: int, number: int) -> int:
        """The position of the token's occurrence `number`, from 0; -1 if there are fewer."""
        first, last = self._range(token, self.size)
        if not 0 <= number < last - first:
            return -1
        at = first + number
        for k in reversed(range(len(self.planes))):
            one = token >> len(self.planes) - 1 - k & 1
            at = self._select(k, one, at - self.zeros[k] if one else at)
        return at

    def _select(self, plane: int, bit: int, number: int) -> int:
        """The position of a plane's 0 or 1 bit `number`."""
        before = self.ranks[plane].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.size) - before
        block = int(np.searchsorted(before, number, "right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[number - before[block]])

    def decode(self) -> np.ndarray:
        """All tokens, from the last plane back to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        tokens = np.zeros(self.size, kind)
        for k in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[k], count=self.size, bitorder="little").astype(bool)
            before = np.empty_like(tokens)
            before[~one] = tokens[:self.zeros[k]]
            before[one] = tokens[self.zeros[k]:] | kind(1 << len(self.planes) - 1 - k)
            tokens = before
        return tokens


def shard_row(task: int, start: int, doc_ids: list, ends: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(tokens)
    return pa.RecordBatch.from_arrays(
        [pa.array([task], pa.int32()), pa.array([start], pa.int64()), pa.array([len(tokens)], pa.int64()),
         pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
         pa.array([[x.tobytes() for x in matrix.planes]], pa.list_(pa.binary())),
         pa.array([[x.tobytes() for x in matrix.ranks]], pa.list_(pa.binary()))],
        names=["task", "start", "tokens", "doc_ids", "doc_ends", "planes", "ranks"])


def open_shard(row: dict) -> WaveletMatrix:
    """The matrix of one row of the shard table."""
    return WaveletMatrix([np.frombuffer(x, np.uint8) for x in row["planes"]],
                         [np.frombuffer(x, np.uint32) for x in row["ranks"]], row["tokens"])


def write_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Write all documents' tokens, each ended by `end_id`, as shards in ascending doc_id order.

    `start` counts the task's tokens before a shard. A shard takes whole documents until it has about a million tokens. Null and empty texts have
    the end token alone; rows without a doc_id come first; repeated rows are written each time.
    """
    definition = read_tokenizer(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, start, size = TaskContext.get().partitionId(), 0, 0
        parts: list[np.ndarray] = []
        doc_ids, ends = [], []
        for batch in slices(batches, 2 << 20):
            ids, offsets = encoder(definition).encode(batch["text"], end_id)
            parts.append(ids)
            doc_ids += batch["doc_id"].to_pylist()
            ends.append(offsets[1:] + size)
            size += len(ids)
            if size >= SHARD_TOKENS:
                yield shard_row(task, start, doc_ids, np.concatenate(ends), np.concatenate(parts))
                start, size, parts, doc_ids, ends = start + size, 0, [], [], []
        if size:
            yield shard_row(task, start, doc_ids, np.concatenate(ends), np.concatenate(parts))

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SHARD_COLUMNS).write.option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards: doc_id, start (ids of all documents before it), ids.

    `ids` are little-endian unsigned 32-bit integers. An empty shard table gives no rows.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    before, total = {}, 0
    # one small row per writing task
    for task, tokens in sorted(tuple(r) for r in shards.groupBy("task").agg(F.sum("tokens")).collect()):
        before[task], total = total, total + tokens
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                tokens, ends = open_shard(row).decode(), np.array(row["doc_ends"], np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                data = pa.py_buffer(tokens.astype("<u4", copy=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + before[row["task"]] + row["start"]),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((np.append(begins, ends[-1]) * 4).astype(np.int32)), data])],
                    names=["doc_id", "start", "ids"])

    return shards.mapInArrow(decode, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the whole `documents` table into shards, then report what they hold per document."""
    path = scratch_path(spark, "token-shards")
    write_shards(read_documents(spark, folder), tokenizer_path(), path)
    return read_shards(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
