"""Pack tokenised documents into fixed-size training windows with no padding.

Documents arrive one by one. Whole windows are cut from a long document first; the rest goes to
the open window whose fill keeps the sum of squared counts of equally filled windows lowest, as
tracked in an array with one count per fill level. Spreading windows over the levels this way
leaves a fitting gap for nearly every later piece. What is still open at the end of a task is cut
to fill up windows; the last few tokens form sequences whose lengths are powers of two.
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

WINDOW = 4096
END_ID = 2
# a sequence's number is the task's number times this, plus its place in the task
TASK_SEQUENCES = 1 << 36
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens); `closed` collects finished pieces."""

    def __init__(self, window: int = WINDOW, first_sequence: int = 0):
        self.window, self.next = window, first_sequence
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = {}  # fill level -> windows, each a list of pieces
        self.closed: list[tuple] = []

    def _close(self, pieces: list) -> None:
        at = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.closed.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next, at))
            at += len(ids)
        self.next += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self._close([(doc_id, start, ids[start:start + self.window], len(ids))])
        size = len(ids) - whole
        if not size:
            return
        # change of the sum of squares, halved: a window leaves level h and one joins h + size
        change = self.levels[size:] - self.levels[:self.window + 1 - size]
        change[-1] = -self.levels[self.window - size]  # full windows are closed and not counted
        change[0] = self.levels[size] + 1  # a new window leaves no level
        change[1:][self.levels[1:self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        window = []
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append((doc_id, whole, ids[whole:].copy(), len(ids)))
        if level + size == self.window:
            self._close(window)
        else:
            self.open.setdefault(level + size, []).append(window)
            self.levels[level + size] += 1

    def finish(self) -> None:
        """Fill the fullest open windows with pieces of the emptiest, cut where needed."""
        left = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        while left:
            window = left.pop(0)
            space = self.window - sum(len(p[2]) for p in window)
            while space and left:
                doc_id, start, ids, total = left[-1].pop()
                window.append((doc_id, start, ids[:space], total))
                if len(ids) > space:
                    left[-1].append((doc_id, start + space, ids[space:], total))
                space -= len(window[-1][2])
                if not left[-1]:
                    left.pop()
            if not space:
                self._close(window)
                continue
            fill = self.window - space  # the last window: one sequence per binary digit of its fill
            for size in (1 << k for k in reversed(range(fill.bit_length())) if fill >> k & 1):
                part = []
                while size:
                    doc_id, start, ids, total = window.pop(0)
                    part.append((doc_id, start, ids[:size], total))
                    if len(ids) > size:
                        window.insert(0, (doc_id, start + size, ids[size:], total))
                    size -= len(part[-1][2])
                self._close(part)
        self.open, self.levels[:] = {}, 0


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of packed sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    `ids` are little-endian unsigned 32-bit token ids. Every document ends with `end_id`; null and
    empty texts consist of it alone. Each task packs what it reads, so nothing is shuffled; task
    numbers keep sequence ids apart. A row without a doc_id is packed too, with a null id, and
    repeated rows are packed each time.
    """
    definition = read_tokenizer(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() * TASK_SEQUENCES)

        def take() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(packer.closed), 5_000):
                rows = zip(*packer.closed[at:at + 5_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.binary() if k == 3 else pa.int64()) for k, x in enumerate(rows)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            packer.closed = []

        for batch in slices(batches):
            ids, offsets = encoder(definition).encode(batch["text"], end_id)
            for k, doc_id in enumerate(batch["doc_id"].to_pylist()):
                packer.add(doc_id, ids[offsets[k]:offsets[k + 1]])
            yield from take()
        packer.finish()
        yield from take()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def piece_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum in place of its ids."""
    return pack(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The piece table of the whole `documents` table."""
    return piece_table(read_documents(spark, folder), tokenizer_path())
