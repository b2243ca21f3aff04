"""Find benchmark passages in documents, edited copies included.

Texts are compared as words, without case and marks at word ends. A passage counts as found where
a stretch of a document is within `MAX_EDITS` edits per item word. Item-sized windows are embedded
by random walks that turn edit distance into Hamming distance (each step copies the current word
and moves on or stays by a random bit of word and step); a few sampled positions of each walk form
a hash key, and as many walks are taken as simulated edits of the items need to be found with the
target recall. Windows that share a key with an item are verified by their exact edit distance.

Windows are laid only where they can match: an item cut into one piece more than the edits
allowed keeps at least one piece unchanged, so a document without any piece has no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.store import read_documents
from meterloom.llm.words import Words, hash_strings, mix, slices, split

MAX_EDITS = 0.2
RECALL = 0.99
SAMPLED = 2
# Walks are sampled at up to this many steps per item word. They move on every second step, so they are
# then still inside the item; behind it, all items of one length would look alike.
STEPS_PER_WORD = 1.5
BLOCK_CHARS = 8 << 20
MARKS = ".,;:!?\"'()[]*-"
HITS = "doc_id long, item_id long, word_position long, edits int, similarity double"


def _symbols(words: Words) -> np.ndarray:
    return hash_strings(pc.utf8_trim(pc.utf8_lower(words.vocabulary), MARKS))[words.codes]


def _pieces(symbols: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words."""
    out = np.zeros(max(0, len(symbols) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x100000001B3) + symbols[k:k + len(out)]
    return out


def _windows(symbols: np.ndarray, start: np.ndarray, length: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of words from `start`, zero after `length` words and from `end` on."""
    at = np.arange(int(length.max(initial=0)) + 1)
    index = start[:, None] + at
    inside = (at < length[:, None]) & (index < end[:, None])
    return np.where(inside, symbols[np.minimum(index, len(symbols) - 1)], np.uint64(0))


def walk_keys(windows: np.ndarray, length: np.ndarray, walks: int) -> np.ndarray:
    """Per window and random walk, a hash of the words at the walk's sampled steps."""
    number = np.arange(walks, dtype=np.uint64)
    seeds = mix(number + np.uint64(11))
    draw = [(mix(seeds + np.uint64(k + 1)) >> np.uint64(11)).astype(np.float64) / 2.0**53 for k in range(SAMPLED)]
    steps = [(length[:, None] * STEPS_PER_WORD * x).astype(np.int64) for x in draw]
    row = np.arange(len(windows))[:, None]
    at = np.zeros((len(windows), walks), np.int64)
    keys = np.zeros(at.shape, np.uint64) + length[:, None].astype(np.uint64)
    for step in range(int(max((x.max(initial=0) for x in steps), default=0)) + 1):
        word = windows[row, np.minimum(at, windows.shape[1] - 1)]
        for k, sampled in enumerate(steps):
            now = sampled == step
            keys[now] += mix(word[now] + np.uint64(k + 1))
        at += (mix(word ^ (seeds + np.uint64(step))) & np.uint64(1)).astype(np.int64)
    return mix(keys ^ seeds)


def edit_distances(items: np.ndarray, length: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Row by row, the fewest word edits that turn the item into a text starting with the row."""
    column = np.arange(texts.shape[1] + 1)
    cost = np.tile(column, (len(items), 1))
    out = np.where(length == 0, 0, np.iinfo(np.int64).max)
    for i in range(int(length.max(initial=0))):
        change = cost[:, :-1] + (texts != items[:, i:i + 1])
        best = np.minimum(change, cost[:, 1:] + 1)
        best = np.concatenate([np.full((len(items), 1), i + 1), best], axis=1)
        cost = np.minimum.accumulate(best - column, axis=1) + column  # insertions run along the row
        out = np.where(length == i + 1, cost.min(axis=1), out)
    return out


class ItemIndex:
    """Items, their unchangeable pieces and the keys of their random walks."""

    def __init__(self, ids: list[int], texts: list[str], recall: float = RECALL):
        words = split(pa.array(texts, pa.large_string()), lower=False)
        self.ids, self.symbols = np.array(ids, np.int64), _symbols(words)
        self.start, self.length = words.offsets[:-1], np.diff(words.offsets)
        self.edits = (self.length * MAX_EDITS).astype(np.int64)
        size = self.length // (self.edits + 1)
        self.pieces = {}
        for q in np.unique(size[size > 0]):
            found = [(i, k * q) for i in np.flatnonzero(size == q) for k in range(self.edits[i] + 1)]
            item, offset = np.array(found).T
            piece = _pieces(self.symbols, q)[self.start[item] + offset]
            order = np.argsort(piece)
            maybe = np.zeros(1 << 20, bool)  # rules out nearly all other runs of words at once
            maybe[piece & np.uint64(len(maybe) - 1)] = True
            self.pieces[int(q)] = piece[order], item[order], offset[order], maybe
        self.windows = _windows(self.symbols, self.start, self.length, words.offsets[1:]) if len(self.symbols) else np.zeros((len(ids), 1), np.uint64)
        self.walks = self._walks(recall)
        keys = walk_keys(self.windows, self.length, self.walks)
        self.keys = np.sort(keys.ravel())
        self.key_item = np.repeat(np.arange(len(ids)), self.walks)[np.argsort(keys.ravel())]

    def _walks(self, recall: float, trials: int = 400) -> int:
        """Enough walks to find items after as many random edits as are allowed."""
        random, some = np.random.default_rng(7), np.flatnonzero(self.length > 0)
        if not len(some):
            return 1
        item, edited = random.choice(some, trials), []
        for i in item:
            text = list(self.windows[i, :self.length[i]])
            for _ in range(self.edits[i]):
                at, kind = random.integers(len(text)), random.integers(3)
                text[at:at + int(kind != 0)] = [np.uint64(random.integers(1, 2**62))][:int(kind != 2)]
            edited.append((text + [np.uint64(0)] * self.length[i])[:self.length[i]] + [np.uint64(0)] * (self.windows.shape[1] - self.length[i]))
        edited, walks = np.array(edited, np.uint64), 8
        while True:
            same = walk_keys(edited, self.length[item], walks) == walk_keys(self.windows[item], self.length[item], walks)
            if same.any(axis=1).mean() >= recall:
                return int(np.argmax(np.maximum.accumulate(same, axis=1).mean(axis=0) >= recall)) + 1
            walks *= 2

    def candidates(self, words: Words, symbols: np.ndarray):
        """(item, window start) wherever a document holds an unchanged piece of the item."""
        found = [np.zeros((0, 2), np.int64)]
        for q, (piece, item, offset, maybe) in self.pieces.items():
            here = _pieces(symbols, q)
            at = np.flatnonzero(maybe[here & np.uint64(len(maybe) - 1)])
            first, last = np.searchsorted(piece, here[at]), np.searchsorted(piece, here[at], "right")
            entry = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange((last - first).sum())
            begin = np.repeat(at, last - first) - offset[entry]
            found.append(np.column_stack([item[entry], begin]))
        found = np.unique(np.concatenate(found), axis=0)
        reach = self.edits[found[:, 0]]  # words left out or put in before the piece move the start
        shift = np.arange(-reach.max(initial=0), reach.max(initial=0) + 1)
        near = np.abs(shift) <= reach[:, None]
        item, begin = np.broadcast_to(found[:, :1], near.shape)[near], (found[:, 1:] + shift)[near]
        ok = (begin >= 0) & (begin < len(symbols))
        found = np.unique(np.column_stack([item[ok], begin[ok]]), axis=0)
        return found[:, 0], found[:, 1]

    def search(self, words: Words) -> dict[str, np.ndarray]:
        """The closest match of each item in each text."""
        symbols, rows = _symbols(words), [np.zeros((0, 4), np.int64)]
        item, begin = self.candidates(words, symbols)
        for cut in range(0, len(item), 20_000):
            piece, at = item[cut:cut + 20_000], begin[cut:cut + 20_000]
            text = np.searchsorted(words.offsets, at, "right") - 1
            end = words.offsets[text + 1]
            keys = walk_keys(_windows(symbols, at, self.length[piece], end), self.length[piece], self.walks)
            first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            row, walk = np.nonzero(last > first)
            count = (last - first)[row, walk]
            entry = np.repeat(first[row, walk] - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs = np.unique(np.column_stack([np.repeat(row, count), self.key_item[entry]]), axis=0)
            if not len(pairs):
                continue
            row, hit = pairs.T
            edits = edit_distances(self.windows[hit], self.length[hit],
                                   _windows(symbols, at[row], self.length[hit] + self.edits[hit], end[row]))
            ok = edits <= self.edits[hit]
            rows.append(np.column_stack([text[row], hit, edits, at[row] - words.offsets[text[row]]])[ok])
        rows = np.concatenate(rows)
        rows = rows[np.lexsort(rows.T[::-1])]
        rows = rows[np.unique(rows[:, :2], axis=0, return_index=True)[1]]
        return {"text": rows[:, 0], "item": rows[:, 1], "edits": rows[:, 2], "position": rows[:, 3]}


def _indexes(benchmark: DataFrame, recall: float) -> Iterator[ItemIndex]:
    """Search indexes over blocks of about 8 MB of distinct items."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("length(text) > 0")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows], recall)


def find_passages(docs: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, word_position, edits, similarity.

    One row per document and item, at the closest match. Items with null or empty text match
    nothing, nor do null or empty documents; a repeated document row is reported like the first,
    repeated items count once. Items are taken in blocks of about 8 MB of text, each sent to all
    tasks and searched in one pass over the documents.
    """

    def find(index: ItemIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = index.search(split(batch["text"], lower=False))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(found["text"])), "item_id": index.ids[found["item"]],
                    "word_position": found["position"], "edits": found["edits"].astype(np.int32),
                    "similarity": 1 - found["edits"] / np.maximum(index.length[found["item"]], 1)})

        return docs.select("doc_id", "text").mapInArrow(search, HITS)

    return reduce(DataFrame.union, map(find, _indexes(benchmark, recall)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """The rows of `docs`, unchanged, whose text holds no benchmark item."""

    def clean(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                free = [np.zeros(0, bool)]
                for part in slices([batch.select(["text"])]):
                    free.append(np.ones(part.num_rows, bool))
                    free[-1][index.search(split(part["text"], lower=False))["text"]] = False
                yield batch.filter(pa.array(np.concatenate(free)))

        return docs.mapInArrow(choose, docs.schema)

    return reduce(clean, _indexes(benchmark, recall), docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the `benchmark` table found in the whole `documents` table."""
    return find_passages(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
