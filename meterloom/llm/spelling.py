"""Groups of spelling variants: words that differ from a much commoner word by one letter.

Words are compared through bit sets: for every position and letter, the set of words that have that
letter there. A word walks along these sets once, letter by letter, and keeps four sets at the same
time: words equal so far, words with one letter replaced, and words that are one letter ahead or
behind. Only words that share their first or their last half can be one letter apart, so each half
is searched by itself; a half that very many words share is cut into parts that meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.store import keep
from meterloom.llm.words import slices, split

OTHER_CHARACTERS = "[^a-zÀ-ÿ]+"  # after lower-casing A-Z
LEAST_LETTERS, LEAST_COUNT = 5, 3
LEAST_RATIO = 2  # how much commoner than a variant its form must be
BLOCK_LETTERS = 1 << 13  # letters of the words that share one set of bits
PART_WORDS = 1 << 15  # words of one half that meet in one task
TASK_WORDS = 1 << 16


def count_words(docs: DataFrame) -> DataFrame:
    """`word`, `n` of every run of Latin letters with at least five of them, A-Z lower-cased."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(pc.replace_substring_regex(pc.ascii_lower(batch["text"]), OTHER_CHARACTERS, " "), lower=False)
            n = pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)))
            long = pc.greater_equal(pc.utf8_length(words.vocabulary), LEAST_LETTERS)
            found = pa.RecordBatch.from_arrays([words.vocabulary.cast(pa.string()), n], ["word", "n"]).filter(long)
            for at in range(0, found.num_rows, 1 << 14):
                yield found.slice(at, 1 << 14)

    return docs.select("text").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class LetterSets:
    """Bit sets over a list of words, one per position and letter."""

    def __init__(self, words: pa.Array):
        self.size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        letters, codes = np.unique(flat, return_inverse=True)
        self.longest = int(self.size.max(initial=0))
        self.codes = np.full((len(words), self.longest), -1, np.int32)
        self.codes[np.arange(self.longest) < self.size[:, None]] = codes
        self.sets = [self._bits(self.codes[:, i] == np.arange(len(letters))[:, None]) for i in range(self.longest)]
        self.none = np.zeros_like(self._bits(self.size == 0))

    @staticmethod
    def _bits(member: np.ndarray) -> np.ndarray:
        packed = np.packbits(member, axis=-1, bitorder="little")
        spare = -packed.shape[-1] % 8
        return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)]).view(np.uint64)

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """Per letter, the words that have it at the position."""
        return self.sets[position][letters] if 0 <= position < self.longest else self.none

    def one_letter_apart(self, rows: np.ndarray) -> np.ndarray:
        """Per word of `rows`, which have one length, the words that differ from it by exactly one
        inserted, deleted or replaced letter."""
        size = int(self.size[rows[0]])
        equal = np.full((len(rows), len(self.none)), ~np.uint64(0))
        replaced, ahead, behind = (np.zeros_like(equal) for _ in range(3))
        for i in range(size):
            letters = self.codes[rows, i]
            here = self.having(i, letters)
            behind = behind & self.having(i - 1, letters) | equal
            ahead = (ahead | equal) & self.having(i + 1, letters)
            replaced = replaced & here | equal & ~here
            equal = equal & here
        return (replaced & self._bits(self.size == size) | (ahead | equal) & self._bits(self.size == size + 1)
                | behind & self._bits(self.size == size - 1))

    def pairs(self, limit: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
        """(word, word) of all pairs one letter apart, both ways, ascending in each."""
        found = [np.zeros((2, 0), np.int64)]
        step = max(1, limit // len(self.none))
        for size in np.unique(self.size):
            same = np.flatnonzero(self.size == size)
            for at in range(0, len(same), step):
                rows = same[at:at + step]
                near = self.one_letter_apart(rows)
                row, place = np.nonzero(near)
                hit, bit = np.nonzero(np.unpackbits(near[row, place].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                found.append(np.stack([rows[row[hit]], place[hit] * 64 + bit]))
        word, other = np.concatenate(found, axis=1)
        order = np.lexsort((other, word))
        return word[order], other[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in blocks of about as many letters, never cutting a group."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        group = rows["group"].to_numpy()
        ends = np.flatnonzero(np.diff(group) != 0) + 1
        letters = np.concatenate([[0], np.cumsum(rows["size"].to_numpy())])
        begin = 0
        while True:
            full = ends[(ends > begin) & (letters[ends] - letters[begin] >= BLOCK_LETTERS)]
            if not len(full):
                break
            yield rows.slice(begin, full[0] - begin)
            begin = int(full[0])
        rest = rows.slice(begin)
    if rest is not None and rest.num_rows:
        yield rest


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and block: how many words of its group are near, and the commonest of them."""
    for rows in _blocks(batches):
        # by falling count, so that a word's first near word is its commonest one
        rows = rows.take(pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")]))
        words = rows["word"].combine_chunks()
        index = LetterSets(words)
        a, b = index.pairs()
        group, part, size, half, ends, across = (rows[x].to_numpy() for x in ("group", "part", "size", "half", "by_end", "across"))
        # each pair counts once: in the group of its longer word, by its first half if that is equal
        right = (group[a] == group[b]) & (np.maximum(index.size[a], index.size[b]) == size[a]) & ((part[a] != part[b]) == across[a])
        a, b = a[right], b[right]
        check = np.flatnonzero(ends[a])
        same = np.ones(len(check), bool)
        for i in range(int(half.max(initial=0))):
            same &= (i >= half[a[check]]) | (index.codes[a[check], min(i, index.longest - 1)] == index.codes[b[check], min(i, index.longest - 1)])
        once = np.ones(len(a), bool)
        once[check[same]] = False
        a, b = a[once], b[once]
        word, first, count = np.unique(a, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "word": words.take(pa.array(word)), "n_near": count, "form": words.take(pa.array(b[first])),
            "form_n": rows["n"].combine_chunks().take(pa.array(b[first]))})


def near_words(words: DataFrame) -> DataFrame:
    """Per word with any: `word`, `n_near` (words one letter apart), `form` and `form_n` (the commonest
    of them; of equally common ones the first in code-point order). `words` has distinct `word`, and `n`."""
    size = F.length("word")
    halves = []
    for longer in (0, 1):  # the word as the longer and as the shorter one of a pair
        half = F.floor((size + longer) / 2).cast("int")
        ending = F.substring("word", half + 1 - longer, size)
        for by_end, text in ((False, F.substring("word", F.lit(1), half)), (True, ending)):
            halves.append(F.struct((size + longer).alias("size"), half.alias("half"), F.lit(by_end).alias("by_end"), text.alias("shared")))
    rows = words.select("word", "n", F.inline(F.array(*halves)))
    rows = rows.select("word", "n", "size", "half", "by_end", F.xxhash64("size", "by_end", "shared").alias("group"))
    crowded = keep(rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts")).where("parts > 1"), "spelling-crowded")
    rows = rows.join(crowded, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("word", "n", "size", "half", "by_end", "part", (F.col("part") != F.col("other")).alias("across"),
                       F.when(F.col("parts") == 1, F.col("group")).otherwise(
                           F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))).alias("group"))
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, 4 * words.count() // TASK_WORDS)
    found = (rows.repartition(tasks, "group").sortWithinPartitions("size", "group")
             .mapInArrow(_near_words, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("falling"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.falling")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """`word`, `root`: where following `form` ends. Every step doubles the way followed; counts at least
    double from word to form, so a way is short and never returns."""
    ways = keep(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = keep(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        moved = not ways.where("moved").isEmpty()
        ways = ways.select("word", "root")
        if not moved:
            return ways


def spelling_variants(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with the form that each is a variant of.

    Returns one row per distinct word of at least five letters that occurs `least_count` times or
    more: word, form (the commonest word one letter apart, if at least twice as common, else null),
    root (where following forms ends; the word itself without a form), n (occurrences), n_near
    (number of words one letter apart) and form_n (the form's occurrences).

    A word is a longest run of the letters A-Z (lower-cased), a-z and U+00C0 to U+00FF. Null and
    empty texts have no words; repeated rows count again; an empty table gives an empty result.
    """
    words = keep(count_words(docs).where(F.col("n") >= least_count), "spelling-words")
    near = keep(near_words(words), "spelling-near")
    d = words.join(near, "word", "left")
    is_form = F.col("form_n") >= LEAST_RATIO * F.col("n")
    d = keep(d.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
                      F.when(is_form, F.col("form_n")).alias("form_n")), "spelling-forms")
    return d.join(_roots(d.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
