"""Arrow helpers that split many texts into words at once.

A word is a run of characters other than ASCII white space. Work is done per distinct word of a
slice of texts where possible; slices are bounded in bytes, so memory stays level however long
or many the texts of a partition are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20
SLICE_ROWS = 1 << 16
NOTHING = pa.array([], pa.large_string())


@dataclass
class Words:
    """Words of several texts: text i has codes[offsets[i]:offsets[i + 1]] into `vocabulary`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per vocabulary entry, the same in every process."""
        return hash_strings(self.vocabulary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    if len(strings) == 0:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a fixed bijection with well-spread bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def as_texts(column: pa.Array) -> pa.Array:
    """The column's texts in memory of their own; null becomes empty.

    Joining with nothing makes the copy: string functions misread slices that were only widened.
    """
    return pc.fill_null(pa.concat_arrays([column.cast(pa.large_string()), NOTHING]), "")


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their `text` column (null becomes empty) holds about `limit` bytes
    and at most 65,536 rows."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        at = batch.schema.get_field_index("text")
        size = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(size) // limit + np.arange(len(size)) // SLICE_ROWS
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(a, b - a)
            yield part.set_column(at, pa.field("text", pa.large_string()), as_texts(part.column(at)))


def split(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts at ASCII white space; `lower` folds A-Z first."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # splitting leaves an empty word at either end of some texts
        real = codes != empty
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(codes, offsets, encoded.dictionary)
