"""Token ids of many texts, encoded once per distinct word.

Works with tokenizers whose splitting never joins text across white space, so that a text's ids
are the ids of its white-space separated words in a row. Every task keeps the ids of the words it
has met, up to a bounded number.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from meterloom.llm.words import split

CACHED_WORDS = 500_000
CACHED_PIECES = 1 << 16
TOKENIZER_FILE = "word_bpe_49k.json"
# Latin letters, then marks that form one piece of their own
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:*#%$&|]*)")
_loaded: dict[str, "Encoder"] = {}


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_signs() -> dict[int, str]:
    """Byte-level BPE writes bytes as visible characters: printable ones as they are, the rest from 256 up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Encoder:
    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.signs = self.tokenizer.model, _byte_signs()
        self.piece = lru_cache(CACHED_PIECES)(self._piece)
        self.forget()

    def forget(self) -> None:
        """Start with no words known. Word k's ids are flat[first[k]:first[k + 1]]."""
        self.known: dict[str, int] = {}
        self.flat, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the words, after encoding those not met before."""
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        ids = list(map(self.word, words[new].tolist()))
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at[new] = len(self.known) + np.arange(len(new))
        self.known.update(zip(words[new].tolist(), at[new].tolist()))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(size)])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))])
        return at

    def _piece(self, text: str) -> tuple[int, ...]:
        signs = text if text.isascii() else text.encode().decode("latin-1").translate(self.signs)
        return tuple([x.id for x in self.model.tokenize(signs)])

    def word(self, word: str) -> tuple[int, ...]:
        if simple := SIMPLE.fullmatch(word):
            head, marks = simple.groups()
            return self.piece(head.lower()) + (self.piece(marks) if marks else ())
        return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text followed by `end`; and each text's first position."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        words = split(texts)  # the tokenizer folds case as well
        known = self._look_up(words.vocabulary.to_numpy(zero_copy_only=False))
        first, size = self.first[known], self.first[known + 1] - self.first[known]
        length = size[words.codes]
        place = np.concatenate([[0], np.cumsum(length)])
        offsets = place[words.offsets] + np.arange(len(words.offsets))
        out = np.full(offsets[-1], end, np.uint32)
        inside = np.ones(len(out), bool)
        inside[offsets[1:] - 1] = False
        out[inside] = self.flat[np.repeat(first[words.codes] - place[:-1], length) + np.arange(place[-1])]
        return out, offsets


def encoder(definition: str) -> Encoder:
    """The process's encoder for a tokenizer definition."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = Encoder(definition)
    return _loaded[definition]
