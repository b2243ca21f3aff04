"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams (one to three characters, word
boundaries included) in order of frequency over all training texts. A text is compared by how far
each of its own most frequent n-grams lies from its place in the profile; an n-gram that the
profile lacks counts as the longest possible way off. The nearest profile names the language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.llm.store import read_documents
from meterloom.llm.words import slices

PROFILE = 400
UNKNOWN = "und"
CODE_BITS = 12
COUNT_SLICE = 1 << 20


def _letter_codes() -> np.ndarray:
    """Per character a code: 1 for anything but a letter, else from 2 up.

    The first 2,048 characters (Latin, Greek, Cyrillic, ...) have codes of their own.
    """
    codes = np.ones(sys.maxunicode + 1, np.uint64)
    letters = np.array([chr(c).isalpha() for c in range(len(codes))])
    at = np.flatnonzero(letters)
    codes[at] = np.where(at < 2048, at + 2, 2050 + at % 2046)
    return codes


CODES = _letter_codes()


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, count) sorted by text and n-gram, and which texts have a letter."""
    texts = pc.utf8_lower(texts)
    size = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    joined = "\n".join(texts.to_pylist()) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = CODES[points]
    text = np.repeat(np.arange(len(size), dtype=np.uint64), size) << np.uint64(3 * CODE_BITS)
    keep = np.ones(len(codes), bool)  # one boundary between words, whatever stands there
    keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1)
    codes, text = codes[keep], text[keep]
    bits = np.uint64(CODE_BITS)
    grams = [text[codes != 1] | codes[codes != 1]]
    for n in (2, 3):
        run = codes[:len(codes) - n + 1].copy()
        for k in range(1, n):
            run = run << bits | codes[k:len(codes) - n + 1 + k]
        same = text[n - 1:] == text[:len(text) - n + 1]
        grams.append((text[n - 1:] | run)[same])
    keys = np.sort(np.concatenate(grams))
    at = np.flatnonzero(np.diff(keys, prepend=np.uint64(2**64 - 1)) != 0)
    count = np.diff(at, append=len(keys))
    keys = keys[at]
    row = (keys >> np.uint64(3 * CODE_BITS)).astype(np.int64)
    gram = keys & np.uint64((1 << 3 * CODE_BITS) - 1)
    lettered = np.zeros(len(size), bool)
    lettered[row[(gram > 1) & (gram < 1 << CODE_BITS)]] = True
    return row, gram, count, lettered


def top_ngrams(row: np.ndarray, gram: np.ndarray, count: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, rank) of each text's most frequent n-grams; ties in n-gram order."""
    order = np.argsort((row << 32) + (2**31 - count), kind="stable")
    row, gram = row[order], gram[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    near = rank < most
    return row[near], gram[near], rank[near]


def learn_profiles(docs: DataFrame, most: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, counted over every text with a `lang`."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches, COUNT_SLICE):
            row, gram, count, _ = count_ngrams(batch["text"])
            langs = batch["lang"].dictionary_encode()
            lang = langs.indices.to_numpy()[row]
            for k, name in enumerate(langs.dictionary.to_pylist()):
                old = totals.get(name, (np.zeros(0, np.uint64), np.zeros(0)))
                grams, at = np.unique(np.concatenate([old[0], gram[lang == k]]), return_inverse=True)
                totals[name] = grams, np.bincount(at, np.concatenate([old[1], count[lang == k]]), minlength=len(grams))
        for name, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})

    counts = (docs.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(tally, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= most).orderBy("lang", "place").toPandas()
    return {lang: rows["gram"].to_numpy(np.uint64) for lang, rows in top.groupby("lang")}


def distances(row, gram, rank, texts: int, profile: np.ndarray, most: int) -> np.ndarray:
    """Per text the mean way off, as a share of the longest possible one."""
    order = np.argsort(profile)
    at = np.minimum(np.searchsorted(profile[order], gram), len(profile) - 1)
    off = np.where(profile[order][at] == gram, np.minimum(np.abs(order[at] - rank), most), most)
    return np.bincount(row, off, minlength=texts) / np.maximum(np.bincount(row, minlength=texts), 1) / most


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], most: int = PROFILE) -> DataFrame:
    """Per document: doc_id, lang_pred, score.

    The score is the lead of the nearest profile over the next one, from 0 to 1. Texts that are
    null, empty or without a letter, and all texts if no profile was learned, get `und` and 0.
    Ties go to the first language by name. Repeated rows get equal results.
    """
    names = sorted(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, COUNT_SLICE):
            row, gram, count, lettered = count_ngrams(batch["text"])
            ranked = top_ngrams(row, gram, count, most)
            way = np.column_stack([distances(*ranked, batch.num_rows, profiles[x], most) for x in names] + [np.ones(batch.num_rows)])
            best = np.argmin(way[:, :-1], axis=1) if names else np.zeros(batch.num_rows, int)
            near = np.sort(way, axis=1)
            known = lettered & bool(names)
            lead = (near[:, 1] - near[:, 0]) / np.maximum(near[:, 1], 1e-12) if names else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()),
                "score": np.where(known, lead, 0.0)})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole `documents` table; every fourth document by checksum is held out."""
    docs = read_documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    return identify(docs, learn_profiles(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
