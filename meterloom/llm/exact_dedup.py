"""Exact deduplication of texts against an index of earlier digests.

Earlier distinct digests are kept in a minimal perfect hash index: every digest owns one slot,
which holds the full digest, the id of the document that stays and the number of copies seen.
A new digest is looked up by its slot and compared byte for byte, so a digest that the index has
never seen is recognised as new. The index is split into shards by digest; a shard is built,
searched and updated in one task, and its size does not depend on how often a text repeats,
because copies are counted before they are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.store import keep, read_documents
from meterloom.llm.words import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARD_DIGESTS = 40_000
INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, keep_ids binary, sizes binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def text_digest(text) -> F.Column:
    """SHA-256 (hex) of the text with A-Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def _hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    return (mix(keys[:, level % 4] ^ seed) % np.uint64(size)).astype(np.int64)


def build_slots(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash of distinct 32-byte keys (rows of four 64-bit integers).

    Per level a bit is set where exactly one remaining key falls; the others go on to the next
    level. A key's slot is the rank of its bit. Returns the levels and each key's slot.
    """
    levels, slot = [], np.full(len(keys), -1, np.int64)
    left, used = np.arange(len(keys)), 0
    while len(left):
        size = max(64, 2 * len(left))
        at = _hash(keys[left], len(levels), size)
        bits = np.bincount(at, minlength=size) == 1
        alone = bits[at]
        slot[left[alone]] = used + (np.cumsum(bits) - 1)[at[alone]]
        used += int(bits.sum())
        levels.append(bits)
        left = left[~alone]
    return levels, slot


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot each key would own; -1 if it falls on no set bit. Members always get theirs."""
    slot, left, used = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _hash(keys[left], level, len(bits))
        hit = bits[at]
        slot[left[hit]] = used + (np.cumsum(bits) - 1)[at[hit]]
        used += int(bits.sum())
        left = left[~hit]
    return slot


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    keys = _keys(shard["digest"])
    levels, slot = build_slots(keys)
    order = np.argsort(slot)
    return pd.DataFrame({
        "shard": [shard["shard"].iloc[0]],
        "levels": [[np.packbits(x).tobytes() + len(x).to_bytes(8, "little") for x in levels]],
        "digests": [keys[order].tobytes()],
        "keep_ids": [shard["keep_id"].to_numpy(np.int64)[order].tobytes()],
        "sizes": [shard["group_size"].to_numpy(np.int64)[order].tobytes()]})


def _update(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """All groups of a shard: indexed ones with the new copies counted in, then the new ones."""
    keys = _keys(new["digest"]) if len(new) else np.zeros((0, 4), np.uint64)
    ids, sizes = new["keep_id"].to_numpy(np.int64), new["group_size"].to_numpy(np.int64)
    if index.empty:
        return new[["digest", "keep_id", "group_size"]]
    row = index.iloc[0]
    levels = [np.unpackbits(np.frombuffer(x[:-8], np.uint8), count=int.from_bytes(x[-8:], "little")).astype(bool)
              for x in row["levels"]]
    slots = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    keep_ids, counts = (np.frombuffer(row[x], np.int64).copy() for x in ("keep_ids", "sizes"))
    at = find_slots(levels, keys)
    member = (at >= 0) & (slots[at] == keys).all(axis=1)
    np.maximum.at(keep_ids, at[member], ids[member])
    np.add.at(counts, at[member], sizes[member])
    old = pd.DataFrame({"digest": [x.tobytes() for x in slots], "keep_id": keep_ids, "group_size": counts})
    return pd.concat([old, new.loc[~member, ["digest", "keep_id", "group_size"]]])


def group_digests(digests: DataFrame, shards: int) -> DataFrame:
    """Count copies per digest; the largest doc_id stays."""
    return (digests.groupBy(F.unhex("text_sha256").alias("digest"))
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards))))


def build_index(groups: DataFrame) -> DataFrame:
    """One row per shard of the perfect hash index over `groups` (digest, keep_id, group_size)."""
    return groups.groupBy("shard").applyInPandas(_build, INDEX_SCHEMA)


def dedup_exact(docs: DataFrame, is_history=None) -> DataFrame:
    """Find equal texts; of equal texts the row with the largest doc_id stays.

    `is_history` (a condition on doc_id) tells which rows form the index that the others are
    looked up in; by default the lower half of the id range. The result does not depend on it.
    Returns one row per input row with a doc_id: doc_id, keep_id, group_size, kept, text_sha256.
    Null texts count as empty. Rows without a doc_id cannot be named and are not reported.
    An empty table gives an empty result.
    """
    digests = keep(docs.where(F.col("doc_id").isNotNull())
                   .select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "exact-digests")
    low, high, rows = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    shards = max(8, rows // SHARD_DIGESTS + 1)
    if is_history is None:
        is_history = F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2)
    index = build_index(group_digests(digests.where(is_history), shards))
    new = group_digests(digests.where(~is_history), shards)
    groups = (new.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_update, GROUP_SCHEMA)
              .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size"))
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, unchanged, without texts that equal one of a larger doc_id.

    Of rows that repeat both doc_id and text one stays. Rows without a doc_id stay.
    """
    dropped = dedup_exact(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    docs = docs.join(dropped, (docs["doc_id"] == dropped["_id"]) & (text_digest(docs["text"]) == dropped["_sha"]), "left_anti")
    repeated = keep(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "exact-repeated")
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, "doc_id", "left_anti").unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy report over the whole `documents` table."""
    return dedup_exact(read_documents(spark, folder))
