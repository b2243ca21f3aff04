"""From raw documents to packed training sequences.

Every stage takes the documents its predecessor kept and returns the rows that stay, all columns
unchanged; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.llm.decontamination import drop_contaminated
from meterloom.llm.exact_dedup import drop_exact_copies
from meterloom.llm.near_dedup import drop_near_copies
from meterloom.llm.packing import piece_table
from meterloom.llm.quality import grades_from_labels, select_documents, train
from meterloom.llm.store import keep_for_joins, read_documents
from meterloom.llm.tokens import tokenizer_path


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that likely miss the grade of good text, learned from `labels`."""
    return select_documents(docs, train(docs, grades_from_labels(read_documents(spark, folder, "labels"))))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of equal texts."""
    return drop_exact_copies(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each class of near duplicates."""
    return drop_near_copies(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of `benchmark`."""
    return drop_contaminated(docs, read_documents(spark, folder, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows."""
    return piece_table(docs, tokenizer_path())


STAGES = [
    ("quality", quality_stage),
    ("exact dedup", exact_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table; each result is written and read back."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = keep_for_joins(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
