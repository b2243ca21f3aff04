"""Intermediate tables, written once to the shared scratch folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.session import scratch_path


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write `df` under the session's shared checkpoint folder and return the written table.

    Cuts lineage: a lost executor costs a re-read of the table, not a rerun of the steps before.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_for_joins(df: DataFrame, purpose: str) -> DataFrame:
    """`keep`, but written at full size: Spark takes a table's size on disk for its size in memory, and
    would broadcast large tables that compress well."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
