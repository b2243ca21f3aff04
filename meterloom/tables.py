"""Reading the input tables and checking that they carry the columns a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.session import scratch_path

# Columns of the recorder statistics tables that the import reads or writes.
STATISTICS_REQUIRED = ("metadata_id", "start_ts", "created_ts", "state", "sum")
# Full column order of the recorder statistics tables.
STATISTICS_COLUMNS = ("id", "created_ts", "metadata_id", "start_ts", "mean", "min", "max",
                      "last_reset_ts", "state", "sum")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df`, written once to a new scratch folder and read from there by whoever uses it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_columns(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail early, before any job runs, when `df` lacks one of `columns`."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {table} lacks required columns: {', '.join(missing)}")
    return df


def read_statistics(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A recorder statistics table, after checking the columns the import relies on."""
    return require_columns(read_table(spark, folder, name), STATISTICS_REQUIRED, name)
