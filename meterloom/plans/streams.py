"""Streaming queries run to completion over a folder's tables (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.session import scratch_path
from meterloom.streaming import ingest as I
from meterloom.streaming import prepare as P
from meterloom.tables import read_table


def table_glob(folder: str, name: str) -> str:
    """A pattern that matches one table alone, whether it is a file or a folder of part files
    (a stream takes a single file only by pattern)."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def stream_ingest_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the staged readings as a stream and return the current readings table."""
    target = scratch_path(spark, "stream_ingest")
    schema = read_table(spark, folder, "meter_readings").schema
    query = I.start_ingest(spark, table_glob(folder, "meter_readings"), target, schema)
    query.awaitTermination()
    return I.read_readings(spark, target)


def stream_prepare_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the export tables as streams and return the canonical series table."""
    target = scratch_path(spark, "stream_prepare")
    sources = {t: (table_glob(folder, t), None) for t in P.TABLES}
    schemas = {t: read_table(spark, folder, t).schema for t in P.TABLES}
    for query in P.start_prepare(spark, sources, schemas, target):
        query.awaitTermination()
    return P.read_series(spark, target)
