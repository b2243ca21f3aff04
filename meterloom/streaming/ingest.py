"""Continuous ingest of staged canonical readings, one current reading per series and second.

Each micro-batch is cleaned, quarantined and deduplicated on its own and written to
`<target>/changes/batch_id=<n>` (overwritten if the batch is replayed). The readings table is
the latest delivery per key over the compacted base plus all later change folders; since "latest
delivery" is an associative max, the order in which batches arrive does not matter and a late
row with a higher load_seq wins whenever it comes. `compact_readings` folds the change folders
into a new base so reads stay cheap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from meterloom.operators.readings import SERIES_KEYS, dedup_readings, ingest_canonical


def _changes(target: str) -> str:
    return os.path.join(target, "changes")


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        readings, quarantine = ingest_canonical(batch)
        (dedup_readings(readings).write.mode("overwrite")
         .parquet(os.path.join(_changes(target), f"batch_id={batch_id}")))
        (quarantine.write.mode("overwrite")
         .parquet(os.path.join(target, "quarantine", f"batch_id={batch_id}")))
    return write


def start_ingest(spark: SparkSession, source_dir: str, target: str, schema,
                 file_pattern: str | None = None, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream from Parquet files appearing in `source_dir`."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(_batch_writer(target))
              .option("checkpointLocation", os.path.join(target, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _base_info(spark: SparkSession, target: str):
    try:
        rows = spark.read.json(os.path.join(target, "_compactions")).collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    last = max(rows, key=lambda r: r["upto"])
    return last["upto"], last["path"]


def read_readings(spark: SparkSession, target: str) -> DataFrame:
    """The current readings table: latest delivery per (series, ts)."""
    info = _base_info(spark, target)
    changes = spark.read.parquet(_changes(target))
    if info is None:
        rows = changes.drop("batch_id")
    else:
        upto, path = info
        rows = spark.read.parquet(path).unionByName(
            changes.where(F.col("batch_id") > upto).drop("batch_id"))
    return dedup_readings(rows).select(*SERIES_KEYS, "ts", "value", "load_seq")


def compact_readings(spark: SparkSession, target: str) -> str:
    """Fold all change folders so far into a new base; earlier folders stay for readers that
    started before, and are ignored by new reads."""
    changes = spark.read.parquet(_changes(target))
    upto = changes.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return ""
    path = os.path.join(target, "base", f"upto={upto}")
    read_readings(spark, target).write.mode("overwrite").parquet(path)
    record = spark.createDataFrame([(int(upto), path)], "upto long, path string")
    record.coalesce(1).write.mode("append").json(os.path.join(target, "_compactions"))
    return path


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "quarantine"))
