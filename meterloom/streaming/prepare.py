"""Continuous preparation of canonical series while provider exports keep arriving.

Accumulated registers depend on every row of a site, including rows that arrive after rows
later in time, so output cannot be appended row by row. Instead each micro-batch

1. appends its raw rows to `<target>/raw/<table>/batch_id=<n>` (overwritten on replay),
2. finds the output buckets (a hash of the site) it touches, and
3. recomputes those buckets from all raw rows kept so far -- the raw store is partitioned by
   bucket, so only those buckets' files are read -- and replaces just those partitions of
   `<target>/series` with dynamic partition overwrite.

A bucket's output is a pure function of its raw rows, so replays and restarts give the same
files, and the final table equals the batch preparation over all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from meterloom.plans.prepare import ExportTables
from meterloom.sources.profiles import PREPARE_ALL, PROFILES

# Number of output buckets per export table; a batch rewrites only the buckets it touches.
BUCKETS = 64

TABLES = {
    "export_lines": ("text", "archive"),
    "workbook_rows": ("workbook",),
    "solar_payloads": ("solar",),
}


def _bucket(source_id) -> F.Column:
    return F.pmod(F.xxhash64(source_id), F.lit(BUCKETS)).cast("int")


def _raw(target: str, table: str) -> str:
    return os.path.join(target, "raw", table)


def _read_raw(spark: SparkSession, target: str, table: str, schema, buckets) -> DataFrame:
    """Raw rows kept so far for the given buckets; the bucket is a partition column of the
    raw store, so only those buckets' files are read."""
    fields = list(schema.fields) + [StructField("batch_id", LongType()),
                                    StructField("bucket", IntegerType())]
    try:
        raw = spark.read.schema(StructType(fields)).parquet(_raw(target, table))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return raw.where(F.col("bucket").isin(*buckets)).drop("batch_id", "bucket")


def _recompute(spark: SparkSession, target: str, table: str, schemas: dict,
               buckets: list[int]) -> DataFrame:
    frames = {}
    for name, schema in schemas.items():
        if name == table:
            frames[name] = _read_raw(spark, target, name, schema, buckets)
        else:
            frames[name] = spark.createDataFrame([], schema)
    tables = ExportTables(frames["export_lines"], frames["workbook_rows"],
                          frames["solar_payloads"])
    return tables.prepare_many([n for n in PREPARE_ALL if PROFILES[n].layout in TABLES[table]])


def _batch_writer(spark: SparkSession, target: str, table: str, schemas: dict):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("bucket", _bucket(F.col("source_id")))
        tagged.write.mode("overwrite").partitionBy("bucket").parquet(
            os.path.join(_raw(target, table), f"batch_id={batch_id}"))
        # At most BUCKETS small integers: the partitions this batch touches.
        buckets = [r[0] for r in tagged.select("bucket").distinct().collect()]
        if not buckets:
            return
        series = _recompute(spark, target, table, schemas, buckets)
        # A row without a profile marks each bucket, so that one left without series is replaced too.
        marks = spark.createDataFrame([(b,) for b in buckets], "bucket int")
        (series.withColumn("bucket", _bucket(F.col("source_id")))
         .unionByName(marks, allowMissingColumns=True).withColumn("table", F.lit(table))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("table", "bucket").parquet(os.path.join(target, "series")))
    return write


def start_prepare(spark: SparkSession, sources: dict[str, tuple[str, str | None]],
                  schemas: dict, target: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """One stream per export table. `sources` maps each table name to (folder, file glob);
    `schemas` gives each table's schema (file streams need it up front)."""
    queries = []
    for table in TABLES:
        folder, pattern = sources[table]
        reader = spark.readStream.schema(schemas[table])
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(folder).writeStream
                  .foreachBatch(_batch_writer(spark, target, table, schemas))
                  .option("checkpointLocation", os.path.join(target, "_checkpoint", table)))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_series(spark: SparkSession, target: str) -> DataFrame:
    series = spark.read.parquet(os.path.join(target, "series"))
    return series.where(F.col("profile").isNotNull()).select(
        "profile", "source_id", "channel", "resolution", "ts", "value")
