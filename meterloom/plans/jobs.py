"""Jobs that write their results: the import, the ingest, the preparation and the exports.

Queries elsewhere return lazy DataFrames; these functions run them and write tables or files,
so they are what a scheduler calls.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators import config as C
from meterloom.operators import readings as R
from meterloom.operators import snapshots as N
from meterloom.plans import history as H
from meterloom.plans import reports as Q
from meterloom.plans.prepare import ExportTables
from meterloom.sources import sinks
from meterloom.tables import read_statistics, read_table


def run_import(spark: SparkSession, folder: str, dest: str, legacy: bool = False,
               as_of: int | None = None) -> str:
    """Import staged readings into both statistics tables and commit them together.

    Both statistics tables are checked for the columns the import needs before any work
    starts. The merged hourly table and the shifted five-minute table are written to a new
    version under `dest` and committed with one record; until then, readers keep the previous
    version, so a stopped run is simply run again. Returns the committed version.
    `as_of` (epoch seconds, by default now) bounds the coarse readings of sensors without fine ones.
    """
    long_term = read_statistics(spark, folder, "long_term_stats")
    short_term = read_statistics(spark, folder, "short_term_stats")
    plan = H.plan_import(read_table(spark, folder, "meter_readings"),
                         read_table(spark, folder, "sensor_config"), long_term,
                         H.ImportOptions(legacy=legacy, as_of=int(time.time()) if as_of is None else as_of))
    merged = H.merged_long_term(plan, legacy=legacy)
    shifted = H.shifted_short_term(plan, short_term, legacy=legacy)
    return sinks.commit_tables(spark, dest, {"long_term_stats": merged,
                                             "short_term_stats": shifted})


def run_ingest(spark: SparkSession, meter_readings: DataFrame, dest: str) -> None:
    """Write the staged readings table and the quarantined rows with their reason."""
    readings, quarantine = R.ingest_canonical(meter_readings)
    readings.write.mode("overwrite").parquet(os.path.join(dest, "readings"))
    quarantine.write.mode("overwrite").parquet(os.path.join(dest, "quarantine"))


def run_prepare(spark: SparkSession, tables: ExportTables, dest: str) -> None:
    """Write every canonical series as files, plus the three reports of what was left out:
    files with the wrong extension, files with unparsable times, outputs a file lacks."""
    sinks.write_canonical_series(tables.prepare_all(), os.path.join(dest, "series"))
    tables.rejected_names.write.mode("overwrite").parquet(os.path.join(dest, "rejected_names"))
    tables.rejected_time_files().write.mode("overwrite").parquet(
        os.path.join(dest, "rejected_times"))
    tables.skipped_outputs().write.mode("overwrite").parquet(os.path.join(dest, "skipped_outputs"))


def run_resolve_config(spark: SparkSession, folder: str, dest: str) -> None:
    """Write the completed sensor configuration."""
    C.resolve_sensor_config(read_table(spark, folder, "sensor_config"),
                            read_table(spark, folder, "statistics_meta")) \
        .write.mode("overwrite").parquet(dest)


def run_export_history(spark: SparkSession, folder: str, dest: str) -> None:
    """Write each configured sensor's stored history as a canonical series, ready for another import.

    A sensor that several series feed is written under the first of them.
    """
    series = (read_table(spark, folder, "sensor_config").where("sensor_id is not null")
              .groupBy(F.col("sensor_id").alias("metadata_id")).agg(F.min(F.struct("source_id", "channel")).alias("of")))
    history = Q.export_sensor_history(spark, folder).join(series, "metadata_id")
    sinks.write_canonical_series(history.select("of.*", F.lit("high").alias("resolution"), F.col("start_ts").alias("ts"),
                                                F.col("state").alias("value")), dest)


def run_snapshot(spark: SparkSession, folder: str, dest: str) -> None:
    """Write the statistics rows of the configured sensors as a snapshot table."""
    N.snapshot_statistics(read_statistics(spark, folder, "long_term_stats"),
                          read_statistics(spark, folder, "short_term_stats"),
                          read_table(spark, folder, "sensor_config")) \
        .write.mode("errorifexists").parquet(dest)
