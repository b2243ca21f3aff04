"""Later additions to an imported history: older deliveries, missed hours, and series without a sensor."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.canonical import resolution_of
from meterloom.operators.gaps import outage_rows
from meterloom.operators.matching import match_series
from meterloom.operators.readings import configured_sensors, normalize_readings
from meterloom.plans import history as H
from meterloom.plans.reports import dedup_readings
from meterloom.session import scratch_path
from meterloom.sources import sinks
from meterloom.tables import read_statistics, read_table


def import_in_turn(spark: SparkSession, deliveries: Iterable[DataFrame], sensor_config: DataFrame,
                   long_term: DataFrame, short_term: DataFrame, dest: str) -> DataFrame:
    """Import several deliveries of staged readings, each on top of what the one before left.

    Every import commits its hourly and five-minute statistics together under `dest`, so a run that
    stops between two imports leaves the last complete one. Returns the final hourly statistics.
    """
    for readings in deliveries:
        plan = H.plan_import(readings, sensor_config, long_term)
        sinks.commit_tables(spark, dest, {"long_term_stats": H.merged_long_term(plan),
                                          "short_term_stats": H.shifted_short_term(plan, short_term)})
        long_term, short_term = (sinks.read_committed(spark, dest, name) for name in ("long_term_stats", "short_term_stats"))
    return long_term


def import_older_history(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly statistics after importing the fine readings and then, in front of them, the daily ones."""
    staged = read_table(spark, folder, "meter_readings")
    return import_in_turn(spark, [staged.where(resolution_of("file_name") == x) for x in ("high", "low")],
                          read_table(spark, folder, "sensor_config"), read_statistics(spark, folder, "long_term_stats"),
                          read_statistics(spark, folder, "short_term_stats"), scratch_path(spark, "older-history"))


def fill_outages(spark: SparkSession, meter_readings: DataFrame, sensor_config: DataFrame, statistics: DataFrame, dest: str) -> DataFrame:
    """Add the hours a recorder missed from staged readings; stored rows stay as they are.

    The filled table is committed under `dest` as `long_term_stats` and returned.
    """
    normalized = normalize_readings(meter_readings, configured_sensors(sensor_config))
    new = outage_rows(normalized, statistics, H.next_id(statistics))
    sinks.commit_tables(spark, dest, {"long_term_stats": statistics.select(new.columns).unionByName(new)})
    return sinks.read_committed(spark, dest, "long_term_stats")


def match_series_by_values(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor and unit divisor of each staged series, found by comparing values."""
    return match_series(dedup_readings(spark, folder), read_table(spark, folder, "sensor_config"),
                        read_statistics(spark, folder, "long_term_stats"))
