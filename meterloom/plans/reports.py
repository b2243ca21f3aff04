"""Report and audit queries over a folder of input tables. Each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators import config as C
from meterloom.operators import readings as R
from meterloom.operators import reports as P
from meterloom.operators import snapshots as N
from meterloom.plans import history as H
from meterloom.tables import read_statistics, read_table


def _ingested(spark: SparkSession, folder: str) -> DataFrame:
    return R.ingest_canonical(read_table(spark, folder, "meter_readings"))[0]


def ingest_canonical_series(spark: SparkSession, folder: str) -> DataFrame:
    """Staged canonical rows as one readings table; repeats and conflicting copies kept."""
    return _ingested(spark, folder)


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per series and second, the latest delivery winning."""
    return R.dedup_readings(_ingested(spark, folder))


def validate_canonical_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: usable name, parsed channel and resolution, configuration, counts."""
    return P.validate_canonical_files(read_table(spark, folder, "meter_readings"),
                                      read_table(spark, folder, "sensor_config"))


def duplicate_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged series: exact repeats and timestamps with conflicting values."""
    return P.duplicate_reading_report(_ingested(spark, folder), read_table(spark, folder, "meter_readings").count())


def unmatched_series(spark: SparkSession, folder: str) -> DataFrame:
    """Staged series without configuration and configured series without readings."""
    return P.unmatched_series(_ingested(spark, folder), read_table(spark, folder, "sensor_config"))


def series_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than a day between consecutive readings of each staged series."""
    return P.series_gap_report(R.dedup_readings(_ingested(spark, folder)))


def resolve_sensor_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Recorder sensor per configured series, found by its name pattern where no id is given."""
    return C.resolve_sensor_ids(read_table(spark, folder, "sensor_config"),
                                read_table(spark, folder, "statistics_meta"))


def resolve_sensor_config(spark: SparkSession, folder: str) -> DataFrame:
    """The configuration completed with ids, unit divisors and cutoffs, and a status."""
    return C.resolve_sensor_config(read_table(spark, folder, "sensor_config"),
                                   read_table(spark, folder, "statistics_meta"))


def export_sensor_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly history of configured sensors as (whole-second start_ts, state)."""
    stats = read_statistics(spark, folder, "long_term_stats")
    ids = N.configured_ids(read_table(spark, folder, "sensor_config"))
    return (stats.join(ids, "metadata_id", "left_semi")
            .select("metadata_id", F.col("start_ts").cast("long").alias("start_ts"), "state"))


def snapshot_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly and five-minute rows of the configured sensors, for a later comparison."""
    return N.snapshot_statistics(read_statistics(spark, folder, "long_term_stats"),
                                 read_statistics(spark, folder, "short_term_stats"),
                                 read_table(spark, folder, "sensor_config"))


def compare_import_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of configured sensors that the import changed, as seen before and after."""
    cfg = read_table(spark, folder, "sensor_config")
    long_term = read_statistics(spark, folder, "long_term_stats")
    short_term = read_statistics(spark, folder, "short_term_stats")
    plan = H.load_plan(spark, folder)
    old = N.snapshot_statistics(long_term, short_term, cfg)
    new = N.snapshot_statistics(H.merged_long_term(plan), H.shifted_short_term(plan, short_term),
                                cfg)
    size = 2 * (long_term.count() + short_term.count()) + read_table(spark, folder, "meter_readings").count()
    return N.diff_snapshots(old, new, size)


def repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: timeline rows by origin and rows touched by each repair rule."""
    return P.repair_audit(H.load_plan(spark, folder).repaired)


def meter_swap_events(spark: SparkSession, folder: str) -> DataFrame:
    """Points where a register fell to a low value and was taken as a new meter."""
    return P.meter_swap_events(H.load_plan(spark, folder).repaired)


def invalid_delta_events(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline rows whose change was zeroed as negative or too large."""
    return P.invalid_delta_events(H.load_plan(spark, folder).repaired)


def check_seam_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Last imported reading against first stored state, to catch a wrong divisor early."""
    plan = H.load_plan(spark, folder, materialize=False)
    return P.check_seam_continuity(plan.imported, plan.statistics)


def find_sum_decreases(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly rows whose running total dropped below the previous one."""
    return P.find_sum_decreases(read_statistics(spark, folder, "long_term_stats"))


def check_short_long_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: agreement of five-minute and hourly totals at whole hours."""
    return P.check_short_long_agreement(read_statistics(spark, folder, "long_term_stats"),
                                        read_statistics(spark, folder, "short_term_stats"))


def sensor_history_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Where stored history and staged fine and coarse readings begin, per sensor."""
    plan = H.load_plan(spark, folder, materialize=False)
    return P.sensor_history_bounds(plan.sensors, plan.normalized, plan.imported, plan.statistics)


def import_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings kept or dropped by each import stage, stored rows joined."""
    plan = H.load_plan(spark, folder)
    repaired = plan.repaired  # from here on the plan reads its stored readings
    return P.import_coverage_report(read_table(spark, folder, "meter_readings"), plan.sensors,
                                    plan.normalized, plan.stitched, plan.imported,
                                    plan.statistics, repaired)


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired usage per sensor and UTC day."""
    return P.daily_usage(H.load_plan(spark, folder).repaired)


def monthly_usage_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet usage per channel and month."""
    daily = P.daily_usage(H.load_plan(spark, folder).repaired)
    return P.monthly_usage_by_channel(daily, read_table(spark, folder, "sensor_config"))


def net_daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day: electricity taken from the grid minus electricity fed back."""
    daily = P.daily_usage(H.load_plan(spark, folder).repaired)
    return P.net_daily_consumption(daily, read_table(spark, folder, "sensor_config"))


def approx_daily_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: approximate median, p90 and p99 of daily repaired usage."""
    daily = P.daily_usage(H.load_plan(spark, folder).repaired)
    return P.approx_daily_usage_quantiles(daily, read_table(spark, folder, "sensor_config"))
