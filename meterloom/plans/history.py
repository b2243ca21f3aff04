"""The history import: staged readings -> repaired, merged recorder statistics.

Every function here takes a Spark session and the folder holding the input tables and returns
a lazy DataFrame; `run_import` writes both statistics tables and commits them together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators import readings as R
from meterloom.operators import timeline as T
from meterloom.operators.ordered import DEFAULT_SPAN, beside_rows
from meterloom.session import scratch_path
from meterloom.tables import read_statistics, read_table

# The older single-household import applied one divisor and one pair of cutoffs to every
# sensor: readings in Wh or L, cutoffs 25 and 1000 in kWh or m³.
LEGACY_SETTINGS = {"correction": 1000.0, "cutoff_new_meter": 25.0, "cutoff_invalid_value": 1000.0}


@dataclass(frozen=True)
class ImportOptions:
    """as_of: end of time for coarse readings of sensors without fine ones; span: chunk length
    of the ordered passes in seconds; legacy: the older import's fixed settings."""

    as_of: int = R.DEFAULT_AS_OF
    span: float = DEFAULT_SPAN
    legacy: bool = False


class ImportPlan:
    """The lazy frames of one import, sharing one lineage.

    The repaired timeline feeds the merge, the short-term shift and every report, so it is
    written once, the first time it is needed, as a Parquet table in a new folder under the
    session's checkpoint folder and read back: that cuts the lineage, survives lost executors,
    and lets later readers prune columns. The normalized readings and the timeline's input rows are
    written the same way, because the steps after them read them more than once.
    """

    def __init__(self, meter_readings: DataFrame, sensor_config: DataFrame,
                 statistics: DataFrame, options: ImportOptions = ImportOptions(),
                 materialize: bool = True, earlier: DataFrame | None = None):
        self.options = options
        self.materialize = materialize
        self.sensors = R.configured_sensors(sensor_config,
                                            LEGACY_SETTINGS if options.legacy else None)
        self.settings = R.sensor_settings(self.sensors)
        self.statistics = statistics
        self._staged = meter_readings.count()
        self.number = sensor_config.count()  # at least that of the sensors
        normalized = R.normalize_readings(meter_readings, self.sensors, self._staged, self.number)
        if earlier is not None:
            self._staged += earlier.count()
            normalized = R.add_earlier_supplier(normalized, earlier, self.sensors, self._staged, self.number)
        self._stage(normalized)
        self._repaired = None

    def _stage(self, normalized: DataFrame) -> None:
        self.normalized = normalized
        self.stitched = R.stitch_resolutions(normalized, self.options.as_of, self.number)
        ids = self.settings.select(F.col("sensor_id").alias("metadata_id"))
        stored = self.statistics.join(beside_rows(ids, self.number), "metadata_id", "left_semi")
        self.imported = R.trim_overlap(self.stitched, stored, self.number)

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        path = scratch_path(df.sparkSession, "import")
        df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.parquet(path)

    @property
    def repaired(self) -> DataFrame:
        if self._repaired is None:
            if self.materialize:
                self._stage(self._keep(self.normalized))
            rows = self._keep(T.timeline_rows(self.imported, self.statistics, self.settings, self.number))
            # counting a stored table only reads its footers
            size = rows.count() if self.materialize else self._staged + self.statistics.count()
            self._repaired = self._keep(T.repair_timeline(rows, span=self.options.span, size=size))
        return self._repaired

    @property
    def timeline(self) -> DataFrame:
        return T.rebuild_timeline(self.repaired)


def plan_import(meter_readings: DataFrame, sensor_config: DataFrame, statistics: DataFrame,
                options: ImportOptions = ImportOptions(), materialize: bool = True) -> ImportPlan:
    return ImportPlan(meter_readings, sensor_config, statistics, options, materialize)


def load_plan(spark: SparkSession, folder: str, options: ImportOptions = ImportOptions(),
              materialize: bool = True) -> ImportPlan:
    return plan_import(read_table(spark, folder, "meter_readings"),
                       read_table(spark, folder, "sensor_config"),
                       read_statistics(spark, folder, "long_term_stats"), options, materialize)


def next_id(statistics: DataFrame):
    """First unused row id, as a lazy scalar subquery."""
    return F.coalesce(statistics.agg(F.max("id")).scalar(), F.lit(0)) + 1


def merged_long_term(plan: ImportPlan, legacy: bool = False, span: float = DEFAULT_SPAN) -> DataFrame:
    return T.merge_statistics(plan.statistics, plan.settings, plan.repaired,
                              next_id(plan.statistics),
                              state_from="new_sum" if legacy else "value", span=span, number=plan.number)


# ---- queries over a folder of tables -------------------------------------------------------

def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged readings of configured sensors, cleaned, scaled and deduplicated."""
    return load_plan(spark, folder).normalized


def stitch_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Fine readings plus coarse readings older than the first fine one, per sensor."""
    return load_plan(spark, folder).stitched


def trim_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Stitched readings strictly before each sensor's stored history."""
    return load_plan(spark, folder).imported


def rebuild_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Merged, repaired timeline of imported and stored rows with rebuilt running totals."""
    return load_plan(spark, folder).timeline


def import_history(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly statistics table after the import (not written)."""
    return merged_long_term(load_plan(spark, folder))


def import_history_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The older import: fixed divisor and cutoffs; new rows take the rebuilt total as state."""
    plan = load_plan(spark, folder, ImportOptions(legacy=True))
    return merged_long_term(plan, legacy=True)


def short_term_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, where its five-minute totals are anchored and by how much they move."""
    plan = load_plan(spark, folder)
    short = read_statistics(spark, folder, "short_term_stats")
    return T.short_term_offsets(plan.repaired, short)


def shifted_short_term(plan: ImportPlan, short: DataFrame, legacy: bool = False) -> DataFrame:
    offsets = T.short_term_offsets(plan.repaired, short)
    listed = plan.settings.select("sensor_id") if legacy else None
    return T.shift_short_term(short, offsets, null_without_anchor=listed, number=plan.number)


def import_short_term(spark: SparkSession, folder: str) -> DataFrame:
    """The five-minute statistics table after the import (not written)."""
    plan = load_plan(spark, folder)
    return shifted_short_term(plan, read_statistics(spark, folder, "short_term_stats"))


def import_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the import would insert ('insert') or whose sum it would change ('update'); writes nothing."""
    return dry_run(load_plan(spark, folder, materialize=False).repaired)


def dry_run(repaired: DataFrame) -> DataFrame:
    """The changes that merging a repaired timeline makes, told by the timeline alone."""
    action = (F.when(~F.col("is_stored"), F.lit("insert"))
              .when(~F.col("old_sum").eqNullSafe(F.col("new_sum")), F.lit("update")))
    return (repaired.where(~F.col("is_baseline")).withColumn("action", action).where(F.col("action").isNotNull())
            .select(F.col("sensor_id").alias("metadata_id"), F.col("ts").alias("start_ts"), "action",
                    F.col("value").alias("state"), "old_sum", "new_sum"))


def configured_sensor_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly rows of sensors named in the configuration, all columns unchanged."""
    stats = read_statistics(spark, folder, "long_term_stats")
    ids = (read_table(spark, folder, "sensor_config").where(F.col("sensor_id").isNotNull())
           .select(F.col("sensor_id").alias("metadata_id")).distinct())
    return stats.join(ids, "metadata_id", "left_semi").select(*stats.columns)


def downsample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized readings consolidated to one register reading per hour."""
    return R.downsample_hourly(load_plan(spark, folder).normalized)


def import_short_term_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The five-minute table after the older import: sums shifted by the legacy timeline's
    offset, and null for every participating sensor that has no anchor."""
    plan = load_plan(spark, folder, ImportOptions(legacy=True))
    return shifted_short_term(plan, read_statistics(spark, folder, "short_term_stats"),
                              legacy=True)
