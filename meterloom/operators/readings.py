"""Staged canonical readings: ingest, deduplicate, scale, stitch resolutions, trim overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.canonical import channel_of, resolution_of
from meterloom.operators.ordered import beside_rows, spread

SERIES_KEYS = ("source_id", "channel", "resolution")

# The import's default end of time: readings at or after it never count as history.
DEFAULT_AS_OF = 1767225600


def _whole_seconds(c) -> F.Column:
    """Epoch seconds rounded to the nearest whole second, halves away from zero; null beyond 64 bits."""
    return F.round(c, 0).try_cast("long")


def tag_canonical_rows(meter_readings: DataFrame) -> DataFrame:
    """Add `channel`, `resolution` (from the file name) and a quarantine `reason` per staged row.

    reason is null for a usable row, else 'bad_file_name', 'null_time', 'bad_time' (no whole number
    of 64 bits, such as infinity) or 'null_value' (the first that applies). Names are parsed row by row, which needs no shuffle by file.
    """
    tagged = meter_readings.withColumns({"channel": channel_of("file_name"),
                                         "resolution": resolution_of("file_name")})
    reason = (F.when(F.col("channel").isNull(), F.lit("bad_file_name"))
              .when(F.col("field1").isNull() | F.isnan("field1"), F.lit("null_time"))
              .when(_whole_seconds(F.col("field1")).isNull(), F.lit("bad_time"))
              .when(F.col("field2").isNull() | F.isnan("field2"), F.lit("null_value")))
    return tagged.withColumn("reason", reason)


def usable_input(meter_readings: DataFrame) -> DataFrame:
    """Rows with a time and a value, written as plain predicates so the scan can skip the
    rest (they appear as PushedFilters on the Parquet scan)."""
    return meter_readings.where(F.col("field1").isNotNull() & F.col("field2").isNotNull()
                                & ~F.isnan("field1") & ~F.isnan("field2"))


def ingest_canonical(meter_readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (readings, quarantine).

    readings: one row per usable input row, repeats and conflicting copies kept, with
    ts = field1 rounded to whole seconds and value = field2. quarantine: every other row with
    its reason.
    """
    tagged = tag_canonical_rows(meter_readings)
    readings = (tagged.where(F.col("reason").isNull())
                .select("source_id", "channel", "resolution",
                        _whole_seconds(F.col("field1")).alias("ts"),
                        F.col("field2").alias("value"), "load_seq"))
    quarantine = tagged.where(F.col("reason").isNotNull()).drop("channel", "resolution")
    return readings, quarantine


def latest_delivery(df: DataFrame, keys) -> DataFrame:
    """One row per key: highest load_seq, then largest value.

    Expressed as max over a (load_seq, value) struct, so duplicates collapse in the map-side
    partial aggregation before any shuffle; a hot series adds no skew because ts is in the key.
    """
    best = F.max(F.struct("load_seq", "value")).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, F.col("_best.value").alias("value"),
                    F.col("_best.load_seq").alias("load_seq")))


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One reading per (source_id, channel, resolution, ts), the latest delivery winning."""
    out = latest_delivery(readings, [*SERIES_KEYS, "ts"])
    return out.select(*SERIES_KEYS, "ts", "value", "load_seq")


def configured_sensors(sensor_config: DataFrame, fixed: dict | None = None) -> DataFrame:
    """Usable configuration rows: (source_id, channel) -> sensor id, divisor and cutoffs.

    Without `fixed`, a row needs a sensor_id, correction and both cutoffs. With `fixed` (the
    older single-household import), every row with a sensor_id takes part and the given
    correction and cutoffs replace the configured ones. Exact copies of a row collapse.
    """
    cfg = sensor_config.where(F.col("sensor_id").isNotNull())
    if fixed:
        cfg = cfg.withColumns({k: F.lit(float(v)) for k, v in fixed.items()})
    else:
        cfg = cfg.where(F.col("correction").isNotNull() & F.col("cutoff_new_meter").isNotNull()
                        & F.col("cutoff_invalid_value").isNotNull())
    cfg = cfg.select("source_id", "channel", "sensor_id", "correction", "cutoff_new_meter",
                     "cutoff_invalid_value")
    # (source_id, channel) identifies a series; keep one row per series deterministically.
    best = F.min(F.struct("sensor_id", "correction", "cutoff_new_meter",
                          "cutoff_invalid_value")).alias("_c")
    return cfg.groupBy("source_id", "channel").agg(best).select("source_id", "channel", "_c.*")


def sensor_settings(sensors: DataFrame) -> DataFrame:
    """Cutoffs per sensor id (one row per sensor, smallest settings when several series share it)."""
    best = F.min(F.struct("cutoff_new_meter", "cutoff_invalid_value")).alias("_s")
    return sensors.groupBy("sensor_id").agg(best).select("sensor_id", "_s.*")


def scale_readings(rows: DataFrame) -> DataFrame:
    """ts to whole seconds; value = round(field2 / correction, 3). A zero divisor gives null."""
    return rows.withColumns({
        "ts": _whole_seconds(F.col("field1")),
        "value": F.round(F.try_divide(F.col("field2"), F.col("correction")), 3),
    })


def normalize_readings(meter_readings: DataFrame, sensors: DataFrame, size: int | None = None,
                       number: int | None = None) -> DataFrame:
    """Staged readings of configured sensors, scaled to the sensor's unit, deduplicated.

    One row per (sensor_id, resolution, ts): highest load_seq, then largest value. The join
    to the configuration is an equi-join on the series; `number`, at least that of the configured
    series, tells how (see `beside_rows`).

    Few readings are delivered twice, so they are dealt out by sensor and time before they are
    deduplicated, in tasks sized by `size`, the number of staged rows or a little more (counted if not given).
    """
    keys = ["sensor_id", "resolution", "ts"]
    tagged = tag_canonical_rows(usable_input(meter_readings)).where(F.col("reason").isNull())
    joined = tagged.join(beside_rows(sensors, number), ["source_id", "channel"], "inner")
    scaled = scale_readings(joined).select(*keys, "value", "load_seq")
    return latest_delivery(spread(scaled, meter_readings.count() if size is None else size, *keys), keys)


def add_earlier_supplier(normalized: DataFrame, earlier: DataFrame, sensors: DataFrame,
                         size: int | None = None, number: int | None = None) -> DataFrame:
    """Normalized readings, with those of an earlier supplier where there are none.

    `earlier` has source_id, channel, resolution, ts and value, in the sensor's own unit. Of several
    earlier readings for one time the largest value counts. `size` is the number of rows
    of both or a little more (counted if not given), `number` at least that of the configured series.
    """
    keys = ["sensor_id", "resolution", "ts"]
    old = (earlier.where(F.col("value").isNotNull() & ~F.isnan("value")).join(beside_rows(sensors, number), ["source_id", "channel"])
           .select(*keys, F.round("value", 3).alias("value"), F.lit(None).cast("long").alias("load_seq"), F.lit(0).alias("_later")))
    best = F.max(F.struct("_later", "value", "load_seq")).alias("_best")
    both = normalized.withColumn("_later", F.lit(1)).unionByName(old)
    return (spread(both, both.count() if size is None else size, *keys).groupBy(*keys).agg(best)
            .select(*keys, "_best.value", "_best.load_seq"))


def stitch_resolutions(normalized: DataFrame, as_of: int = DEFAULT_AS_OF, number: int | None = None) -> DataFrame:
    """Every high-resolution row, plus low-resolution rows strictly before the sensor's first
    high-resolution row (before `as_of` when it has none). Later gaps are not filled.
    `number` is at least that of the sensors."""
    first_high = (normalized.where(F.col("resolution") == "high")
                  .groupBy("sensor_id").agg(F.min("ts").alias("_first_high")))
    d = normalized.join(beside_rows(first_high, number), "sensor_id", "left")
    keep = (F.col("resolution") == "high") | (
        (F.col("resolution") == "low") & (F.col("ts") < F.coalesce("_first_high", F.lit(as_of))))
    return d.where(keep).select("sensor_id", "ts", "value", "resolution")


def first_stored(statistics: DataFrame) -> DataFrame:
    """Earliest start_ts per sensor of a statistics table (rows with null values count)."""
    return statistics.groupBy("metadata_id").agg(F.min("start_ts").alias("first_stored_ts"))


def trim_overlap(stitched: DataFrame, statistics: DataFrame, number: int | None = None) -> DataFrame:
    """Drop readings at or after the sensor's first stored row: stored history wins.
    `number` is at least that of the sensors in `statistics`."""
    first = first_stored(statistics).withColumnRenamed("metadata_id", "sensor_id")
    d = stitched.join(beside_rows(first, number), "sensor_id", "left")
    keep = F.col("first_stored_ts").isNull() | (F.col("ts") < F.col("first_stored_ts"))
    return d.where(keep).drop("first_stored_ts")


def downsample_hourly(normalized: DataFrame) -> DataFrame:
    """One register reading per (sensor, resolution, hour): the hour's last reading, stamped at
    the hour's start. Partial aggregation keeps the shuffle to one row per hour and task."""
    hour = (F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))).alias("hour")
    return (normalized.groupBy("sensor_id", "resolution", hour)
            .agg(F.max_by("value", "ts").alias("value"))
            .select("sensor_id", "resolution", F.col("hour").alias("ts"), "value"))


def sort_readings(readings: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Readings grouped by series and in ascending time within each partition.

    Range partitioning on (series, ts) keeps a long series spread over several partitions
    whose order follows the partition index, so no single task holds a whole series.
    """
    keys = list(keys)
    order = [*keys, "ts"] + (["load_seq"] if "load_seq" in readings.columns else [])
    return readings.repartitionByRange(*keys, "ts").sortWithinPartitions(*order)


def append_providers(*deliveries: DataFrame) -> DataFrame:
    """Several providers' staged readings for the same series, in delivery order.

    Each delivery's load_seq is shifted above the highest of all earlier deliveries, so the later
    provider wins where periods overlap once `dedup_readings` runs.
    """
    out, highest = None, None
    for d in deliveries:
        low, high = d.agg(F.min("load_seq"), F.max("load_seq")).first()
        shift = 0 if highest is None or low is None else highest + 1 - low
        if high is not None:
            highest = high + shift
        shifted = d.withColumn("load_seq", F.col("load_seq") + F.lit(shift))
        out = shifted if out is None else out.unionByName(shifted, allowMissingColumns=True)
    return out
