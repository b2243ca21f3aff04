"""Audits and reports over staged readings, the repaired timeline and the statistics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.canonical import channel_of, is_canonical_name, resolution_of
from meterloom.functions.times import utc_day
from meterloom.operators.ordered import DEFAULT_SPAN, beside_rows, spread, with_previous
from meterloom.operators.readings import SERIES_KEYS, tag_canonical_rows


def _origin() -> F.Column:
    return F.when(F.col("old_sum").isNull(), F.lit("imported")).otherwise(F.lit("stored"))


def repair_audit(repaired: DataFrame) -> DataFrame:
    """Per sensor: timeline rows by origin and how many rows each repair rule touched."""
    tl = repaired.where(~F.col("is_baseline"))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return tl.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(F.col("old_sum").isNull()).alias("n_imported"),
        n(F.col("old_sum").isNotNull()).alias("n_stored"),
        n(F.col("is_seam")).alias("n_seam"),
        n(F.col("is_reset")).alias("n_reset"),
        n(F.col("is_zero_negative")).alias("n_zero_negative"),
        n(F.col("is_zero_large")).alias("n_zero_large"))


def meter_swap_events(repaired: DataFrame) -> DataFrame:
    """Timeline rows taken as a new meter: negative change and a value below cutoff_new_meter."""
    return (repaired.where(~F.col("is_baseline") & F.col("is_reset"))
            .select("sensor_id", "ts", "value", F.col("diff_seam").alias("diff_before"),
                    "diff", _origin().alias("origin")))


def invalid_delta_events(repaired: DataFrame) -> DataFrame:
    """Timeline rows whose change was zeroed: still negative, or above cutoff_invalid_value."""
    reason = F.when(F.col("is_zero_negative"), F.lit("negative")).otherwise(F.lit("too_large"))
    return (repaired.where(~F.col("is_baseline")
                           & (F.col("is_zero_negative") | F.col("is_zero_large")))
            .select("sensor_id", "ts", "value", F.col("diff_reset").alias("diff_before"),
                    reason.alias("reason"), _origin().alias("origin")))


def check_seam_continuity(imported: DataFrame, statistics: DataFrame) -> DataFrame:
    """Last imported reading against the first stored state, per sensor with both."""
    last = imported.groupBy("sensor_id").agg(
        F.max("ts").alias("last_import_ts"),
        F.max_by("value", "ts").alias("last_import_value"))
    first = statistics.groupBy("metadata_id").agg(
        F.min("start_ts").alias("first_stored_ts"),
        F.min_by("state", "start_ts").alias("first_state"))
    d = last.join(first.withColumnRenamed("metadata_id", "sensor_id"), "sensor_id", "inner")
    ratio = F.when(F.col("last_import_value") != 0,
                   F.col("first_state") / F.col("last_import_value"))
    return d.select("sensor_id", "last_import_ts", "last_import_value", "first_stored_ts",
                    "first_state", ratio.alias("ratio"))


def find_sum_decreases(statistics: DataFrame, span: float = DEFAULT_SPAN) -> DataFrame:
    """Stored rows whose sum is below the nearest earlier non-null sum of the same sensor."""
    rows = statistics.where(F.col("sum").isNotNull()).select("metadata_id", "start_ts", "sum")
    d = with_previous(rows, ["metadata_id"], "start_ts", ["start_ts", "sum"], span=span)
    return (d.where(F.col("has_prev") & (F.col("sum") < F.col("prev_sum")))
            .select("metadata_id", "start_ts", "sum", "prev_start_ts", "prev_sum"))


def check_short_long_agreement(long_term: DataFrame, short_term: DataFrame) -> DataFrame:
    """Per sensor: short-term rows on an hour that the hourly table also has, and the largest
    absolute difference of their running totals."""
    lt = long_term.select("metadata_id", "start_ts", F.col("sum").alias("_long"))
    st = short_term.select("metadata_id", "start_ts", F.col("sum").alias("_short"))
    d = st.join(lt, ["metadata_id", "start_ts"], "inner")
    return d.groupBy("metadata_id").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.max(F.abs(F.col("_short") - F.col("_long"))).alias("max_abs_diff"))


def series_gap_report(deduped: DataFrame, max_gap: int = 86400,
                      span: float = DEFAULT_SPAN) -> DataFrame:
    """Consecutive readings of a series more than `max_gap` seconds apart."""
    d = with_previous(deduped.select(*SERIES_KEYS, "ts"), list(SERIES_KEYS), "ts", ["ts"],
                      span=span)
    gap = F.col("ts") - F.col("prev_ts")
    return (d.where(F.col("has_prev") & (gap > max_gap))
            .select(*SERIES_KEYS, F.col("prev_ts").alias("gap_start"),
                    F.col("ts").alias("gap_end"), gap.alias("gap_seconds")))


def duplicate_reading_report(readings: DataFrame, size: int | None = None) -> DataFrame:
    """Per series: rows, distinct times, times with conflicting values, exact repeats.

    Nearly all readings are distinct, so grouping them before the shuffle would only fill memory:
    they are dealt out by series and time first, and the first two of three aggregations on ever
    coarser keys run where the rows are. `size` is the number of readings or a little more (counted if not given).
    """
    readings = spread(readings, readings.count() if size is None else size, *SERIES_KEYS, "ts")
    exact = readings.groupBy(*SERIES_KEYS, "ts", "value", "load_seq").agg(
        F.count(F.lit(1)).alias("_n"))
    per_ts = exact.groupBy(*SERIES_KEYS, "ts").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("value").alias("_values"))
    return per_ts.groupBy(*SERIES_KEYS).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ts"),
        F.count(F.when(F.col("_values") >= 2, F.lit(1))).alias("n_conflicts"),
        (F.sum("_rows") - F.sum("_distinct")).alias("n_exact_repeats"))


def unmatched_series(readings: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Staged series with no configuration ('no_config') and configured series with no
    staged readings ('no_readings'), compared on exact (source_id, channel)."""
    staged = readings.select("source_id", "channel").distinct()
    configured = sensor_config.select("source_id", "channel").distinct()
    no_config = staged.join(configured, ["source_id", "channel"], "left_anti")
    no_readings = configured.join(staged, ["source_id", "channel"], "left_anti")
    return (no_config.withColumn("side", F.lit("no_config"))
            .unionByName(no_readings.withColumn("side", F.lit("no_readings"))))


def validate_canonical_files(meter_readings: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Per staged file: name validity, parsed channel and resolution, configuration present,
    row and null counts and time range."""
    files = meter_readings.groupBy("source_id", "file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("field1").isNull(), F.lit(1))).alias("n_null_ts"),
        F.count(F.when(F.col("field2").isNull(), F.lit(1))).alias("n_null_value"),
        F.min("field1").alias("min_ts"), F.max("field1").alias("max_ts"))
    files = files.withColumns({"valid": is_canonical_name("file_name"),
                               "channel": channel_of("file_name"),
                               "resolution": resolution_of("file_name")})
    pairs = sensor_config.select("source_id", "channel").distinct().withColumn(
        "_configured", F.lit(True))
    d = files.join(pairs, ["source_id", "channel"], "left")
    configured = F.col("valid") & F.coalesce(F.col("_configured"), F.lit(False))
    return d.select("source_id", "file_name", "valid", "channel", "resolution",
                    configured.alias("configured"), "n_rows", "n_null_ts", "n_null_value",
                    "min_ts", "max_ts")


def sensor_history_bounds(sensors: DataFrame, normalized: DataFrame, imported: DataFrame,
                          statistics: DataFrame) -> DataFrame:
    """Where each sensor's stored history begins and ends, and where its staged fine and
    coarse readings and its imported rows begin or end."""
    ids = sensors.select("sensor_id").distinct()
    stored = statistics.groupBy(F.col("metadata_id").alias("sensor_id")).agg(
        F.min("start_ts").alias("first_stored_ts"), F.max("start_ts").alias("last_stored_ts"),
        F.count(F.lit(1)).alias("n_stored"))
    staged = normalized.groupBy("sensor_id").agg(
        F.min(F.when(F.col("resolution") == "high", F.col("ts"))).alias("first_high_ts"),
        F.min(F.when(F.col("resolution") == "low", F.col("ts"))).alias("first_low_ts"))
    last = imported.groupBy("sensor_id").agg(F.max("ts").alias("last_import_ts"))
    d = ids.join(stored, "sensor_id", "left").join(staged, "sensor_id", "left").join(
        last, "sensor_id", "left")
    return d.select("sensor_id", "first_stored_ts", "last_stored_ts",
                    F.coalesce("n_stored", F.lit(0)).alias("n_stored"), "first_high_ts",
                    "first_low_ts", "last_import_ts")


def import_coverage_report(meter_readings: DataFrame, sensors: DataFrame, normalized: DataFrame,
                           stitched: DataFrame, imported: DataFrame, statistics: DataFrame,
                           repaired: DataFrame) -> DataFrame:
    """Per sensor: staged rows kept or dropped at each import stage, and stored rows joined."""
    staged = (tag_canonical_rows(meter_readings).where(is_canonical_name("file_name"))
              .join(sensors.select("source_id", "channel", "sensor_id"),
                    ["source_id", "channel"], "inner")
              .groupBy("sensor_id").agg(
                  F.count(F.lit(1)).alias("n_staged"),
                  F.count(F.when(F.col("field1").isNull() | F.col("field2").isNull(), F.lit(1)))
                  .alias("n_null")))

    def count_of(df, name, key="sensor_id"):
        return df.groupBy(F.col(key).alias("sensor_id")).agg(F.count(F.lit(1)).alias(name))

    parts = [staged, count_of(normalized, "n_unique"), count_of(stitched, "n_after_stitch"),
             count_of(imported, "n_imported"), count_of(statistics, "n_stored", "metadata_id"),
             count_of(repaired.where(~F.col("is_baseline")), "n_timeline")]
    d = sensors.select("sensor_id").distinct()
    for p in parts:
        d = d.join(p, "sensor_id", "left")
    counts = ["n_staged", "n_null", "n_unique", "n_after_stitch", "n_imported", "n_stored",
              "n_timeline"]
    return d.select("sensor_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])


def daily_usage(repaired: DataFrame) -> DataFrame:
    """Per sensor and UTC day: sum of the repaired changes (0 when all are null), row count."""
    tl = repaired.where(~F.col("is_baseline"))
    return tl.groupBy("sensor_id", utc_day(F.col("ts")).alias("day")).agg(
        F.coalesce(F.sum("diff"), F.lit(0.0)).alias("usage"), F.count(F.lit(1)).alias("n_rows"))


def _sensor_channels(sensor_config: DataFrame, *cols) -> DataFrame:
    channels = sensor_config.where(F.col("sensor_id").isNotNull()).select("sensor_id", *cols).distinct()
    return beside_rows(channels, sensor_config.count())


def monthly_usage_by_channel(daily: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Fleet usage per channel and month (first day of the UTC month)."""
    d = daily.join(_sensor_channels(sensor_config, "channel"), "sensor_id", "inner")
    return d.groupBy("channel", F.trunc("day", "month").alias("month")).agg(
        F.sum("usage").alias("usage"), F.countDistinct("sensor_id").alias("n_sensors"))


def net_daily_consumption(daily: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Per site and day: grid consumption minus feed-back, from the repaired usage."""
    d = daily.join(_sensor_channels(sensor_config, "source_id", "channel"), "sensor_id", "inner")
    is_in = F.col("channel").startswith("elec_feed_in")
    is_out = F.col("channel").startswith("elec_feed_out")
    d = d.where(is_in | is_out)
    out = d.groupBy("source_id", "day").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("usage"))), F.lit(0.0)).alias("consumed"),
        F.coalesce(F.sum(F.when(is_out, F.col("usage"))), F.lit(0.0)).alias("produced"))
    return out.withColumn("net", F.col("consumed") - F.col("produced"))


def approx_daily_usage_quantiles(daily: DataFrame, sensor_config: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Per channel: exact count and approximate p50, p90, p99 of daily usage.

    percentile_approx keeps a bounded sketch per channel and merges sketches map-side, so a
    channel with billions of sensor-days never gathers its values in one place; its rank error
    is at most n / accuracy.
    """
    d = daily.join(_sensor_channels(sensor_config, "channel"), "sensor_id", "inner")
    q = F.percentile_approx("usage", [0.5, 0.9, 0.99], accuracy)
    out = d.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("channel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
