"""Finding the recorder sensor behind a staged series by its values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["source_id", "channel"]
DIVISORS = (1000000.0, 1000.0, 1.0, 0.001, 0.000001)
# Times are compared in sets of one week, so a pair of series and sensor costs one row a week.
WEEK = 7 * 86400


def match_series(readings: DataFrame, sensor_config: DataFrame, statistics: DataFrame) -> DataFrame:
    """Per staged series, the sensor and unit divisor under which most common readings agree.

    A reading agrees if it equals the sensor's state at the same time to 3 decimals; states of 0 or
    without a finite value say nothing. More than half of the common readings must agree. Only sensors
    that share at least one exact value with a series are looked at further. `status` compares the
    find with the configured sensor: confirmed, conflict, new, or unmatched.
    """
    state = F.round("state", 3)
    states = (statistics.where(~F.isnan("state") & (F.abs("state") < float("inf")) & (state != 0))
              .select(F.col("metadata_id").alias("sensor_id"), F.col("start_ts").alias("ts"), state.alias("value")).distinct())
    timed = readings.select(*SERIES, "resolution", F.col("ts").cast("double").alias("ts"), "value").join(
        states.select("ts").distinct(), "ts", "left_semi")
    scaled = timed.withColumn("divisor", F.explode(F.array(*map(F.lit, DIVISORS)))).withColumn(
        "value", F.round(F.col("value") / F.col("divisor"), 3))
    agreed = scaled.join(states, ["ts", "value"]).groupBy(*SERIES, "sensor_id", "divisor").agg(F.count("*").alias("n_agree"))

    week = F.floor(F.col("ts") / WEEK).alias("week")
    read_at = timed.groupBy(*SERIES, "resolution", week).agg(F.collect_set("ts").alias("read_at"))
    stored_at = states.groupBy("sensor_id", week).agg(F.collect_set("ts").alias("stored_at"))
    common = (agreed.select(*SERIES, "sensor_id").distinct().join(read_at, SERIES).join(stored_at, ["sensor_id", "week"])
              .groupBy(*SERIES, "sensor_id").agg(F.sum(F.size(F.array_intersect("read_at", "stored_at"))).alias("n_common")))
    best = F.max(F.struct("n_agree", (-F.col("sensor_id")).alias("first"), "divisor", "n_common")).alias("best")
    fits = agreed.join(common, [*SERIES, "sensor_id"]).where("2 * n_agree > n_common").groupBy(*SERIES).agg(best)

    configured = sensor_config.groupBy(*SERIES).agg(F.min("sensor_id").alias("configured_id"))
    found = -F.col("best.first")
    status = (F.when(F.col("best").isNull(), "unmatched").when(F.col("configured_id").isNull(), "new")
              .when(F.col("configured_id") == found, "confirmed").otherwise("conflict"))
    return readings.select(*SERIES).distinct().join(fits, SERIES, "left").join(configured, SERIES, "left").select(
        *SERIES, found.alias("sensor_id"), "best.divisor", F.coalesce("best.n_agree", F.lit(0)).alias("n_agree"),
        F.coalesce("best.n_common", F.lit(0)).alias("n_common"), "configured_id", status.alias("status"))
