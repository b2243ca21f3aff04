"""Filling gaps in a register's history: hours the recorder missed, and days known only as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.ordered import with_nearest, with_previous
from meterloom.tables import STATISTICS_COLUMNS

HOUR, DAY = 3600, 86400
# Days of the channel's usual pattern that count beside a sensor's own hourly data.
PRIOR_DAYS = 5.0


def outage_rows(normalized: DataFrame, statistics: DataFrame, first_new_id) -> DataFrame:
    """New hourly rows for whole hours without a stored row, between two stored rows.

    `normalized` are readings in the sensor's unit; of two resolutions the finer one counts. A reading
    outside the states of its neighbours (the nearest rows with state and sum) is left out, as is one
    without a value. The new sum continues from the earlier neighbour and never exceeds the later one's.
    """
    best = F.min(F.struct("resolution", "value")).alias("_best")  # 'high' sorts before 'low'
    readings = (normalized.where(F.col("ts") % HOUR == 0).groupBy(F.col("sensor_id").alias("metadata_id"), F.col("ts").cast("double").alias("start_ts"))
                .agg(best).select("metadata_id", "start_ts", "_best.value"))
    missed = readings.join(statistics, ["metadata_id", "start_ts"], "left_anti")
    known = F.when(F.col("state").isNotNull() & F.col("sum").isNotNull(), F.struct("state", "sum"))
    stored = statistics.select("metadata_id", "start_ts", known.alias("row"))
    rows = with_nearest(stored.unionByName(missed.withColumn("missed", F.lit(True)), allowMissingColumns=True),
                        ["metadata_id"], "start_ts", "row")
    total = F.round(F.col("before_row.sum") + F.col("value") - F.col("before_row.state"), 3)
    new = {"id": first_new_id + F.monotonically_increasing_id(), "created_ts": F.col("start_ts"), "state": F.col("value"),
           "sum": F.least("after_row.sum", total), **{c: F.lit(None).cast("double") for c in ("mean", "min", "max", "last_reset_ts")}}
    fits = F.col("missed") & F.col("value").between(F.col("before_row.state"), F.col("after_row.state"))
    return rows.where(fits).withColumns(new).select(*STATISTICS_COLUMNS)


def hourly_patterns(steps: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor, `upto`: the share of a day's usage before each UTC hour (25 values from 0 to 1).

    `steps` has sensor_id, hour, amount and seconds. A sensor's own average is blended with that of its
    channel, so a sensor with little or no hourly data follows its channel, or else the whole fleet.
    """
    use = steps.groupBy("sensor_id", "hour").agg(F.sum("amount").alias("amount"), (F.sum("seconds") / HOUR).alias("days"))
    size = use.groupBy("sensor_id").agg(F.sum(F.col("amount") / F.col("days")).alias("per_day")).where("per_day > 0")
    channels = sensors.groupBy("sensor_id").agg(F.min("channel").alias("channel"))
    use = use.join(size, "sensor_id").withColumn("share", F.col("amount") / F.col("per_day"))
    average = F.sum("share") / F.sum("days")
    of_channel = use.join(channels, "sensor_id").groupBy("channel", "hour").agg(average.alias("of_channel"))
    of_fleet = use.groupBy("hour").agg(average.alias("of_fleet"))
    usual = F.coalesce("of_channel", "of_fleet", F.lit(1 / 24))
    blended = (F.coalesce("share", F.lit(0.0)) + PRIOR_DAYS * usual) / (F.coalesce("days", F.lit(0.0)) + PRIOR_DAYS)
    hours = (channels.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
             .join(use.select("sensor_id", "hour", "share", "days"), ["sensor_id", "hour"], "left")
             .join(of_channel, ["channel", "hour"], "left").join(of_fleet, "hour", "left"))
    day = hours.groupBy("sensor_id").agg(F.sort_array(F.collect_list(F.struct("hour", blended.alias("part")))).alias("day"), F.sum(blended).alias("whole"))
    before = F.transform(F.sequence(F.lit(0), F.lit(24)), lambda h: F.aggregate(
        F.slice("day", 1, h), F.lit(0.0), lambda total, x: total + x["part"], lambda total: total / F.col("whole")))
    return day.select("sensor_id", before.alias("upto"))


def _share_before(ts, upto):
    """Whole days since 1970 and the share of the current day's usage, at `ts`."""
    hour = F.floor(F.pmod(ts, F.lit(DAY)) / HOUR).cast("int")
    start, end = F.get(upto, hour), F.get(upto, hour + 1)
    return F.floor(ts / DAY), start + (end - start) * F.pmod(ts, F.lit(HOUR)) / HOUR


def spread_daily_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimated readings at every whole UTC hour between two readings exactly one day apart.

    `readings` has one row per sensor_id and ts; `sensors` has sensor_id, channel and
    cutoff_invalid_value. Days on which the register falls, or rises by more than the cutoff, are left
    alone. Estimates follow the sensor's usual day and stay between the day's two readings.
    """
    limits = sensors.groupBy("sensor_id").agg(F.min("cutoff_invalid_value").alias("cutoff"))
    steps = with_previous(readings.select("sensor_id", "ts", "value"), ["sensor_id"], "ts", ["ts", "value"])
    steps = (steps.withColumns({"seconds": F.col("ts") - F.col("prev_ts"), "amount": F.col("value") - F.col("prev_value")})
             .join(limits, "sensor_id").where("amount >= 0 and value <= prev_value + cutoff"))
    within_hour = F.floor(F.col("prev_ts") / HOUR) == F.floor((F.col("ts") - 1) / HOUR)
    hour = F.floor(F.pmod("prev_ts", F.lit(DAY)) / HOUR).cast("int")
    patterns = hourly_patterns(steps.where(within_hour).withColumn("hour", hour), sensors)
    first = (F.floor(F.col("prev_ts") / HOUR) + 1) * HOUR
    days = steps.where(F.col("seconds") == DAY).join(patterns, "sensor_id").withColumn(
        "at", F.explode(F.sequence(first, F.col("ts") - 1, F.lit(HOUR).cast("long"))))
    (day, share), (first_day, first_share) = _share_before(F.col("at"), F.col("upto")), _share_before(F.col("prev_ts"), F.col("upto"))
    value = F.round(F.col("prev_value") + F.col("amount") * (day - first_day + share - first_share), 3)
    return days.select("sensor_id", F.col("at").alias("ts"), F.greatest("prev_value", F.least("value", value)).alias("value"))
