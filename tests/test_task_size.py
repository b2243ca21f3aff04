"""Tasks are sized by rows, so that a larger table means more tasks and not larger ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterloom.operators import ordered
from meterloom.operators.readings import normalize_readings
from meterloom.operators.reports import duplicate_reading_report, monthly_usage_by_channel
from meterloom.operators.timeline import PASSTHROUGH, repair_timeline, short_term_offsets
from meterloom.plans.history import plan_import


@pytest.fixture()
def ten_rows(monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10, raising=False)


def dealt_out(df) -> list[str]:
    """The exchanges of a plan whose number of tasks is given."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]


def test_duplicate_report(spark, ten_rows):
    readings = spark.range(400).select(F.lit("site").alias("source_id"), F.lit("gas").alias("channel"), F.lit("high").alias("resolution"),
                                       (F.col("id") % 390).alias("ts"), F.lit(1.0).alias("value"), F.lit(1).alias("load_seq"))
    report = duplicate_reading_report(readings)
    assert [", 40)" in line for line in dealt_out(report)] == [True]
    assert report.first()[3:] == (400, 390, 0, 10)


def test_timeline(spark, ten_rows):
    day = 86400.0
    rows = spark.range(400).select(
        F.lit(1).alias("sensor_id"), (F.col("id") * day).alias("ts"), F.col("id").cast("double").alias("value"), F.lit(None).cast("double").alias("old_sum"),
        F.lit(False).alias("is_stored"), *[F.lit(None).cast("double").alias(c) for c in PASSTHROUGH],
        F.lit(25.0).alias("cutoff_new_meter"), F.lit(1000.0).alias("cutoff_invalid_value"))
    repaired = repair_timeline(rows)
    # one exchange of the rows for the totals of the chunks, one for the rows themselves
    assert [", 40)" in line for line in dealt_out(repaired)] == [True, True]
    assert [r.new_sum for r in repaired.orderBy("ts").collect()] == [None, *map(float, range(1, 400))]


def test_many_parts_take_two_exchanges(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1)
    rows = spark.range(250).select((F.col("id") % 50).alias("sensor_id"), F.col("id").alias("ts"), F.lit(1.0).alias("value"))
    dealt = ordered.spread(rows, 250, "sensor_id", "ts")
    # a task that deals out to more than 200 parts would hold all rows of its scan in memory
    assert [line[line.index(", REPARTITION") - 5:line.index(", REPARTITION")] for line in dealt_out(dealt)] == [" 400)", " 200)"]
    assert dealt.columns == rows.columns and sorted(dealt.collect()) == sorted(rows.collect())
    # a grouping by the same keys needs no further exchange, and columns that it does not need are not dealt out
    plan = dealt.groupBy("sensor_id", "ts").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "value" not in plan


def test_normalized_readings(spark, ten_rows):
    readings = spark.range(400).select(F.lit("site").alias("source_id"), F.lit("gas_high_resolution.csv").alias("file_name"), F.col("id").alias("load_seq"),
                                       (F.col("id") % 390).cast("double").alias("field1"), F.col("id").cast("double").alias("field2"))
    sensors = spark.createDataFrame([("site", "gas", 1, 1.0)], "source_id string, channel string, sensor_id long, correction double")
    normalized = normalize_readings(readings, sensors)
    assert [", 40)" in line for line in dealt_out(normalized)] == [True]
    assert sorted(r.value for r in normalized.collect()) == [*map(float, range(10, 400))]


@pytest.mark.parametrize("sent, join", [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")])
def test_readings_are_not_sorted_to_meet_their_sensor(spark, monkeypatch, sent, join):
    monkeypatch.setattr(ordered, "ROWS_TO_ALL", sent, raising=False)
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a great many sensors
    try:
        readings = spark.range(400).select(
            F.lit("site").alias("source_id"), F.concat(F.lit("gas_"), F.col("id") % 3, F.when(F.col("id") < 300, F.lit("_high")).otherwise(F.lit("_low")),
                                                       F.lit("_resolution.csv")).alias("file_name"),
            F.lit(1).alias("load_seq"), (500 - F.col("id")).cast("double").alias("field1"), F.col("id").cast("double").alias("field2"))
        config = spark.createDataFrame([("site", f"gas_{k}", k, 1.0, 25.0, 1000.0) for k in range(3)], "source_id string, channel string, sensor_id long, "
                                       "correction double, cutoff_new_meter double, cutoff_invalid_value double")
        statistics = spark.createDataFrame([(1, k, 490.0, 490.0, 1.0, 1.0) for k in range(2)],
                                           "id long, metadata_id long, start_ts double, created_ts double, state double, sum double")
        plan = plan_import(readings, config, statistics, materialize=False)
        text = plan.imported._jdf.queryExecution().executedPlan().toString()
        assert text.count(join) >= 3 and "SortMergeJoin" not in text
        times = sorted((r.sensor_id, r.ts) for r in plan.imported.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # ids below 300 are fine readings, later ones coarse and older; two sensors have history from 490 on
    assert times == sorted((k % 3, 500 - k) for k in range(400) if k % 3 == 2 or 500 - k < 490)


def test_short_term_offsets(spark, ten_rows):
    rows = spark.range(400).select(F.lit(1).alias("sensor_id"), (F.col("id") + 0.5).alias("ts"), (F.col("id") * 2.0).alias("new_sum"), F.lit(False).alias("is_baseline"))
    short = spark.range(200).select(F.lit(1).alias("metadata_id"), (F.col("id") + 0.5).alias("start_ts"), F.lit(8.0).alias("sum"))
    offsets = short_term_offsets(rows, short)
    assert [", 60)" in line for line in dealt_out(offsets)] == [True]
    assert [tuple(r) for r in offsets.collect()] == [(1, 199.5, 390.0)]


@pytest.mark.parametrize("sent, join", [(1, "BroadcastHashJoin"), (0, "ShuffledHashJoin")])
def test_daily_usage_is_not_sorted_to_meet_its_channel(spark, monkeypatch, sent, join):
    monkeypatch.setattr(ordered, "ROWS_TO_ALL", sent, raising=False)
    daily = spark.range(200).select((F.col("id") % 1 + 1).alias("sensor_id"), F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("day"), F.lit(1.0).alias("usage"))
    config = spark.createDataFrame([(1, "gas")], "sensor_id long, channel string")
    monthly = monthly_usage_by_channel(daily.repartition(2), config)
    text = monthly._jdf.queryExecution().executedPlan().toString()
    assert join in text and "SortMergeJoin" not in text
    assert monthly.where("month = '2025-02-01'").first()[2:] == (28.0, 1)
