"""Older deliveries, missed hours, daily readings and series without a sensor, on small rows made up for the tests."""

from __future__ import annotations

import pytest

from meterloom.operators import gaps
from meterloom.operators.matching import match_series
from meterloom.operators.ordered import with_nearest
from meterloom.plans import backfill, reports_sql
from tests.sqlcheck import assert_same

HOUR, DAY = 3600, 86400
NORMALIZED = "sensor_id long, resolution string, ts long, value double"
SENSORS = "sensor_id long, channel string, cutoff_invalid_value double"


@pytest.mark.parametrize("span", [1, 3, 100])
def test_nearest_values_do_not_depend_on_chunks(spark, span):
    values = [None, 5, None, None, 7, 8, None, None, None, 9, None]
    rows = spark.createDataFrame([(1, k, v) for k, v in enumerate(values)] + [(2, 4, None)], "key int, at long, v int")
    got = {(r.key, r["at"]): (r.before_v, r.after_v) for r in with_nearest(rows, ["key"], "at", "v", span=span).collect()}
    for k in range(len(values)):
        assert got[1, k] == (next((v for v in values[:k][::-1] if v), None), next((v for v in values[k + 1:] if v), None))
    assert got[2, 4] == (None, None)


def test_daily_readings_follow_the_usual_day(spark):
    """Sensor 1 uses energy from 8 to 12 only; sensor 2 has the same channel and only daily readings."""
    use = lambda hour: 1.0 if 8 <= hour % 24 < 12 else 0.0
    total, hourly = 0.0, []
    for hour in range(24 * 40):
        hourly.append((1, hour * HOUR, total))
        total += use(hour)
    daily = [(1, 41 * DAY, total + 4)] + [(2, d * DAY, v) for d, v in ((0, 0.0), (1, 8.0), (2, 7.0), (3, 2000.0), (5, 2001.0))]
    last = (1, 40 * DAY, total)
    readings = spark.createDataFrame([*hourly, last, *daily], "sensor_id long, ts long, value double")
    sensors = spark.createDataFrame([(1, "gas", 1000.0), (2, "gas", 1000.0), (3, "water", 1000.0)], SENSORS)
    got = {(r.sensor_id, r.ts // HOUR): r.value for r in gaps.spread_daily_readings(readings, sensors).collect()}
    assert set(got) == {(1, 960 + h) for h in range(1, 24)} | {(2, h) for h in range(1, 24)}
    for h in range(1, 24):
        used = sum(map(use, range(h)))
        assert got[1, 960 + h] == pytest.approx(total + used, abs=1e-3)
        assert got[2, h] == pytest.approx(2 * used, abs=1e-3)


def test_days_without_any_pattern_are_spread_evenly(spark):
    half = HOUR // 2
    readings = spark.createDataFrame([(1, half, 0.0), (1, half + DAY, 24.0)], "sensor_id long, ts long, value double")
    sensors = spark.createDataFrame([(1, "gas", 1000.0)], SENSORS)
    got = sorted((r.ts // HOUR, r.value) for r in gaps.spread_daily_readings(readings, sensors).collect())
    assert got == [(h, h - 0.5) for h in range(1, 25)]


def test_series_are_matched_by_value(spark):
    series = {"a": [1000.0, 2000.0, 2500.0], "b": [7.0, 8.0, 9.0], "c": [0.0, 0.0, 0.0]}
    readings = spark.createDataFrame([(s, "gas", "high", h * HOUR, v) for s, values in series.items() for h, v in enumerate(values)],
                                     "source_id string, channel string, resolution string, ts long, value double")
    states = {5: [1.0, 2.0, 2.4], 6: [1.0, 9.9, 9.9], 7: [7.0, 8.0, 9.0], 8: [0.0, float("nan"), None], 9: [7.0, 8.0, 9.0]}
    statistics = spark.createDataFrame([(i, float(h * HOUR), v) for i, values in states.items() for h, v in enumerate(values)],
                                       "metadata_id long, start_ts double, state double")
    config = spark.createDataFrame([("b", "gas", 9), ("b", "gas", 9), ("c", "gas", 8)], "source_id string, channel string, sensor_id long")
    got = {r[0]: tuple(r)[2:] for r in match_series(readings, config, statistics).collect()}
    assert got == {"a": (5, 1000.0, 2, 3, None, "new"), "b": (7, 1.0, 3, 3, 9, "conflict"), "c": (None, None, 0, 0, 8, "unmatched")}


@pytest.mark.parametrize("tables", ["small_dir", "mid_dir", "odd_dir"])
def test_matches_equal_check_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(backfill.match_series_by_values(spark, folder), folder, reports_sql.MATCH_SERIES_BY_VALUES_SQL)
