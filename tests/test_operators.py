"""Small operators on rows built in the test, including odd rows (nulls, repeats, ties)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterloom.functions.canonical import is_canonical_name
from meterloom.functions.numbers import classify_tariff, parse_number
from meterloom.functions.text import like_match, regex_filter, split_delimited
from meterloom.functions.times import parse_epoch_seconds, utc_weekday
from meterloom.operators import readings as R
from meterloom.operators.ordered import with_previous, with_running_sums


def test_split_delimited_quotes_and_empty_fields(spark):
    df = spark.createDataFrame([('a,"b,c",,"x""y",',), ('"only"',), ("",)], "line string")
    got = [r[0] for r in df.select(split_delimited("line", ",")).collect()]
    assert got == [["a", "b,c", None, 'x"y', None], ["only"], [None]]


def test_regex_filter_reads_null_as_nan(spark):
    df = spark.createDataFrame([("levering",), ("teruglevering",), (None,)], "d string")
    keep = [r[0] for r in df.select(regex_filter("d", "levering")).collect()]
    drop = [r[0] for r in df.select(regex_filter("d", "levering", equal=False)).collect()]
    assert keep == [True, True, False] and drop == [False, False, True]


def test_like_has_no_escape_and_is_case_sensitive(spark):
    df = spark.createDataFrame([("sensor.a_b", "sensor.a_b"), ("sensor.aXb", "sensor.a_b"),
                                ("Sensor.ab", "sensor%"), ("a\\b", "a\\b"), ("a.b", "a_b%"),
                                ("x(y)", "x(%")], "t string, p string")
    assert [r[0] for r in df.select(like_match("t", "p")).collect()] == \
        [True, True, False, True, True, True]


def test_numbers_and_times(spark):
    df = spark.createDataFrame([("1.234,5", "13-10-2025"), ("", "n/a"), ("x", "30-2-2025")],
                               "n string, t string")
    rows = df.select(parse_number("n", ",", ".").alias("n"),
                     parse_epoch_seconds("t", "d-M-yyyy").alias("ts")).collect()
    assert rows[0]["n"] == 1234.5 and rows[0]["ts"] == 1760313600
    assert rows[1]["n"] is None and rows[2]["ts"] is None


def test_only_plain_numbers_parse(spark):
    df = spark.createDataFrame([(t,) for t in ("NaN", "12d", "Infinity", "0x1", "-.5", "7.", "1e3")], "n string")
    assert [r[0] for r in df.select(parse_number("n")).collect()] == [None] * 4 + [-0.5, 7.0, 1000.0]


def test_time_without_offset_is_utc_in_any_session(spark):
    df = spark.createDataFrame([("2025-07-01T10:00:00",), ("2025-07-01T10:00:00+0200",), ("2025-07-01T10:00:00+02:00",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_epoch_seconds("t", "yyyy-MM-dd'T'HH:mm:ss[XXX][XX]")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1751364000, 1751356800, 1751356800]


def test_canonical_name_has_no_trailing_newline(spark):
    df = spark.createDataFrame([("gas_high_resolution.csv",), ("gas_high_resolution.csv\n",)], "n string")
    assert [r[0] for r in df.select(is_canonical_name("n")).collect()] == [True, False]


def test_tariff_days_and_hours(spark):
    # 2025-12-06 is a Saturday, 2025-12-07 a Sunday.
    sat7, sat23, sun12 = 1765004400, 1765062000, 1765108800
    df = spark.createDataFrame([(sat7,), (sat23,), (sun12,), (sat7 - 1,)], "ts long")
    rows = df.select(utc_weekday("ts"), classify_tariff(F.col("ts"))).collect()
    assert [tuple(r) for r in rows] == [(5, 1), (5, 2), (6, 2), (5, 2)]


@pytest.mark.parametrize("span", [1.0, 3.0, 1e9])
def test_chunked_helpers_equal_plain_windows(spark, span):
    rows = [("a", t, float(v) if v is not None else None)
            for t, v in [(1, 1), (2, None), (3, 5), (7, 2), (8, -1), (20, None), (21, 4)]]
    rows += [("b", 5, 3.0), ("c", 2, None)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    prev = {(r["k"], r["t"]): (r["has_prev"], r["prev_v"], r["prev_t"])
            for r in with_previous(df, ["k"], "t", ["v", "t"], span=span).collect()}
    assert prev[("a", 1)] == (False, None, None)
    assert prev[("a", 3)] == (True, None, 2)
    assert prev[("a", 20)] == (True, -1.0, 8)
    assert prev[("b", 5)] == (False, None, None)
    run = {(r["k"], r["t"]): r["s"]
           for r in with_running_sums(df, ["k"], "t", {"s": "v"}, span=span).collect()}
    assert float(run[("a", 2)]) == 1.0 and float(run[("a", 21)]) == 11.0
    assert run[("c", 2)] is None


def test_running_sum_range_frame_shares_ties(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 4.0)],
                               "k string, t long, v double")
    got = sorted(float(r["s"]) for r in with_running_sums(
        df, ["k"], "t", {"s": "v"}, span=1.0, frame="range").collect())
    assert got == [3.0, 3.0, 7.0]


def test_dedup_prefers_newer_delivery_then_larger_value(spark):
    rows = [("s", "gas", "high", 10, 1.0, 1), ("s", "gas", "high", 10, 9.0, 1),
            ("s", "gas", "high", 10, 2.0, 2), ("s", "gas", "high", 10, 2.0, 2),
            ("s", "gas", "high", 11, 5.0, 1)]
    df = spark.createDataFrame(rows, "source_id string, channel string, resolution string, "
                                     "ts long, value double, load_seq long")
    got = sorted(tuple(r) for r in R.dedup_readings(df).collect())
    assert got == [("s", "gas", "high", 10, 2.0, 2), ("s", "gas", "high", 11, 5.0, 1)]


def test_append_providers_later_delivery_wins(spark):
    schema = "source_id string, channel string, resolution string, ts long, value double, load_seq long"
    old = spark.createDataFrame([("s", "gas", "high", 10, 1.0, 2_500_000)], schema)
    new = spark.createDataFrame([("s", "gas", "high", 10, 2.0, 1)], schema)
    got = R.dedup_readings(R.append_providers(old, new)).collect()
    assert [r["value"] for r in got] == [2.0]


def test_sort_readings_orders_each_series(spark):
    df = spark.createDataFrame([("s", "gas", "high", t, 1.0, 1) for t in (5, 3, 9, 1)],
                               "source_id string, channel string, resolution string, ts long, "
                               "value double, load_seq long")
    parts = R.sort_readings(df).rdd.glom().collect()
    flat = [r["ts"] for p in parts for r in p]
    assert flat == sorted(flat)


def test_staged_rows_are_tagged_without_a_shuffle(spark, small_dir, capsys):
    names = ["gas_high_resolution.csv", "gas_low_resolution.csv", "gas_high_resolution.CSV",
             "gas_high_resolution (1).csv", "Gas_low_resolution.csv", "_high_resolution.csv"]
    rows = spark.createDataFrame([("a", n, 1, 60.0, 1.0) for n in names],
                                 "source_id string, file_name string, load_seq long, field1 double, field2 double")
    tagged = {r.file_name: (r.channel, r.resolution, r.reason)
              for r in R.tag_canonical_rows(rows).collect()}
    assert tagged.pop(names[0]) == ("gas", "high", None)
    assert tagged.pop(names[1]) == ("gas", "low", None)
    assert set(tagged.values()) == {(None, None, "bad_file_name")} and len(tagged) == 4
    staged = spark.read.parquet(os.path.join(small_dir, "meter_readings.parquet"))
    R.ingest_canonical(staged)[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan
