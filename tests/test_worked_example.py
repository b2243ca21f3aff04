"""One sensor traced by hand through every rule of the import (readings in Wh, kWh sums)."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from meterloom.plans import history as H

H_ = 3600
LOW = "elec_feed_in_tariff_1_low_resolution.csv"
HIGH = "elec_feed_in_tariff_1_high_resolution.csv"


def _stats(rows):
    return pd.DataFrame(
        [{"id": i + 1, "created_ts": float(ts), "metadata_id": 1, "start_ts": float(ts),
          "mean": None, "min": None, "max": None, "last_reset_ts": None,
          "state": state, "sum": total} for i, (ts, state, total) in enumerate(rows)]).astype(
        {"mean": "float64", "min": "float64", "max": "float64", "last_reset_ts": "float64"})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    readings = [(LOW, 0, 100000.0), (LOW, 24, 104000.0), (LOW, 48, 109999.0),
                (HIGH, 48, 110000.0), (HIGH, 48, 110000.0), (HIGH, 49, None),
                (HIGH, 50, 111500.0), (HIGH, 51, 2000.0), (HIGH, 52, 5002000.0),
                (HIGH, 53, 4000.0), (HIGH, 54, 30000.0), (HIGH, 55, 29000.0),
                (HIGH, 56, 31000.0)]
    pd.DataFrame([{"source_id": "home", "file_name": f, "load_seq": 1,
                   "field1": float(h * H_), "field2": v} for f, h, v in readings]).to_parquet(
        os.path.join(root, "meter_readings.parquet"))
    pd.DataFrame([{"source_id": "home", "channel": "elec_feed_in_tariff_1", "sensor_id": 1,
                   "statistic_pattern": "sensor.home%", "source_unit": "Wh",
                   "correction": 1000.0, "cutoff_new_meter": 25.0,
                   "cutoff_invalid_value": 1000.0}]).to_parquet(
        os.path.join(root, "sensor_config.parquet"))
    _stats([(56 * H_, 31.0, 0.5), (57 * H_, 32.0, 1.5)]).to_parquet(
        os.path.join(root, "long_term_stats.parquet"))
    short = _stats([(57 * H_, 32.0, 1.2), (57 * H_ + 300, 32.1, 1.3)])
    short["id"] = [10, 11]
    short.to_parquet(os.path.join(root, "short_term_stats.parquet"))
    return root


def test_long_term_sums(spark, folder):
    rows = {r["start_ts"] / H_: (r["state"], r["sum"])
            for r in H.import_history(spark, folder).collect()}
    assert rows == {
        24: (104.0, 4.0), 48: (110.0, 10.0), 50: (111.5, 11.5), 51: (2.0, 13.5),
        52: (5002.0, 13.5), 53: (4.0, 17.5), 54: (30.0, 43.5), 55: (29.0, 43.5),
        56: (31.0, 44.0), 57: (32.0, 45.0)}


def test_new_rows_get_fresh_ids_and_stored_rows_keep_theirs(spark, folder):
    rows = H.import_history(spark, folder).collect()
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids)
    by_ts = {r["start_ts"] / H_: r for r in rows}
    assert by_ts[56]["id"] == 1 and by_ts[57]["id"] == 2
    assert min(r["id"] for r in rows if r["start_ts"] < 56 * H_) == 3
    assert by_ts[24]["created_ts"] == 24 * H_


def test_short_term_shift(spark, folder):
    rows = {r["start_ts"]: r["sum"] for r in H.import_short_term(spark, folder).collect()}
    assert rows[57 * H_] == pytest.approx(45.0)
    assert rows[57 * H_ + 300] == pytest.approx(45.1)
    offset = H.short_term_offset(spark, folder).collect()
    assert [(r["anchor_ts"], round(r["offset"], 9)) for r in offset] == [(57.0 * H_, 43.8)]


def test_legacy_state_is_the_rebuilt_total(spark, folder):
    rows = {r["start_ts"] / H_: r["state"] for r in H.import_history_legacy(spark, folder).collect()}
    assert rows[24] == 4.0 and rows[54] == 43.5 and rows[57] == 32.0


def test_dry_run_lists_inserts_and_changed_sums(spark, folder):
    rows = {r["start_ts"] / H_: (r["action"], r["old_sum"], r["new_sum"])
            for r in H.import_dry_run(spark, folder).collect()}
    assert rows[56] == ("update", 0.5, 44.0)
    assert rows[24] == ("insert", None, 4.0)
    assert len(rows) == 10


def test_legacy_short_term_shift(spark, folder):
    rows = {r["start_ts"]: r["sum"] for r in H.import_short_term_legacy(spark, folder).collect()}
    assert rows[57 * H_] == pytest.approx(45.0)
    assert rows[57 * H_ + 300] == pytest.approx(45.1)


def test_legacy_short_term_nulls_sensors_without_anchor(spark, small_dir):
    from pyspark.sql import functions as F

    from meterloom.tables import read_table

    offsets = H.plan_import(read_table(spark, small_dir, "meter_readings"),
                            read_table(spark, small_dir, "sensor_config"),
                            read_table(spark, small_dir, "long_term_stats"),
                            H.ImportOptions(legacy=True))
    anchored = {r["metadata_id"] for r in H.T.short_term_offsets(
        offsets.repaired, read_table(spark, small_dir, "short_term_stats")).collect()}
    taking_part = {r["sensor_id"] for r in read_table(spark, small_dir, "sensor_config")
                   .where(F.col("sensor_id").isNotNull()).collect()}
    shifted = H.import_short_term_legacy(spark, small_dir)
    before = {(r["metadata_id"], r["start_ts"]): r["sum"]
              for r in read_table(spark, small_dir, "short_term_stats").collect()}
    for r in shifted.collect():
        if r["metadata_id"] in taking_part and r["metadata_id"] not in anchored:
            assert r["sum"] is None
        elif r["metadata_id"] not in taking_part:
            assert r["sum"] == before[(r["metadata_id"], r["start_ts"])]
