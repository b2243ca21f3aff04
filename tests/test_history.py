"""The history import against its check SQL, on the shipped tables and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from meterloom.plans import history as H
from meterloom.plans import history_sql as S
from tests.sqlcheck import assert_same

CASES = [
    ("normalize_readings", H.normalize_readings, S.NORMALIZE_READINGS_SQL),
    ("stitch_resolutions", H.stitch_resolutions, S.STITCH_RESOLUTIONS_SQL),
    ("trim_overlap", H.trim_overlap, S.TRIM_OVERLAP_SQL),
    ("rebuild_timeline", H.rebuild_timeline, S.REBUILD_TIMELINE_SQL),
    ("import_history", H.import_history, S.IMPORT_HISTORY_SQL),
    ("import_history_legacy", H.import_history_legacy, S.IMPORT_HISTORY_LEGACY_SQL),
    ("short_term_offset", H.short_term_offset, S.SHORT_TERM_OFFSET_SQL),
    ("import_short_term", H.import_short_term, S.IMPORT_SHORT_TERM_SQL),
    ("import_dry_run", H.import_dry_run, S.IMPORT_DRY_RUN_SQL),
    ("configured_sensor_statistics", H.configured_sensor_statistics,
     S.CONFIGURED_SENSOR_STATISTICS_SQL),
    ("downsample_hourly", H.downsample_hourly, S.DOWNSAMPLE_HOURLY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,query,sql", CASES[:7], ids=[c[0] for c in CASES[:7]])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_preview_writes_nothing(spark, small_dir):
    root = spark.sparkContext.getCheckpointDir()
    before = sorted(os.walk(root.removeprefix("file:")))
    assert H.import_dry_run(spark, small_dir).count() > 0
    assert sorted(os.walk(root.removeprefix("file:"))) == before
