"""Report, audit and configuration queries against their check SQL."""

from __future__ import annotations

import duckdb
import pytest

from meterloom.plans import reports as Q
from meterloom.plans import reports_sql as S
from tests.sqlcheck import assert_same, duckdb_rows

CASES = [
    ("ingest_canonical_series", Q.ingest_canonical_series, S.INGEST_CANONICAL_SERIES_SQL),
    ("dedup_readings", Q.dedup_readings, S.DEDUP_READINGS_SQL),
    ("series_gap_report", Q.series_gap_report, S.SERIES_GAP_REPORT_SQL),
    ("duplicate_reading_report", Q.duplicate_reading_report, S.DUPLICATE_READING_REPORT_SQL),
    ("unmatched_series", Q.unmatched_series, S.UNMATCHED_SERIES_SQL),
    ("validate_canonical_files", Q.validate_canonical_files, S.VALIDATE_CANONICAL_FILES_SQL),
    ("resolve_sensor_ids", Q.resolve_sensor_ids, S.RESOLVE_SENSOR_IDS_SQL),
    ("resolve_sensor_config", Q.resolve_sensor_config, S.RESOLVE_SENSOR_CONFIG_SQL),
    ("export_sensor_history", Q.export_sensor_history, S.EXPORT_SENSOR_HISTORY_SQL),
    ("snapshot_statistics", Q.snapshot_statistics, S.SNAPSHOT_STATISTICS_SQL),
    ("compare_import_snapshots", Q.compare_import_snapshots, S.COMPARE_IMPORT_SNAPSHOTS_SQL),
    ("repair_audit", Q.repair_audit, S.REPAIR_AUDIT_SQL),
    ("meter_swap_events", Q.meter_swap_events, S.METER_SWAP_EVENTS_SQL),
    ("invalid_delta_events", Q.invalid_delta_events, S.INVALID_DELTA_EVENTS_SQL),
    ("check_seam_continuity", Q.check_seam_continuity, S.CHECK_SEAM_CONTINUITY_SQL),
    ("find_sum_decreases", Q.find_sum_decreases, S.FIND_SUM_DECREASES_SQL),
    ("check_short_long_agreement", Q.check_short_long_agreement,
     S.CHECK_SHORT_LONG_AGREEMENT_SQL),
    ("sensor_history_bounds", Q.sensor_history_bounds, S.SENSOR_HISTORY_BOUNDS_SQL),
    ("import_coverage_report", Q.import_coverage_report, S.IMPORT_COVERAGE_REPORT_SQL),
    ("daily_usage", Q.daily_usage, S.DAILY_USAGE_SQL),
    ("monthly_usage_by_channel", Q.monthly_usage_by_channel, S.MONTHLY_USAGE_BY_CHANNEL_SQL),
    ("net_daily_consumption", Q.net_daily_consumption, S.NET_DAILY_CONSUMPTION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_quantiles_are_within_rank_tolerance(spark, small_dir):
    got = {r["channel"]: r for r in Q.approx_daily_usage_quantiles(spark, small_dir).collect()}
    values = duckdb_rows(small_dir, S.MONTHLY_USAGE_BY_CHANNEL_SQL.split("SELECT c.channel")[0]
                         + "SELECT c.channel, d.usage FROM daily d JOIN (SELECT DISTINCT "
                         "sensor_id, channel FROM sensor_config WHERE sensor_id IS NOT NULL) c "
                         "ON c.sensor_id = d.sensor_id", ["channel", "usage"])
    by_channel = {}
    for channel, usage in values:
        by_channel.setdefault(channel, []).append(usage)
    assert set(got) == set(by_channel)
    for channel, vals in by_channel.items():
        vals.sort()
        n = len(vals)
        assert got[channel]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = -(-int(q * n * 1000000) // 1000000)
            v = got[channel][col]
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks, (channel, col, v)
            assert min(abs(r - max(exact_rank, 1)) for r in ranks) <= 0.01 * n + 1
