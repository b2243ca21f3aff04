"""Check SQL (DuckDB dialect) for the report and audit queries, row by row from the rules."""

from meterloom.plans.history_sql import _MERGE, _OFFSETS, _ctes

_CANONICAL = r"'^([a-z0-9_]+)_(high|low)_resolution\.csv$'"

_INGEST = f"""
SELECT source_id, regexp_extract(file_name, {_CANONICAL}, 1) AS channel,
       regexp_extract(file_name, {_CANONICAL}, 2) AS resolution,
       CAST(round(field1) AS BIGINT) AS ts, field2 AS value, load_seq
FROM meter_readings
WHERE regexp_matches(file_name, {_CANONICAL}) AND field1 IS NOT NULL AND field2 IS NOT NULL
"""

INGEST_CANONICAL_SERIES_SQL = _INGEST

DEDUP_READINGS_SQL = f"""
SELECT source_id, channel, resolution, ts, value, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id, channel, resolution, ts
                               ORDER BY load_seq DESC, value DESC) AS rn
  FROM ({_INGEST})) WHERE rn = 1
"""

SERIES_GAP_REPORT_SQL = f"""
SELECT source_id, channel, resolution, prev_ts AS gap_start, ts AS gap_end,
       ts - prev_ts AS gap_seconds
FROM (SELECT *, lag(ts) OVER (PARTITION BY source_id, channel, resolution ORDER BY ts) AS prev_ts
      FROM ({DEDUP_READINGS_SQL}))
WHERE ts - prev_ts > 86400
"""

DUPLICATE_READING_REPORT_SQL = f"""
WITH ing AS ({_INGEST}),
per_ts AS (SELECT source_id, channel, resolution, ts, count(DISTINCT value) AS nv
           FROM ing GROUP BY ALL),
exact AS (SELECT DISTINCT source_id, channel, resolution, ts, value, load_seq FROM ing),
totals AS (SELECT source_id, channel, resolution, count(*) AS n_rows, count(DISTINCT ts) AS n_ts
           FROM ing GROUP BY ALL)
SELECT t.source_id, t.channel, t.resolution, t.n_rows, t.n_ts,
       (SELECT count(*) FROM per_ts p WHERE p.source_id = t.source_id AND p.channel = t.channel
          AND p.resolution = t.resolution AND p.nv >= 2) AS n_conflicts,
       t.n_rows - (SELECT count(*) FROM exact e WHERE e.source_id = t.source_id
          AND e.channel = t.channel AND e.resolution = t.resolution) AS n_exact_repeats
FROM totals t
"""

UNMATCHED_SERIES_SQL = f"""
WITH staged AS (SELECT DISTINCT source_id, channel FROM ({_INGEST})),
cfg AS (SELECT DISTINCT source_id, channel FROM sensor_config)
SELECT source_id, channel, 'no_config' AS side FROM staged
WHERE (source_id, channel) NOT IN (SELECT (source_id, channel) FROM cfg)
UNION ALL
SELECT source_id, channel, 'no_readings' AS side FROM cfg
WHERE (source_id, channel) NOT IN (SELECT (source_id, channel) FROM staged)
"""

VALIDATE_CANONICAL_FILES_SQL = f"""
WITH files AS (
  SELECT source_id, file_name, count(*) AS n_rows,
         count(*) FILTER (WHERE field1 IS NULL) AS n_null_ts,
         count(*) FILTER (WHERE field2 IS NULL) AS n_null_value,
         min(field1) AS min_ts, max(field1) AS max_ts,
         regexp_matches(file_name, {_CANONICAL}) AS valid
  FROM meter_readings GROUP BY source_id, file_name
)
SELECT f.source_id, f.file_name, f.valid,
       CASE WHEN f.valid THEN regexp_extract(f.file_name, {_CANONICAL}, 1) END AS channel,
       CASE WHEN f.valid THEN regexp_extract(f.file_name, {_CANONICAL}, 2) END AS resolution,
       f.valid AND EXISTS (SELECT 1 FROM sensor_config c WHERE c.source_id = f.source_id
         AND c.channel = regexp_extract(f.file_name, {_CANONICAL}, 1)) AS configured,
       f.n_rows, f.n_null_ts, f.n_null_value, f.min_ts, f.max_ts
FROM files f
"""

RESOLVE_SENSOR_IDS_SQL = r"""
WITH cfg AS (SELECT DISTINCT source_id, channel, sensor_id, statistic_pattern FROM sensor_config),
m AS (
  SELECT c.source_id, c.channel, c.sensor_id AS given_id, count(s.id) AS n_matches,
         CASE WHEN count(s.id) = 1 THEN min(s.id) END AS matched_id
  FROM cfg c LEFT JOIN statistics_meta s ON s.statistic_id LIKE c.statistic_pattern
  GROUP BY c.source_id, c.channel, c.sensor_id
)
SELECT source_id, channel, given_id, n_matches, matched_id,
       coalesce(given_id, matched_id) AS resolved_id FROM m
"""

RESOLVE_SENSOR_CONFIG_SQL = r"""
WITH ids AS (""" + RESOLVE_SENSOR_IDS_SQL + r"""),
sizes(unit, kind, size) AS (VALUES ('wh', 'energy', 1.0), ('kwh', 'energy', 1000.0),
  ('mwh', 'energy', 1000000.0), ('l', 'volume', 1.0), ('m³', 'volume', 1000.0)),
cuts(unit, cn, ci) AS (VALUES ('wh', 25000.0, 1000000.0), ('l', 25000.0, 1000000.0),
  ('kwh', 25.0, 1000.0), ('m³', 25.0, 1000.0), ('mwh', 0.025, 1.0)),
d AS (
  SELECT i.*, c.source_unit, c.correction AS given_c, c.cutoff_new_meter AS given_n,
         c.cutoff_invalid_value AS given_i, s.unit_of_measurement AS target_unit,
         replace(lower(trim(c.source_unit)), 'm3', 'm³') AS su,
         replace(lower(trim(s.unit_of_measurement)), 'm3', 'm³') AS tu
  FROM ids i
  JOIN (SELECT DISTINCT * EXCLUDE (statistic_pattern, sensor_id) FROM sensor_config) c
    ON c.source_id = i.source_id AND c.channel = i.channel
  LEFT JOIN statistics_meta s ON s.id = i.resolved_id
),
e AS (
  SELECT d.*, coalesce(given_c, CASE WHEN ss.kind = ts.kind THEN ts.size / ss.size END) AS corr,
         coalesce(given_n, k.cn) AS cutn, coalesce(given_i, k.ci) AS cuti
  FROM d LEFT JOIN sizes ss ON ss.unit = d.su LEFT JOIN sizes ts ON ts.unit = d.tu
  LEFT JOIN cuts k ON k.unit = d.tu
)
SELECT source_id, channel, resolved_id AS sensor_id, target_unit, corr AS correction,
       cutn AS cutoff_new_meter, cuti AS cutoff_invalid_value,
       CASE WHEN resolved_id IS NULL AND n_matches = 0 THEN 'no_sensor'
            WHEN resolved_id IS NULL AND n_matches > 1 THEN 'ambiguous_sensor'
            WHEN corr IS NULL OR cutn IS NULL OR cuti IS NULL THEN 'unit_mismatch'
            ELSE 'ok' END AS status
FROM e
"""

EXPORT_SENSOR_HISTORY_SQL = r"""
SELECT metadata_id, CAST(trunc(start_ts) AS BIGINT) AS start_ts, state FROM long_term_stats
WHERE metadata_id IN (SELECT sensor_id FROM sensor_config WHERE sensor_id IS NOT NULL)
"""

_SNAPSHOT = r"""
SELECT 'long' AS table_name, id, metadata_id, start_ts, created_ts, state, sum FROM {long}
WHERE metadata_id IN (SELECT sensor_id FROM sensor_config WHERE sensor_id IS NOT NULL)
UNION ALL
SELECT 'short' AS table_name, id, metadata_id, start_ts, created_ts, state, sum FROM {short}
WHERE metadata_id IN (SELECT sensor_id FROM sensor_config WHERE sensor_id IS NOT NULL)
"""

SNAPSHOT_STATISTICS_SQL = _SNAPSHOT.format(long="long_term_stats", short="short_term_stats")

COMPARE_IMPORT_SNAPSHOTS_SQL = _ctes() + _OFFSETS + ", merged AS (" + _MERGE.format(
    state="t.value") + r"""),
shifted AS (
  SELECT s.id, s.created_ts, s.metadata_id, s.start_ts, s.state,
         CASE WHEN o.metadata_id IS NULL THEN s.sum ELSE s.sum + o."offset" END AS sum
  FROM short_term_stats s LEFT JOIN offsets o ON s.metadata_id = o.metadata_id
),
old AS (""" + _SNAPSHOT.format(long="long_term_stats", short="short_term_stats") + r"""),
new AS (""" + _SNAPSHOT.format(long="merged", short="shifted") + r""")
SELECT 'old' AS side, * FROM (SELECT table_name, metadata_id, start_ts, created_ts, state, sum FROM old
  EXCEPT SELECT table_name, metadata_id, start_ts, created_ts, state, sum FROM new)
UNION ALL
SELECT 'new' AS side, * FROM (SELECT table_name, metadata_id, start_ts, created_ts, state, sum FROM new
  EXCEPT SELECT table_name, metadata_id, start_ts, created_ts, state, sum FROM old)
"""

REPAIR_AUDIT_SQL = _ctes() + r"""
SELECT sensor_id, count(*) AS n_rows,
       count(*) FILTER (WHERE old_sum IS NULL) AS n_imported,
       count(*) FILTER (WHERE old_sum IS NOT NULL) AS n_stored,
       count(*) FILTER (WHERE raw_diff IS NULL) AS n_seam,
       count(*) FILTER (WHERE d1 < 0 AND value < cutoff_new_meter) AS n_reset,
       count(*) FILTER (WHERE d2 < 0) AS n_zero_negative,
       count(*) FILTER (WHERE d2 > cutoff_invalid_value) AS n_zero_large
FROM reset GROUP BY sensor_id
"""

METER_SWAP_EVENTS_SQL = _ctes() + r"""
SELECT sensor_id, ts, value, d1 AS diff_before,
       CASE WHEN d2 < 0 OR d2 > cutoff_invalid_value THEN 0 ELSE d2 END AS diff,
       CASE WHEN old_sum IS NULL THEN 'imported' ELSE 'stored' END AS origin
FROM reset WHERE d1 < 0 AND value < cutoff_new_meter
"""

INVALID_DELTA_EVENTS_SQL = _ctes() + r"""
SELECT sensor_id, ts, value, d2 AS diff_before,
       CASE WHEN d2 < 0 THEN 'negative' ELSE 'too_large' END AS reason,
       CASE WHEN old_sum IS NULL THEN 'imported' ELSE 'stored' END AS origin
FROM reset WHERE d2 < 0 OR d2 > cutoff_invalid_value
"""

CHECK_SEAM_CONTINUITY_SQL = _ctes() + r"""
, li AS (SELECT i.sensor_id, i.ts, i.value FROM imported i
         JOIN (SELECT sensor_id, max(ts) AS m FROM imported GROUP BY 1) x
           ON x.sensor_id = i.sensor_id AND x.m = i.ts),
fs AS (SELECT l.metadata_id, l.start_ts, l.state FROM long_term_stats l
       JOIN (SELECT metadata_id, min(start_ts) AS m FROM long_term_stats GROUP BY 1) x
         ON x.metadata_id = l.metadata_id AND x.m = l.start_ts)
SELECT li.sensor_id, li.ts AS last_import_ts, li.value AS last_import_value,
       fs.start_ts AS first_stored_ts, fs.state AS first_state,
       CASE WHEN li.value <> 0 THEN fs.state / li.value END AS ratio
FROM li JOIN fs ON fs.metadata_id = li.sensor_id
"""

FIND_SUM_DECREASES_SQL = r"""
SELECT metadata_id, start_ts, sum, prev_start_ts, prev_sum FROM (
  SELECT metadata_id, start_ts, sum,
         lag(start_ts) OVER w AS prev_start_ts, lag(sum) OVER w AS prev_sum
  FROM long_term_stats WHERE sum IS NOT NULL
  WINDOW w AS (PARTITION BY metadata_id ORDER BY start_ts))
WHERE sum < prev_sum
"""

CHECK_SHORT_LONG_AGREEMENT_SQL = r"""
SELECT s.metadata_id, count(*) AS n_matched, max(abs(s.sum - l.sum)) AS max_abs_diff
FROM short_term_stats s JOIN long_term_stats l
  ON l.metadata_id = s.metadata_id AND l.start_ts = s.start_ts
GROUP BY s.metadata_id
"""

SENSOR_HISTORY_BOUNDS_SQL = _ctes() + r"""
SELECT s.sensor_id,
  (SELECT min(start_ts) FROM long_term_stats l WHERE l.metadata_id = s.sensor_id) AS first_stored_ts,
  (SELECT max(start_ts) FROM long_term_stats l WHERE l.metadata_id = s.sensor_id) AS last_stored_ts,
  (SELECT count(*) FROM long_term_stats l WHERE l.metadata_id = s.sensor_id) AS n_stored,
  (SELECT min(ts) FROM normalized n WHERE n.sensor_id = s.sensor_id AND resolution = 'high') AS first_high_ts,
  (SELECT min(ts) FROM normalized n WHERE n.sensor_id = s.sensor_id AND resolution = 'low') AS first_low_ts,
  (SELECT max(ts) FROM imported i WHERE i.sensor_id = s.sensor_id) AS last_import_ts
FROM settings s
"""

IMPORT_COVERAGE_REPORT_SQL = _ctes() + r"""
, named AS (
  SELECT c.sensor_id, m.field1, m.field2 FROM meter_readings m
  JOIN cfg c ON c.source_id = m.source_id
   AND c.channel = regexp_extract(m.file_name, '^([a-z0-9_]+)_(high|low)_resolution\.csv$', 1)
  WHERE regexp_matches(m.file_name, '^([a-z0-9_]+)_(high|low)_resolution\.csv$')
)
SELECT s.sensor_id,
  (SELECT count(*) FROM named x WHERE x.sensor_id = s.sensor_id) AS n_staged,
  (SELECT count(*) FROM named x WHERE x.sensor_id = s.sensor_id
     AND (x.field1 IS NULL OR x.field2 IS NULL)) AS n_null,
  (SELECT count(*) FROM normalized x WHERE x.sensor_id = s.sensor_id) AS n_unique,
  (SELECT count(*) FROM stitched x WHERE x.sensor_id = s.sensor_id) AS n_after_stitch,
  (SELECT count(*) FROM imported x WHERE x.sensor_id = s.sensor_id) AS n_imported,
  (SELECT count(*) FROM long_term_stats x WHERE x.metadata_id = s.sensor_id) AS n_stored,
  (SELECT count(*) FROM timeline x WHERE x.sensor_id = s.sensor_id) AS n_timeline
FROM settings s
"""

_DAILY = r"""
daily AS (
  SELECT sensor_id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
         coalesce(sum(diff), 0) AS usage, count(*) AS n_rows
  FROM timeline GROUP BY 1, 2
)
"""

DAILY_USAGE_SQL = _ctes() + "," + _DAILY + "SELECT * FROM daily"

MONTHLY_USAGE_BY_CHANNEL_SQL = _ctes() + "," + _DAILY + r"""
SELECT c.channel, CAST(date_trunc('month', d.day) AS DATE) AS month, sum(d.usage) AS usage,
       count(DISTINCT d.sensor_id) AS n_sensors
FROM daily d JOIN (SELECT DISTINCT sensor_id, channel FROM sensor_config
                   WHERE sensor_id IS NOT NULL) c ON c.sensor_id = d.sensor_id
GROUP BY 1, 2
"""

NET_DAILY_CONSUMPTION_SQL = _ctes() + "," + _DAILY + r"""
SELECT c.source_id, d.day,
       coalesce(sum(d.usage) FILTER (WHERE c.channel LIKE 'elec\_feed\_in%' ESCAPE '\'), 0) AS consumed,
       coalesce(sum(d.usage) FILTER (WHERE c.channel LIKE 'elec\_feed\_out%' ESCAPE '\'), 0) AS produced,
       coalesce(sum(d.usage) FILTER (WHERE c.channel LIKE 'elec\_feed\_in%' ESCAPE '\'), 0)
     - coalesce(sum(d.usage) FILTER (WHERE c.channel LIKE 'elec\_feed\_out%' ESCAPE '\'), 0) AS net
FROM daily d JOIN (SELECT DISTINCT sensor_id, source_id, channel FROM sensor_config
                   WHERE sensor_id IS NOT NULL) c ON c.sensor_id = d.sensor_id
WHERE c.channel LIKE 'elec\_feed\_in%' ESCAPE '\' OR c.channel LIKE 'elec\_feed\_out%' ESCAPE '\'
GROUP BY 1, 2
"""

MATCH_SERIES_BY_VALUES_SQL = f"""
WITH readings AS (SELECT source_id, channel, resolution, ts, value FROM ({DEDUP_READINGS_SQL})),
states AS (SELECT DISTINCT metadata_id, start_ts, round(state, 3) AS state FROM long_term_stats
           WHERE isfinite(state) AND round(state, 3) <> 0),
common AS (SELECT source_id, channel, metadata_id, count(DISTINCT (resolution, ts)) AS n_common
           FROM readings JOIN states ON ts = start_ts GROUP BY ALL),
agree AS (SELECT source_id, channel, metadata_id, divisor, count(*) AS n_agree
          FROM readings JOIN states ON ts = start_ts,
               (SELECT unnest([1000000.0, 1000.0, 1.0, 0.001, 0.000001]::DOUBLE[]) AS divisor)
          WHERE round(value / divisor, 3) = state GROUP BY ALL),
fits AS (SELECT *, row_number() OVER (PARTITION BY source_id, channel
                                      ORDER BY n_agree DESC, metadata_id) AS rn
         FROM agree JOIN common USING (source_id, channel, metadata_id) WHERE 2 * n_agree > n_common),
cfg AS (SELECT source_id, channel, min(sensor_id) AS configured_id FROM sensor_config GROUP BY ALL)
SELECT source_id, channel, metadata_id AS sensor_id, divisor, coalesce(n_agree, 0) AS n_agree,
       coalesce(n_common, 0) AS n_common, configured_id,
       CASE WHEN metadata_id IS NULL THEN 'unmatched' WHEN configured_id IS NULL THEN 'new'
            WHEN configured_id = metadata_id THEN 'confirmed' ELSE 'conflict' END AS status
FROM (SELECT DISTINCT source_id, channel FROM readings)
LEFT JOIN (SELECT * FROM fits WHERE rn = 1) USING (source_id, channel)
LEFT JOIN cfg USING (source_id, channel)
"""
