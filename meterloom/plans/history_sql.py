"""Check SQL (DuckDB dialect) for the history import, over tables registered under their names.

Each constant is a complete query written row by row from the rules, with plain windows over
whole sensors. Tests run it on the same tables and compare with the Spark jobs.
"""

# Shared CTEs: configuration, normalized, stitched and trimmed readings, and the timeline with
# its baseline flag. `{settings}` picks normal or fixed legacy settings.
_CTES = r"""
WITH cfg AS (
  SELECT DISTINCT source_id, channel, sensor_id, {correction} AS correction,
         {cutoff_new} AS cutoff_new_meter, {cutoff_invalid} AS cutoff_invalid_value
  FROM sensor_config
  WHERE sensor_id IS NOT NULL {usable}
),
settings AS (
  SELECT sensor_id, min(cutoff_new_meter) AS cutoff_new_meter,
         min(cutoff_invalid_value) AS cutoff_invalid_value
  FROM cfg GROUP BY sensor_id
),
staged AS (
  SELECT source_id,
         regexp_extract(file_name, '^([a-z0-9_]+)_(high|low)_resolution\.csv$', 1) AS channel,
         regexp_extract(file_name, '^([a-z0-9_]+)_(high|low)_resolution\.csv$', 2) AS resolution,
         field1, field2, load_seq
  FROM meter_readings
  WHERE regexp_matches(file_name, '^([a-z0-9_]+)_(high|low)_resolution\.csv$')
    AND field1 IS NOT NULL AND field2 IS NOT NULL
),
scaled AS (
  SELECT c.sensor_id, s.resolution, CAST(round(s.field1) AS BIGINT) AS ts,
         round(s.field2 / c.correction, 3) AS value, s.load_seq
  FROM staged s JOIN cfg c ON s.source_id = c.source_id AND s.channel = c.channel
),
normalized AS (
  SELECT sensor_id, resolution, ts, value, load_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, resolution, ts
                                 ORDER BY load_seq DESC, value DESC) AS rn
    FROM scaled) WHERE rn = 1
),
first_high AS (
  SELECT sensor_id, min(ts) AS fh FROM normalized WHERE resolution = 'high' GROUP BY sensor_id
),
stitched AS (
  SELECT n.sensor_id, n.ts, n.value, n.resolution
  FROM normalized n LEFT JOIN first_high f ON n.sensor_id = f.sensor_id
  WHERE n.resolution = 'high' OR n.ts < coalesce(f.fh, {as_of})
),
first_stored AS (
  SELECT metadata_id, min(start_ts) AS fs FROM long_term_stats GROUP BY metadata_id
),
imported AS (
  SELECT s.* FROM stitched s LEFT JOIN first_stored f ON s.sensor_id = f.metadata_id
  WHERE f.fs IS NULL OR s.ts < f.fs
),
trows AS (
  SELECT sensor_id, CAST(ts AS DOUBLE) AS ts, value, CAST(NULL AS DOUBLE) AS old_sum FROM imported
  UNION ALL
  SELECT metadata_id, start_ts, state, sum FROM long_term_stats
  WHERE metadata_id IN (SELECT sensor_id FROM settings)
),
lagged AS (
  SELECT *,
    CASE WHEN old_sum IS NULL THEN round(value - lag(value, 1, 0) OVER w, 3)
         ELSE old_sum - lag(old_sum, 1, 0) OVER w END AS raw_diff,
    min(CASE WHEN old_sum IS NULL THEN ts END) OVER (PARTITION BY sensor_id) AS baseline_ts
  FROM trows WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
),
kept AS (
  SELECT l.*, s.cutoff_new_meter, s.cutoff_invalid_value,
         coalesce(raw_diff, round(old_sum, 3)) AS d1
  FROM lagged l JOIN settings s ON l.sensor_id = s.sensor_id
  WHERE baseline_ts IS NULL OR ts <> baseline_ts
),
reset AS (
  SELECT *, CASE WHEN d1 < 0 AND value < cutoff_new_meter THEN round(value, 3) ELSE d1 END AS d2
  FROM kept
),
timeline AS (
  SELECT sensor_id, ts, value, old_sum, diff,
         round(sum(diff) OVER (PARTITION BY sensor_id ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 3) AS new_sum
  FROM (SELECT *, CASE WHEN d2 < 0 OR d2 > cutoff_invalid_value THEN 0 ELSE d2 END AS diff
        FROM reset)
)
"""


def _ctes(legacy: bool = False, as_of: int = 1767225600) -> str:
    if legacy:
        return _CTES.format(correction="1000.0", cutoff_new="25.0", cutoff_invalid="1000.0",
                            usable="", as_of=as_of)
    return _CTES.format(correction="correction", cutoff_new="cutoff_new_meter",
                        cutoff_invalid="cutoff_invalid_value",
                        usable="AND correction IS NOT NULL AND cutoff_new_meter IS NOT NULL "
                               "AND cutoff_invalid_value IS NOT NULL", as_of=as_of)


NORMALIZE_READINGS_SQL = _ctes() + "SELECT * FROM normalized"

STITCH_RESOLUTIONS_SQL = _ctes() + "SELECT * FROM stitched"

TRIM_OVERLAP_SQL = _ctes() + "SELECT * FROM imported"

REBUILD_TIMELINE_SQL = _ctes() + "SELECT * FROM timeline"

_MERGE = r"""
SELECT id, created_ts, metadata_id, start_ts, mean, min, max, last_reset_ts, state, sum
FROM long_term_stats WHERE metadata_id NOT IN (SELECT sensor_id FROM settings)
UNION ALL
SELECT l.id, l.created_ts, l.metadata_id, l.start_ts, l.mean, l.min, l.max, l.last_reset_ts,
       l.state, coalesce(t.new_sum, CASE WHEN t.sensor_id IS NULL THEN l.sum END) AS sum
FROM long_term_stats l JOIN settings s ON l.metadata_id = s.sensor_id
LEFT JOIN timeline t ON t.sensor_id = l.metadata_id AND t.ts = l.start_ts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM long_term_stats)
         + row_number() OVER (ORDER BY t.sensor_id, t.ts) AS id,
       t.ts AS created_ts, t.sensor_id AS metadata_id, t.ts AS start_ts,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max,
       CAST(NULL AS DOUBLE) AS last_reset_ts, {state} AS state, t.new_sum AS sum
FROM timeline t
WHERE NOT EXISTS (SELECT 1 FROM long_term_stats l
                  WHERE l.metadata_id = t.sensor_id AND l.start_ts = t.ts)
"""

IMPORT_HISTORY_SQL = _ctes() + _MERGE.format(state="t.value")

IMPORT_HISTORY_LEGACY_SQL = _ctes(legacy=True) + _MERGE.format(state="t.new_sum")

_OFFSETS = r""",
anchors AS (
  SELECT s.metadata_id, max(s.start_ts) AS anchor_ts
  FROM short_term_stats s JOIN timeline t ON s.metadata_id = t.sensor_id AND s.start_ts = t.ts
  GROUP BY s.metadata_id
),
offsets AS (
  SELECT a.metadata_id, a.anchor_ts, t.new_sum - s.sum AS "offset"
  FROM anchors a
  JOIN timeline t ON t.sensor_id = a.metadata_id AND t.ts = a.anchor_ts
  JOIN short_term_stats s ON s.metadata_id = a.metadata_id AND s.start_ts = a.anchor_ts
)
"""

SHORT_TERM_OFFSET_SQL = _ctes() + _OFFSETS + "SELECT * FROM offsets"

IMPORT_SHORT_TERM_SQL = _ctes() + _OFFSETS + r"""
SELECT s.id, s.created_ts, s.metadata_id, s.start_ts, s.mean, s.min, s.max, s.last_reset_ts,
       s.state, CASE WHEN o.metadata_id IS NULL THEN s.sum ELSE s.sum + o."offset" END AS sum
FROM short_term_stats s LEFT JOIN offsets o ON s.metadata_id = o.metadata_id
"""

IMPORT_DRY_RUN_SQL = _ctes() + ", merged AS (" + _MERGE.format(state="t.value") + r""")
SELECT m.metadata_id, m.start_ts,
       CASE WHEN l.metadata_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN l.metadata_id IS NULL THEN m.state ELSE l.state END AS state,
       l.sum AS old_sum, m.sum AS new_sum
FROM merged m LEFT JOIN long_term_stats l
  ON l.metadata_id = m.metadata_id AND l.start_ts = m.start_ts
WHERE l.metadata_id IS NULL OR m.sum IS DISTINCT FROM l.sum
"""

CONFIGURED_SENSOR_STATISTICS_SQL = r"""
SELECT * FROM long_term_stats
WHERE metadata_id IN (SELECT sensor_id FROM sensor_config WHERE sensor_id IS NOT NULL)
"""

DOWNSAMPLE_HOURLY_SQL = _ctes() + r"""
SELECT sensor_id, resolution, ts - ts % 3600 AS ts, arg_max(value, ts) AS value
FROM normalized GROUP BY sensor_id, resolution, ts - ts % 3600
"""
