"""The repaired timeline: imported readings prepended to stored hourly statistics.

Per sensor, in time order:

1. Raw change: for rows without a stored sum, round(value - previous value, 3); for stored
   rows, sum - previous sum (unrounded). No previous row counts as 0; a null previous field
   gives a null change.
2. The sensor's earliest row without a stored sum only served as the baseline and is dropped.
3. Repairs, in this order: a null change (the first stored row after imported ones) becomes
   round(sum, 3); a negative change with a value below cutoff_new_meter is a new meter and
   becomes round(value, 3); a change still negative or above cutoff_invalid_value becomes 0.
4. new_sum = round(running total of the changes, 3).

The previous-row lookup and the running total use the chunked helpers of
`meterloom.operators.ordered`, so a sensor with a very long history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.operators.ordered import DEFAULT_SPAN, beside_rows, spread, with_running_sums
from meterloom.tables import STATISTICS_COLUMNS

# Stored columns carried through the timeline unchanged so the merge needs no join back.
PASSTHROUGH = ("id", "created_ts", "mean", "min", "max", "last_reset_ts")


def timeline_rows(imported: DataFrame, statistics: DataFrame, settings: DataFrame, number: int | None = None) -> DataFrame:
    """Union of imported readings (old_sum null) and the stored rows of configured sensors.

    Stored rows keep their other columns so the merged table can be written without joining
    the timeline back to the statistics table. `number` is at least that of the sensors in `settings`.
    """
    settings = beside_rows(settings, number)
    stored = (statistics.join(settings.withColumnRenamed("sensor_id", "metadata_id"),
                              "metadata_id", "inner")
              .select(F.col("metadata_id").alias("sensor_id"),
                      F.col("start_ts").alias("ts"),
                      F.col("state").alias("value"),
                      F.col("sum").alias("old_sum"),
                      F.lit(True).alias("is_stored"),
                      *PASSTHROUGH, "cutoff_new_meter", "cutoff_invalid_value"))
    imp = (imported.join(settings, "sensor_id", "inner")
           .select("sensor_id", F.col("ts").cast("double").alias("ts"),
                   F.col("value").cast("double").alias("value"),
                   F.lit(None).cast("double").alias("old_sum"),
                   F.lit(False).alias("is_stored"),
                   *[F.lit(None).cast("long" if c == "id" else "double").alias(c)
                     for c in PASSTHROUGH],
                   "cutoff_new_meter", "cutoff_invalid_value"))
    return imp.unionByName(stored)


def repair_timeline(rows: DataFrame, span: float = DEFAULT_SPAN, size: int | None = None) -> DataFrame:
    """Deltas, baseline flag, repairs and rebuilt running total for timeline rows.

    Two chunked passes over the rows (see `meterloom.operators.ordered`):

    - pass 1 aggregates per (sensor, chunk) the last row and the earliest row without a stored
      sum; a window over that summary carries the previous chunk's last row and the sensor's
      baseline time into every chunk, and a window per (sensor, chunk) finds each row's
      predecessor;
    - pass 2 turns the repaired changes into running totals, and counts inserted rows in the
      same sweep so new row ids need no extra pass.

    Both passes work on the same exchange of the rows, whose tasks are sized by `size`, the number of
    rows or a little more (counted if not given).

    Keeps every input row and adds: raw_diff, is_baseline, diff_seam (after the seam rule),
    diff_reset (after the new-meter rule), diff (final, null on the baseline row), flags
    is_seam / is_reset / is_zero_negative / is_zero_large, new_sum and insert_rank (1-based
    position among the sensor's inserted rows).
    """
    chunk = F.floor(F.col("ts") / F.lit(span)).cast("long").alias("_chunk")
    d = rows.withColumn("_chunk", chunk)
    summary = d.groupBy("sensor_id", "_chunk").agg(
        F.max("ts").alias("_last_ts"), F.max_by("value", "ts").alias("_last_value"), F.max_by("old_sum", "ts").alias("_last_sum"),
        F.min(F.when(F.col("old_sum").isNull(), F.col("ts"))).alias("_first_null"))
    by_chunk = Window.partitionBy("sensor_id").orderBy("_chunk")
    whole = Window.partitionBy("sensor_id")
    carried = ("_last_ts", "_last_value", "_last_sum")
    carry = summary.select("sensor_id", "_chunk", *[F.lag(c).over(by_chunk).alias(c) for c in carried],
                           F.min("_first_null").over(whole).alias("_baseline_ts"))
    d = spread(d, rows.count() if size is None else size, "sensor_id", "_chunk")
    d = d.join(carry, ["sensor_id", "_chunk"], "inner")
    w = Window.partitionBy("sensor_id", "_chunk").orderBy("ts")
    first = F.row_number().over(w) == 1
    has_prev = F.when(first, F.col("_last_ts").isNotNull()).otherwise(F.lit(True))
    prev_value = F.when(first, F.col("_last_value")).otherwise(F.lag("value").over(w))
    prev_sum = F.when(first, F.col("_last_sum")).otherwise(F.lag("old_sum").over(w))
    prev_value = F.when(has_prev, prev_value).otherwise(F.lit(0.0))
    prev_sum = F.when(has_prev, prev_sum).otherwise(F.lit(0.0))
    raw = F.when(F.col("old_sum").isNull(), F.round(F.col("value") - prev_value, 3)).otherwise(
        F.col("old_sum") - prev_sum)
    d = d.withColumns({
        "raw_diff": raw,
        "is_baseline": F.coalesce(F.col("ts") == F.col("_baseline_ts"), F.lit(False)),
    })
    seam = F.col("raw_diff").isNull()
    d = d.withColumns({"is_seam": seam,
                       "diff_seam": F.when(seam, F.round(F.col("old_sum"), 3))
                       .otherwise(F.col("raw_diff"))})
    reset = F.coalesce((F.col("diff_seam") < 0) & (F.col("value") < F.col("cutoff_new_meter")),
                       F.lit(False))
    d = d.withColumns({"is_reset": reset,
                       "diff_reset": F.when(reset, F.round(F.col("value"), 3))
                       .otherwise(F.col("diff_seam"))})
    neg = F.coalesce(F.col("diff_reset") < 0, F.lit(False))
    large = F.coalesce(F.col("diff_reset") > F.col("cutoff_invalid_value"), F.lit(False))
    final = F.when(neg | large, F.lit(0.0)).otherwise(F.col("diff_reset"))
    d = d.withColumns({
        "is_zero_negative": neg,
        "is_zero_large": large,
        "diff": F.when(F.col("is_baseline"), F.lit(None).cast("double")).otherwise(final),
        "_inserted": F.when(~F.col("is_stored") & ~F.col("is_baseline"), F.lit(1)),
    }).drop(*carried, "_baseline_ts")
    d = with_running_sums(d, ["sensor_id"], "ts", {"_run": "diff"}, span=span,
                          counts={"insert_rank": "_inserted"}, chunk="_chunk")
    new_sum = F.when(F.col("is_baseline"), F.lit(None).cast("double")).otherwise(
        F.round(F.col("_run"), 3).cast("double"))
    return d.withColumn("new_sum", new_sum).drop("_run", "_inserted")


def rebuild_timeline(repaired: DataFrame) -> DataFrame:
    """The public timeline: baseline rows removed, one row per (sensor_id, ts)."""
    return (repaired.where(~F.col("is_baseline"))
            .select("sensor_id", "ts", "value", "old_sum", "diff", "new_sum"))


def merge_statistics(statistics: DataFrame, settings: DataFrame, repaired: DataFrame,
                     first_new_id, state_from: str = "value",
                     span: float = DEFAULT_SPAN, number: int | None = None) -> DataFrame:
    """The statistics table after the import. `number` is at least that of the sensors in `settings`.

    - Rows of sensors outside `settings` pass through untouched (an anti join against the
      small sensor list; no join of the full table with the timeline).
    - Stored timeline rows keep every column, id included, and take sum = new_sum.
    - A stored baseline row keeps its stored sum.
    - Imported rows become new rows: state from `state_from` ('value' or 'new_sum'),
      created_ts = start_ts = ts and a fresh id. Ids are first_new_id plus the row's rank in
      (sensor_id, ts) order among inserted rows: a per-sensor offset from a prefix sum over the
      per-sensor counts (chunked over sensor-id ranges) plus a chunked running count within
      the sensor.
    """
    others = statistics.join(beside_rows(settings.select(F.col("sensor_id").alias("metadata_id")), number),
                             "metadata_id", "left_anti")
    kept = repaired.where(F.col("is_stored"))
    stored_out = kept.select(
        "id", "created_ts", F.col("sensor_id").alias("metadata_id"), F.col("ts").alias("start_ts"),
        "mean", "min", "max", "last_reset_ts", F.col("value").alias("state"),
        F.when(F.col("is_baseline"), F.col("old_sum")).otherwise(F.col("new_sum")).alias("sum"))
    inserted = repaired.where(~F.col("is_stored") & ~F.col("is_baseline"))
    ranked = _rank_inserted(inserted, first_new_id, span, number)
    state = F.col("value") if state_from == "value" else F.col("new_sum")
    inserted_out = ranked.select(
        F.col("_new_id").alias("id"), F.col("ts").alias("created_ts"),
        F.col("sensor_id").alias("metadata_id"), F.col("ts").alias("start_ts"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("min"),
        F.lit(None).cast("double").alias("max"), F.lit(None).cast("double").alias("last_reset_ts"),
        state.alias("state"), F.col("new_sum").alias("sum"))
    cols = list(STATISTICS_COLUMNS)
    return others.select(*cols).unionByName(stored_out.select(*cols)).unionByName(
        inserted_out.select(*cols))


# Width of the sensor-id ranges whose inserted-row counts are summed together when new ids
# are numbered; only one row per non-empty range is ever ordered in a single task.
ID_RANGE = 1 << 16


def _rank_inserted(inserted: DataFrame, first_new_id, span: float, number: int | None) -> DataFrame:
    """Number inserted rows first_new_id, first_new_id + 1, ... in (sensor_id, ts) order.

    The sensor's offset is the number of inserted rows of all smaller sensor ids: a running
    total over the per-sensor counts, computed with the chunked helper over sensor-id ranges,
    so neither the rows nor the per-sensor table is ever ordered in one task.
    """
    per_sensor = (inserted.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_all", F.lit(0)))
    running = with_running_sums(per_sensor, ["_all"], "sensor_id", {"_upto": "_n"},
                                span=ID_RANGE)
    offsets = running.select("sensor_id", (F.col("_upto") - F.col("_n")).cast("long")
                             .alias("_offset"))
    d = inserted.join(beside_rows(offsets, number), "sensor_id", "inner")
    new_id = first_new_id + F.col("_offset") + F.col("insert_rank") - 1
    return d.withColumn("_new_id", new_id.cast("long")).drop("_offset")


def short_term_offsets(repaired: DataFrame, short_term: DataFrame) -> DataFrame:
    """Per sensor: anchor_ts = latest short-term start_ts equal to one of its timeline ts;
    offset = timeline new_sum there minus the short-term sum there (null if either is null).

    Both tables are counted first, so that the tasks that match them are sized by rows."""
    tl = repaired.where(~F.col("is_baseline")).select(
        F.col("sensor_id").alias("metadata_id"), F.col("ts").alias("start_ts"), "new_sum")
    st = short_term.select("metadata_id", "start_ts", F.col("sum").alias("_short_sum"))
    # rows that lie together by a floating-point key would be exchanged again
    second = F.floor("start_ts").cast("long")
    tl = spread(tl.withColumn("_second", second), repaired.count() + short_term.count(), "metadata_id", "_second")
    matched = tl.join(st.withColumn("_second", second), ["metadata_id", "_second", "start_ts"], "inner")
    return (matched.groupBy("metadata_id")
            .agg(F.max("start_ts").alias("anchor_ts"),
                 F.max_by(F.col("new_sum") - F.col("_short_sum"), F.col("start_ts"))
                 .alias("offset")))


def shift_short_term(short_term: DataFrame, offsets: DataFrame,
                     null_without_anchor: DataFrame | None = None, number: int | None = None) -> DataFrame:
    """Add each sensor's offset to every one of its short-term sums, unrounded.

    Sensors without an anchor keep their sums, unless they are listed in
    `null_without_anchor` (the older import), whose sums then become null. `number` is at least that
    of the sensors in either.
    """
    d = short_term.join(beside_rows(offsets.select("metadata_id", "offset", F.lit(True).alias("_anchored")), number),
                        "metadata_id", "left")
    new_sum = F.when(F.col("_anchored"), F.col("sum") + F.col("offset"))
    if null_without_anchor is not None:
        listed = null_without_anchor.select(F.col("sensor_id").alias("metadata_id"),
                                            F.lit(True).alias("_listed")).distinct()
        d = d.join(beside_rows(listed, number), "metadata_id", "left")
        new_sum = new_sum.when(F.col("_listed"), F.lit(None).cast("double"))
    new_sum = new_sum.otherwise(F.col("sum"))
    return d.withColumn("sum", new_sum).select(*[c for c in short_term.columns])
