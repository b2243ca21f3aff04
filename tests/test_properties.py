"""Laws of the import that hold for any input, and the shape of the physical plans."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterloom.plans import history as H
from meterloom.plans import reports as Q
from meterloom.tables import read_table


def _configured(spark, folder):
    cfg = read_table(spark, folder, "sensor_config")
    return (cfg.where(F.col("sensor_id").isNotNull() & F.col("correction").isNotNull()
                      & F.col("cutoff_new_meter").isNotNull()
                      & F.col("cutoff_invalid_value").isNotNull())
            .select(F.col("sensor_id").alias("metadata_id")).distinct())


def test_sums_never_decrease_and_keys_stay_unique(spark, odd_dir):
    merged = H.import_history(spark, odd_dir)
    assert merged.count() == merged.select("metadata_id", "start_ts").distinct().count()
    sums = merged.join(_configured(spark, odd_dir), "metadata_id", "left_semi").where(
        F.col("sum").isNotNull())
    w = Window.partitionBy("metadata_id").orderBy("start_ts")
    drops = sums.withColumn("prev", F.lag("sum").over(w)).where(F.col("sum") < F.col("prev"))
    assert drops.count() == 0


def test_other_sensors_and_stored_states_are_untouched(spark, odd_dir):
    stored = read_table(spark, odd_dir, "long_term_stats")
    merged = H.import_history(spark, odd_dir)
    configured = _configured(spark, odd_dir)
    others_before = stored.join(configured, "metadata_id", "left_anti")
    others_after = merged.join(configured, "metadata_id", "left_anti")
    assert others_before.exceptAll(others_after).count() == 0
    assert others_after.exceptAll(others_before).count() == 0
    keep = ["id", "created_ts", "metadata_id", "start_ts", "mean", "min", "max",
            "last_reset_ts", "state"]
    kept = merged.join(stored.select("metadata_id", "start_ts"), ["metadata_id", "start_ts"],
                       "left_semi").select(*keep)
    assert stored.select(*keep).exceptAll(kept).count() == 0


def test_input_order_and_partitioning_do_not_matter(spark, odd_dir):
    base = H.rebuild_timeline(spark, odd_dir)
    readings = read_table(spark, odd_dir, "meter_readings").repartition(13, "field2")
    stats = read_table(spark, odd_dir, "long_term_stats").repartition(7)
    plan = H.plan_import(readings, read_table(spark, odd_dir, "sensor_config"), stats,
                         H.ImportOptions(span=86400.0))
    other = plan.timeline
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_chunk_length_does_not_change_the_timeline(spark, small_dir):
    def timeline(span):
        plan = H.load_plan(spark, small_dir, H.ImportOptions(span=span))
        return plan.timeline

    a, b = timeline(3600.0), timeline(10 ** 9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_udfs_and_no_unpartitioned_windows(spark, small_dir):
    for query in (H.rebuild_timeline, H.import_short_term, Q.series_gap_report,
                  Q.find_sum_decreases, Q.dedup_readings):
        text = _plan_text(query(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "SinglePartition" not in text


def test_scans_prune_columns(spark, small_dir):
    text = _plan_text(Q.find_sum_decreases(spark, small_dir))
    assert "ReadSchema: struct<metadata_id:bigint,start_ts:double,sum:double>" in text
