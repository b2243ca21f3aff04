"""Streams fed in several deliveries, stopped and restarted: nothing lost, nothing repeated,
and the final tables equal the batch jobs over all rows."""

from __future__ import annotations

import os

import pandas as pd

from meterloom.plans import prepare as P
from meterloom.plans import reports as Q
from meterloom.plans import streams as S
from meterloom.streaming import ingest as I
from meterloom.streaming import prepare as SP
from meterloom.tables import read_table


def _deliver(df: pd.DataFrame, folder: str, parts: int, start: int, stop: int):
    os.makedirs(folder, exist_ok=True)
    chunks = [df.iloc[i::parts] for i in range(parts)]
    for i in range(start, stop):
        chunks[i].to_parquet(os.path.join(folder, f"part-{i}.parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_survives_restart(spark, odd_dir, scratch):
    rows = pd.read_parquet(os.path.join(odd_dir, "meter_readings.parquet"))
    rows = rows.sample(frac=1.0, random_state=7)
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    schema = read_table(spark, odd_dir, "meter_readings").schema
    _deliver(rows, source, 4, 0, 2)
    I.start_ingest(spark, source, target, schema, max_files_per_trigger=1).awaitTermination()
    first = I.read_readings(spark, target).count()
    assert first > 0
    _deliver(rows, source, 4, 2, 4)
    I.start_ingest(spark, source, target, schema, max_files_per_trigger=1).awaitTermination()
    batches = {int(d.split("=")[1]) for d in os.listdir(os.path.join(target, "changes"))
               if d.startswith("batch_id=")}
    assert batches == {0, 1, 2, 3}
    _same(I.read_readings(spark, target), Q.dedup_readings(spark, odd_dir))
    quarantined = I.read_quarantine(spark, target)
    assert quarantined.count() == len(rows) - Q.ingest_canonical_series(spark, odd_dir).count()
    I.compact_readings(spark, target)
    _same(I.read_readings(spark, target), Q.dedup_readings(spark, odd_dir))


def test_prepare_stream_handles_files_split_over_batches(spark, small_dir, scratch):
    target = os.path.join(scratch, "out")
    sources, schemas, frames = {}, {}, {}
    for table in SP.TABLES:
        frames[table] = pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"))
        sources[table] = (os.path.join(scratch, table), "*.parquet")
        schemas[table] = read_table(spark, small_dir, table).schema
        # Later lines of every file arrive first.
        frames[table] = frames[table].iloc[::-1]
        _deliver(frames[table], sources[table][0], 2, 0, 1)
    for q in SP.start_prepare(spark, sources, schemas, target):
        q.awaitTermination()
    for table in SP.TABLES:
        _deliver(frames[table], sources[table][0], 2, 1, 2)
    for q in SP.start_prepare(spark, sources, schemas, target):
        q.awaitTermination()
    _same(SP.read_series(spark, target), P.prepare_exports(spark, small_dir))


def test_ingest_reads_tables_that_are_folders(spark, small_dir, scratch):
    table = os.path.join(scratch, "meter_readings.parquet")
    rows = spark.read.parquet(os.path.join(small_dir, "meter_readings.parquet"))
    rows.repartition(3).write.parquet(table)
    _same(S.stream_ingest_canonical(spark, scratch), Q.dedup_readings(spark, small_dir))
    _same(S.stream_ingest_canonical(spark, small_dir), Q.dedup_readings(spark, small_dir))


def test_late_bad_date_withdraws_the_files_series(spark, small_dir, scratch):
    lines = pd.read_parquet(os.path.join(small_dir, "export_lines.parquet"))
    lines = lines[lines.profile == "greenchoice"]
    bad = lines[lines.line.str.contains("2025-02-30")].file_name
    good = lines[~lines.file_name.isin(bad)]
    one = good[(good.source_id == good.source_id.iloc[0]) & (good.file_name == good.file_name.iloc[0])]
    # made up for the test: the file's last line again, with a date that does not exist
    late = one.sort_values("line_no").tail(1).copy()
    late["line"] = late.line.str.replace(r"\d{4}-\d{2}-\d{2}", "2025-02-30", regex=True)
    late[["line_id", "line_no"]] += 1_000_000
    late["line_no"] = late.line_no.astype(one.line_no.dtype)
    assert late.line.str.contains("2025-02-30").all()
    schemas = {t: read_table(spark, small_dir, t).schema for t in SP.TABLES}
    sources = {t: (os.path.join(scratch, t), None) for t in SP.TABLES}
    for folder, _ in sources.values():
        os.makedirs(folder)
    counts = []
    for part in (one, late):
        rows = part.astype(object).where(part.notna(), None).values.tolist()
        spark.createDataFrame(rows, schemas["export_lines"]).write.mode("append").parquet(sources["export_lines"][0])
        for query in SP.start_prepare(spark, sources, schemas, os.path.join(scratch, "out")):
            query.awaitTermination()
        counts.append(SP.read_series(spark, os.path.join(scratch, "out")).count())
    assert counts[0] > 0 and counts[1] == 0
