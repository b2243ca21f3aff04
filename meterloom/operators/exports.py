"""Provider exports as tables: split text lines, bind workbook cells and API documents to
column names, and turn them into canonical reading series by a provider profile.

Raw exports arrive in three shapes -- text lines of delimited files (or of archive members),
decoded workbook rows, and solar API documents. Each is first brought to one shape: a data row
`(profile, source_id, file_name, member, row_no, fields)` plus the file's `header`. The profile
then names the time column, the value columns and the row filters, and `prepare_rows` does the
rest with built-in expressions: parse times, reject files with unparsable times, route every
row to its outputs in one pass, and accumulate interval amounts into registers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.functions.canonical import base_name
from meterloom.functions.numbers import parse_number
from meterloom.functions.text import regex_filter, split_delimited
from meterloom.functions.times import (combine_date_time, in_epoch_range, is_missing_time,
                                      parse_epoch_seconds)
from meterloom.operators.ordered import DEFAULT_SPAN, with_running_sums
from meterloom.sources.profiles import ARCHIVE_MEMBERS, PROFILES, Profile

FILE_KEYS = ("profile", "source_id", "file_name", "_member")


def _file_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_member", F.coalesce(F.col("member"), F.lit("")))


def _separator_of(profile_col) -> F.Column:
    semicolon = [p.name for p in PROFILES.values() if p.layout == "text" and p.separator == ";"]
    return F.col(profile_col).isin(*semicolon)


def split_lines(export_lines: DataFrame, footer: bool = True) -> DataFrame:
    """Every line of every text export split into fields, with header and footer flags.

    The separator is the profile's; headerless layouts have no header line; for layouts with a
    footer, the file's last line is flagged (one small per-file aggregate, joined back; skipped
    with `footer=False` when the lines hold no such layout).
    """
    d = _file_key(export_lines)
    fields = F.when(_separator_of("profile"), split_delimited("line", ";")).otherwise(
        split_delimited("line", ","))
    headerless = [p.name for p in PROFILES.values() if p.layout == "archive"]
    footered = [p.name for p in PROFILES.values() if p.footer_lines > 0]
    is_header = (F.col("line_no") == 1) & ~F.col("profile").isin(*headerless)
    if footer:
        last = d.groupBy(*FILE_KEYS).agg(F.max("line_no").alias("_last_line"))
        d = d.join(last, list(FILE_KEYS), "inner")
        is_footer = F.col("profile").isin(*footered) & (F.col("line_no") == F.col("_last_line"))
    else:
        is_footer = F.lit(False)
    return d.select(
        "line_id", "profile", "source_id", "file_name", "member", "_member",
        F.col("line_no").alias("row_no"), fields.alias("fields"), is_header.alias("is_header"),
        is_footer.alias("is_footer"))


def split_csv_exports(export_lines: DataFrame) -> DataFrame:
    """(line_id, fields) for every data line: not a header, not a footer."""
    d = split_lines(export_lines)
    return d.where(~F.col("is_header") & ~F.col("is_footer")).select("line_id", "fields")


def text_tables(export_lines: DataFrame, footer: bool = True) -> DataFrame:
    """Data rows of text exports with their file's header fields attached."""
    d = split_lines(export_lines, footer)
    headers = (d.where(F.col("is_header"))
               .select(*FILE_KEYS, F.col("fields").alias("header")))
    data = d.where(~F.col("is_header") & ~F.col("is_footer"))
    return data.join(headers, list(FILE_KEYS), "left").select(
        "profile", "source_id", "file_name", "member", "_member", "row_no", "fields", "header")


def _header_row_of(profile_col) -> F.Column:
    expr = F.lit(1)
    for p in PROFILES.values():
        if p.layout == "workbook" and p.header_row != 1:
            expr = F.when(F.col(profile_col) == p.name, F.lit(p.header_row)).otherwise(expr)
    return expr


def _sheet_ok(profile_col, sheet_col) -> F.Column:
    ok = F.lit(True)
    for p in PROFILES.values():
        if p.layout == "workbook" and p.sheet:
            ok = F.when(F.col(profile_col) == p.name, F.col(sheet_col) == p.sheet).otherwise(ok)
    return ok


def _chosen_sheets(workbook_rows: DataFrame) -> DataFrame:
    return (workbook_rows.where(_sheet_ok("profile", "sheet"))
            .withColumn("_header_row", _header_row_of("profile"))
            .withColumn("member", F.col("sheet"))
            .withColumn("_member", F.col("sheet")))


def workbook_headers(workbook_rows: DataFrame) -> DataFrame:
    """The header cells of each workbook's chosen sheet, as text."""
    if has_typed_cells(workbook_rows):
        workbook_rows = workbook_rows.withColumn("cells", F.transform("cells", lambda c: F.when(c["kind"] == "text", c["text"])))
    d = _chosen_sheets(workbook_rows)
    return (d.where(F.col("row_no") == F.col("_header_row"))
            .select(*FILE_KEYS, F.col("cells").alias("header")))


def workbook_tables(workbook_rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Data rows of each workbook's chosen sheet (after the banner and header rows), with the
    header cells and the columns named in `carry` attached."""
    d = _chosen_sheets(workbook_rows)
    headers = (d.where(F.col("row_no") == F.col("_header_row"))
               .select(*FILE_KEYS, F.col("cells").alias("header")))
    data = d.where(F.col("row_no") > F.col("_header_row"))
    return data.join(headers, list(FILE_KEYS), "left").select(
        "row_id", "profile", "source_id", "file_name", "member", "_member", "row_no",
        F.col("cells").alias("fields"), "header", *carry)


# Spreadsheets count days from 1899-12-30; the Unix epoch is this many days later.
EPOCH_SERIAL = 25569


def serial_to_epoch(serial) -> F.Column:
    """Whole epoch seconds of a spreadsheet date (days, the fraction being the time of day), which is
    first rounded to the millisecond."""
    return (F.round((serial - EPOCH_SERIAL) * 86400000.0, 0) / 1000).try_cast("long")


def has_typed_cells(workbook_rows: DataFrame) -> bool:
    return isinstance(workbook_rows.schema["cells"].dataType.elementType, StructType)


def typed_workbook_tables(workbook_rows: DataFrame, profile: Profile) -> DataFrame:
    """`workbook_tables` for cells of (kind, text, number), where kind is 'text', 'number' or 'date'.

    Text and numbers become text in the profile's notation. A date only has a meaning in the time
    column, where it is kept as `_cell_ts`; elsewhere, and for other kinds and NaN, the cell is empty.
    """
    def as_text(cell):
        number = F.when(~F.isnan(cell["number"]), F.replace(cell["number"].cast("string"), F.lit("."), F.lit(profile.decimal)))
        return F.when(cell["kind"] == "text", cell["text"]).when(cell["kind"] == "number", number)

    d = workbook_tables(workbook_rows.withColumns({"_typed": F.col("cells"), "cells": F.transform("cells", as_text)}), ["_typed"])
    at = F.array_position(F.col("header"), F.lit(profile.time_column))
    cell = F.when(at > 0, F.get(F.col("_typed"), (at - 1).cast("int")))
    is_date = (cell["kind"] == "date") & ~F.isnan(cell["number"])
    return d.withColumn("_cell_ts", F.when(is_date, serial_to_epoch(cell["number"]))).drop("_typed")


def bound_workbooks(workbook_rows: DataFrame, profile: Profile) -> DataFrame:
    """One profile's workbooks as data rows, whichever kind of cells they have."""
    return typed_workbook_tables(workbook_rows, profile) if has_typed_cells(workbook_rows) else workbook_tables(workbook_rows)


def select_workbook_sheet(workbook_rows: DataFrame) -> DataFrame:
    """One row per data cell of the chosen sheet whose position has a header cell."""
    d = workbook_tables(workbook_rows)
    n = F.least(F.size("fields"), F.size("header"))
    pairs = F.arrays_zip(F.slice("header", 1, n).alias("column_name"),
                         F.slice("fields", 1, n).alias("cell"))
    return (d.where(F.col("header").isNotNull() & (F.size("header") > 0))
            .select("row_id", F.inline(pairs))
            .where(F.col("column_name").isNotNull()))


def flatten_solar_payloads(solar_payloads: DataFrame) -> DataFrame:
    """One row per quarter-hour entry of every API document, null amounts included."""
    d = solar_payloads.select("payload_id", "source_id", "file_name",
                              F.col("energy.unit").alias("unit"),
                              F.col("energy.timeUnit").alias("time_unit"),
                              F.posexplode("energy.values").alias("_pos", "_v"))
    return d.select("payload_id", (F.col("_pos") + 1).cast("int").alias("position"), "source_id",
                    F.col("_v.date").alias("date"), F.col("_v.value").alias("value"), "unit",
                    "time_unit", "file_name")


def solar_tables(solar_payloads: DataFrame) -> DataFrame:
    """Solar entries as data rows with a two-column header (date, value)."""
    d = flatten_solar_payloads(solar_payloads)
    return d.select(F.lit("solaredge").alias("profile"), "source_id", "file_name",
                    F.lit(None).cast("string").alias("member"), F.lit("").alias("_member"),
                    ((F.col("payload_id") * 1000) + F.col("position")).alias("row_no"),
                    F.array(F.col("date"), F.col("value").cast("string")).alias("fields"),
                    F.array(F.lit("date"), F.lit("value")).alias("header"))


def _json_path(*names: str) -> str:
    return "$" + "".join(f"['{name}']" for name in names)


def document_tables(documents: DataFrame, profile: Profile) -> DataFrame:
    """Records of JSON documents (source_id, file_name, document) as data rows.

    The records are the array at the profile's `record_path`, or the document itself if that is empty.
    Columns are named by their path within a record, with dots between names. A document that isn't
    valid JSON, or has no such array, has no rows.
    """
    columns = profile.columns()
    records = F.try_variant_get(F.try_parse_json("document"), _json_path(*profile.record_path), "array<variant>")
    d = documents.select("source_id", "file_name", F.posexplode(records).alias("row_no", "_record"))
    fields = [F.try_variant_get("_record", _json_path(*name.split(".")), "string") for name in columns]
    return d.select(F.lit(profile.name).alias("profile"), "source_id", "file_name", F.lit(None).cast("string").alias("member"),
                    F.lit("").alias("_member"), "row_no", F.array(*fields).alias("fields"),
                    F.array(*[F.lit(name) for name in columns]).alias("header"))


def archive_member_channel(member) -> tuple[F.Column, F.Column]:
    """(channel, resolution) of an archive member from its base name; nulls when unmapped."""
    name = base_name(member)
    channel = F.lit(None).cast("string")
    for prefix, target in reversed(ARCHIVE_MEMBERS["prefixes"]):
        channel = F.when(name.startswith(prefix), F.lit(target)).otherwise(channel)
    resolution = F.lit(None).cast("string")
    for suffix, res in ARCHIVE_MEMBERS["suffixes"]:
        resolution = F.when(name.endswith(suffix), F.lit(res)).otherwise(resolution)
    mapped = channel.isNotNull() & resolution.isNotNull()
    return F.when(mapped, channel), F.when(mapped, resolution)


def map_archive_members(export_lines: DataFrame) -> DataFrame:
    """Per archive member: mapped channel and resolution and its line count."""
    d = export_lines.where(F.col("profile") == "toon")
    d = d.groupBy("source_id", "file_name", "member").agg(F.count(F.lit(1)).alias("n_lines"))
    channel, resolution = archive_member_channel(F.col("member"))
    return d.select("source_id", "file_name", "member", channel.alias("channel"),
                    resolution.alias("resolution"), "n_lines")


# ---- profile-driven preparation --------------------------------------------------------------

def _named(name: str) -> F.Column:
    """A bound column, whose name may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _cell(name: str) -> F.Column:
    """The field under header `name`, null when the file has no such column."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def bind_columns(rows: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Add one column per provider column the profiles read, named as in the export, plus
    `_time_text` (the row's profile's time column) and `_present` (the value columns its
    file's header actually has). Lookups are by header name, so one pass serves every
    profile of a layout."""
    names = list(dict.fromkeys(n for p in profiles for n in p.columns()))
    cols = {n: _cell(n) for n in names}
    time_text = F.lit(None).cast("string")
    present = F.array().cast("array<string>")
    for p in profiles:
        mine = F.col("profile") == p.source_profile
        text = (combine_date_time(_cell(p.date_column), _cell(p.time_column)) if p.date_column
                else _cell(p.time_column))
        time_text = F.when(mine, text).otherwise(time_text)
        have = F.filter(F.array(*[F.lit(o.column) for o in p.outputs]),
                        lambda c: F.array_contains(F.col("header"), c))
        present = F.when(mine, F.coalesce(have, F.array().cast("array<string>"))).otherwise(
            present)
    return rows.withColumns({**cols, "_time_text": time_text, "_present": present})


def parse_times(rows: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Add `_time_missing`, `_ts` (UTC epoch seconds) and `_time_bad` (text that does not parse).

    A time that the source already holds as one comes in `_cell_ts` and needs no parsing.
    """
    text = F.col("_time_text")
    missing = is_missing_time(text)
    ts = F.lit(None).cast("long")
    for fmt in sorted({p.time_format for p in profiles}):
        users = sorted({p.source_profile for p in profiles if p.time_format == fmt})
        ts = F.when(F.col("profile").isin(*users), parse_epoch_seconds(text, fmt)).otherwise(ts)
    ts = F.when(~missing, ts)
    if "_cell_ts" in rows.columns:
        missing, ts = missing & F.col("_cell_ts").isNull(), F.coalesce(F.col("_cell_ts"), ts)
    return rows.withColumns({"_time_missing": missing, "_ts": ts}).withColumn(
        "_time_bad", ~F.col("_time_missing") & F.col("_ts").isNull())


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows with an in-range time, from files whose every non-missing time parses."""
    bad_files = rows.where(F.col("_time_bad")).select(*FILE_KEYS).distinct()
    kept = rows.where(F.col("_ts").isNotNull() & in_epoch_range("_ts"))
    return kept.join(bad_files, list(FILE_KEYS), "left_anti")


def route_outputs(rows: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """One row per data row and output it feeds, in a single pass (no scan per output).

    Each row builds only its own profile's output entries (a CASE on the profile), so the
    per-row work does not grow with the number of profiles handled together.
    """
    per_profile = None
    for p in profiles:
        entries = []
        for o in p.outputs:
            keep = F.array_contains(F.col("_present"), F.lit(o.column))
            for f in o.filters:
                keep = keep & regex_filter(_named(f.column), f.pattern, f.equal)
            value = parse_number(_named(o.column), p.decimal, p.thousands)
            entries.append(F.struct(F.lit(p.name).alias("_out_profile"),
                                    F.lit(o.channel).alias("channel"),
                                    F.lit(o.resolution).alias("resolution"),
                                    value.alias("value"),
                                    F.coalesce(keep, F.lit(False)).alias("keep"),
                                    F.lit(o.accumulate).alias("accumulate")))
        mine = F.col("profile") == p.source_profile
        arr = F.array(*entries)
        per_profile = F.when(mine, arr) if per_profile is None else per_profile.when(mine, arr)
    d = rows.select("source_id", "file_name", "_member", "row_no", "_ts",
                    F.inline(per_profile))
    return d.where(F.col("keep")).drop("keep").withColumnRenamed("_out_profile", "profile")


def accumulate(routed: DataFrame, span: float = DEFAULT_SPAN) -> DataFrame:
    """Interval amounts to cumulative registers per (profile, source, channel, resolution).

    value = round(sum of amounts at or before the row's time, null counted as 0, 3); rows with
    the same time share one total. Chunked, so one long series never sits in a single task.
    """
    keys = ["profile", "source_id", "channel", "resolution"]
    amounts = routed.withColumn("_amount", F.coalesce(F.col("value"), F.lit(0.0)))
    d = with_running_sums(amounts, keys, "_ts", {"_total": "_amount"}, span=span, frame="range")
    return d.withColumn("value", F.round(F.col("_total"), 3).cast("double")).drop(
        "_total", "_amount")


def prepare_rows(rows: DataFrame, profiles: Sequence[Profile] | Profile,
                 hook: Callable[[DataFrame], DataFrame] | None = None,
                 span: float = DEFAULT_SPAN) -> DataFrame:
    """Canonical readings (profile, source_id, channel, resolution, ts, value) of the given
    profiles, which share one layout; all of them are handled in the same pass."""
    if isinstance(profiles, Profile):
        profiles = [profiles]
    sources = sorted({p.source_profile for p in profiles})
    d = parse_times(bind_columns(rows.where(F.col("profile").isin(*sources)), profiles),
                    profiles)
    d = usable_rows(d)
    for p in profiles:
        if p.derive is not None:
            d = d.transform(p.derive)
    if hook is not None:
        d = d.transform(hook)
    routed = route_outputs(d, profiles)
    if any(o.accumulate for p in profiles for o in p.outputs):
        acc = accumulate(routed.where(F.col("accumulate")), span)
        routed = routed.where(~F.col("accumulate")).unionByName(acc)
    return routed.select("profile", "source_id", "channel", "resolution",
                         F.col("_ts").alias("ts"), "value")


def skipped_outputs(rows: DataFrame, profile: Profile) -> DataFrame:
    """Outputs skipped for a file because its header lacks the value column."""
    files = (rows.where(F.col("profile") == profile.source_profile)
             .select(*FILE_KEYS, "header").dropDuplicates(list(FILE_KEYS)))
    entries = F.array(*[F.struct(F.lit(o.channel).alias("channel"),
                                 F.lit(o.column).alias("column")) for o in profile.outputs])
    d = files.select(*FILE_KEYS, "header", F.inline(entries))
    return (d.where(~F.coalesce(F.array_contains("header", F.col("column")), F.lit(False)))
            .select(F.lit(profile.name).alias("profile"), "source_id", "file_name",
                    "channel", "column"))


def archive_rows(export_lines: DataFrame) -> DataFrame:
    """Headerless archive members as data rows: fields (epoch, value) with mapped channel."""
    d = split_lines(export_lines.where(F.col("profile") == "toon"), footer=False)
    channel, resolution = archive_member_channel(F.col("member"))
    return d.select("profile", "source_id", "file_name", "member", "_member", "row_no", "fields",
                    channel.alias("channel"), resolution.alias("resolution"))


def archive_times(export_lines: DataFrame) -> DataFrame:
    """`archive_rows` of mapped members with `_ts`, `_time_missing` and `_time_bad`."""
    d = archive_rows(export_lines).where(F.col("channel").isNotNull())
    text = F.get(F.col("fields"), 0)
    missing = is_missing_time(text)
    d = d.withColumns({"_time_missing": missing,
                       "_ts": F.when(~missing, parse_number(text).try_cast("long"))})
    return d.withColumn("_time_bad", ~F.col("_time_missing") & F.col("_ts").isNull())


def prepare_archive(export_lines: DataFrame) -> DataFrame:
    """Thermostat archive members to register series: ts = epoch truncated, value as written.

    Common rules apply per member: a missing time drops the row, an unparsable one rejects the
    member, and times outside the accepted range drop.
    """
    d = usable_rows(archive_times(export_lines))
    value = parse_number(F.get(F.col("fields"), 1))
    return d.select(F.lit("toon").alias("profile"), "source_id", "channel", "resolution",
                    F.col("_ts").alias("ts"), value.alias("value"))


def bad_extension_files(export_lines: DataFrame, workbook_rows: DataFrame,
                        solar_payloads: DataFrame) -> DataFrame:
    """Export files whose name lacks their profile's extension (compared case-sensitively)."""
    def check(df, profile_col):
        ext = F.lit(None).cast("string")
        for p in PROFILES.values():
            ext = F.when(profile_col == p.source_profile, F.lit(p.extension)).otherwise(ext)
        files = df.select(profile_col.alias("profile"), "source_id", "file_name").distinct()
        return (files.withColumn("_ext", ext)
                .where(F.col("_ext").isNotNull() & ~F.col("file_name").endswith(F.col("_ext")))
                .select("profile", "source_id", "file_name",
                        F.concat(F.lit("file name lacks "), F.col("_ext")).alias("reason")))

    return (check(export_lines, F.col("profile"))
            .unionByName(check(workbook_rows, F.col("profile")))
            .unionByName(check(solar_payloads, F.lit("solaredge"))))
