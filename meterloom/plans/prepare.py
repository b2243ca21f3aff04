"""Provider exports -> canonical reading series. Each query takes (spark, folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.times import in_epoch_range, parse_epoch_seconds, utc_day
from meterloom.operators import exports as X
from meterloom.sources.profiles import PREPARE_ALL, PROFILES, Profile, add_tariff, profile_from_settings
from meterloom.tables import read_table


class ExportTables:
    """The three export tables of a folder, as data rows with headers, minus files whose
    name lacks their profile's extension."""

    def __init__(self, export_lines: DataFrame, workbook_rows: DataFrame,
                 solar_payloads: DataFrame):
        self.export_lines = export_lines
        self.workbook_rows = workbook_rows
        self.solar_payloads = solar_payloads
        self.rejected_names = X.bad_extension_files(export_lines, workbook_rows, solar_payloads)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ExportTables":
        return cls(read_table(spark, folder, "export_lines"),
                   read_table(spark, folder, "workbook_rows"),
                   read_table(spark, folder, "solar_payloads"))

    @staticmethod
    def _with_extension(rows: DataFrame, profile: Profile) -> DataFrame:
        """Only files named with the profile's extension; the others are listed in
        `rejected_names`. A row-level test on the file name, so no join is needed."""
        return rows.where(F.col("file_name").endswith(profile.extension))

    def rows_for(self, profile: Profile) -> DataFrame:
        if profile.layout == "text":
            lines = self.export_lines.where(F.col("profile") == profile.source_profile)
            rows = X.text_tables(self._with_extension(lines, profile),
                                 footer=profile.footer_lines > 0)
        elif profile.layout == "workbook":
            rows = X.bound_workbooks(self._with_extension(
                self.workbook_rows.where(F.col("profile") == profile.source_profile), profile), profile)
        elif profile.layout == "solar":
            rows = X.solar_tables(self._with_extension(self.solar_payloads, profile))
        else:
            raise ValueError(f"profile {profile.name} has no tabular rows")
        return rows

    def prepare(self, name: str, hook: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        profile = PROFILES[name]
        if profile.layout == "archive":
            lines = self._with_extension(
                self.export_lines.where(F.col("profile") == profile.name), profile)
            return X.prepare_archive(lines)
        return X.prepare_rows(self.rows_for(profile), profile, hook=hook)

    def prepare_many(self, names) -> DataFrame:
        """Several profiles at once: one pass per layout, not one per profile."""
        out = None
        for layout in ("text", "workbook", "solar", "archive"):
            group = [PROFILES[n] for n in names if PROFILES[n].layout == layout]
            if not group:
                continue
            if layout == "archive":
                parts = [self.prepare(group[0].name)]
            else:
                # One pipeline per profile: handling a whole layout in one projection
                # generates a whole-stage method too large for the Java compiler.
                parts = [X.prepare_rows(self.rows_for(p), [p]) for p in group]
            for part in parts:
                out = part if out is None else out.unionByName(part)
        return out

    def prepare_all(self) -> DataFrame:
        return self.prepare_many(PREPARE_ALL)

    def skipped_outputs(self) -> DataFrame:
        out = None
        for name in PREPARE_ALL:
            p = PROFILES[name]
            if p.layout in ("text", "workbook"):
                part = X.skipped_outputs(self.rows_for(p), p)
                out = part if out is None else out.unionByName(part)
        return out

    def rejected_time_files(self) -> DataFrame:
        """Files dropped whole, or archives with a member dropped, because a time does not parse."""
        keys = ["profile", "source_id", "file_name"]
        bad = self.validate().where(F.col("status") == "rejected").select(*keys, "n_bad_time")
        solar = PROFILES["solaredge"]
        for rows in (X.parse_times(X.bind_columns(self.rows_for(solar), [solar]), [solar]),
                     X.archive_times(self._with_extension(self.export_lines, PROFILES["toon"]))):
            bad = bad.unionByName(rows.where("_time_bad").groupBy(*keys).agg(F.count(F.lit(1)).alias("n_bad_time")))
        return bad.select(*keys, F.concat(F.col("n_bad_time").cast("string"), F.lit(" unparsable times")).alias("reason"))

    def validate(self) -> DataFrame:
        parts = []
        for name in PREPARE_ALL:
            p = PROFILES[name]
            if p.layout not in ("text", "workbook"):
                continue
            parts.append(_validate_profile(self, p))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def _validate_profile(tables: ExportTables, profile: Profile) -> DataFrame:
    keys = ["profile", "source_id", "file_name"]
    if profile.layout == "text":
        src = tables.export_lines.where(F.col("profile") == profile.name)
        rows = X.text_tables(src, footer=profile.footer_lines > 0)
        headers = (X.split_lines(src, footer=False).where(F.col("is_header"))
                   .select(*keys, F.col("fields").alias("header")))
    else:
        src = tables.workbook_rows.where(F.col("profile") == profile.name)
        rows = X.bound_workbooks(src, profile)
        headers = X.workbook_headers(src).select(*keys, "header")
    files = src.select(*keys).distinct()
    bound = X.parse_times(X.bind_columns(rows, [profile]), [profile])
    counts = ("n_data_rows", "n_missing_time", "n_bad_time", "n_out_of_range")
    checks = bound.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_data_rows"),
        F.count(F.when(F.col("_time_missing"), F.lit(1))).alias("n_missing_time"),
        F.count(F.when(F.col("_time_bad"), F.lit(1))).alias("n_bad_time"),
        F.count(F.when(F.col("_ts").isNotNull() & ~in_epoch_range("_ts"), F.lit(1)))
        .alias("n_out_of_range"))
    value_cols = sorted({o.column for o in profile.outputs})
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in value_cols]),
                                          F.coalesce(F.col("header"), F.array())))
    d = files.join(checks, keys, "left").join(headers, keys, "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts})
    status = F.when(F.col("n_bad_time") > 0, F.lit("rejected")).otherwise(F.lit("ok"))
    return d.select(*keys, *counts, missing.alias("missing_columns"), status.alias("status"))


def _profile_query(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return ExportTables.load(spark, folder).prepare(name).drop("profile")
    query.__name__ = f"prepare_{name}"
    query.__doc__ = f"Canonical reading series from the {name} exports."
    return query


prepare_eneco = _profile_query("eneco")
prepare_oxxio = _profile_query("oxxio")
prepare_engie = _profile_query("engie")
prepare_enphase = _profile_query("enphase")
prepare_enphase_dual_tariff = _profile_query("enphase_dual_tariff")
prepare_greenchoice = _profile_query("greenchoice")
prepare_liander = _profile_query("liander")
prepare_nextenergy = _profile_query("nextenergy")
prepare_p1mon = _profile_query("p1mon")
prepare_p1mon_water = _profile_query("p1mon_water")
prepare_solaredge = _profile_query("solaredge")
prepare_solax = _profile_query("solax")
prepare_vanons = _profile_query("vanons")
prepare_toon = _profile_query("toon")


def prepare_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical series of every provider export, tagged by profile."""
    return ExportTables.load(spark, folder).prepare_all()


def split_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every data line of the delimited exports."""
    return X.split_csv_exports(read_table(spark, folder, "export_lines"))


def select_workbook_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Every data cell of each workbook's sheet, paired with its header name."""
    return X.select_workbook_sheet(read_table(spark, folder, "workbook_rows"))


def flatten_solar_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per quarter-hour entry of the solar API documents."""
    return X.flatten_solar_payloads(read_table(spark, folder, "solar_payloads")).drop("file_name")


def map_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Archive members with their channel, resolution and line count."""
    return X.map_archive_members(read_table(spark, folder, "export_lines"))


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: data rows, missing, malformed and out-of-range times, lacking columns."""
    return ExportTables.load(spark, folder).validate()


def solar_daily_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per solar site and UTC day: energy produced by its quarter-hour entries."""
    d = X.flatten_solar_payloads(read_table(spark, folder, "solar_payloads"))
    day = utc_day(parse_epoch_seconds(F.col("date"), "yyyy-M-d H:mm:ss"))
    return d.groupBy("source_id", day.alias("day")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("yield_wh"),
        F.count(F.lit(1)).alias("n_slots"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null"))


def prepare_hook(spark: SparkSession, folder: str) -> DataFrame:
    """The solar-report preparation with user code applied before routing.

    The hook here is the tariff split users add to these reports: it derives a `tariff`
    column from each row's time, which the dual-tariff outputs then filter on.
    """
    tables = ExportTables.load(spark, folder)
    profile = PROFILES["enphase_dual_tariff"]
    plain = Profile(**{**profile.__dict__, "derive": None, "name": "enphase_hook"})
    return X.prepare_rows(tables.rows_for(plain), plain, hook=add_tariff)


TYPED_WORKBOOKS = ("eneco", "p1mon")


def prepare_typed_workbooks(workbook_rows: DataFrame) -> DataFrame:
    """Canonical series of workbooks whose cells are (kind, text, number)."""
    out = None
    for name in TYPED_WORKBOOKS:
        profile = PROFILES[name]
        rows = workbook_rows.where((F.col("profile") == name) & F.col("file_name").endswith(profile.extension))
        part = X.prepare_rows(X.typed_workbook_tables(rows, profile), profile)
        out = part if out is None else out.unionByName(part)
    return out


def workbook_date_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical series of the earlier suppliers' workbooks, whose times are dates or date text."""
    return prepare_typed_workbooks(read_table(spark, folder, "typed_workbook_rows"))


def prepare_documents(documents: DataFrame, settings: dict) -> DataFrame:
    """Canonical series of JSON documents (source_id, file_name, document), laid out as `settings` say."""
    profile = profile_from_settings(settings)
    named = documents.where(F.col("file_name").endswith(profile.extension))
    return X.prepare_rows(X.document_tables(named, profile), profile)


def _problems(files: DataFrame, headers: DataFrame, rows: DataFrame, profile: Profile) -> DataFrame:
    """Files of one profile that are rejected or lose outputs: the first reason that applies.

    `files` are all files, `headers` and `rows` those read from files with the right extension.
    """
    keys = ["profile", "source_id", "file_name"]
    bad = X.parse_times(X.bind_columns(rows, [profile]), [profile]).groupBy(*keys).agg(F.max("_time_bad").alias("_bad"))
    d = files.distinct().join(headers.dropDuplicates(keys), keys, "left").join(bad, keys, "left")
    has = lambda column: F.coalesce(F.array_contains("header", F.lit(column)), F.lit(False))
    outputs = F.array(*[F.when(~has(o.column), F.lit(o.channel)) for o in profile.outputs])
    lost = F.array_sort(F.array_distinct(F.array_compact(outputs)))
    reason = (F.when(~F.col("file_name").endswith(profile.extension), F.lit("extension"))
              .when(~has(profile.time_column) | F.coalesce("_bad", F.lit(False)), F.lit("bad_time"))
              .when(F.size(lost) > 0, F.lit("missing_column")))
    return (d.select(*keys, reason.alias("reason"), lost.alias("_lost")).where("reason is not null")
            .select(*keys, "reason", F.when(F.col("reason") == "missing_column", F.col("_lost"))
                    .otherwise(F.array().cast("array<string>")).alias("skipped_channels")))


def typed_workbook_problems(workbook_rows: DataFrame) -> DataFrame:
    """Rejected typed workbooks, and those that lack a value column."""
    keys, out = ["profile", "source_id", "file_name"], None
    for name in TYPED_WORKBOOKS:
        profile = PROFILES[name]
        mine = workbook_rows.where(F.col("profile") == name)
        named = mine.where(F.col("file_name").endswith(profile.extension))
        part = _problems(mine.select(*keys), X.workbook_headers(named).select(*keys, "header"), X.typed_workbook_tables(named, profile), profile)
        out = part if out is None else out.unionByName(part)
    return out


def export_problems(tables: ExportTables) -> DataFrame:
    """Every provider file that is rejected, or that loses outputs for lack of a column: profile,
    source_id, file_name, reason ('extension', 'bad_time' or 'missing_column') and skipped_channels."""
    keys, out = ["profile", "source_id", "file_name"], None
    nothing = F.array().cast("array<string>")
    for name in PREPARE_ALL:
        profile = PROFILES[name]
        if profile.layout == "solar":
            files = tables.solar_payloads.select(F.lit(name).alias("profile"), "source_id", "file_name")
        else:
            table = tables.workbook_rows if profile.layout == "workbook" else tables.export_lines
            mine = table.where(F.col("profile") == name)
            files, named = mine.select(*keys), mine.where(F.col("file_name").endswith(profile.extension))
        if profile.layout == "archive":
            part = files.distinct().where(~F.col("file_name").endswith(profile.extension)).select(
                *keys, F.lit("extension").alias("reason"), nothing.alias("skipped_channels"))
        else:
            if profile.layout == "solar":
                headers = files.select(*keys, F.array(F.lit("date"), F.lit("value")).alias("header"))
            elif profile.layout == "workbook":
                headers = X.workbook_headers(named).select(*keys, "header")
            else:
                headers = X.split_lines(named, footer=False).where("is_header").select(*keys, F.col("fields").alias("header"))
            part = _problems(files, headers, tables.rows_for(profile), profile)
        out = part if out is None else out.unionByName(part)
    return out


def prepare_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected or incomplete provider file, typed workbooks included, with the reason."""
    return export_problems(ExportTables.load(spark, folder)).unionByName(
        typed_workbook_problems(read_table(spark, folder, "typed_workbook_rows")))
