"""File round trips: raw exports written to a fresh folder, read back by the readers, and the
canonical series and committed tables written and read again."""

from __future__ import annotations

import io
import json
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F
from meterloom.plans import jobs
from meterloom.plans import prepare as P


def _lines(folder):
    return pd.read_parquet(os.path.join(folder, "export_lines.parquet"))


def _column_letter(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _write_xlsx(path, sheets):
    """A minimal workbook: shared strings, one worksheet per sheet, empty cells omitted."""
    strings, index = [], {}

    def sid(text):
        if text not in index:
            index[text] = len(strings)
            strings.append(text)
        return index[text]

    sheet_xml = []
    for _, rows in sheets:
        out = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
               '<sheetData>']
        for row_no, cells in rows:
            out.append(f'<row r="{row_no}">')
            for i, c in enumerate(cells):
                if c is not None:
                    out.append(f'<c r="{_column_letter(i)}{row_no}" t="s"><v>{sid(c)}</v></c>')
            out.append("</row>")
        out.append("</sheetData></worksheet>")
        sheet_xml.append("".join(out))
    from xml.sax.saxutils import escape
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", (
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            "<sheets>" + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                                 for i, (n, _) in enumerate(sheets)) + "</sheets></workbook>"))
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                      'Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                      'relationships/worksheet"/>' for i in range(len(sheets)))
            + "</Relationships>"))
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        z.writestr("xl/sharedStrings.xml", (
            '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>"))


def test_prepare_job_writes_series_and_reports(spark, mid_dir, scratch):
    dest = os.path.join(scratch, "prepared")
    jobs.run_prepare(spark, P.ExportTables.load(spark, mid_dir), dest)
    series = spark.read.csv(os.path.join(dest, "series"), schema="ts long, value double")
    assert series.count() == P.prepare_exports(spark, mid_dir).count()
    skipped = spark.read.parquet(os.path.join(dest, "skipped_outputs")).collect()
    lines = _lines(mid_dir)
    headers = lines[(lines.profile == "enphase") & (lines.line_no == 1)]
    lacking = {(r.source_id, r.file_name) for r in headers.itertuples()
               if "Imported from Grid (Wh)" not in r.line}
    assert {(r["source_id"], r["file_name"]) for r in skipped
            if r["column"] == "Imported from Grid (Wh)"} == lacking
    rejected = spark.read.parquet(os.path.join(dest, "rejected_times")).collect()
    bad_dates = {(r.source_id, r.file_name) for r in lines.itertuples()
                 if r.profile == "greenchoice" and r.line.startswith("2025-02-30")}
    assert bad_dates <= {(r["source_id"], r["file_name"]) for r in rejected}
    assert spark.read.parquet(os.path.join(dest, "rejected_names")).count() == 0
