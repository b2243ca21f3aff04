"""Imports from files, typed workbook cells and JSON documents, on small rows made up for the tests."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime, timezone

from meterloom.operators import readings as R
from meterloom.plans import prepare as P

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
HEADER = ["Datum", "Meterstand hoogtarief (El 2)", "Meterstand laagtarief (El 1)", "Meterstand hoogtarief (El 4)",
          "Meterstand laagtarief (El 3)", "Meterstand"]


def epoch(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def workbook(rows, date1904: bool = False) -> bytes:
    """An xlsx file; cells are texts, numbers, or (serial,) for a date-styled number."""
    def cell(ref, value):
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}" s="{int(isinstance(value, tuple))}"><v>{value[0] if isinstance(value, tuple) else value}</v></c>'

    lines = "".join(f'<row r="{n}">' + "".join(cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row) if v is not None) + "</row>"
                    for n, row in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                      f'<workbookPr date1904="{int(date1904)}"/><sheets><sheet name="Blad1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="[$-413]d\\-m\\-yyyy"/></numFmts>'
                      '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{lines}</sheetData></worksheet>")
    return out.getvalue()


def save(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def test_json_documents_by_settings(spark):
    settings = {"name": "own", "layout": "json", "extension": ".json", "time_column": "at", "time_format": "yyyy-M-d",
                "outputs": [{"channel": "gas", "column": "meter.now"}]}
    documents = [("s", "a.json", '[{"at": "2025-4-1", "meter": {"now": 1.5}}, {"at": null, "meter": {"now": 9}}, {"at": "2025-4-2"}]'),
                 ("s", "b.json", "no JSON"), ("s", "c.json", '{"at": "2025-4-1"}'), ("s", "d.txt", '[{"at": "2025-4-1"}]'),
                 ("s", "e.json", '[{"at": "2025-4-31", "meter": {"now": 1}}, {"at": "2025-4-1", "meter": {"now": 1}}]')]
    table = spark.createDataFrame(documents, "source_id string, file_name string, document string")
    first = epoch("2025-04-01")
    assert {(r.ts, r.value) for r in P.prepare_documents(table, settings).collect()} == {(first, 1.5), (first + 86400, None)}
    nested = spark.createDataFrame([("s", "a.json", '{"x": {"y.z": [{"at": "2025-4-1", "meter": {"now": 2}}]}}')], table.schema)
    got = P.prepare_documents(nested, {**settings, "record_path": ["x", "y.z"]}).collect()
    assert [(r.channel, r.ts, r.value) for r in got] == [("gas", first, 2.0)]


def test_times_beyond_whole_numbers_are_quarantined(spark):
    times = [1e30, float("inf"), float("nan"), 100.5]
    rows = spark.createDataFrame([("s", "gas_high_resolution.csv", 1, t, 1.0) for t in times],
                                 "source_id string, file_name string, load_seq long, field1 double, field2 double")
    readings, quarantine = R.ingest_canonical(rows)
    assert [r.ts for r in readings.collect()] == [101]
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_time", "bad_time", "null_time"]


def test_later_supplier_wins(spark):
    normalized = spark.createDataFrame([(1, "high", 10, 5.0, 3), (1, "high", 20, None, 3)], "sensor_id long, resolution string, ts long, value double, load_seq long")
    earlier = spark.createDataFrame([("s", "gas", "high", t, v) for t, v in ((10, 9.0), (20, 8.0), (30, 1.00049), (30, 0.5), (40, None))]
                                    + [("other", "gas", "high", 10, 1.0)], "source_id string, channel string, resolution string, ts long, value double")
    sensors = spark.createDataFrame([("s", "gas", 1)], "source_id string, channel string, sensor_id long")
    got = {(r.ts, r.value) for r in R.add_earlier_supplier(normalized, earlier, sensors).collect()}
    assert got == {(10, 5.0), (20, None), (30, 1.0)}
