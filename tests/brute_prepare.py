"""A row-by-row Python version of the export preparation, written straight from the rules.

It reads the Parquet tables with pandas and uses only the standard library (csv, datetime,
re, decimal), so it shares no code with the Spark jobs it checks.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

UTC = dt.timezone.utc
MAX_TS = 4102358400
MISSING = {"", "n/a", "na", "null", "nan", "none"}

# Spark datetime patterns used by the profiles, as strptime formats.
STRPTIME = {
    "d-M-yyyy": "%d-%m-%Y",
    "yyyy-M-d": "%Y-%m-%d",
    "dd-MM-yyyy": "%d-%m-%Y",
    "d-M-yyyy H:mm:ss": "%d-%m-%Y %H:%M:%S",
    "yyyy-M-d H:mm:ss": "%Y-%m-%d %H:%M:%S",
    "M/d/yyyy H:mm": "%m/%d/%Y %H:%M",
}


def read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def split(line, sep):
    fields = next(csv.reader([line], delimiter=sep, quotechar='"')) if line else [""]
    return [None if f == "" else f for f in fields]


def parse_time(text, fmt):
    """(missing, epoch or None)."""
    if text is None or text.strip().lower() in MISSING:
        return True, None
    t = text.strip()
    try:
        if fmt == "epoch":
            return False, int(float(t))
        if "XXX" in fmt:
            t = re.sub(r"([+-]\d\d)(\d\d)$", r"\1:\2", t)
            value = dt.datetime.fromisoformat(t)
            if value.tzinfo is None:
                value = value.replace(tzinfo=UTC)
        else:
            value = dt.datetime.strptime(t, STRPTIME[fmt]).replace(tzinfo=UTC)
        return False, int(value.timestamp() // 1)
    except (ValueError, OverflowError):
        return False, None


def number(text, decimal=".", thousands=None):
    if text is None:
        return None
    t = text.strip()
    if thousands:
        t = t.replace(thousands, "")
    if decimal != ".":
        t = t.replace(decimal, ".")
    if t == "":
        return None
    try:
        return float(t)
    except ValueError:
        return None


def tariff(ts):
    d = dt.datetime.fromtimestamp(ts, UTC)
    return "1" if d.weekday() <= 5 and 7 <= d.hour < 23 else "2"


def text_files(folder, profile_name, sep, footer):
    lines = read(folder, "export_lines")
    lines = lines[lines.profile == profile_name]
    files = defaultdict(list)
    for r in lines.itertuples():
        files[(r.source_id, r.file_name, r.member)].append((r.line_no, r.line))
    for key, rows in files.items():
        rows.sort()
        header = split(rows[0][1], sep) if rows[0][0] == 1 else None
        data = [(n, split(line, sep)) for n, line in rows if n != 1]
        if footer:
            last = max(n for n, _ in rows)
            data = [(n, f) for n, f in data if n != last]
        yield key, header, data


def workbook_files(folder, profile_name, header_row, sheet):
    rows = read(folder, "workbook_rows")
    rows = rows[rows.profile == profile_name]
    if sheet:
        rows = rows[rows.sheet == sheet]
    files = defaultdict(list)
    for r in rows.itertuples():
        files[(r.source_id, r.file_name, r.sheet)].append((r.row_no, list(r.cells)))
    for key, rs in files.items():
        header = next((c for n, c in rs if n == header_row), None)
        yield key, header, sorted((n, c) for n, c in rs if n > header_row)


def solar_files(folder):
    docs = read(folder, "solar_payloads")
    for r in docs.itertuples():
        data = [(i, [v["date"], None if v["value"] is None or pd.isna(v["value"])
                     else repr(float(v["value"]))])
                for i, v in enumerate(r.energy["values"])]
        yield (r.source_id, r.file_name, None), ["date", "value"], data


def prepare(folder, spec, hook_tariff=False):
    """spec: dict with layout, name, time, fmt, outputs [(channel, column, filters, acc)], ..."""
    if spec["layout"] == "text":
        files = text_files(folder, spec["source"], spec.get("sep", ","), spec.get("footer"))
    elif spec["layout"] == "workbook":
        files = workbook_files(folder, spec["source"], spec.get("header_row", 1),
                               spec.get("sheet"))
    else:
        files = solar_files(folder)
    out = []
    for (source_id, file_name, _), header, data in files:
        if not file_name.endswith(spec["ext"]):
            continue
        header = header or []
        idx = {}
        for i, name in enumerate(header):
            if name is not None and name not in idx:
                idx[name] = i

        def cell(fields, name):
            i = idx.get(name)
            return fields[i] if i is not None and i < len(fields) else None

        parsed = []
        bad = False
        for _, fields in data:
            missing, ts = parse_time(cell(fields, spec["time"]), spec["fmt"])
            if missing:
                continue
            if ts is None:
                bad = True
                break
            if 0 <= ts <= MAX_TS:
                parsed.append((ts, fields))
        if bad:
            continue
        for ts, fields in parsed:
            row = {name: cell(fields, name) for name in idx}
            if hook_tariff:
                row["tariff"] = tariff(ts)
            for channel, column, filters, acc in spec["outputs"]:
                if column not in idx:
                    continue
                keep = all((re.search(p, row.get(c) if row.get(c) is not None else "nan")
                            is not None) == eq for c, p, eq in filters)
                if keep:
                    value = number(row.get(column), spec.get("decimal", "."),
                                   spec.get("thousands"))
                    out.append([source_id, channel, "high", ts, value, acc])
    return _accumulate(out)


def _accumulate(rows):
    groups = defaultdict(list)
    result = []
    for r in rows:
        if r[5]:
            groups[(r[0], r[1], r[2])].append(r)
        else:
            result.append(tuple(r[:5]))
    for key, rs in groups.items():
        totals = defaultdict(Decimal)
        for r in rs:
            totals[r[3]] += Decimal(repr(r[4])) if r[4] is not None else Decimal(0)
        running, acc = Decimal(0), {}
        for ts in sorted(totals):
            running += totals[ts]
            acc[ts] = float(running.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
        result.extend((r[0], r[1], r[2], r[3], acc[r[3]]) for r in rs)
    return result


def toon(folder):
    lines = read(folder, "export_lines")
    lines = lines[lines.profile == "toon"]
    prefixes = [("elec_quantity_nt_orig", "elec_feed_in_tariff_1"),
                ("elec_quantity_lt_orig", "elec_feed_in_tariff_2"),
                ("elec_quantity_nt_produ", "elec_feed_out_tariff_1"),
                ("elec_quantity_lt_produ", "elec_feed_out_tariff_2"),
                ("elec_solar_quantity", "elec_solar"), ("gas_quantity", "gas")]
    members = defaultdict(list)
    for r in lines.itertuples():
        if r.file_name.endswith(".zip"):
            members[(r.source_id, r.file_name, r.member)].append(r.line)
    out = []
    for (source_id, _, member), ls in members.items():
        if member is None:
            continue
        base = member.rsplit("/", 1)[-1]
        channel = next((c for p, c in prefixes if base.startswith(p)), None)
        res = "high" if base.endswith("_5yrhours.csv") else (
            "low" if base.endswith("_10yrdays.csv") else None)
        if channel is None or res is None:
            continue
        parsed, bad = [], False
        for line in ls:
            fields = split(line, ",")
            missing, ts = parse_time(fields[0], "epoch")
            if missing:
                continue
            if ts is None:
                bad = True
                break
            if 0 <= ts <= MAX_TS:
                parsed.append((source_id, channel, res, ts,
                               number(fields[1] if len(fields) > 1 else None)))
        if not bad:
            out.extend(parsed)
    return out


E = "elec_feed_in_tariff_"
O = "elec_feed_out_tariff_"

SPECS = {
    "eneco": dict(layout="workbook", source="eneco", ext=".xlsx", header_row=2, decimal=",",
                  time="Datum", fmt="d-M-yyyy",
                  outputs=[(E + "1", "Meterstand hoogtarief (El 2)", [], False),
                           (E + "2", "Meterstand laagtarief (El 1)", [], False),
                           (O + "1", "Meterstand hoogtarief (El 4)", [], False),
                           (O + "2", "Meterstand laagtarief (El 3)", [], False),
                           ("gas", "Meterstand", [], False)]),
    "engie": dict(layout="text", source="engie", ext=".csv", time="Datum",
                  fmt="yyyy-MM-dd'T'HH:mm:ss[XXX][XX]",
                  outputs=[(E + "1", "Verbruik", [("Type", "Elektriciteit", True),
                                                  ("Piek", "true", True)], True),
                           (E + "2", "Verbruik", [("Type", "Elektriciteit", True),
                                                  ("Piek", "false", True)], True),
                           ("gas", "Verbruik", [("Type", "Gas", True)], True)]),
    "enphase": dict(layout="text", source="enphase", ext=".csv", footer=True, thousands=",",
                    time="Date/Time", fmt="M/d/yyyy H:mm",
                    outputs=[("elec_solar", "Energy Produced (Wh)", [], True),
                             (E + "1", "Imported from Grid (Wh)", [], True),
                             (O + "1", "Exported to Grid (Wh)", [], True)]),
    "greenchoice": dict(layout="text", source="greenchoice", ext=".csv", sep=";",
                        time="OpnameDatum", fmt="yyyy-M-d",
                        outputs=[(E + "1", "StandNormaal", [], False),
                                 (E + "2", "StandDal", [], False),
                                 (O + "1", "TerugleveringNormaal", [], False),
                                 (O + "2", "TerugleveringDal", [], False)]),
    "liander": dict(layout="text", source="liander", ext=".csv", time="meterreadingdate",
                    fmt="d-M-yyyy",
                    outputs=[(E + "1", "reading2", [("meternummer", "^E", True)], False),
                             (E + "2", "reading1", [("meternummer", "^E", True)], False),
                             (O + "1", "reading4", [("meternummer", "^E", True)], False),
                             (O + "2", "reading3", [("meternummer", "^E", True)], False),
                             ("gas", "reading1", [("meternummer", "^G", True)], False)]),
    "nextenergy": dict(layout="workbook", source="nextenergy", ext=".xlsx", decimal=",",
                       time="Date Time UTC", fmt="d-M-yyyy H:mm:ss",
                       outputs=[(E + "1", "Reading Start", [("Unit", "m3", False),
                                                            ("Direction", "levering", True)],
                                 False),
                                (O + "1", "Reading Start", [("Unit", "m3", False),
                                                            ("Direction", "levering", False)],
                                 False),
                                ("gas", "Reading Start", [("Unit", "m3", True),
                                                          ("Direction", "levering", True)],
                                 False)]),
    "p1mon": dict(layout="workbook", source="p1mon", ext=".xlsx", sheet="e_history_uur",
                  time="TIMESTAMP", fmt="yyyy-M-d H:mm:ss",
                  outputs=[(E + "1", "VERBR_KWH_182", [], False),
                           (E + "2", "VERBR_KWH_181", [], False),
                           (O + "1", "GELVR_KWH_282", [], False),
                           (O + "2", "GELVR_KWH_281", [], False),
                           ("gas", "VERBR_GAS_2421", [], False)]),
    "p1mon_water": dict(layout="workbook", source="p1mon_water", ext=".xlsx", time="TIMESTAMP",
                        fmt="yyyy-M-d H:mm:ss",
                        outputs=[("water", "VERBR_IN_M3_TOTAAL", [], False)]),
    "solaredge": dict(layout="solar", ext=".json", time="date", fmt="yyyy-M-d H:mm:ss",
                      outputs=[("elec_solar", "value", [], True)]),
    "solax": dict(layout="workbook", source="solax", ext=".xlsx", header_row=4, decimal=",",
                  time="Time", fmt="yyyy-M-d",
                  outputs=[("elec_solar", "PV Yield Energy (kWh)", [], True)]),
    "vanons": dict(layout="text", source="vanons", ext=".csv", sep=";", time="datum",
                   fmt="dd-MM-yyyy",
                   outputs=[(E + "1", "afname stand normaal", [], False),
                            (E + "2", "afname stand dal", [], False),
                            (O + "1", "invoeding stand normaal", [], False),
                            (O + "2", "invoeding stand dal", [], False)]),
}
SPECS["oxxio"] = {**SPECS["eneco"], "source": "oxxio"}
SPECS["enphase_dual_tariff"] = {
    **SPECS["enphase"],
    "outputs": [("elec_solar", "Energy Produced (Wh)", [], True),
                (E + "1", "Imported from Grid (Wh)", [("tariff", "^1$", True)], True),
                (E + "2", "Imported from Grid (Wh)", [("tariff", "^2$", True)], True),
                (O + "1", "Exported to Grid (Wh)", [("tariff", "^1$", True)], True),
                (O + "2", "Exported to Grid (Wh)", [("tariff", "^2$", True)], True)]}


def prepare_profile(folder, name):
    if name == "toon":
        return toon(folder)
    return prepare(folder, SPECS[name], hook_tariff=(name == "enphase_dual_tariff"))
