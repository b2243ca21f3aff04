"""Export preparation against the row-by-row Python version, on the shipped and odd tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from meterloom.plans import prepare as P
from tests import brute_prepare as B

PROFILES = ["eneco", "oxxio", "engie", "enphase", "enphase_dual_tariff", "greenchoice",
            "liander", "nextenergy", "p1mon", "p1mon_water", "solaredge", "solax", "vanons",
            "toon"]


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 6)
        return x
    return Counter(tuple(v(x) for x in r) for r in rows)


@pytest.mark.parametrize("name", PROFILES)
def test_profile_matches_python_version(spark, odd_dir, name):
    got = getattr(P, f"prepare_{name}")(spark, odd_dir).collect()
    want = B.prepare_profile(odd_dir, name)
    assert len(want) > 0
    g, w = _norm(map(tuple, got)), _norm(want)
    assert g == w, (f"{sum((w - g).values())} missing e.g. {list(w - g)[:3]}; "
                    f"{sum((g - w).values())} unexpected e.g. {list(g - w)[:3]}")


def test_prepare_exports_is_the_union_of_profiles(spark, small_dir):
    got = Counter(tuple(r) for r in P.prepare_exports(spark, small_dir).collect())
    want = Counter()
    for name in PROFILES:
        if name == "enphase_dual_tariff":
            continue
        for r in getattr(P, f"prepare_{name}")(spark, small_dir).collect():
            want[(name,) + tuple(r)] += 1
    assert got == want


def test_split_lines_match_csv_module(spark, odd_dir):
    got = {r["line_id"]: r["fields"] for r in P.split_csv_exports(spark, odd_dir).collect()}
    lines = B.read(odd_dir, "export_lines")
    last = lines.groupby(["source_id", "file_name", lines.member.fillna("")]).line_no.transform("max")
    want = {}
    for r, last_no in zip(lines.itertuples(), last):
        if r.profile != "toon" and r.line_no == 1:
            continue
        if r.profile == "enphase" and r.line_no == last_no:
            continue
        want[r.line_id] = B.split(r.line, ";" if r.profile in ("greenchoice", "vanons") else ",")
    assert got == want


def test_workbook_cells_pair_with_headers(spark, small_dir):
    got = Counter((r["row_id"], r["column_name"], r["cell"])
                  for r in P.select_workbook_sheet(spark, small_dir).collect())
    rows = B.read(small_dir, "workbook_rows")
    header_row = {"eneco": 2, "oxxio": 2, "solax": 4}
    headers = {}
    for r in rows.itertuples():
        if r.row_no == header_row.get(r.profile, 1):
            headers[(r.source_id, r.file_name, r.sheet)] = list(r.cells)
    want = Counter()
    for r in rows.itertuples():
        if r.profile == "p1mon" and r.sheet != "e_history_uur":
            continue
        h = headers.get((r.source_id, r.file_name, r.sheet))
        if h is None or r.row_no <= header_row.get(r.profile, 1):
            continue
        for name, cell in zip(h, list(r.cells)):
            if name is not None:
                want[(r.row_id, name, cell)] += 1
    assert got == want


def test_solar_entries_flatten_in_order(spark, small_dir):
    got = P.flatten_solar_payloads(spark, small_dir).collect()
    docs = B.read(small_dir, "solar_payloads")
    assert len(got) == sum(len(e["values"]) for e in docs.energy)
    first = {(r["payload_id"], r["position"]): r for r in got}
    for d in docs.itertuples():
        for i, v in enumerate(d.energy["values"]):
            row = first[(d.payload_id, i + 1)]
            assert row["date"] == v["date"]
            assert row["unit"] == d.energy["unit"]


def test_solar_daily_yield_adds_entries(spark, small_dir):
    flat = P.flatten_solar_payloads(spark, small_dir).collect()
    want = {}
    for r in flat:
        key = (r["source_id"], r["date"][:10])
        s, n, z = want.get(key, (0.0, 0, 0))
        want[key] = (s + (r["value"] or 0.0), n + 1, z + (r["value"] is None))
    got = {(r["source_id"], r["day"].isoformat()): (r["yield_wh"], r["n_slots"], r["n_null"])
           for r in P.solar_daily_yield(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert math.isclose(got[k][0], want[k][0], abs_tol=1e-6) and got[k][1:] == want[k][1:]


def test_archive_members_map_to_channels(spark, small_dir):
    rows = {r["member"]: r for r in P.map_archive_members(spark, small_dir).collect()}
    assert rows
    for member, r in rows.items():
        base = member.rsplit("/", 1)[-1]
        if base.startswith("gas_quantity") and base.endswith("_10yrdays.csv"):
            assert (r["channel"], r["resolution"]) == ("gas", "low")
        if base.startswith("elec_quantity_nt_orig") and base.endswith("_5yrhours.csv"):
            assert (r["channel"], r["resolution"]) == ("elec_feed_in_tariff_1", "high")


def test_validate_export_files_counts(spark, odd_dir):
    rows = P.validate_export_files(spark, odd_dir).collect()
    assert rows
    by_file = {(r["profile"], r["file_name"], r["source_id"]): r for r in rows}
    kept = Counter()
    for name in ["greenchoice", "liander", "vanons", "engie", "enphase"]:
        for key, header, data in B.text_files(odd_dir, name, ";" if name in (
                "greenchoice", "vanons") else ",", name == "enphase"):
            r = by_file[(name, key[1], key[0])]
            assert r["n_data_rows"] == len(data)
            kept[r["status"]] += 1
    assert kept["ok"] > 0
