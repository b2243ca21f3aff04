"""Provider export profiles: where the time is, which columns feed which channel, and how.

A profile is plain data. `meterloom.operators.exports.prepare_rows` applies any of them; a new
provider with the same kind of export needs a new profile, not new code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import classify_tariff

IN1, IN2 = "elec_feed_in_tariff_1", "elec_feed_in_tariff_2"
OUT1, OUT2 = "elec_feed_out_tariff_1", "elec_feed_out_tariff_2"
SOLAR, GAS, WATER = "elec_solar", "gas", "water"


@dataclass(frozen=True)
class RowFilter:
    """Keep rows whose `column` text matches `pattern` (unanchored, case-sensitive regex);
    `equal=False` keeps the rows that do not match."""
    column: str
    pattern: str
    equal: bool = True


@dataclass(frozen=True)
class Output:
    """One canonical series from one value column; `accumulate` turns interval amounts into a
    running register."""
    channel: str
    column: str
    filters: tuple[RowFilter, ...] = ()
    accumulate: bool = False
    resolution: str = "high"


@dataclass(frozen=True)
class Profile:
    name: str
    layout: str                      # 'text', 'workbook', 'solar', 'archive' or 'json'
    extension: str
    time_column: str
    time_format: str
    outputs: tuple[Output, ...]
    separator: str = ","
    header_row: int = 1
    footer_lines: int = 0
    decimal: str = "."
    thousands: str | None = None
    sheet: str | None = None
    source: str | None = None        # rows of another profile's exports (same files)
    date_column: str | None = None   # separate date column, joined to time_column by a space
    record_path: tuple[str, ...] = ()  # of JSON documents: names that lead to the array of records
    derive: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)

    @property
    def source_profile(self) -> str:
        return self.source or self.name

    def columns(self) -> list[str]:
        names = [self.time_column] + ([self.date_column] if self.date_column else [])
        for o in self.outputs:
            names.append(o.column)
            names.extend(f.column for f in o.filters if f.column not in DERIVED_COLUMNS)
        return list(dict.fromkeys(names))


def profile_from_settings(settings: dict) -> Profile:
    """A profile from a plain settings record, as it comes from a JSON file.

    Keys are the fields of Profile; `outputs` is a list of records with the fields of Output, whose
    `filters` are records with the fields of RowFilter.
    """
    outputs = tuple(Output(**{**o, "filters": tuple(RowFilter(**f) for f in o.get("filters", ()))}) for o in settings["outputs"])
    return Profile(**{**settings, "outputs": outputs, "record_path": tuple(settings.get("record_path", ()))})


# Columns a profile's `derive` step adds; filters may use them like export columns.
DERIVED_COLUMNS = ("tariff",)


def add_tariff(df: DataFrame) -> DataFrame:
    """Derived column `tariff` ('1' or '2') from the row's UTC time."""
    return df.withColumn("tariff", classify_tariff(F.col("_ts")).cast("string"))


def _wide_workbook(name: str) -> Profile:
    # Eneco and Oxxio workbooks: one banner row, the header on row 2, d-M-yyyy dates and
    # decimal commas; five register columns.
    return Profile(
        name=name, layout="workbook", extension=".xlsx", header_row=2, decimal=",",
        time_column="Datum", time_format="d-M-yyyy",
        outputs=(Output(IN1, "Meterstand hoogtarief (El 2)"),
                 Output(IN2, "Meterstand laagtarief (El 1)"),
                 Output(OUT1, "Meterstand hoogtarief (El 4)"),
                 Output(OUT2, "Meterstand laagtarief (El 3)"),
                 Output(GAS, "Meterstand")))


_ENPHASE_SOLAR = Output(SOLAR, "Energy Produced (Wh)", accumulate=True)

PROFILE_LIST = [
    _wide_workbook("eneco"),
    _wide_workbook("oxxio"),
    Profile(
        name="engie", layout="text", extension=".csv",
        time_column="Datum", time_format="yyyy-MM-dd'T'HH:mm:ss[XXX][XX]",
        outputs=(Output(IN1, "Verbruik", (RowFilter("Type", "Elektriciteit"),
                                          RowFilter("Piek", "true")), accumulate=True),
                 Output(IN2, "Verbruik", (RowFilter("Type", "Elektriciteit"),
                                          RowFilter("Piek", "false")), accumulate=True),
                 Output(GAS, "Verbruik", (RowFilter("Type", "Gas"),), accumulate=True))),
    Profile(
        name="enphase", layout="text", extension=".csv", footer_lines=1, thousands=",",
        time_column="Date/Time", time_format="M/d/yyyy H:mm",
        outputs=(_ENPHASE_SOLAR,
                 Output(IN1, "Imported from Grid (Wh)", accumulate=True),
                 Output(OUT1, "Exported to Grid (Wh)", accumulate=True))),
    Profile(
        name="enphase_dual_tariff", source="enphase", layout="text", extension=".csv",
        footer_lines=1, thousands=",", time_column="Date/Time", time_format="M/d/yyyy H:mm",
        derive=add_tariff,
        outputs=(_ENPHASE_SOLAR,
                 Output(IN1, "Imported from Grid (Wh)", (RowFilter("tariff", "^1$"),),
                        accumulate=True),
                 Output(IN2, "Imported from Grid (Wh)", (RowFilter("tariff", "^2$"),),
                        accumulate=True),
                 Output(OUT1, "Exported to Grid (Wh)", (RowFilter("tariff", "^1$"),),
                        accumulate=True),
                 Output(OUT2, "Exported to Grid (Wh)", (RowFilter("tariff", "^2$"),),
                        accumulate=True))),
    Profile(
        name="greenchoice", layout="text", extension=".csv", separator=";",
        time_column="OpnameDatum", time_format="yyyy-M-d",
        outputs=(Output(IN1, "StandNormaal"), Output(IN2, "StandDal"),
                 Output(OUT1, "TerugleveringNormaal"), Output(OUT2, "TerugleveringDal"))),
    Profile(
        name="liander", layout="text", extension=".csv",
        time_column="meterreadingdate", time_format="d-M-yyyy",
        outputs=(Output(IN1, "reading2", (RowFilter("meternummer", "^E"),)),
                 Output(IN2, "reading1", (RowFilter("meternummer", "^E"),)),
                 Output(OUT1, "reading4", (RowFilter("meternummer", "^E"),)),
                 Output(OUT2, "reading3", (RowFilter("meternummer", "^E"),)),
                 Output(GAS, "reading1", (RowFilter("meternummer", "^G"),)))),
    Profile(
        name="nextenergy", layout="workbook", extension=".xlsx", decimal=",",
        time_column="Date Time UTC", time_format="d-M-yyyy H:mm:ss",
        outputs=(Output(IN1, "Reading Start", (RowFilter("Unit", "m3", equal=False),
                                               RowFilter("Direction", "levering"))),
                 Output(OUT1, "Reading Start", (RowFilter("Unit", "m3", equal=False),
                                                RowFilter("Direction", "levering",
                                                          equal=False))),
                 Output(GAS, "Reading Start", (RowFilter("Unit", "m3"),
                                               RowFilter("Direction", "levering"))))),
    Profile(
        name="p1mon", layout="workbook", extension=".xlsx", sheet="e_history_uur",
        time_column="TIMESTAMP", time_format="yyyy-M-d H:mm:ss",
        outputs=(Output(IN1, "VERBR_KWH_182"), Output(IN2, "VERBR_KWH_181"),
                 Output(OUT1, "GELVR_KWH_282"), Output(OUT2, "GELVR_KWH_281"),
                 Output(GAS, "VERBR_GAS_2421"))),
    Profile(
        name="p1mon_water", layout="workbook", extension=".xlsx",
        time_column="TIMESTAMP", time_format="yyyy-M-d H:mm:ss",
        outputs=(Output(WATER, "VERBR_IN_M3_TOTAAL"),)),
    Profile(
        name="solaredge", layout="solar", extension=".json",
        time_column="date", time_format="yyyy-M-d H:mm:ss",
        outputs=(Output(SOLAR, "value", accumulate=True),)),
    Profile(
        name="solax", layout="workbook", extension=".xlsx", header_row=4, decimal=",",
        time_column="Time", time_format="yyyy-M-d",
        outputs=(Output(SOLAR, "PV Yield Energy (kWh)", accumulate=True),)),
    Profile(
        name="vanons", layout="text", extension=".csv", separator=";",
        time_column="datum", time_format="dd-MM-yyyy",
        outputs=(Output(IN1, "afname stand normaal"), Output(IN2, "afname stand dal"),
                 Output(OUT1, "invoeding stand normaal"), Output(OUT2, "invoeding stand dal"))),
    Profile(
        name="toon", layout="archive", extension=".zip",
        time_column="", time_format="epoch", outputs=()),
]

# Exports that carry the date and the time of day in two columns; the time text is the two
# joined by a space before parsing.
SPLIT_DATE_TIME = Profile(
    name="nextenergy_split_time", source="nextenergy_split_time", layout="workbook",
    extension=".xlsx", decimal=",", date_column="Date", time_column="Time",
    time_format="d-M-yyyy H:mm:ss",
    outputs=next(p for p in PROFILE_LIST if p.name == "nextenergy").outputs)

PROFILES = {p.name: p for p in PROFILE_LIST + [SPLIT_DATE_TIME]}

# Profiles whose union is the full preparation (the dual-tariff variant is an alternative
# reading of the enphase files, not an extra provider).
PREPARE_ALL = ("eneco", "oxxio", "engie", "enphase", "greenchoice", "liander", "nextenergy",
               "p1mon", "p1mon_water", "solaredge", "solax", "vanons", "toon")

# Thermostat archive members: base-name prefix -> channel, file-name suffix -> resolution.
ARCHIVE_MEMBERS = {
    "prefixes": [
        ("elec_quantity_nt_orig", IN1),
        ("elec_quantity_lt_orig", IN2),
        ("elec_quantity_nt_produ", OUT1),
        ("elec_quantity_lt_produ", OUT2),
        ("elec_solar_quantity", SOLAR),
        ("gas_quantity", GAS),
    ],
    "suffixes": [
        ("_5yrhours.csv", "high"),
        ("_10yrdays.csv", "low"),
    ],
}

# Profiles whose amounts are in Wh; the others deliver kWh and m³.
IN_WATT_HOURS = ("enphase", "solaredge", "toon")
