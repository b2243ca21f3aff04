"""Command line: `python -m meterloom <job> --tables DIR --out DIR`.

Jobs: import, import-legacy, import-files, import-supplier-switch, fill-outages, match-series,
resolve-config, export-history, snapshot, prepare, ingest. `--tables` is a folder of <name>.parquet input tables; for import-files it is
the folder of provider files, laid out as <profile>/<site>/<file>.
"""

from __future__ import annotations

import argparse

from meterloom.plans import backfill, file_import, jobs
from meterloom.plans.prepare import ExportTables
from meterloom.session import build_session
from meterloom.tables import read_statistics, read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="meterloom")
    parser.add_argument("job", choices=["import", "import-legacy", "import-files", "import-supplier-switch", "fill-outages",
                                        "match-series", "resolve-config",
                                        "export-history", "snapshot", "prepare", "ingest"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--as-of", type=int, help="import: end of coarse-only series, epoch seconds (default: now)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.job in ("import", "import-legacy"):
        print(jobs.run_import(spark, args.tables, args.out, legacy=args.job == "import-legacy",
                              as_of=args.as_of))
    elif args.job == "import-files":
        file_import.import_files(spark, args.tables, args.out)
    elif args.job == "import-supplier-switch":
        print(file_import.run_supplier_switch(spark, args.tables, args.out))
    elif args.job == "fill-outages":
        backfill.fill_outages(spark, read_table(spark, args.tables, "meter_readings"), read_table(spark, args.tables, "sensor_config"),
                              read_statistics(spark, args.tables, "long_term_stats"), args.out)
    elif args.job == "match-series":
        backfill.match_series_by_values(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    elif args.job == "resolve-config":
        jobs.run_resolve_config(spark, args.tables, args.out)
    elif args.job == "export-history":
        jobs.run_export_history(spark, args.tables, args.out)
    elif args.job == "snapshot":
        jobs.run_snapshot(spark, args.tables, args.out)
    elif args.job == "prepare":
        jobs.run_prepare(spark, ExportTables.load(spark, args.tables), args.out)
    elif args.job == "ingest":
        jobs.run_ingest(spark, read_table(spark, args.tables, "meter_readings"), args.out)


if __name__ == "__main__":
    main()
