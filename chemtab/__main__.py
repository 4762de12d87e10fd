"""Command line: run the rule export or the observation export.

    python -m chemtab rules --data DIR --out DIR [--diameter 16|all] [--mode any|seed]
                            [--limit N] [--format tsv|parquet]
    python -m chemtab observations --data DIR --out DIR [--date YYYY-MM-DD] [--fail-on-problems]

On a cluster: ``spark-submit --py-files chemtab.zip chemtab/__main__.py rules ...``.

``--data`` holds one ``<table>.parquet`` per input table.  On a cluster the
session's ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from chemtab.plans.observation_export import OBSERVATION_EXPORT_TABLES, export_observations
from chemtab.plans.rules_export import rules_table
from chemtab.schemas import RULE_EXPORT_COLUMNS, RULE_TABLES
from chemtab.session import build_session
from chemtab.sinks.delimited import rules_export_name, write_delimited
from chemtab.sources.tables import read_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chemtab")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("rules", help="rule-per-row export")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--diameter", default="16", help="a diameter, or 'all'")
    r.add_argument("--mode", choices=("any", "seed"), default="any")
    r.add_argument("--limit", type=int, default=0)
    r.add_argument("--format", choices=("tsv", "parquet"), default="tsv")
    o = sub.add_parser("observations", help="condition, compound and matrix export")
    o.add_argument("--data", required=True)
    o.add_argument("--out", required=True)
    o.add_argument("--date", default=None)
    o.add_argument("--fail-on-problems", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "rules":
        diameter = None if args.diameter == "all" else int(args.diameter)
        table = rules_table(read_tables(spark, args.data, RULE_TABLES), diameter, args.mode,
                            args.limit)
        prefix = "rules" if args.mode == "any" else "seed_rules"
        path = f"{args.out.rstrip('/')}/{rules_export_name(diameter, args.limit, prefix)}"
        parts = ["diameter"] if diameter is None else None
        if args.format == "tsv":
            write_delimited(table, path, columns=RULE_EXPORT_COLUMNS, partition_by=parts)
        else:
            writer = table.write.mode("overwrite")
            writer = writer.partitionBy(*parts) if parts else writer
            writer.parquet(path)
        print(path)
    else:
        run_date = dt.date.fromisoformat(args.date) if args.date else None
        tables = read_tables(spark, args.data, OBSERVATION_EXPORT_TABLES)
        summary = export_observations(spark, tables, args.out, run_date, args.fail_on_problems)
        for row in summary.collect():
            print(f"{row.output}\t{row.n_rows}\t{row.path}")


if __name__ == "__main__":
    main()
