"""Command line: list the jobs, or run one over a folder of landed tables.

    python -m orderlake list
    python -m orderlake run sales_per_customer --tables /data/landed --show 20
    python -m orderlake run daily_revenue --tables /data/landed --out /data/out/daily
    python -m orderlake files --sales /data/in/sales --profiles /data/in/users

``files`` runs the whole flow from landed sales CSV files and profile JSON
files: merge, enrich, store the detail table and reports (under the shared
folder named by ``spark.checkpoint.dir``), then show the stored rows.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

import orderlake.plans


def job_catalog() -> dict:
    """Every ``*_job(spark, tables_dir)`` function by job name."""
    modules = [importlib.import_module(f"orderlake.plans.{m.name}")
               for m in pkgutil.iter_modules(orderlake.plans.__path__)]
    modules.append(importlib.import_module("orderlake.streaming.jobs"))
    jobs = {}
    for mod in modules:
        for attr in dir(mod):
            fn = getattr(mod, attr)
            if attr.endswith("_job") and not attr.startswith("_") and callable(fn):
                jobs[attr[:-4]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the landed Parquet tables")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    files = sub.add_parser("files", help="load, enrich, report and store from CSV and JSON files")
    files.add_argument("--sales", required=True, help="folder of sales CSV files with a header")
    files.add_argument("--profiles", required=True, help="folder of profile JSON array files")
    files.add_argument("--show", type=int, default=5)
    files.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "files":
        from orderlake.plans.storage import run_from_files
        from orderlake.session import build_session
        from orderlake.sources.store import TableStore
        spark = build_session(master=args.master)
        store = TableStore.for_source(spark, f"{args.sales}|{args.profiles}")
        run_from_files(spark, args.sales, args.profiles, store).show(args.show, truncate=False)
        return 0
    jobs = job_catalog()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try: python -m orderlake list", file=sys.stderr)
        return 2
    from orderlake.session import build_session
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
