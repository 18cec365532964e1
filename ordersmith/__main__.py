"""Command line: ``python -m ordersmith <command> ...``.

    etl    --tables DIR --warehouse ROOT [--run-id ID]   one whole ETL run
    job    NAME --tables DIR --out PATH [--format parquet|csv|json]
    explain NAME --tables DIR                             the job's formatted physical plan
    list                                                  names of the jobs
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from ordersmith.plans import etl, queries
from ordersmith.session import build_session
from ordersmith.sources.raw import specs_in_folder
from ordersmith.sources.warehouse import Warehouse

_HELPERS = {"snapshot", "table", "classified", "run_order_intake"}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordersmith")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("etl", help="run extract, clean, classify and the all-or-nothing load")
    run.add_argument("--tables", required=True, help="folder with raw_customers/raw_orders/exchange_rates .parquet")
    run.add_argument("--warehouse", required=True, help="warehouse root in a shared file system")
    run.add_argument("--run-id")
    job = sub.add_parser("job", help="run one named job and write its result")
    job.add_argument("name", choices=job_names())
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    explain = sub.add_parser("explain", help="print a job's formatted physical plan")
    explain.add_argument("name", choices=job_names())
    explain.add_argument("--tables", required=True)
    sub.add_parser("list", help="list job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "etl":
        wh = Warehouse(spark, args.warehouse.rstrip("/"), args.tables)
        summary = etl.etl_run(wh, specs_in_folder(args.tables), run_id=args.run_id)
        print(json.dumps(summary.__dict__))
        return 0
    df = getattr(queries, args.name)(spark, args.tables)
    if args.command == "explain":
        df.explain("formatted")
        return 0
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
