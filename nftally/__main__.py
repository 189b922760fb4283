"""Run a job by name and write its result.

    python -m nftally list
    python -m nftally run issuer_price_snapshot --tables /data/tables --out /data/out/issuer_prices

    python -m nftally run append_address_details --tables /data/tables --folder /data/stored/addresses

Jobs are the functions of ``nftally.plans`` that take ``(spark, tables_folder)``.  Those that
maintain stored tables or published files also take the ``--folder`` these are in.
The session comes from ``spark-submit`` or, when run directly, a local one.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import DataFrame

from nftally.plans import charts, hourly_jobs, offer_jobs, ownership_jobs, publish, refresh, report_jobs, stores
from nftally.plans import stream_jobs, summaries
from nftally.session import build_session

MODULES = [summaries, offer_jobs, ownership_jobs, hourly_jobs, report_jobs, stream_jobs, publish, charts, refresh, stores]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name.removesuffix("_job")] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="nftally", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding offers.parquet, accepts.parquet, ...")
    run.add_argument("--out", help="new folder to write the result to (must not exist)")
    run.add_argument("--folder", help="where the job keeps its stored tables or published files")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--as-of", help="run hour as ISO time with offset, e.g. 2024-01-30T23:00:00+00:00")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    job = table[args.job]
    kwargs = {}
    parameters = inspect.signature(job).parameters
    own = next((parameters[x] for x in ("folder", "out") if x in parameters), None)
    if args.folder and own is None:
        parser.error(f"{args.job} takes no --folder")
    if not args.folder and own is not None and own.default is own.empty:
        parser.error(f"{args.job} needs a --folder")
    if args.folder:
        kwargs[own.name] = args.folder
    elif not args.out:
        parser.error(f"{args.job} needs --out")
    if args.as_of:
        if "as_of" not in parameters:
            parser.error(f"{args.job} has no run hour")
        kwargs["as_of"] = datetime.fromisoformat(args.as_of)
    result = job(build_session(), args.tables, **kwargs)
    if not args.out or not isinstance(result, DataFrame):
        return
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    elif args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
