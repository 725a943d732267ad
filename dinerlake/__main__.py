"""Run one job from the command line.

    python -m dinerlake list
    python -m dinerlake run top_dishes --root /data/snapshot --as-of "2026-12-31 23:59:59" \
        --param period=7days --out /data/reports/top_dishes --format json

    python -m dinerlake start run_live_kitchen_board --root /data/snapshot --out /data/live

``run`` returns a result; without ``--out`` its first rows are printed. ``start`` runs a job that writes
tables of its own, or that follows a log until it is stopped, into the folder ``--out``. Parameters are passed as
``name=value`` and given to the job as strings (numbers are converted).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dinerlake.plans import change_jobs, document_jobs, insight_jobs, menu_jobs, quality_jobs, report_jobs, stream_jobs
from dinerlake.session import AS_OF_CONF, build_session

MODULES = (report_jobs, document_jobs, menu_jobs, quality_jobs, change_jobs, stream_jobs, insight_jobs)


def jobs() -> dict:
    """Every ``(spark, root, ...)`` job that returns a DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and not name.startswith("write_") and not name.endswith("_change") \
                    and not name.endswith("_result") and not name.startswith("run_") and name != "order_log_applied":
                found[name] = fn
    return found


def writers() -> dict:
    """Every ``(spark, root, out_root, ...)`` job that writes tables or keeps running, by name."""
    return {name: fn for module in MODULES for name, fn in vars(module).items()
            if name.startswith(("write_", "run_")) and inspect.isfunction(fn) and list(inspect.signature(fn).parameters)[:3] == ["spark", "root", "out_root"]}


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dinerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show or write its result")
    start = sub.add_parser("start", help="start a job that writes tables of its own or follows a log")
    for command in (run, start):
        command.add_argument("job")
        command.add_argument("--root", required=True, help="snapshot folder with one Parquet dataset per table")
        command.add_argument("--as-of", help="reporting clock, e.g. '2026-12-31 23:59:59'")
        command.add_argument("--param", action="append", default=[], help="job parameter as name=value")
        command.add_argument("--out", required=command is start, help="folder to write into (new folder)")
        command.add_argument("--master", help="Spark master, e.g. local[*]")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    args = parser.parse_args(argv)

    catalog = jobs() | writers() if args.command == "list" else writers() if args.command == "start" else jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m dinerlake list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}
    if args.command == "start":
        catalog[args.job](spark, args.root, args.out, **params)
        return 0
    df = catalog[args.job](spark, args.root, **params)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
