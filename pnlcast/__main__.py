"""Run one job from the command line.

    python -m pnlcast pnl_mart /data/pnl --out /data/out/pnl_mart
    python -m pnlcast forecast_all_slices /data/pnl --show 20
    python -m pnlcast slice_forecast /data/pnl --measure stoppoint --where province=sgn --horizon 90
    python -m pnlcast pnl_mart /data/pnl --start 2024-01-01 --grain month
    python -m pnlcast --list

A job reads ``<source_dir>/<table>.parquet`` files. With ``--out`` the result
is written as Parquet (the run fails if the folder exists); otherwise the
first ``--show`` rows are printed. ``--start`` and ``--as-of`` set the days to
report, the latter being the first day left out. An option that the job does
not take is an error.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import sys

from pnlcast.config import SNAPSHOT_PERIOD
from pnlcast.plans import forecast_jobs, mart_jobs, report_jobs, table_jobs

MODULES = (mart_jobs, report_jobs, table_jobs, forecast_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "source_dir"):
                    found[name] = fn
    return found


def job_options(args: argparse.Namespace) -> dict:
    """Keyword arguments for the job from the options that were given."""
    options = {k: getattr(args, k) for k in ("measure", "horizon", "grain") if getattr(args, k) is not None}
    if args.where:
        options["where"] = dict(pair.split("=", 1) for pair in args.where)
    days = {k: getattr(args, k) for k in ("start", "as_of") if getattr(args, k) is not None}
    if days:
        options["period"] = dataclasses.replace(SNAPSHOT_PERIOD, **days)
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pnlcast", description="Run one pnlcast job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--measure", help="mart measure to forecast")
    parser.add_argument("--where", action="append", metavar="COLUMN=VALUE", help="mart rows to use; repeatable")
    parser.add_argument("--horizon", type=int, help="days to forecast")
    parser.add_argument("--grain", help="day, week, month, quarter or year")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day to report")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="first day left out")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local session")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    if any("=" not in pair for pair in args.where or []):
        parser.error("--where takes COLUMN=VALUE")
    options = job_options(args)
    unknown = sorted(options.keys() - inspect.signature(table[args.job]).parameters.keys())
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    from pnlcast.session import build_session

    spark = build_session(master=args.master)
    df = table[args.job](spark, args.source_dir, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
