"""Run a job by name over a data folder and store or show its result.

    python -m scorebook.cli list
    python -m scorebook.cli run season_batting_leaderboard --data /data/cricket --out /data/reports/leaderboard
    python -m scorebook.cli run fastest_centuries --data /data/cricket --show 20

``--data`` is the folder holding the tables as ``<table>.parquet``.  With
``--out`` the result is written as Parquet; with ``--show`` the first rows are
printed.  Work folders for intermediate data go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from scorebook.jobs import arrivals, checks, cricket, ledger, sql
from scorebook.session import build_session

_MODULES = (cricket, checks, ledger, arrivals, sql)


def jobs() -> dict:
    """Every job of :mod:`scorebook.jobs` by name."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in ("result_sql", "result_sql_names"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="scorebook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    run.add_argument("--replace", action="store_true", help="replace an existing --out folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = build_session(f"scorebook-{args.job}", master=args.master)
    result = table[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
