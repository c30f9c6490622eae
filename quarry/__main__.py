"""Run a job from the command line.

    python -m quarry list
    python -m quarry run top_mentioned_countries hdfs:///data/tables --show 20
    python -m quarry run session_summaries hdfs:///data/tables --out hdfs:///out/sessions

A job reads the Parquet tables in the given folder. ``--out`` writes the result as
Parquet (the path must be new); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry.plans import (clicklogs, customers, flights, game_report, humidity, mentions, places, segments, sensors,
                          tweets, weather_clusters, weather_files, weather_profile, weather_rollups)

_MODULES = [mentions, clicklogs, game_report, tweets, weather_profile, weather_files, weather_rollups, humidity,
            weather_clusters, segments, flights, places, sensors, customers]


def jobs() -> dict:
    """Every job of the plan modules: public functions that take the session and the table
    folder first and return a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m quarry list'", file=sys.stderr)
        return 2
    from quarry.session import build_session
    spark = build_session(args.master, f"quarry-{args.job}")
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
