"""Run one job from the command line.

    python -m marquee --list
    python -m marquee show_balance /data/tables --show 20
    python -m marquee sold_out_shows /data/tables --out /data/reports/sold_out

``--out`` writes the result as Parquet to a new folder; ``--show`` prints
the first rows.  Spark settings come from ``spark-submit`` or the cluster's
defaults; ``--master`` overrides the master.
"""

from __future__ import annotations

import argparse
import inspect

from marquee.plans import documents, events, graph, integrity, movies, pages, streams
from marquee.session import build_session


def jobs() -> dict:
    """Every job function of the plans, by name (``run_`` prefixes dropped)."""
    found = {}
    for module in (events, integrity, movies, documents, graph, pages, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name.removeprefix("run_")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description="Run a marquee job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
