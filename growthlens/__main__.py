"""Run one named job: ``python -m growthlens <job> <data_dir> [--out <folder>] [--show N]``.

The Spark master and resources come from the usual Spark configuration
(``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).  Without ``--out`` the result is
printed; with it, the result is written as Parquet into that folder, which must not
exist yet (every run writes a new folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from growthlens.plans import jobs


def available_jobs() -> dict:
    """Public functions of ``growthlens.plans.jobs`` taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="growthlens", description="Run one growthlens job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--keep", help="folder of the table that a job brings up to date (by default it starts a new one)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.keep and len(inspect.signature(known[args.job]).parameters) < 3:
        parser.error(f"{args.job} keeps no table between runs")

    from growthlens.session import build_session

    spark = build_session(f"growthlens-{args.job}")
    result = known[args.job](spark, args.data_dir, *([args.keep] if args.keep else []))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
