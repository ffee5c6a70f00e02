"""Run one job from the command line.

    python -m carteira history.snapshot_delta /data/tables
    python -m carteira pages.daily_snapshot /data/tables --out /data/out/daily --master local[8]

The job is named as ``<module>.<function>`` of :mod:`carteira.jobs`; its result
is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from carteira.session import build_session

MODULES = ("history", "pages", "refined", "publishing")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function:
        raise SystemExit(f"name a job as <module>.<function>, with module one of {', '.join(MODULES)}")
    job = getattr(importlib.import_module(f"carteira.jobs.{module}"), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m carteira", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of carteira.jobs, e.g. history.snapshot_delta")
    parser.add_argument("tables", help="folder holding index_pages, holding_snapshots and refined_totals")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; the cluster's default when left out")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
