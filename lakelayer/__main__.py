"""Run one job from the command line.

    python -m lakelayer <job> <tables folder> [--show N] [--master local[*]]

``<job>`` is a job of :mod:`lakelayer.jobs` (``activity.events_per_hour``,
``environment.air_backfill``, ...). The job writes its layers under the
session's shared folder and its result is printed.
"""

from __future__ import annotations

import argparse
import importlib

from lakelayer.session import build_session

MODULES = ("activity", "environment", "language", "shipping")


def resolve(name: str):
    """``module.job`` or a bare job name searched in every jobs module."""
    if "." in name:
        module, job = name.split(".", 1)
        return getattr(importlib.import_module(f"lakelayer.jobs.{module}"), job)
    for module in MODULES:
        mod = importlib.import_module(f"lakelayer.jobs.{module}")
        if callable(getattr(mod, name, None)):
            return getattr(mod, name)
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakelayer", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    resolve(args.job)(spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
