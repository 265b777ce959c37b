"""Command line: run one job over a folder of raw tables.

    python -m staysight JOB BASE_DIR [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

JOB is the name of a function of ``staysight.jobs`` without its ``_job``
suffix (``booking_summary``, ``full_build``, ``daily_refresh`` ...); ``--list``
prints them with their parameters, which ``--set`` gives; a list is written with commas.
The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from staysight import jobs
from staysight.session import build_session


def available() -> dict:
    return {name[:-4]: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if name.endswith("_job") and fn.__module__ == jobs.__name__}


def parameters(job) -> dict[str, inspect.Parameter]:
    """What a job takes beside the session and the folder."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_settings(job, settings: list[str]) -> dict:
    """Values for a job's parameters from ``NAME=VALUE`` texts, typed as the job declares them."""
    known, values = parameters(job), {}
    for setting in settings:
        name, found, text = setting.partition("=")
        if not found or name not in known:
            raise ValueError(f"unknown setting {setting!r}; the job takes {', '.join(known) or 'none'}")
        kind = str(known[name].annotation)
        values[name] = tuple(text.split(",")) if kind.startswith("tuple") else \
            int(text) if kind.startswith("int") else float(text) if kind.startswith("float") else text
    missing = [name for name, p in known.items() if p.default is p.empty and name not in values]
    if missing:
        raise ValueError(f"the job needs --set {'=... --set '.join(missing)}=...")
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staysight", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}", *(f"[{p}]" for p in parameters(fn)))
        return 0
    if args.job not in registry or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR (see --list)")
    try:
        values = parse_settings(registry[args.job], args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = build_session(args.master)
    result = registry[args.job](spark, args.base_dir, **values)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
