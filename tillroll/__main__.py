"""Run one tillroll job from the command line.

    python -m tillroll JOB TABLES_DIR [--set NAME=VALUE ...] [--output PATH] [--format parquet|csv|show]

JOB is a job name such as ``top_pairs`` or ``load_star_schema`` (see
``python -m tillroll --list``); TABLES_DIR is the landing folder holding the
input tables. ``--set`` gives a job's own parameters other values, such as
``--set pairs=20``. With ``--output`` the result is written to a new folder;
otherwise its first rows are shown, sorted by its columns.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import etl, grading, incremental, landing, market_basket, menus, patterns, refresh, reports
from tillroll.streaming import pos_streams

_MODULES = [etl, landing, market_basket, menus, grading, reports, patterns, incremental, refresh, pos_streams]


def jobs() -> dict:
    """Every public job function of the plan and streaming modules, by name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (inspect.isfunction(fn) and not name.startswith("_")
                    and fn.__module__ == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return found


def settings(job, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as arguments of ``job``, each of the type of its default."""
    own = {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}
    found = {}
    for name, _, value in (text.partition("=") for text in given):
        if name not in own:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has: {', '.join(own) or 'none'}")
        found[name] = type(own[name])(value) if isinstance(own[name], (int, float)) else value
    return found


def preview(result, rows: int = 50):
    """The first rows by all columns in turn, so that every run shows the same ones."""
    return result.orderBy(*[f.name for f in result.schema if f.dataType.typeName() not in ("map", "variant")]).limit(rows)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR")
    try:
        chosen = settings(available[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    from pyspark.sql import SparkSession

    from tillroll.session import DEFAULT_CONF
    builder = SparkSession.builder.appName(f"tillroll-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir, **chosen)
    if args.output and args.format != "show":
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        preview(result).show(50, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
