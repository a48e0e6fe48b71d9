"""Run one job over a folder of tables and store its result as Parquet.

    python -m keyflow keyed.reduce_by_key /data/tables /data/out/totals
    python -m keyflow bags.threshold_filter_count_job /data/tables /data/out/t --param threshold=25
    python -m keyflow --list

The job is named by its module under ``keyflow.plans`` and its function.
Parameters are passed as ``name=value``; values are read as Python literals
(numbers, quoted strings), or kept as text.
"""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import sys

from pyspark.sql import SparkSession


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


PLAN_MODULES = ["keyed", "bags", "persons", "relations", "sorts", "texts_vectors", "history", "upkeep", "jobs"]


def available_jobs() -> list[tuple[str, str]]:
    """Every job as (module.function, first line of its description)."""
    found = []
    for name in PLAN_MODULES:
        module = importlib.import_module(f"keyflow.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not attr.startswith("_") and params[:2] == ["spark", "root"]:
                found.append((f"{name}.{attr}", (fn.__doc__ or "").strip().splitlines()[0]))
    return found


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for job, summary in available_jobs():
            print(f"{job:45s} {summary}")
        return
    parser = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__.splitlines()[0],
                                     epilog="python -m keyflow --list shows every job.")
    parser.add_argument("job", help="module.function under keyflow.plans, e.g. keyed.reduce_by_key")
    parser.add_argument("tables", help="folder holding one Parquet dataset per table")
    parser.add_argument("out", help="folder to write the result to; must not exist")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, repeatable")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"keyflow.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"keyflow {args.job}").getOrCreate()
    result = job(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
