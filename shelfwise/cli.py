"""Command line: list the jobs, run one into a Parquet folder, or refresh the layers.

    python -m shelfwise list
    python -m shelfwise run JOB RAW_ROOT OUT_DIR [--set year=2025 --set month=6]
    python -m shelfwise ask REFINED_ROOT "SELECT ... WHERE year = :year" --set year=2025
    python -m shelfwise refresh RAW_ROOT TRUSTED_ROOT REFINED_ROOT [--format csv]

``--set`` gives a job's parameters by name (dates as yyyy-mm-dd), or binds the
parameters of a question asked in SQL over stored refined tables.
On a cluster, submit the same module with ``spark-submit``; the session then
comes from the cluster's configuration (``--master`` is only for local runs).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import (
    history, ingest, inputs, layers, planning, refresh, reports, sales, serving, trends,
)
from shelfwise.session import builder

_JOB_MODULES = [inputs, reports, trends, history, sales, planning, ingest, layers, refresh, serving]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``f(spark, raw_root, ...)`` of the plan modules, by name."""
    found = {}
    for mod in _JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_table = sig.return_annotation in (DataFrame, "DataFrame")
            rest_optional = all(p.default is not inspect.Parameter.empty
                                for p in list(sig.parameters.values())[2:])
            if (returns_table and rest_optional
                    and params[:2] in (["spark", "root"], ["spark", "raw_root"])):
                found[name] = fn
    return dict(sorted(found.items()))


def value_of(text: str) -> int | float | dt.date | str:
    """A parameter from the command line: a whole number, a number, a date, or else text."""
    for read in (int, float, dt.date.fromisoformat):
        try:
            return read(text)
        except ValueError:
            continue
    return text


def parameters(pairs: list[str]) -> dict[str, int | float | dt.date | str]:
    """{name: value} of ``name=value`` pairs."""
    return {name: value_of(text) for name, _, text in (pair.partition("=") for pair in pairs)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("raw_root")
    run.add_argument("out_dir")
    ask = sub.add_parser("ask", help="answer a read-only SQL question over stored refined tables")
    ask.add_argument("refined_root")
    ask.add_argument("sql")
    for command in (run, ask):
        command.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="values")
    refresh = sub.add_parser("refresh", help="raw to trusted to refined, eleven tables")
    refresh.add_argument("raw_root")
    refresh.add_argument("trusted_root")
    refresh.add_argument("refined_root")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    spark = builder("shelfwise", args.master).getOrCreate()
    if args.command == "run":
        table = jobs().get(args.job)
        if table is None:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        values = parameters(args.values)
        if unknown := set(values) - set(inspect.signature(table).parameters):
            parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
        table(spark, args.raw_root, **values).write.mode("overwrite").parquet(args.out_dir)
    elif args.command == "ask":
        serving.register_stored_views(spark, args.refined_root)
        serving.ask(spark, args.sql, parameters(args.values)).show(truncate=False)
    else:
        layers.full_refresh(spark, args.raw_root, args.trusted_root, args.refined_root,
                            args.format).show(truncate=False)
    return 0
