"""Run one job from the command line and write its result as Parquet.

    python -m tickflow JOB TABLES_DIR OUTPUT [--param name=value ...]

JOB is a job name of ``tickflow.plans`` (for example ``refresh_pair_state``
or ``ingest_audit``); TABLES_DIR holds the landed ``<table>.parquet``
files; OUTPUT is a new folder for the result.  Parameters are passed to the
job as keyword arguments (integers, decimals, true and false are converted).
"""

from __future__ import annotations

import argparse
import inspect

from tickflow.plans import ingest, quality, state, table, topics
from tickflow.session import build_session
from tickflow.streaming import jobs as streams

MODULES = [ingest, topics, state, quality, table, streams]


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tickflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.param)
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
