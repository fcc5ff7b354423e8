"""Command line: run one named job over a folder of stored tables.

    python -m logweave JOB BASE [--out DIR] [--param NAME=VALUE ...] [--show N]
                       [--master local[*]] [--checkpoint-dir DIR]

The job's rows are written as Parquet to ``--out`` or printed (``--show``).
Integer parameter values are passed as integers.
"""

from __future__ import annotations

import argparse
import inspect

from logweave.plans import (
    access, api, clicks, devices, geography, identities, journeys, numbers, pageviews, quality,
    returns, search, service, traffic,
)
from logweave.session import build_session, temporary_tables

MODULES = [access, api, clicks, devices, geography, identities, journeys, numbers, pageviews,
           quality, returns, search, service, traffic]


def jobs() -> dict:
    """Every public job function ``job(spark, base, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("base", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the job's rows as Parquet here")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job output")
    args = parser.parse_args(argv)

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"logweave-{args.job}", extra=extra)
    params = dict(p.split("=", 1) for p in args.param)
    with temporary_tables(spark):
        result = available[args.job](spark, args.base, **{k: _value(v) for k, v in params.items()})
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
