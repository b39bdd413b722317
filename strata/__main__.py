"""Run a job from the command line.

    python -m strata list
    python -m strata run JOB FOLDER [--show N] [--master local[8]]

FOLDER holds the shop tables as ``{table}.parquet``.
"""

from __future__ import annotations

import argparse
import inspect

from strata.plans import jobs, table_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, table_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.command == "list":
        for name in sorted(found):
            print(name)
        return
    from strata.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    result = found[args.job](spark, args.folder)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
