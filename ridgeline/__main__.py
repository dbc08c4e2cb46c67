"""Run a named job from the command line.

    python -m ridgeline list
    python -m ridgeline run stats.lifestyle_descriptive_stats --data /path/to/tables
    python -m ridgeline run tracker.build_profiles --data /path --out /path/out.parquet

A job is ``<module>.<function>`` in ``ridgeline.plans``; it receives the
session and the data folder. Results are shown (``--show`` rows) or written
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["tracker", "stats", "modelling", "housing", "taxi", "names", "rentals", "tables"]


def _jobs() -> dict[str, object]:
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ridgeline.plans.{name}")
        for attr, fn in vars(module).items():
            own = inspect.isfunction(fn) and fn.__module__ == module.__name__
            if attr.startswith("_") or not own:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:])
            if runnable:
                jobs[f"{name}.{attr}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridgeline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs that can be run")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="<module>.<function>, e.g. stats.roc_auc")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:50s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m ridgeline list'", file=sys.stderr)
        return 2
    from ridgeline.session import build_session

    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
