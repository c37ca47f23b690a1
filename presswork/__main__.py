"""Run one report from the command line.

    python -m presswork attendance_stats /data/plant --param floor="Ground Floor" --out /tmp/stats --format json
    python -m presswork --list

Parameters are passed as ``name=value`` text; lists use commas
(``--param floors="Ground Floor,1st Floor"``). Without ``--out`` the first rows
are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from presswork.plans import dashboard, history, ingest, overtime, packs, payroll, production, sync
from presswork.session import build_session
from presswork.sources.export import export_report

MODULES = (dashboard, overtime, production, payroll, packs, ingest, sync, history)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return job
    raise SystemExit(f"unknown report {name!r}; use --list")


def all_jobs() -> list[str]:
    names = []
    for module in MODULES:
        for name, job in vars(module).items():
            if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(job).parameters)[:2] == ["spark", "base_dir"]:
                    names.append(name)
    return sorted(names)


def parse_params(pairs: list[str], job) -> dict:
    sig = inspect.signature(job).parameters
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in sig:
            raise SystemExit(f"{job.__name__} has no parameter {key!r}")
        default = sig[key].default
        if isinstance(default, (tuple, list)):
            out[key] = tuple(v.strip() for v in value.split(","))
        elif isinstance(default, bool):
            out[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[key] = int(value)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m presswork", description="Run one presswork report.")
    ap.add_argument("report", nargs="?")
    ap.add_argument("folder", nargs="?", help="folder holding the <table>.parquet datasets")
    ap.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    ap.add_argument("--out", help="folder to write the result to")
    ap.add_argument("--format", default="parquet", choices=("parquet", "json"))
    ap.add_argument("--master", default=None, help="e.g. local[*]; by default the one Spark is set up with")
    ap.add_argument("--list", action="store_true", help="list the reports")
    args = ap.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(all_jobs()))
        return 0
    if not args.folder:
        ap.error("a data folder is required")
    job = find_job(args.report)
    spark = build_session(master=args.master)
    df = job(spark, args.folder, **parse_params(args.param, job))
    if args.out:
        export_report(df, args.out, args.format)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
