"""Run one job from the command line.

    python -m tolk top_languages /data/iapt --show 20
    python -m tolk monthly_refresh /data/iapt --offset -2 --lookback 1
    python -m tolk catch_up_all_reports /data/iapt --reports /shared/reports
    python -m tolk monthly_refresh /data/iapt --write /shared/exports/top20-2025-09

``--write`` saves the result as Parquet into a new folder (an existing folder is an error, so
nothing is overwritten).
"""

from __future__ import annotations

import argparse
import inspect

from tolk import jobs
from tolk.session import build_session


def job_names() -> list[str]:
    """Every job: public functions of ``tolk.jobs`` taking (spark, location)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "location"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tolk", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("location", help="folder holding <table>.parquet for each input")
    parser.add_argument("--offset", type=int, help="months from the newest reporting month to the window's last one")
    parser.add_argument("--lookback", type=int, help="months of the window before its last one")
    parser.add_argument("--reports", help="folder of report tables that several publishing jobs share")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--write", help="new folder to save the result to, as Parquet")
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    chosen = {k: v for k in ("offset", "lookback", "reports") if (v := getattr(args, k)) is not None}
    if not chosen.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take {', '.join(chosen)}")
    result = job(build_session(args.master), args.location, **chosen)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
