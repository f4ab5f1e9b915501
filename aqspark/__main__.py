"""Run one job from the command line.

    python -m aqspark <job> <data_dir> [--out PATH] [--show N] [--master URL]

``data_dir`` holds the landed tables.  With ``--out`` the result is written
as Parquet (replacing PATH); otherwise the first ``--show`` rows are printed.
``python -m aqspark --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aqspark import jobs
from aqspark.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aqspark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with the landed tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in _job_names():
            doc = inspect.getdoc(getattr(jobs, name)) or ""
            summary = " ".join(doc.split("\n\n")[0].split())
            print(f"{name:36s} {summary}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("job and data_dir are required")
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"aqspark-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
