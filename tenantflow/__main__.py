"""Run one job over a table folder and write its result as Parquet.

    python -m tenantflow admit_files /data/ingest/tables /data/reports/admit_files
    python -m tenantflow --list

The session comes from ``spark-submit`` settings (or a local session when run
directly); streaming and writing jobs keep their state below spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tenantflow import jobs
from tenantflow.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", jobs.DataFrame))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tenantflow", description="Run a tenantflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="output folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master when not using spark-submit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.folder and args.out) or args.job not in job_names():
        parser.error("give a known job, an input folder and an output folder")
    spark = build_session(args.master or "local[*]")
    getattr(jobs, args.job)(spark, args.folder).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
