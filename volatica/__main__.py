"""Run one job over a folder of landed tables and write its rows as Parquet.

    python -m volatica JOB --tables DIR --out DIR [--master local[8]] [--work DIR]

``--work`` sets ``spark.checkpoint.dir`` (the folder for checkpoints, logs and
tables that jobs write); on a cluster point it at shared storage.
"""

from __future__ import annotations

import argparse

from volatica.plans import jobs
from volatica.session import build_session

JOBS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m volatica", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder with <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="new folder to write the job's rows to")
    parser.add_argument("--master", default=None)
    parser.add_argument("--work", default=None, help="spark.checkpoint.dir for written tables and checkpoints")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.work} if args.work else {}
    spark = build_session(f"volatica-{args.job}", master=args.master, conf=conf)
    getattr(jobs, args.job)(spark, args.tables).write.parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
