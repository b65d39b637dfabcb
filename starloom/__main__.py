"""Run one job from the command line.

    python -m starloom list
    python -m starloom run JOB TABLES_DIR [--master local[*]] [--partitions 8]
                                          [--show 20] [--output PATH]

``--output`` writes the job's result as Parquet; otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse

from starloom.catalog import JOBS
from starloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--partitions", type=int, default=8)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master, args.partitions)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
