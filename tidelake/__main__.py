"""Run one job over a folder of input tables.

    python -m tidelake JOB FOLDER [--master local[8]] [--show 20] [--out PATH]

Without ``--out`` the first rows are printed; with it, the whole result is
written as Parquet to PATH (in parallel, never gathered on the driver).
"""

from __future__ import annotations

import argparse

from tidelake.plans.jobs import JOBS
from tidelake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
