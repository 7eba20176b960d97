"""Run one warehouse job from the command line.

    python -m fleetstar JOB DATA_DIR [--show N] [--output PATH] [--warehouse PATH] [--master URL]

DATA_DIR holds the input tables as <name>.parquet. The job's result is shown, or
written as Parquet to a new folder PATH. `continue_warehouse` keeps its tables in the
folder given by --warehouse and goes on from the last complete run there.
"""

from __future__ import annotations

import argparse
import sys

from fleetstar.jobs import JOBS
from fleetstar.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetstar", description="Run one car-hire warehouse job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--warehouse", help="folder of the lasting warehouse, for continue_warehouse")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    if args.warehouse and args.job != "continue_warehouse":
        parser.error("--warehouse goes with continue_warehouse")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir, *([args.warehouse] if args.warehouse else []))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
