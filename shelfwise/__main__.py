"""Run one job from the command line.

    spark-submit --py-files shelfwise.zip shelfwise/__main__.py JOB DATA_DIR [--out PATH]
    python -m shelfwise JOB DATA_DIR [--show N]

The session takes its settings from ``spark-submit`` or ``spark-defaults.conf``. With
``--out`` the job's result is written there as Parquet (replacing an earlier copy);
otherwise its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelfwise.plans.catalog import JOBS
from shelfwise.sources.tables import write_parquet


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Run one shelfwise job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw tables (any Hadoop URI)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        write_parquet(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
