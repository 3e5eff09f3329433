"""Run one job from the command line.

    python -m factorylens quarterly_trend <extracts folder> --master local[8] --show 20
    spark-submit --py-files factorylens.zip factorylens/__main__.py mart_monthly_kpi <extracts folder> --out <result folder>

Under ``spark-submit`` leave ``--master`` out so the launcher's master and
settings apply.  A run whose checks fail stores its report and exits non-zero.
"""

from __future__ import annotations

import argparse
import sys

from factorylens import jobs
from factorylens.session import build_session, materialize, release_scratch


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items() if not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)
    parser = argparse.ArgumentParser(prog="factorylens", description="Run one factorylens job over a folder of raw extracts.")
    parser.add_argument("job", choices=names)
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this folder (overwrite)")
    parser.add_argument("--store", default=None, help="folder that keeps stored tables from run to run")
    args = parser.parse_args(argv)
    kept = {"spark.factorylens.store.dir": args.store} if args.store else {}
    spark = build_session(args.master, args.shuffle_partitions, f"factorylens-{args.job}", kept)
    df = materialize(getattr(jobs, args.job)(spark, args.data_dir), "result")
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    failed = "overall_status" in df.columns and not df.filter("overall_status = 'FAIL'").isEmpty()
    release_scratch(spark)
    if failed:
        sys.exit("the run's checks failed")


if __name__ == "__main__":
    main()
