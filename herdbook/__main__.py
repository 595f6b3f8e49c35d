"""Run one herdbook job from the command line.

    python -m herdbook plans.nightly.nightly_ranch_run_job --root /data/ranch
    python -m herdbook operators.dashboard.monthly_feed_cost_job --root /data/ranch --out /data/out/feed

The job is named by its module path under ``herdbook`` and its function; it
takes (spark, root).  With ``--out`` the result is written there as Parquet,
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from herdbook.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m herdbook", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under herdbook, ending in _job")
    parser.add_argument("--root", required=True, help="folder holding the ranch tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--as-of", help="reporting date for dashboard jobs (yyyy-MM-dd)")
    parser.add_argument("--output-dir", help="folder under which jobs write their datasets")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and stream state")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not function_name.endswith("_job"):
        parser.error("the job must name a function ending in _job")
    job = getattr(importlib.import_module(f"herdbook.{module_name}"), function_name)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir, output_dir=args.output_dir)
    if args.as_of:
        spark.conf.set("spark.herdbook.asOf", args.as_of)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
