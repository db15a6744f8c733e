"""Run one job from the command line and write its result as Parquet.

    python -m riffcat enrich_from_catalogue /data/catalogue /data/out/enriched
    spark-submit --py-files riffcat.zip -m riffcat band_genres /data/catalogue /data/out/bands

The job name is any ``run_<name>`` function of ``riffcat.plans``; ``--list`` shows
them.  The output path must not exist.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from riffcat.plans import album_jobs, catalog_jobs, follow_up_jobs, matching_jobs, rollup_jobs

MODULES = (rollup_jobs, matching_jobs, album_jobs, catalog_jobs, follow_up_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riffcat", description="Run one catalogue job.")
    parser.add_argument("job", nargs="?", help="job name, such as band_genres")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"riffcat-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
