"""Command line: run the directory-to-tables job over a landing folder.

    python -m curata --bucket s3a://landing-bucket [--job-name NAME] [--mode append|overwrite]
                     [--header-policy strict|quarantine] [--database certs_curated]
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from curata.plans.job import curate_folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="curata", description=__doc__.splitlines()[0])
    parser.add_argument("--bucket", required=True, help="landing folder holding the CSV objects")
    parser.add_argument("--job-name", default="cert-curation", help="name of this job run")
    parser.add_argument("--output", default=None, help="output root (default <bucket>/output)")
    parser.add_argument("--mode", default="append", choices=("append", "overwrite"))
    parser.add_argument("--header-policy", default="strict", choices=("strict", "quarantine"))
    parser.add_argument("--database", default="certs_curated", help="catalog database to sync")
    parser.add_argument("--reports", default=None, help="folder for quarantine and skip reports")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(args.job_name).getOrCreate()
    result = curate_folder(
        spark, args.bucket, args.output, args.mode, args.header_policy, args.database, args.reports
    )
    result.summary.show(truncate=False)


if __name__ == "__main__":
    main()
