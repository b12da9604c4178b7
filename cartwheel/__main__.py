"""Command line for the table-building jobs, for use with spark-submit.

    spark-submit --py-files cartwheel.zip cartwheel/__main__.py build-marts \
        --source s3://shop/raw --output s3://shop/marts --as-of 2025-09-30
    python -m cartwheel load-raw --source /data/raw --output /data/typed

Each command prints the job's summary rows (counts per table or mart).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cartwheel.plans import marts, quality


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build-marts", help="full refresh of the six reporting marts")
    build.add_argument("--as-of", default=marts.AS_OF)
    for name, text in (
        ("load-raw", "typed load of the raw Parquet tables, with quarantine"),
        ("load-csv", "typed load of the raw tables from CSV extracts"),
        ("clean", "cleaned copies of orders, sessions and lines"),
    ):
        sub.add_parser(name, help=text)
    for p in sub.choices.values():
        p.add_argument("--source", required=True, help="folder of the input tables")
        p.add_argument("--output", required=True, help="folder for the output tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cartwheel {args.command}").getOrCreate()
    if args.command == "build-marts":
        result = marts.build_reporting_marts(spark, args.source, args.output, args.as_of)
    elif args.command == "load-raw":
        result = quality.load_raw_tables(spark, args.source, args.output)
    elif args.command == "load-csv":
        result = quality.load_csv_extracts(spark, args.source, args.output)
    else:
        result = quality.clean_raw_tables(spark, args.source, args.output)
    for row in result.collect():
        print(*row, sep="\t")


if __name__ == "__main__":
    main()
