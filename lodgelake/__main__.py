"""Run the listings refresh from the command line.

    python -m lodgelake --source <export folder or table> --lake <layer root> \
        [--stages bronze,silver,gold,publish] [--format csv|parquet] \
        [--fallback <sample extract>] [--url <jdbc url>]

Prints the rows written per layer. The Spark session comes from the
environment (spark-submit settings or the defaults of a local run).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from lodgelake.plans.refresh import STAGES, Lake, refresh
from lodgelake.sources.raw import scan_export_csv, scan_listings_table, scan_with_fallback

log = logging.getLogger("lodgelake")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lodgelake", description="Refresh the listings layers.")
    parser.add_argument("--source", required=True, help="raw export: CSV folder or Parquet table")
    parser.add_argument("--lake", required=True, help="root folder of the stored layers")
    parser.add_argument("--stages", default="bronze,silver,gold", help=f"comma-separated, of {STAGES}")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--fallback", help="sample extract used when the source cannot be read")
    parser.add_argument("--url", help="JDBC URL of the serving database, for the publish stage")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("lodgelake-refresh").getOrCreate()
    reader = scan_export_csv if args.format == "csv" else scan_listings_table
    scan = reader
    if args.fallback:
        def scan(session, path):
            df, used = scan_with_fallback(session, path, args.fallback, reader)
            log.info("bronze built from %s", used)
            return df
    stages = [s.strip() for s in args.stages.split(",") if s.strip()]
    refresh(spark, args.source, Lake(args.lake), stages=stages, url=args.url, scan=scan).show(truncate=False)


if __name__ == "__main__":
    main()
