"""Market structure and export freshness reports over the raw export.

Both aggregate in two levels: first by a fine key, combined map-side (so a
host or file holding a large share of the rows is collapsed before any
shuffle), then by the reported key over the much smaller first result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.functions.parsing import safe_date


def host_concentration(scan: DataFrame) -> DataFrame:
    """Per neighbourhood (exact text, NULL its own group): listings, distinct
    hosts, the listings of its largest host and that host's share."""
    per_host = scan.groupBy("neighbourhood", "host_id").agg(F.count(F.lit(1)).alias("_n"))
    per_area = per_host.groupBy("neighbourhood").agg(
        F.sum("_n").alias("listings"),
        F.count("host_id").alias("hosts"),
        F.max(F.when(F.col("host_id").isNotNull(), F.col("_n"))).alias("top_host_listings"))
    return per_area.select(
        "neighbourhood", "listings", "hosts", "top_host_listings",
        (F.col("top_host_listings") / F.col("listings")).alias("top_host_share"))


def scrape_freshness(scan: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Per export file: records, its latest scrape day, and the records scraped
    more than `lateness_days` before that day (late records) with their share.

    Records whose scrape date does not parse count as records but are neither
    late nor on time.
    """
    days = (scan.select("src_file", safe_date("last_scraped").alias("_day"))
                .groupBy("src_file", "_day").agg(F.count(F.lit(1)).alias("_n")))
    latest = F.max("_day").over(Window.partitionBy("src_file"))
    days = days.withColumn("_latest", latest)
    late = F.when(F.col("_day") < F.date_sub(F.col("_latest"), lateness_days), F.col("_n")).otherwise(0)
    per_file = days.groupBy("src_file").agg(
        F.sum("_n").alias("records"), F.max("_latest").alias("latest_scrape"),
        F.sum(late).alias("late_records"))
    return per_file.select(
        "src_file", "records", "latest_scrape", "late_records",
        (F.col("late_records") / F.col("records")).alias("late_share"))
