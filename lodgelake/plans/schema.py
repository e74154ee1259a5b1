"""Column names and schemas of every listings layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Listing columns of a raw export, in header order. All are text.
LISTING_COLUMNS = (
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "latitude", "longitude", "room_type", "price", "minimum_nights",
    "number_of_reviews", "last_review", "reviews_per_month", "availability_365",
    "number_of_reviews_ltm", "license", "last_scraped",
)
# Where each record came from: the export file and its 1-based record position.
POSITION_COLUMNS = ("src_file", "src_line")

# The eleven raw columns that silver needs, in the order silver uses.
REQUIRED_COLUMNS = (
    "id", "neighbourhood", "latitude", "longitude", "room_type", "price",
    "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
    "availability_365",
)
DOUBLE_COLUMNS = ("latitude", "longitude", "price", "reviews_per_month")
LONG_COLUMNS = ("minimum_nights", "number_of_reviews", "availability_365")
DATE_COLUMNS = ("last_review",)
# The typed columns in silver order.
PARSED_COLUMNS = (
    "latitude", "longitude", "price", "minimum_nights", "number_of_reviews",
    "last_review", "reviews_per_month", "availability_365",
)

GROUP_KEYS = ("neighbourhood", "room_type_simulated")

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS]
    + [T.StructField("src_file", T.StringType(), True), T.StructField("src_line", T.LongType(), True)]
)
# The text fields of an export file, as declared up front for streaming reads.
EXPORT_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS])


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


S, D, L = T.StringType(), T.DoubleType(), T.LongType()

SILVER_SCHEMA = _fields(
    ("id", L), ("neighbourhood", S), ("latitude", D), ("longitude", D), ("price", D),
    ("minimum_nights", L), ("number_of_reviews", L), ("last_review", T.DateType()),
    ("reviews_per_month", D), ("availability_365", L), ("room_type_simulated", S),
)

GOLD_PRICE = "gold_price_by_neighbourhood_roomtype"
GOLD_AVAILABILITY = "gold_availability_by_neighbourhood_roomtype"
GOLD_REVIEWS = "gold_reviews_by_neighbourhood"
GOLD_COST_BENEFIT = "gold_cost_benefit_ranking"

GOLD_SCHEMAS = {
    GOLD_PRICE: _fields(
        ("neighbourhood", S), ("room_type_simulated", S), ("listings_count", L),
        ("avg_price", D), ("p50_price", D), ("p90_price", D)),
    GOLD_AVAILABILITY: _fields(
        ("neighbourhood", S), ("room_type_simulated", S), ("listings_count", L),
        ("avg_availability_365", D), ("p50_availability_365", D)),
    GOLD_REVIEWS: _fields(
        ("neighbourhood", S), ("listings_count", L), ("avg_number_of_reviews", D),
        ("avg_reviews_per_month", D)),
    GOLD_COST_BENEFIT: _fields(
        ("neighbourhood", S), ("room_type_simulated", S), ("listings_count", L),
        ("avg_price", D), ("p50_price", D), ("p90_price", D),
        ("p50_availability_365", D), ("cost_benefit_score", D)),
}
GOLD_TABLES = tuple(GOLD_SCHEMAS)
