"""Ready-to-run jobs over a folder of tables.

Every job takes a SparkSession and a folder holding `listings_raw.parquet`
(the raw export table), and where needed `listings_sample.parquet` (the
versioned fallback extract) and `column_rules.parquet` (quality settings).
Jobs that store layers replace those of their last run, in a folder of their
own inside the session's shared folder (see lodgelake.session), and return what
was stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelake.operators.columns import column_presence, select_columns
from lodgelake.operators.relational import key_order, top_k
from lodgelake.plans import current, diagnostics, gold, market, quality
from lodgelake.plans.refresh import (
    Lake,
    quality_gated_refresh as gated_refresh,
    refresh,
    stored_gold_schemas,
    stored_layer_counts,
    write_gold,
)
from lodgelake.plans.schema import (
    GOLD_AVAILABILITY,
    GOLD_COST_BENEFIT,
    GOLD_PRICE,
    GOLD_REVIEWS,
    GROUP_KEYS,
    REQUIRED_COLUMNS,
)
from lodgelake.plans.silver import imputed_listings, number_records, parse_typed_columns as parse
from lodgelake.plans.silver import silver_listings as silver_of
from lodgelake.session import job_folder
from lodgelake.sources.layers import read_layer, write_keyed_layer, write_layer
from lodgelake.sources.raw import read_parquet, scan_listings_table, scan_with_fallback


def _raw_path(tables_dir: str) -> str:
    return f"{tables_dir}/listings_raw.parquet"


def _scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_listings_table(spark, _raw_path(tables_dir))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_of(_scan(spark, tables_dir))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, f"{tables_dir}/column_rules.parquet")


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(job_folder(spark, name))


def _stored_gold(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    lake = _lake(spark, table)
    write_gold(df, lake, table)
    return read_layer(spark, lake.gold(table))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    place = _lake(spark, name).layer(name)
    write_layer(df, place)
    return read_layer(spark, place)


# Layers -------------------------------------------------------------------

def scan_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export as text, null tokens as NULL, file positions kept."""
    return _scan(spark, tables_dir)


def bronze_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw export as the bronze layer and return it as stored."""
    lake = _lake(spark, "bronze")
    refresh(spark, _raw_path(tables_dir), lake, stages=("bronze",))
    return read_layer(spark, lake.bronze)


def silver_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed, renumbered silver layer and return it as stored."""
    lake = _lake(spark, "silver")
    write_layer(_silver(spark, tables_dir), lake.silver)
    return read_layer(spark, lake.silver)


def gold_price_by_neighbourhood_roomtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price count, mean, p50 and p90 per neighbourhood and room type."""
    return _stored_gold(spark, gold.gold_price(_silver(spark, tables_dir)), GOLD_PRICE)


def gold_availability_by_neighbourhood_roomtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability count, mean and median per neighbourhood and room type."""
    return _stored_gold(spark, gold.gold_availability(_silver(spark, tables_dir)), GOLD_AVAILABILITY)


def gold_reviews_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean review activity per neighbourhood."""
    return _stored_gold(spark, gold.gold_reviews(_silver(spark, tables_dir)), GOLD_REVIEWS)


def gold_cost_benefit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups ranked by median price per median available day, best first."""
    ranking = gold.gold_cost_benefit(_silver(spark, tables_dir))
    return _stored_gold(spark, ranking, GOLD_COST_BENEFIT).orderBy(*gold.cost_benefit_order())


def gold_price_trend_by_review_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices per neighbourhood and month of the last review, stored and read back."""
    path = _lake(spark, "price-trend").gold("gold_price_trend_by_review_month")
    write_layer(gold.gold_price_trend(_silver(spark, tables_dir)), path)
    return read_layer(spark, path)


def gold_refresh_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the full export changes in a stored gold price table that was built from the sample extract.

    The comparison is stored before the current table replaces the previous one.
    """
    lake = _lake(spark, "price-changes")
    sample = silver_of(scan_listings_table(spark, f"{tables_dir}/listings_sample.parquet"))
    write_gold(gold.gold_price(sample), lake, GOLD_PRICE)
    current = gold.gold_price(_silver(spark, tables_dir)).checkpoint()
    changes = lake.gold("gold_refresh_diff")
    write_layer(gold.price_changes(read_layer(spark, lake.gold(GOLD_PRICE)), current), changes)
    write_gold(current, lake, GOLD_PRICE)
    return read_layer(spark, changes)


def neighbourhood_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per neighbourhood, its spellings merged, stored and read back."""
    silver = diagnostics.with_one_spelling(silver_listings(spark, tables_dir))
    return _stored(spark, gold.neighbourhood_profile(silver), "neighbourhood_profile")


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record of every source listing, stored and read back."""
    return _stored(spark, current.current_listings(_scan(spark, tables_dir)), "current_listings")


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past version of each source listing, stored and read back."""
    return _stored(spark, current.listing_history(_scan(spark, tables_dir)), "listing_history")


def proven_income_by_neighbourhood_roomtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What current listings earned at least in a year, per group, stored and read back."""
    return _stored(spark, current.proven_income(_scan(spark, tables_dir)), "proven_income_by_neighbourhood_roomtype")


def nearby_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's price beside those of its nearest comparables, stored and read back."""
    return _stored(spark, current.nearby_price_comparison(_scan(spark, tables_dir)), "nearby_price_comparison")


def silver_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value that silver lost or replaced, stored beside silver and read back."""
    return _stored(spark, diagnostics.silver_audit_trail(read_parquet(spark, _raw_path(tables_dir))), "silver_audit_trail")


def silver_with_extra_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from an export that writes dates as DD/MM/YYYY too."""
    return _stored(spark, silver_of(_scan(spark, tables_dir), date_layouts=["DD/MM/YYYY"]), "silver")


def refresh_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh raw -> bronze -> silver -> gold; rows per stored layer."""
    return refresh(spark, _raw_path(tables_dir), _lake(spark, "refresh"))


def rerun_gold_from_stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the four gold tables from a stored silver layer, twice, as a
    restart after a stop would; the raw export is read only to store silver."""
    lake = _lake(spark, "rerun")
    refresh(spark, _raw_path(tables_dir), lake, stages=("bronze", "silver"))
    refresh(spark, _raw_path(tables_dir), lake, stages=("gold",))
    return refresh(spark, _raw_path(tables_dir), lake, stages=("gold",))


def ingest_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze from the primary export, or from the sample extract when any file
    of the primary cannot be read."""
    scan, _ = scan_with_fallback(spark, _raw_path(tables_dir), f"{tables_dir}/listings_sample.parquet")
    lake = _lake(spark, "bronze")
    write_layer(scan, lake.bronze)
    return read_layer(spark, lake.bronze)


def read_stored_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bronze layer read back as the next stage sees it."""
    return bronze_listings(spark, tables_dir)


def overwrite_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written twice over an older, different silver; the read-back
    holds exactly the last write."""
    lake = _lake(spark, "overwrite")
    older = silver_of(scan_listings_table(spark, f"{tables_dir}/listings_sample.parquet"))
    write_layer(older, lake.silver)
    current = _silver(spark, tables_dir)
    write_layer(current, lake.silver)
    write_layer(current, lake.silver)
    return read_layer(spark, lake.silver)


def keyed_gold_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold price table stored clustered and sorted by its keys."""
    lake = _lake(spark, "keyed")
    write_keyed_layer(gold.gold_price(_silver(spark, tables_dir)), lake.gold(GOLD_PRICE), GROUP_KEYS)
    return read_layer(spark, lake.gold(GOLD_PRICE))


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every stored layer after a full refresh, counted from storage."""
    lake = _lake(spark, "refresh")
    refresh(spark, _raw_path(tables_dir), lake)
    return stored_layer_counts(spark, lake)


def enforce_gold_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column name, position and type of each stored gold table."""
    lake = _lake(spark, "refresh")
    refresh(spark, _raw_path(tables_dir), lake)
    return stored_gold_schemas(spark, lake)


# Row-level steps -----------------------------------------------------------

def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the eleven required columns the raw export carries."""
    return column_presence(spark, _scan(spark, tables_dir), REQUIRED_COLUMNS)


def select_contract_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven required columns, in the order silver uses them."""
    return select_columns(_scan(spark, tables_dir), REQUIRED_COLUMNS)


def sequential_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..N in file order next to each record's position and source id."""
    return number_records(_scan(spark, tables_dir)).select("src_file", "src_line", "source_id", "id")


def parse_typed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight typed fields parsed from text; bad values NULL."""
    return parse(_scan(spark, tables_dir))


def room_type_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw room type spelling, its clean label and its record count."""
    return diagnostics.room_type_normalization(_scan(spark, tables_dir))


def room_type_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: the recorded, cleaned and simulated room type and the draw."""
    return imputed_listings(_scan(spark, tables_dir)).select(
        "id", "room_type", "room_type_clean", "draw", "room_type_simulated", "imputed")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any five silver rows, for which no more of the export is parsed than they need."""
    return _silver(spark, tables_dir).limit(5)


# Gold variants -------------------------------------------------------------

def gold_price_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics with sketch percentiles (observed prices, rank error at most n/10000)."""
    return gold.gold_price_approx(_silver(spark, tables_dir))


def gold_availability_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability statistics with a sketch median (an observed value)."""
    return gold.gold_availability_approx(_silver(spark, tables_dir))


def gold_cost_benefit_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost-benefit ranking joined from the two sketch-percentile tables."""
    return gold.gold_cost_benefit_approx(_silver(spark, tables_dir))


def top20_cost_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best-scoring groups."""
    ranking = gold.gold_cost_benefit(_silver(spark, tables_dir))
    return top_k(ranking, gold.cost_benefit_order(), 20)


def ordered_gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten gold price rows in key order, NULL neighbourhood first."""
    return top_k(gold.gold_price(_silver(spark, tables_dir)), key_order(GROUP_KEYS), 10)


def listings_by_neighbourhood_roomtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All silver listings counted per neighbourhood and room type."""
    return gold.listings_by_group(_silver(spark, tables_dir))


def imputed_share_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: listings, how many carry a drawn room type, and the share."""
    return diagnostics.imputed_share_by_group(imputed_listings(_scan(spark, tables_dir)))


# Diagnostics and quality ---------------------------------------------------

def unparseable_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column: values present in the export and values that did not parse."""
    return diagnostics.unparseable_values_report(_scan(spark, tables_dir))


def neighbourhood_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood texts that differ only by case, outer spaces or Unicode form."""
    return diagnostics.neighbourhood_spelling_variants(_scan(spark, tables_dir))


def repeated_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids used by several records, with distinct versions and first position."""
    return diagnostics.repeated_source_ids(_scan(spark, tables_dir))


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of records identical in every listing column, with first position."""
    return diagnostics.exact_duplicate_records(_scan(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per silver column."""
    return quality.silver_null_profile(_silver(spark, tables_dir))


def silver_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes, mean and percentiles of every numeric silver column."""
    return quality.value_profile(_silver(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per raw column after null tokens are recognised."""
    return quality.raw_null_profile(_scan(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: the silver column's NULL rate against its limit."""
    profile = quality.silver_null_profile(_silver(spark, tables_dir))
    return quality.quality_gate(profile, _rules(spark, tables_dir))


def quality_gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh gold only when silver passes the quality gate; report the verdict."""
    return gated_refresh(spark, _raw_path(tables_dir), _rules(spark, tables_dir),
                         _lake(spark, "gated"))


def nullify_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with values outside the configured bounds set to NULL."""
    return quality.nullify_outliers(_silver(spark, tables_dir), _rules(spark, tables_dir))


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bounded column: values checked, below and above the bounds."""
    return quality.outlier_counts(_silver(spark, tables_dir), _rules(spark, tables_dir))


def gold_price_without_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics after implausible prices are set to NULL."""
    cleaned = quality.nullify_outliers(_silver(spark, tables_dir), _rules(spark, tables_dir))
    return gold.gold_price(cleaned)


def host_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood: listings, hosts and the share held by the largest host."""
    return market.host_concentration(_scan(spark, tables_dir))


def scrape_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: records, latest scrape day and the share scraped late."""
    return market.scrape_freshness(_scan(spark, tables_dir))


def flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost-benefit ranking computed without storing anything."""
    return gold.gold_cost_benefit(_silver(spark, tables_dir)).orderBy(*gold.cost_benefit_order())
