"""Every job with a fixed result, compared with its reference SQL in DuckDB."""

import pytest

from lodgelake import jobs
from lodgelake.plans import reference_sql as R

from support import assert_same_as_sql, table_paths

PAIRS = [
    (jobs.scan_raw_listings, R.SCAN_RAW_LISTINGS_SQL),
    (jobs.bronze_listings, R.SCAN_RAW_LISTINGS_SQL),
    (jobs.select_contract_columns, R.SELECT_CONTRACT_COLUMNS_SQL),
    (jobs.sequential_listing_ids, R.SEQUENTIAL_LISTING_IDS_SQL),
    (jobs.parse_typed_columns, R.PARSE_TYPED_COLUMNS_SQL),
    (jobs.room_type_normalization, R.ROOM_TYPE_NORMALIZATION_SQL),
    (jobs.room_type_imputation, R.ROOM_TYPE_IMPUTATION_SQL),
    (jobs.silver_listings, R.SILVER_LISTINGS_SQL),
    (jobs.gold_price_by_neighbourhood_roomtype, R.GOLD_PRICE_SQL),
    (jobs.gold_availability_by_neighbourhood_roomtype, R.GOLD_AVAILABILITY_SQL),
    (jobs.gold_reviews_by_neighbourhood, R.GOLD_REVIEWS_SQL),
    (jobs.listings_by_neighbourhood_roomtype, R.LISTINGS_BY_GROUP_SQL),
    (jobs.imputed_share_by_group, R.IMPUTED_SHARE_SQL),
    (jobs.unparseable_values_report, R.UNPARSEABLE_VALUES_SQL),
    (jobs.neighbourhood_spelling_variants, R.SPELLING_VARIANTS_SQL),
    (jobs.repeated_source_ids, R.REPEATED_SOURCE_IDS_SQL),
    (jobs.exact_duplicate_records, R.EXACT_DUPLICATES_SQL),
    (jobs.null_profile, R.NULL_PROFILE_SQL),
    (jobs.raw_null_profile, R.RAW_NULL_PROFILE_SQL),
    (jobs.quality_gate, R.QUALITY_GATE_SQL),
    (jobs.quality_gated_refresh, R.QUALITY_GATED_REFRESH_SQL),
    (jobs.nullify_outliers, R.NULLIFY_OUTLIERS_SQL),
    (jobs.outlier_counts, R.OUTLIER_COUNTS_SQL),
    (jobs.gold_price_without_outliers, R.GOLD_PRICE_WITHOUT_OUTLIERS_SQL),
    (jobs.refresh_all_layers, R.LAYER_ROW_COUNTS_SQL),
    (jobs.layer_row_counts, R.LAYER_ROW_COUNTS_SQL),
    (jobs.rerun_gold_from_stored_silver, R.GOLD_ROW_COUNTS_SQL),
    (jobs.enforce_gold_contract, R.GOLD_SCHEMAS_SQL),
    (jobs.required_columns_check, R.REQUIRED_COLUMNS_CHECK_SQL),
    (jobs.read_stored_layer, R.SCAN_RAW_LISTINGS_SQL),
    (jobs.overwrite_layer, R.SILVER_LISTINGS_SQL),
    (jobs.keyed_gold_layout, R.GOLD_PRICE_SQL),
    (jobs.ingest_with_fallback, R.SCAN_RAW_LISTINGS_SQL),
    (jobs.host_concentration, R.HOST_CONCENTRATION_SQL),
    (jobs.scrape_freshness, R.SCRAPE_FRESHNESS_SQL),
    (jobs.gold_price_trend_by_review_month, R.GOLD_PRICE_TREND_SQL),
    (jobs.gold_refresh_diff, R.GOLD_REFRESH_DIFF_SQL),
    (jobs.current_listings, R.CURRENT_LISTINGS_SQL),
    (jobs.listing_history, R.LISTING_HISTORY_SQL),
    (jobs.proven_income_by_neighbourhood_roomtype, R.PROVEN_INCOME_SQL),
    (jobs.nearby_price_comparison, R.NEARBY_PRICE_COMPARISON_SQL),
    (jobs.neighbourhood_profile, R.NEIGHBOURHOOD_PROFILE_SQL),
    (jobs.silver_audit_trail, R.SILVER_AUDIT_TRAIL_SQL),
    (jobs.silver_value_profile, R.SILVER_VALUE_PROFILE_SQL),
    (jobs.silver_with_extra_date_formats, R.SILVER_WITH_LOCAL_DATES_SQL),
]
ORDERED = [
    (jobs.gold_cost_benefit_ranking, R.GOLD_COST_BENEFIT_SQL),
    (jobs.top20_cost_benefit, R.TOP20_COST_BENEFIT_SQL),
    (jobs.ordered_gold_preview, R.ORDERED_GOLD_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql_small(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.001"
    assert_same_as_sql(job(spark, folder), sql, table_paths(folder))


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
@pytest.mark.parametrize("variant", ["sf0.001", "odd"])
def test_ordered_job_matches_sql(spark, data_root, job, sql, variant):
    folder = f"{data_root}/{variant}"
    assert_same_as_sql(job(spark, folder), sql, table_paths(folder), ordered=True)


ODD = [jobs.current_listings, jobs.nearby_price_comparison, jobs.listing_history, jobs.proven_income_by_neighbourhood_roomtype, jobs.neighbourhood_profile,
       jobs.silver_audit_trail, jobs.silver_value_profile, jobs.silver_with_extra_date_formats, jobs.gold_price_trend_by_review_month, jobs.gold_refresh_diff, jobs.host_concentration, jobs.scrape_freshness, jobs.silver_listings, jobs.gold_price_by_neighbourhood_roomtype, jobs.repeated_source_ids,
       jobs.exact_duplicate_records, jobs.neighbourhood_spelling_variants, jobs.raw_null_profile]


@pytest.mark.parametrize("job", ODD, ids=[j.__name__ for j in ODD])
def test_job_matches_sql_on_odd_rows(spark, data_root, job):
    folder = f"{data_root}/odd"
    sql = dict((j, s) for j, s in PAIRS)[job]
    assert_same_as_sql(job(spark, folder), sql, table_paths(folder))
