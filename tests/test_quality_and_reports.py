import math

import pytest
from pyspark.sql import functions as F

from lodgelake import jobs
from lodgelake.operators.profiling import null_profile
from lodgelake.plans import diagnostics, quality
from lodgelake.plans.gold import gold_availability_approx, gold_price_approx
from lodgelake.plans.silver import silver_listings
from lodgelake.sources.jdbc import publish_tables
from lodgelake.sources.raw import SourceUnavailableError, scan_listings_table

RULES = "column_name string, target_type string, max_null_rate double, min_value double, max_value double"


def test_gate_and_bounds(spark):
    silver = spark.createDataFrame(
        [(1, "A", 10.0, None), (2, None, 500.0, 3), (3, "B", None, 400), (4, "B", 5.0, -1)],
        "id long, neighbourhood string, price double, availability_365 bigint")
    rules = spark.createDataFrame([
        ("neighbourhood", "string", 0.2, None, None),
        ("price", "double", None, 10.0, 100.0),
        ("availability_365", "bigint", 0.5, 0.0, None),
        ("latitude", "double", 0.1, None, None),
    ], RULES)
    gate = {r.column_name: (r.null_rate, r.passed)
            for r in quality.quality_gate(null_profile(silver), rules).collect()}
    assert gate == {"neighbourhood": (0.25, False), "price": (0.25, True),
                    "availability_365": (0.25, True), "latitude": (None, False)}
    assert quality.gate_verdict(quality.quality_gate(null_profile(silver), rules)) == \
        (False, ["latitude", "neighbourhood"])

    cleaned = {r.id: (r.price, r.availability_365) for r in quality.nullify_outliers(silver, rules).collect()}
    assert cleaned == {1: (10.0, None), 2: (None, 3), 3: (None, 400), 4: (None, None)}
    counts = {r.column_name: (r.checked, r.below, r.above) for r in quality.outlier_counts(silver, rules).collect()}
    assert counts == {"price": (3, 1, 1), "availability_365": (3, 1, 0)}


def test_null_profile_of_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b long")
    rows = {r.column_name: (r.rows, r.nulls, r.null_rate) for r in null_profile(empty).collect()}
    assert rows == {"a": (0, 0, None), "b": (0, 0, None)}


def test_spelling_variants_fold_case_space_and_composition(spark):
    # Made-up neighbourhood names: composed and decomposed accents, case, edges.
    names = ["Jardim Botânico", "Jardim Botânico", "jardim botânico ", "Centro", "Centro",
             "Leme", "LEME", None]
    scan = spark.createDataFrame([(n,) for n in names], "neighbourhood string")
    got = {r.neighbourhood: (r.folded, r.records, r.spellings)
           for r in diagnostics.neighbourhood_spelling_variants(scan).collect()}
    assert got == {
        "Jardim Botânico": ("jardim botânico", 1, 3),
        "Jardim Botânico": ("jardim botânico", 1, 3),
        "jardim botânico ": ("jardim botânico", 1, 3),
        "Leme": ("leme", 1, 2), "LEME": ("leme", 1, 2)}


def test_repeats_and_duplicates(spark):
    cols = ["id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude",
            "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
            "reviews_per_month", "availability_365", "number_of_reviews_ltm", "license", "last_scraped"]
    base = ["7", "Flat", "1", "H", None, "Centro", "-22", "-43", "Private room", "80", "1", "0", None,
            None, "9", "0", None, "2025-09-26"]
    other = list(base)
    other[9] = "90"
    rows = [(*base, "a.csv", 3), (*base, "a.csv", 1), (*other, "b.csv", 1), (*base, "a.csv", 9)]
    solo = list(base)
    solo[0] = "8"
    rows.append((*solo, "a.csv", 2))
    schema = ", ".join(f"{c} string" for c in cols) + ", src_file string, src_line long"
    scan = spark.createDataFrame(rows, schema)
    rep = [tuple(r) for r in diagnostics.repeated_source_ids(scan).collect()]
    assert rep == [("7", 4, 2, "a.csv", 1)]
    dup = [tuple(r) for r in diagnostics.exact_duplicate_records(scan).collect()]
    assert dup == [("a.csv", 1, "7", 3)]
    unnamed = scan.withColumn("id", F.lit(None).cast("string"))
    assert [tuple(r) for r in diagnostics.repeated_source_ids(unnamed).collect()] == [(None, 5, 2, "a.csv", 1)]


def test_preview_has_five_silver_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    silver = set(map(tuple, jobs.silver_listings(spark, folder).collect()))
    rows = list(map(tuple, jobs.preview_rows(spark, folder).collect()))
    assert len(set(rows)) == 5 and silver.issuperset(rows)


def test_a_failing_gate_leaves_stored_gold(spark, data_root, scratch):
    from lodgelake.plans.refresh import Lake, quality_gated_refresh
    from lodgelake.sources.layers import read_layer, write_layer
    lake = Lake(f"{scratch}/lake")
    stored = lake.gold("gold_price_by_neighbourhood_roomtype")
    write_layer(spark.range(3), stored)
    rules = spark.createDataFrame([("price", "double", -1.0, None, None)], RULES)
    verdict = quality_gated_refresh(spark, f"{data_root}/sf0.001/listings_raw.parquet", rules, lake).first()
    assert tuple(verdict) == (False, ["price"])
    assert read_layer(spark, stored).count() == 3


def _rank_ok(values, got, p):
    v = sorted(values)
    n = len(v)
    target = math.ceil(p * n)
    slack = math.ceil(n / 10000)
    return any(v[r - 1] == got for r in range(max(1, target - slack), min(n, target + slack) + 1))


def test_sketch_percentiles_stay_within_rank_bounds(spark, data_root):
    silver = silver_listings(scan_listings_table(spark, f"{data_root}/sf0.01/listings_raw.parquet")).cache()
    keys = ["neighbourhood", "room_type_simulated"]
    prices = {}
    for r in silver.where(F.col("price").isNotNull()).select(*keys, "price").collect():
        prices.setdefault((r[0], r[1]), []).append(r[2])
    for r in gold_price_approx(silver).collect():
        values = prices[(r.neighbourhood, r.room_type_simulated)]
        assert r.listings_count == len(values)
        assert _rank_ok(values, r.p50_price, 0.5) and _rank_ok(values, r.p90_price, 0.9)
        assert r.p50_price <= r.p90_price
    avail = {}
    for r in silver.where(F.col("availability_365").isNotNull()).select(*keys, "availability_365").collect():
        avail.setdefault((r[0], r[1]), []).append(float(r[2]))
    for r in gold_availability_approx(silver).collect():
        assert _rank_ok(avail[(r.neighbourhood, r.room_type_simulated)], r.p50_availability_365, 0.5)
    silver.unpersist()


def test_publish_checks_every_table_before_writing(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/present")
    with pytest.raises(SourceUnavailableError, match="gold_reviews_by_neighbourhood"):
        # The URL points nowhere: the check must fail before any connection.
        publish_tables(spark, {"gold_price_by_neighbourhood_roomtype": f"{scratch}/present",
                               "gold_reviews_by_neighbourhood": f"{scratch}/absent"},
                       "jdbc:postgresql://localhost:1/none")


def test_fallback_uses_the_sample_only_when_primary_is_missing(spark, data_root, scratch):
    from lodgelake.sources.raw import scan_with_fallback
    folder = f"{data_root}/sf0.001"
    df, used = scan_with_fallback(spark, f"{scratch}/missing.parquet", f"{folder}/listings_sample.parquet")
    assert used.endswith("listings_sample.parquet")
    assert {r.src_file for r in df.select("src_file").distinct().collect()} == {"sample/listings_sample.csv"}
    df, used = scan_with_fallback(spark, f"{folder}/listings_raw.parquet", f"{folder}/listings_sample.parquet")
    assert used.endswith("listings_raw.parquet")
    assert df.where(F.col("src_file") == "sample/listings_sample.csv").count() == 0


def test_silver_does_not_depend_on_input_partitioning(spark, data_root):
    scan = scan_listings_table(spark, f"{data_root}/odd/listings_raw.parquet")
    a = silver_listings(scan)
    b = silver_listings(scan.repartition(13, "neighbourhood"))
    assert sorted(map(tuple, a.collect()), key=lambda r: r[0]) == sorted(map(tuple, b.collect()), key=lambda r: r[0])
    ids = [r.id for r in a.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_gold_laws(spark, data_root):
    folder = f"{data_root}/odd"
    price = jobs.gold_price_by_neighbourhood_roomtype(spark, folder)
    assert price.where(F.col("p50_price") > F.col("p90_price")).count() == 0
    reviews = jobs.gold_reviews_by_neighbourhood(spark, folder)
    assert reviews.agg(F.sum("listings_count")).first()[0] == 24000
    counts = jobs.listings_by_neighbourhood_roomtype(spark, folder)
    joined = counts.join(price, ["neighbourhood", "room_type_simulated"]).where(
        counts.listings_count < price.listings_count)
    assert joined.count() == 0


def test_gold_with_wrong_schema_fails_before_writing(spark, scratch):
    from lodgelake.plans.refresh import Lake, write_gold
    from lodgelake.sources.layers import layer_exists
    lake = Lake(f"{scratch}/lake")
    wrong = spark.createDataFrame([("A", 3)], "neighbourhood string, listings_count int")
    with pytest.raises(KeyError):
        write_gold(wrong, lake, "gold_reviews_by_neighbourhood")
    typed = spark.createDataFrame([("A", 3, 1.0, 2.0)], "neighbourhood string, listings_count int, "
                                  "avg_number_of_reviews double, avg_reviews_per_month double")
    with pytest.raises(TypeError, match="listings_count"):
        write_gold(typed, lake, "gold_reviews_by_neighbourhood")
    assert not layer_exists(spark, lake.gold("gold_reviews_by_neighbourhood"))


def test_imputation_laws_on_odd_rows(spark, data_root):
    from lodgelake.functions.room_types import seeded_uniform
    from lodgelake.plans.silver import imputed_listings
    rows = imputed_listings(scan_listings_table(spark, f"{data_root}/odd/listings_raw.parquet"))
    bad = rows.where(
        F.col("room_type_simulated").isNull()
        | (F.col("room_type_clean").isNotNull() & (F.col("room_type_simulated") != F.col("room_type_clean")))
        | (F.col("imputed") != F.col("room_type_clean").isNull())
        | (F.col("draw") != seeded_uniform("id")))
    assert bad.count() == 0
    assert rows.where(F.col("imputed")).count() > 0


def test_candidate_filter_keeps_repeated_keys(spark, data_root):
    from lodgelake.plans.diagnostics import _candidates_only
    scan = scan_listings_table(spark, f"{data_root}/odd/listings_raw.parquet")
    key = F.xxhash64(*[F.col(c) for c in ("id", "name", "price")])
    filtered = _candidates_only(scan, key)
    assert 0 < filtered.count() < scan.count()
    assert sorted(map(tuple, diagnostics.exact_duplicate_records(scan).collect())) == \
        sorted(map(tuple, diagnostics.exact_duplicate_records(scan.repartition(5)).collect()))


def test_fallback_replaces_a_damaged_primary(spark, data_root, tmp_path):
    from lodgelake.sources.raw import scan_with_fallback
    damaged = tmp_path / "damaged.parquet"
    damaged.write_bytes(b"PAR1 this file was cut short for the test")
    sample = f"{data_root}/sf0.001/listings_sample.parquet"
    df, used = scan_with_fallback(spark, str(damaged), sample)
    assert used == sample and df.count() == 400


def test_fallback_replaces_a_primary_with_one_damaged_file(spark, data_root, scratch):
    import glob
    from lodgelake.sources.raw import scan_export_csv, scan_with_fallback
    sample = f"{data_root}/sf0.001/listings_sample.parquet"
    spark.read.parquet(f"{data_root}/sf0.001/listings_raw.parquet").repartition(4).write.parquet(f"{scratch}/primary")
    assert scan_with_fallback(spark, f"{scratch}/primary", sample)[1] == f"{scratch}/primary"
    cut = sorted(glob.glob(f"{scratch}/primary/part-*.parquet"))[2]
    with open(cut, "r+b") as file:  # cut short for the test
        file.truncate(5000)
    df, used = scan_with_fallback(spark, f"{scratch}/primary", sample)
    assert used == sample and df.count() == 400
    with pytest.raises(Exception, match="division|DIVIDE"):  # an error of another kind is not hidden
        scan_with_fallback(spark, sample, sample, lambda s, p: s.read.parquet(p).selectExpr("1 / (src_line - src_line) AS x"))


def test_bounds_can_come_from_the_value_profile(spark):
    from lodgelake.plans.quality import BOUNDED_COLUMNS, bounds_from_profile, nullify_outliers, outlier_counts, value_profile
    silver = spark.range(101).selectExpr("id", *[f"CAST(id AS DOUBLE) AS {c}" for c in BOUNDED_COLUMNS[:-1]], "CAST(NULL AS DOUBLE) AS availability_365")
    profile = value_profile(silver)
    rows = {r.column_name: tuple(r)[1:] for r in profile.collect()}
    assert rows["price"] == (101, 101, 0.0, 100.0, 50.0, 1.0, 50.0, 99.0)
    assert rows["availability_365"] == (0, 0, *[None] * 6)
    bounds = bounds_from_profile(profile)
    assert nullify_outliers(silver, bounds).where("price IS NULL").count() == 2
    assert {(r.below, r.above) for r in outlier_counts(silver, bounds).where("checked > 0").collect()} == {(1, 1)}
