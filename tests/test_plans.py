"""Physical plan checks: pushdown, pruning, no Python in hot paths."""

from lodgelake.operators.percentiles import value_histogram
from lodgelake.plans import gold
from lodgelake.plans.silver import silver_listings
from lodgelake.sources.layers import read_layer, write_keyed_layer, write_layer
from lodgelake.sources.raw import scan_listings_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_silver_and_gold_stay_in_the_jvm(spark, data_root):
    silver = silver_listings(scan_listings_table(spark, f"{data_root}/sf0.001/listings_raw.parquet"))
    for df in (silver, gold.gold_price(silver), gold.gold_cost_benefit(silver), gold.gold_reviews(silver)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gold_from_stored_silver_prunes_and_pushes_down(spark, data_root, scratch):
    silver = silver_listings(scan_listings_table(spark, f"{data_root}/sf0.001/listings_raw.parquet"))
    write_layer(silver, f"{scratch}/silver")
    # The scan-facing step of the gold price table: the (group, price) histogram.
    hist = value_histogram(read_layer(spark, f"{scratch}/silver"), ["neighbourhood", "room_type_simulated"],
                           "price")
    plan = _plan(hist)
    scan = plan[plan.index("FileScan parquet"):]
    assert "IsNotNull(price)" in scan
    schema = scan[scan.index("ReadSchema:"):].split("\n")[0]
    assert "latitude" not in schema and "last_review" not in schema and "price" in schema


def test_keyed_layout_lets_key_filters_reach_the_scan(spark, data_root, scratch):
    silver = silver_listings(scan_listings_table(spark, f"{data_root}/sf0.001/listings_raw.parquet"))
    write_keyed_layer(gold.gold_price(silver), f"{scratch}/keyed", ["neighbourhood", "room_type_simulated"])
    stored = read_layer(spark, f"{scratch}/keyed")
    plan = _formatted(stored.where("neighbourhood = 'Centro' AND room_type_simulated = 'Private room'"))
    pushed = plan[plan.index("PushedFilters:"):].split("\n")[0]
    assert "EqualTo(neighbourhood,Centro)" in pushed and "EqualTo(room_type_simulated,Private room)" in pushed


def test_silver_never_shuffles_rows(spark, data_root):
    silver = silver_listings(scan_listings_table(spark, f"{data_root}/sf0.001/listings_raw.parquet"))
    plan = _plan(silver)
    # The only exchange is the broadcast of the small, checkpointed block table.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert plan.count("FileScan parquet") == 1


def test_bounded_broadcast_join_falls_back_above_the_bound(spark):
    from lodgelake.operators.relational import bounded_broadcast_join
    large = spark.range(0, 2000).withColumnRenamed("id", "k")
    small = spark.range(0, 2000, 7).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broadcast = bounded_broadcast_join(large, small, "k", max_rows=1000)
        shuffled = bounded_broadcast_join(large, small, "k", max_rows=10)
        assert "BroadcastHashJoin" in _plan(broadcast)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert sorted(r.k for r in broadcast.collect()) == sorted(r.k for r in shuffled.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keyed_layout_files_cover_disjoint_key_ranges(spark, scratch):
    from pyspark.sql import functions as F
    rows = [(f"area {i % 97:03d}", "Private room" if i % 2 else "Hotel room", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "neighbourhood string, room_type_simulated string, v long").repartition(7)
    write_keyed_layer(df, f"{scratch}/keyed", ["neighbourhood", "room_type_simulated"])
    stored = read_layer(spark, f"{scratch}/keyed")
    ranges = sorted(
        (r.lo, r.hi) for r in stored.groupBy(F.col("_metadata.file_path")).agg(
            F.min(F.struct("neighbourhood", "room_type_simulated")).alias("lo"),
            F.max(F.struct("neighbourhood", "room_type_simulated")).alias("hi")).collect())
    assert len(ranges) > 1 and stored.count() == 5000
    assert all(prev[1] < nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_a_failing_write_leaves_the_stored_layer(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from lodgelake.sources.layers import read_layer, write_layer
    write_layer(spark.range(5), f"{scratch}/layer")
    with pytest.raises(Exception, match="broken on purpose"):
        write_layer(spark.range(9).where(F.col("id") >= 0).select(
            F.when(F.col("id") == 8, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("id")).alias("id")), f"{scratch}/layer")
    assert read_layer(spark, f"{scratch}/layer").count() == 5


def test_duplicate_reports_shuffle_candidate_records_only(spark, data_root):
    from pyspark.sql import functions as F

    from lodgelake.plans.diagnostics import _candidates_only
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scan = scan_listings_table(spark, f"{data_root}/sf0.001/listings_raw.parquet")
        plan = _plan(_candidates_only(scan, F.col("id")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
