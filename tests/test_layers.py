"""Stored layers while a write or a refresh stops half-way."""

import os

import pytest

from lodgelake.plans.refresh import Lake, refresh
from lodgelake.sources import layers
from lodgelake.sources.layers import read_layer, write_layer


def _fail(*args):
    raise RuntimeError("stopped on purpose")


def test_a_write_stopped_before_the_switch_leaves_the_old_layer(spark, scratch, monkeypatch):
    path = f"{scratch}/layer"
    assert write_layer(spark.range(5), path) == 5
    monkeypatch.setattr(layers, "switch_layers", _fail)
    with pytest.raises(RuntimeError):
        write_layer(spark.range(9), path)
    monkeypatch.undo()
    assert read_layer(spark, path).count() == 5
    assert write_layer(read_layer(spark, path).where("id > 1"), path) == 3 and read_layer(spark, path).count() == 3


def test_a_manifest_cut_off_while_written_is_passed_over(spark, scratch):
    path = f"{scratch}/layer"
    write_layer(spark.range(5), path)
    with open(f"{path}/_manifests/000000000002.json", "w") as cut:  # made up: what a lost process leaves
        cut.write('{"rows": "_vers')
    assert read_layer(spark, path).count() == 5
    write_layer(spark.range(6), path)
    assert read_layer(spark, path).count() == 6


def test_rows_are_stored_once_and_old_versions_removed(spark, scratch):
    path = f"{scratch}/layer"
    for n in range(1, 7):
        write_layer(spark.range(n), path)
    kept = [d for d, _, names in os.walk(path) if any(f.endswith(".parquet") for f in names)]
    assert len(kept) == layers.KEPT_VERSIONS == len([f for f in os.listdir(f"{path}/_manifests") if f.endswith(".json") and f[0] != "."])
    assert read_layer(spark, path).count() == 6


def test_versions_of_other_processes_stay(spark, scratch, monkeypatch):
    path = f"{scratch}/layer"
    write_layer(spark.range(1), path)
    layers._written.clear()
    for n in range(2, 7):
        write_layer(spark.range(n), path)
    assert len(os.listdir(f"{path}/_versions")) > layers.KEPT_VERSIONS


@pytest.mark.parametrize("stop_at", ["bronze", "silver", "gold_price_by_neighbourhood_roomtype", "gold_cost_benefit_ranking"])
def test_a_refresh_that_stops_changes_no_layer(spark, data_root, scratch, stop_at):
    lake, tables = Lake(f"{scratch}/lake"), f"{data_root}/sf0.001"
    before = {r.layer: r.rows for r in refresh(spark, f"{tables}/listings_sample.parquet", lake).collect()}

    def on_layer(name, rows):
        if name == stop_at:
            _fail()

    with pytest.raises(RuntimeError):
        refresh(spark, f"{tables}/listings_raw.parquet", lake, on_layer=on_layer)
    assert {name: read_layer(spark, lake.layer(name)).count() for name in before} == before
    assert {r.src_file for r in read_layer(spark, lake.bronze).select("src_file").distinct().collect()} == {"sample/listings_sample.csv"}
