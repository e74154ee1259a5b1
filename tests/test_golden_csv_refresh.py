"""Twelve hand-written records through CSV, bronze, silver and gold.

The records and expected gold rows are invented for this test.
"""

import os

import pytest

from lodgelake.operators.columns import MissingColumnsError
from lodgelake.plans.refresh import Lake, refresh
from lodgelake.plans.schema import GOLD_SCHEMAS, GOLD_TABLES, SILVER_SCHEMA
from lodgelake.sources.layers import read_layer
from lodgelake.sources.raw import SourceUnavailableError, scan_export_csv

from support import row_multiset

RECORDS = '''id,name,neighbourhood,latitude,longitude,room_type,price,minimum_nights,number_of_reviews,last_review,reviews_per_month,availability_365
901,Plain,Copacabana,-22.97,-43.18,Entire home/apt,100,2,10,2025-01-15,1.0,0
902,"Sea view, ""top"" floor",Copacabana,-22.97,-43.19,"  ENTIRE HOME/APT ",200,3.0,20,2025-02-01,2.0,100
903,"Two
lines",Copacabana,-22.96,-43.18,,300,1,0,,,200
903,Repeated source id,Copacabana,-22.96,-43.17,entire home/apt,400,1,30,2025-03-10,3.0,365
905,No price,Copacabana,-22.98,-43.19,Entire home/apt,,1,x,2025-02-30,NaN,50
906,Currency sign,Ipanema,-22.98,-43.20,Private room,"$1,200",2,4,2024-12-31,0.5,30
907,Unknown type,Ipanema,-22.98,-43.21,Tent,80,abc,6,not a date,1.5,9
908,No availability,Ipanema,-22.99,-43.20,Shared room,40,1,2,2025-04-01,0.25,N/A
909,No area,,-22.90,-43.17,Private room,150,1,1,2025-05-05,0.1,14
910,Extreme price,São Conrado,-23.00,-43.27,NA,500000,30,,,,0
911,Zero denominator,Urca,north,-43.16,Hotel room,90,1,3,2025-06-01,0.3,-1
912,Only availability,Urca,-22.95,-43.16,,free,1,5,2025-06-02,0.7,120
'''

E, P, S, H = "Entire home/apt", "Private room", "Shared room", "Hotel room"

EXPECTED = {
    "gold_price_by_neighbourhood_roomtype": [
        ("Copacabana", E, 4, 250.0, 250.0, 370.0), ("Ipanema", P, 1, 80.0, 80.0, 80.0),
        ("Ipanema", S, 1, 40.0, 40.0, 40.0), ("São Conrado", H, 1, 500000.0, 500000.0, 500000.0),
        ("Urca", H, 1, 90.0, 90.0, 90.0), (None, P, 1, 150.0, 150.0, 150.0)],
    "gold_availability_by_neighbourhood_roomtype": [
        ("Copacabana", E, 5, 143.0, 100.0), ("Ipanema", P, 2, 19.5, 19.5),
        ("São Conrado", H, 1, 0.0, 0.0), ("Urca", H, 1, -1.0, -1.0), ("Urca", S, 1, 120.0, 120.0),
        (None, P, 1, 14.0, 14.0)],
    "gold_reviews_by_neighbourhood": [
        ("Copacabana", 5, 15.0, 2.0), ("Ipanema", 3, 4.0, 0.75), ("São Conrado", 1, None, None),
        ("Urca", 2, 4.0, 0.5), (None, 1, 1.0, 0.1)],
}
RANKING = [
    ("Copacabana", E, 4, 250.0, 250.0, 370.0, 100.0, 2.475248),
    ("Ipanema", P, 1, 80.0, 80.0, 80.0, 19.5, 3.902439),
    (None, P, 1, 150.0, 150.0, 150.0, 14.0, 10.0),
    ("São Conrado", H, 1, 500000.0, 500000.0, 500000.0, 0.0, 500000.0),
    ("Urca", H, 1, 90.0, 90.0, 90.0, -1.0, None),
]


def _write(folder, text, name="listings.csv"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(text)


def _csv_scan(spark, path):
    return scan_export_csv(spark, path)


@pytest.fixture
def exported(scratch):
    _write(f"{scratch}/export", RECORDS)
    return f"{scratch}/export"


def test_golden_refresh_from_csv(spark, exported, scratch):
    lake = Lake(f"{scratch}/lake")
    report = {r.layer: r.rows for r in refresh(spark, exported, lake, scan=_csv_scan).collect()}
    assert report == {"bronze": 12, "silver": 12, "gold_price_by_neighbourhood_roomtype": 6,
                      "gold_availability_by_neighbourhood_roomtype": 6,
                      "gold_reviews_by_neighbourhood": 5, "gold_cost_benefit_ranking": 5}

    bronze = read_layer(spark, lake.bronze)
    names = {r.src_line: r.name for r in bronze.collect()}
    assert names[2] == 'Sea view, "top" floor' and names[3] == "Two\nlines"
    assert {r.src_file for r in bronze.collect()} == {"listings.csv"}

    silver = read_layer(spark, lake.silver)
    assert silver.schema == SILVER_SCHEMA
    rows = {r.id: r for r in silver.collect()}
    assert sorted(rows) == list(range(1, 13))
    assert {i: rows[i].room_type_simulated for i in (3, 7, 10, 12)} == {3: E, 7: P, 10: H, 12: S}
    assert rows[2].room_type_simulated == E and rows[2].minimum_nights == 3
    nulls = {c: sum(getattr(r, c) is None for r in rows.values()) for c in SILVER_SCHEMA.fieldNames()}
    assert nulls == {"id": 0, "neighbourhood": 1, "latitude": 1, "longitude": 0, "price": 3,
                     "minimum_nights": 1, "number_of_reviews": 2, "last_review": 4,
                     "reviews_per_month": 3, "availability_365": 1, "room_type_simulated": 0}

    for table, expected in EXPECTED.items():
        got = read_layer(spark, lake.gold(table))
        assert got.schema == GOLD_SCHEMAS[table]
        assert row_multiset(got.collect()) == row_multiset(expected)

    ranking = read_layer(spark, lake.gold("gold_cost_benefit_ranking"))
    from lodgelake.plans.gold import cost_benefit_order
    ordered = [tuple(r) for r in ranking.orderBy(*cost_benefit_order()).collect()]
    assert row_multiset(ordered) == row_multiset(RANKING)
    assert [(r[0], r[1]) for r in ordered] == [(r[0], r[1]) for r in RANKING]


def test_second_run_gives_identical_layers(spark, exported, scratch):
    lake = Lake(f"{scratch}/lake")
    refresh(spark, exported, lake, scan=_csv_scan)
    first = {t: row_multiset(read_layer(spark, lake.gold(t)).collect()) for t in GOLD_TABLES}
    silver_first = row_multiset(read_layer(spark, lake.silver).collect())
    refresh(spark, exported, lake, scan=_csv_scan)
    assert {t: row_multiset(read_layer(spark, lake.gold(t)).collect()) for t in GOLD_TABLES} == first
    assert row_multiset(read_layer(spark, lake.silver).collect()) == silver_first


def test_gold_restart_reads_stored_silver_only(spark, exported, scratch):
    lake = Lake(f"{scratch}/lake")
    refresh(spark, exported, lake, stages=("bronze", "silver"), scan=_csv_scan)
    report = refresh(spark, f"{scratch}/no-such-export", lake, stages=("gold",), scan=_csv_scan)
    assert [r.layer for r in report.collect()] == list(GOLD_TABLES)


def test_missing_export_names_the_path(spark, scratch):
    with pytest.raises(SourceUnavailableError, match="no-such-export"):
        refresh(spark, f"{scratch}/no-such-export", Lake(f"{scratch}/lake"), scan=_csv_scan)


def test_missing_columns_fail_once_after_bronze(spark, scratch):
    header, *lines = RECORDS.splitlines(keepends=True)
    cols = header.strip().split(",")
    keep = [i for i, c in enumerate(cols) if c not in ("room_type", "price")]
    text = ",".join(cols[i] for i in keep) + "\n901,Plain,Copacabana,-22.97,-43.18,2,10,2025-01-15,1.0,0\n"
    _write(f"{scratch}/export", text)
    lake = Lake(f"{scratch}/lake")
    with pytest.raises(MissingColumnsError) as err:
        refresh(spark, f"{scratch}/export", lake, scan=_csv_scan, stage_by_stage=True)
    assert err.value.missing == ["room_type", "price"]
    assert read_layer(spark, lake.bronze).count() == 1


def test_header_only_export_gives_empty_tables(spark, scratch):
    _write(f"{scratch}/export", RECORDS.splitlines(keepends=True)[0])
    lake = Lake(f"{scratch}/lake")
    report = {r.layer: r.rows for r in refresh(spark, f"{scratch}/export", lake, scan=_csv_scan).collect()}
    assert set(report.values()) == {0}
    for table in GOLD_TABLES:
        assert read_layer(spark, lake.gold(table)).schema == GOLD_SCHEMAS[table]
