from lodgelake.plans.refresh import Lake
from lodgelake.sources.jdbc import serving_index_statements


def test_serving_index_statements():
    got = serving_index_statements("serving", {
        "gold_price_by_neighbourhood_roomtype": ("neighbourhood", "room_type_simulated"),
        "gold_reviews_by_neighbourhood": ("neighbourhood",)})
    assert got == [
        "CREATE INDEX IF NOT EXISTS idx_gold_price_by_neighbourhood_roomtype_neighbourhood_room_type_simulated "
        "ON serving.gold_price_by_neighbourhood_roomtype (neighbourhood, room_type_simulated)",
        "CREATE INDEX IF NOT EXISTS idx_gold_reviews_by_neighbourhood_neighbourhood "
        "ON serving.gold_reviews_by_neighbourhood (neighbourhood)",
    ]


def test_lake_paths():
    lake = Lake("/data/lake")
    assert (lake.bronze, lake.silver) == ("/data/lake/bronze", "/data/lake/silver")
    assert lake.layer("silver") == "/data/lake/silver"
    assert lake.layer("gold_reviews_by_neighbourhood") == "/data/lake/gold/gold_reviews_by_neighbourhood"
