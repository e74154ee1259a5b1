"""The command-line refresh, run in-process on a small export the test writes."""

import os

from lodgelake.__main__ import main
from lodgelake.plans.refresh import Lake
from lodgelake.sources.layers import read_layer

HEADER = ("id,name,neighbourhood,latitude,longitude,room_type,price,minimum_nights,"
          "number_of_reviews,last_review,reviews_per_month,availability_365\n")
# Invented listings for the test.
RECORDS = [
    "1,Flat,Centro,-22.9,-43.1,Private room,80,2,3,2025-01-01,0.5,10\n",
    "2,House,Centro,-22.9,-43.1,Entire home/apt,200,2,1,2025-01-02,0.1,0\n",
    "3,Room,Praia,-22.9,-43.1,,50,1,0,,,30\n",
]


def test_refresh_from_the_command_line_with_fallback(spark, scratch, capsys):
    os.makedirs(f"{scratch}/sample")
    with open(f"{scratch}/sample/listings.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(RECORDS))
    main(["--source", f"{scratch}/missing", "--fallback", f"{scratch}/sample",
          "--lake", f"{scratch}/lake", "--stages", "bronze,silver,gold"])
    lake = Lake(f"{scratch}/lake")
    assert read_layer(spark, lake.silver).count() == 3
    assert {r.src_file for r in read_layer(spark, lake.bronze).collect()} == {"listings.csv"}
    shown = capsys.readouterr().out
    assert "gold_cost_benefit_ranking" in shown and "bronze" in shown
