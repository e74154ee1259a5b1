import datetime as dt

from lodgelake.plans.market import host_concentration, scrape_freshness


def test_host_concentration_by_hand(spark):
    rows = [("Centro", "1"), ("Centro", "1"), ("Centro", "2"), ("Centro", None), (None, "3"),
            ("Praia", None)]
    scan = spark.createDataFrame(rows, "neighbourhood string, host_id string")
    got = {r.neighbourhood: tuple(r)[1:] for r in host_concentration(scan).collect()}
    assert got == {"Centro": (4, 2, 2, 0.5), None: (1, 1, 1, 1.0), "Praia": (1, 0, None, None)}


def test_scrape_freshness_by_hand(spark):
    rows = [("a.csv", "2025-09-27"), ("a.csv", "2025-09-25"), ("a.csv", "2025-09-23"),
            ("a.csv", "2025-07-01"), ("a.csv", "junk"), ("b.csv", "2025-09-26")]
    scan = spark.createDataFrame(rows, "src_file string, last_scraped string")
    got = {r.src_file: tuple(r)[1:] for r in scrape_freshness(scan).collect()}
    assert got == {"a.csv": (5, dt.date(2025, 9, 27), 2, 0.4), "b.csv": (1, dt.date(2025, 9, 26), 0, 0.0)}
