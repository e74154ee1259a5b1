import os

import pytest

from lodgelake.sources.raw import scan_export_csv, scan_export_csv_strict


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_positions_per_file_across_many_files(spark, scratch):
    expected = {}
    for f in range(6):
        lines = ["k,note"]
        for i in range(1, 40 + f * 7):
            note = f'"multi\nline {i}"' if i % 5 == 0 else f"plain {i}"
            lines.append(f"{f}-{i},{note}")
            expected[(f"exports/e{f}.csv", i)] = f"{f}-{i}"
        _write(f"{scratch}/root/exports/e{f}.csv", "\n".join(lines) + "\n")
    got = {(r.src_file, r.src_line): r.k for r in scan_export_csv(spark, f"{scratch}/root").collect()}
    assert got == expected


def test_strict_scan_rejects_short_and_long_records(spark, scratch):
    # Made-up malformed export: record 2 has an extra field, record 4 misses one.
    _write(f"{scratch}/root/a.csv", 'k,x,y\n1,a,b\n2,a,b,c\n3,"q,uoted",b\n4,a\n5,,\n')
    accepted, rejected = scan_export_csv_strict(spark, f"{scratch}/root")
    assert sorted((r.k, r.src_line) for r in accepted.collect()) == [("1", 1), ("3", 3), ("5", 5)]
    assert sorted((r.src_line, r.record) for r in rejected.collect()) == [(2, "2,a,b,c"), (4, "4,a")]
    assert {r.y for r in accepted.collect() if r.k == "5"} == {None}


def test_permissive_scan_pads_and_failfast_raises(spark, scratch):
    _write(f"{scratch}/root/a.csv", "k,x\n1\n2,b\n")
    padded = scan_export_csv(spark, f"{scratch}/root")
    assert sorted((r.k, r.x) for r in padded.collect()) == [("1", None), ("2", "b")]
    with pytest.raises(Exception):
        scan_export_csv(spark, f"{scratch}/root", mode="FAILFAST").collect()


def test_null_tokens_become_null_but_near_misses_stay(spark, scratch):
    _write(f"{scratch}/root/a.csv", 'k,x\n1,NA\n2, NA\n3,na\n4,""\n5,NaN\n')
    got = {r.k: r.x for r in scan_export_csv(spark, f"{scratch}/root").collect()}
    assert got == {"1": None, "2": " NA", "3": "na", "4": None, "5": None}


def test_root_given_as_uri_or_with_trailing_slash(spark, scratch):
    _write(f"{scratch}/root/sub/a.csv", "k\n1\n2\n")
    for root in (f"{scratch}/root/", f"file://{scratch}/root", f"file:{scratch}/root"):
        got = sorted((r.src_file, r.src_line) for r in scan_export_csv(spark, root).collect())
        assert got == [("sub/a.csv", 1), ("sub/a.csv", 2)], root


def test_files_with_another_header_order_fail_and_names_are_decoded(spark, tmp_path):
    import pytest
    from lodgelake.sources.raw import scan_export_csv
    (tmp_path / "São Luís+1.csv").write_text("k,x\n1,2\n", encoding="utf-8")
    assert [tuple(r) for r in scan_export_csv(spark, str(tmp_path)).collect()] == [("1", "2", "São Luís+1.csv", 1)]
    (tmp_path / "other.csv").write_text("x,k\n2,1\n")
    with pytest.raises(Exception, match="header"):
        scan_export_csv(spark, str(tmp_path)).collect()


def test_several_tasks_read_one_file_of_one_line_records(spark, scratch):
    for f, n in enumerate((4000, 3, 900)):
        lines = ['k,x,note', *(f'{f}-{i}, NA ,"quoted, ""text"" {i}"' if i % 3 else f'{f}-{i},NA,{"long " * (i % 40)}' for i in range(n))]
        _write(f"{scratch}/root/e{f}.csv", "\n".join(lines) + "\n")
    expected = sorted(map(tuple, scan_export_csv(spark, f"{scratch}/root").collect()), key=str)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = scan_export_csv(spark, f"{scratch}/root", one_line_records=True)
        assert split.where("src_file = 'e0.csv'").selectExpr("spark_partition_id() AS task").distinct().count() > 3
        assert sorted(map(tuple, split.collect()), key=str) == expected
        assert split.where("x IS NULL").agg({"src_line": "max"}).first()[0] == 4000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
