import random

import pytest

from lodgelake.operators.numbering import sequential_ids


def _rows(seed, files=4, max_lines=300):
    rnd = random.Random(seed)
    out = []
    for f in range(files):
        # Lines are unique per file but not dense: gaps and odd starts on purpose.
        lines = rnd.sample(range(1, max_lines * 3), rnd.randint(0, max_lines))
        out += [(f"exports/file_{rnd.choice('ab')}{f:02d}.csv", line, f"v{f}-{line}") for line in lines]
    rnd.shuffle(out)
    return out


@pytest.mark.parametrize("seed,block,chunk", [(1, 7, 2), (2, 64, 3), (3, 1 << 15, 1024), (4, 1, 5)])
def test_ids_match_a_plain_sort(spark, seed, block, chunk):
    rows = _rows(seed)
    expected = {(f, line): i + 1 for i, (f, line, _) in enumerate(sorted(rows))}
    df = spark.createDataFrame(rows, "src_file string, src_line long, v string").repartition(5)
    got = {(r.src_file, r.src_line): r.id for r in sequential_ids(df, "src_line", "src_file",
                                                                 block_rows=block, chunk_blocks=chunk).collect()}
    assert got == expected


def test_ids_do_not_depend_on_partitioning(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "src_file string, src_line long, v string")
    a = sequential_ids(df.repartition(1), "src_line", "src_file", block_rows=16)
    b = sequential_ids(df.repartition(7, "v"), "src_line", "src_file", block_rows=16)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_single_ordering_column(spark):
    df = spark.range(0, 1000, 3).withColumnRenamed("id", "k").repartition(4)
    got = sequential_ids(df, "k", None, id_col="n", block_rows=50).orderBy("k").collect()
    assert [r.n for r in got] == list(range(1, len(got) + 1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "src_file string, src_line long")
    assert sequential_ids(df, "src_line", "src_file").count() == 0


def test_ties_get_distinct_consecutive_ids(spark):
    df = spark.createDataFrame([("f", 1), ("f", 1), ("f", 2)], "src_file string, src_line long")
    ids = sorted(r.id for r in sequential_ids(df, "src_line", "src_file").collect())
    assert ids == [1, 2, 3]


def _single_partition_inputs(df):
    """Input column lists of every exchange into a single partition."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    blocks = text.split("\n\n")
    return [b for b in blocks if "Arguments: SinglePartition" in b]


@pytest.mark.parametrize("seed", [5, 6])
def test_numbering_never_moves_rows_to_one_partition(spark, seed):
    df = spark.createDataFrame(_rows(seed), "src_file string, src_line long, v string")
    numbered = sequential_ids(df, "src_line", "src_file", block_rows=16, chunk_blocks=4)
    singles = _single_partition_inputs(numbered)
    # Rows never pass through one task; the small block table is built apart.
    assert all(" v#" not in b for b in singles)


def test_dense_positions_need_no_shuffle_of_rows(spark):
    df = spark.range(1, 5001).selectExpr("concat('f', id % 1) AS src_file", "id AS src_line", "id * 2 AS v")
    numbered = sequential_ids(df, "src_line", "src_file", block_rows=1000)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Window" not in plan.split("BroadcastExchange")[0]
    assert [r.id for r in numbered.orderBy("src_line").collect()] == list(range(1, 5001))


def test_gap_free_files_keep_their_plan_next_to_others(spark):
    rows = _rows(8) + [("exports/file_aa.csv", line, "whole") for line in range(3, 90)] + [(None, 5, "unnamed")]
    df = spark.createDataFrame(rows, "src_file string, src_line long, v string").repartition(3)
    expected = {(f, line): i + 1 for i, (f, line, _) in enumerate(sorted(rows, key=lambda r: (r[0] or "", r[1])))}
    numbered = sequential_ids(df, "src_line", "src_file", block_rows=16, chunk_blocks=2)
    assert {(r.src_file, r.src_line): r.id for r in numbered.collect()} == expected


def test_large_block_tables_are_not_broadcast(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "src_file string, src_line long, v string")
    numbered = sequential_ids(df, "src_line", "src_file", block_rows=4, max_broadcast_blocks=3)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan or "_nb_offset" not in plan.split("BroadcastExchange")[1][:200]
    expected = {(f, line): i + 1 for i, (f, line, _) in enumerate(sorted(rows))}
    assert {(r.src_file, r.src_line): r.id for r in numbered.collect()} == expected
