"""Vector codes against plain quantisation, and whitening against an eigensolver."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelake.llm import singular_values, vector_codes, whitening

ODD = [None, [], [1.0, None] * 16, [math.nan] * 32, [math.inf] * 32]


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, (random.standard_normal(32) * np.linspace(0.1, 2, 32)).tolist(), i % 3 or None, "x") for i in range(500)]
    rows += [(500 + i, rows[7][1], 5, None) for i in range(300)]  # one vector many times
    rows += [rows[9], (None, rows[1][1], 1, ""), *((900 + i, v, 1, "") for i, v in enumerate(ODD))]
    kept = [r for r in rows if r[0] is not None and r[0] < 900]
    return kept, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5).cache()


def plain_codes(rows, n_parts, n_entries, rounds):
    """Every distance computed, in integers."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    parts = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64).reshape(len(rows), n_parts, -1)
    books = parts[:n_entries].copy()
    for turn in range(rounds + 1):
        squared = ((parts[:, None] - books[None]) ** 2).sum(3)
        nearest = squared.argmin(1)
        if turn < rounds:
            for at in range(n_parts):
                for entry in range(len(books)):
                    own = parts[nearest[:, at] == entry, at]
                    if len(own):
                        books[entry, at] = own.sum(0) // len(own)
    return [(r[0], r[2], tuple(c), int(e)) for r, c, e in zip(rows, nearest.tolist(), squared.min(1).sum(1), strict=True)], books


def test_codes_equal_plain_quantisation(vectors):
    rows, df = vectors
    coded, books = vector_codes.compress_vectors(df, n_parts=8, n_entries=40)
    expected, entries = plain_codes(rows, 8, 40, 2)
    assert sorted((r.vec_id, r.label or 0, tuple(r.codes), r.error) for r in coded.collect()) == sorted((i, k or 0, c, e) for i, k, c, e in expected)
    assert (books.entries == entries.swapaxes(0, 1)).all()


def test_few_or_no_vectors_have_codes_too(vectors):
    few = vectors[1].where("vec_id < 3 OR vec_id >= 900")
    coded, books = vector_codes.compress_vectors(few)
    assert [r.error for r in coded.collect()] == [0, 0, 0] and books.entries.shape == (16, 3, 2)
    coded, books = vector_codes.compress_vectors(few.limit(0))
    assert coded.count() == 0 and books.digest() == hashlib.sha256(b"").hexdigest()


def test_codes_of_a_table_with_missing_vectors(spark, data_root):
    found = vector_codes.embedding_codes(spark, f"{data_root}/odd").collect()
    by_label = {}
    for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect():
        by_label[r.vec_id] = r.label
    sums = {}
    for r in found:
        sums[by_label[r.vec_id]] = sums.get(by_label[r.vec_id], 0) + r.error
    assert None in sums and all(r.label_error == sums[by_label[r.vec_id]] and len(r.code) == 32 for r in found)


def test_whitened_vectors_have_unit_variance_on_principal_axes(vectors):
    rows, df = vectors
    x = np.floor(64 * np.array([r[1] for r in rows])) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    found = whitening.whiten_vectors(df).collect()
    assert len(found) == 16 * len(rows) and {r.n for r in found} == {len(fit)} and found[0].identity_error < 1e-10
    at = {r[0]: i for i, r in enumerate(rows)}
    sums = fit.astype(int).sum(0)
    for r in found:
        own, k = x[at[r.vec_id]], r.component - 1
        assert int(r.deviation) == sum(int(d) ** 2 for d in len(fit) * own.astype(int) - sums)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert abs(r.whitened) == pytest.approx(abs((own - fit.mean(0)) @ axes[:, k] / np.sqrt(values[k])), abs=1e-7)


def test_whitening_without_variance(spark, vectors):
    same = vectors[1].where("vec_id BETWEEN 500 AND 520")
    assert whitening.whiten_vectors(same).count() == 0 and whitening.whiten_vectors(same.limit(0)).count() == 0
    line = spark.range(9).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double"), F.lit(2.0), F.lit(-1.0)).alias("embedding"))
    found = whitening.whiten_vectors(line).collect()
    assert len(found) == 9 and {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)


def test_deviations_stay_exact_beyond_64_bits():
    vectors = np.array([[3_000_000_001, 1], [1, 2]])
    assert whitening.deviations(vectors, 2, vectors.sum(0))[1] == [2 * 0 + 3_000_000_000**2 + 1] * 2


@pytest.mark.parametrize("name", ["any", "equal values", "two blocks", "low rank", "column of zeros", "graded"])
def test_singular_vectors(name):
    random = np.random.default_rng(1)
    a = random.standard_normal((24, 24))
    matrix = {"any": a, "equal values": 3 * np.eye(24), "two blocks": np.kron(np.eye(2), a[:12, :12]), "low rank": a[:, :5] @ a[:5],
              "column of zeros": a * (np.arange(24) != 7), "graded": 10.0 ** -np.arange(24)[:, None] * a}[name]
    values, axes, whole = singular_values.principal_axes(matrix, 24)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert whole == pytest.approx(expected.sum()) and len(values) >= {"low rank": 5, "column of zeros": 23, "graded": 12}.get(name, 24)
    assert values[:12] == pytest.approx(expected[:len(values)][:12], rel=1e-8)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-9
    assert np.abs(matrix.T @ (matrix @ axes) - axes * values).max() < 1e-12 * expected[0]
