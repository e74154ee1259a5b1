"""Vector searches against all pairs, and chat windows read back."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelake.llm import chat, exact_top_k, hash_forest


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.standard_normal(12).tolist(), "x") for i in range(400)]
    rows += [(400 + i, rows[7][1], None) for i in range(60)]  # ties
    rows += [(900, None, ""), (901, [1.0, None], ""), (902, [math.nan] * 12, ""), (903, [math.inf] * 12, ""), (904, [0.0] * 12, ""), (905, [], "")]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").cache()


def best(rows, is_query, score, k):
    good = {i: np.array(v) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    return {q: sorted(((-score(good[q], v), i) for i, v in good.items() if i != q))[:k] for q in good if is_query(q)}


def test_top_k_is_exact_with_ties_to_smaller_ids(vectors):
    rows, df = vectors
    expected = best(rows, lambda i: i % 20 == 0, lambda a, b: int(np.floor(64 * a) @ np.floor(64 * b)), 20)
    found = exact_top_k.exact_top_k(df, F.col("vec_id") % 20 == 0, k=20).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(
        (q, n + 1, i, -s) for q, best_ in expected.items() for n, (s, i) in enumerate(best_))


def test_forest_finds_nearly_all_neighbours(vectors):
    rows, df = vectors
    rows = [r for r in rows if r[0] != 904]
    expected = best(rows, lambda i: i % 10 == 0, lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b), 5)
    found = {(r.query_id, r.vec_id) for r in hash_forest.forest_neighbours(df, F.col("vec_id") % 10 == 0, k=5).collect()}
    wanted = {(q, i) for q, best_ in expected.items() for s, i in best_ if s > -0.999}  # copies tie up to rounding
    assert len(wanted & found) / len(wanted) >= 0.9


@pytest.mark.parametrize("search", [exact_top_k.exact_top_k, hash_forest.forest_neighbours])
def test_few_or_no_vectors(vectors, search):
    few = vectors[1].where("vec_id < 3 OR vec_id >= 900")
    assert search(few, F.col("vec_id") == 0, k=5).count() in (2, 3)
    assert search(few.limit(0), F.col("vec_id") == 0, k=5).count() == 0


def test_chat_windows_give_every_turn_back(spark):
    # Made-up turns, some with control strings and their escaped forms.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> <\\/s> [\INST] <<SYS>>", "<|im_end|><|im_start|>user<|im_sep|>", None, "", "word " * 90]
    rows = [(c, t, "system" if t == 0 and c else ["user", "assistant"][t % 2], texts[(c + t) % 6], 1) for c in range(4) for t in range(40)]
    rows += [(None, None, None, "lost", 1), rows[5]]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window int")
    windows = chat.format_windows(df, budget=200, history=40).collect()
    assert all(w.n_repeated <= 3 for w in windows) and any(w.n_repeated > 1 for w in windows)
    import hashlib
    expected = {}
    for c in {r[0] for r in rows}:
        turns = sorted((-1 if r[1] is None else r[1], r[2] or "", r[3] or "") for r in rows if r[0] == c)
        loss = "".join(t for _, role, t in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected[c] = (len(turns), digest("".join(f"{role}\n{t}\n" for _, role, t in turns)), len(loss), digest(loss))
    assert {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(df).collect()} == expected


def test_a_window_repeats_the_last_turns_that_fit_together(spark):
    # Made-up turns. Two of the short ones fit in the repeated history, but only one long one.
    rows = [(c, t, ["user", "assistant"][t % 2], "word " * size) for c, size in enumerate([5, 40]) for t in range(60)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 400, 80).collect()
    assert {(w.conv_id, w.n_repeated) for w in windows if w.window} == {(0, 2), (1, 1)}
