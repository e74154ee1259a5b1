"""Word counts and base scores against plain Python; the recurrent model by gradients and held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelake.llm import document_scores, recurrent_model as model


def plain_words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def check(rows, found, learnt):
    counts = Counter(w for i, t, *_ in rows if learnt(i) for w in plain_words(t))
    n, different = sum(counts.values()), len(counts)
    expected = []
    for i, t, *_ in rows:
        own = plain_words(t)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (different + 1))) for w in own)
        expected.append((-1 if i is None else i, len(own), sum(counts[w] > 0 for w in own), n, round(base, 5)))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found) == sorted(expected)
    assert all(math.isfinite(r.score) and r.score <= 1e-6 for r in found)


@pytest.mark.parametrize("common", [1 << 18, 20])
def test_counts_and_base_scores(spark, monkeypatch, common):
    monkeypatch.setattr(document_scores, "COMMON_WORDS", common)
    random = np.random.default_rng(2)
    texts = [" ".join(f"W{int(x)}" for x in random.zipf(1.4, 60) % 500) for _ in range(80)]
    texts += [None, "", "  \t\n ", "Ünïcode word a\x0bb", "again " * 5000, texts[3], texts[3]]
    rows = [(i, t, 0.5, "rare") for i, t in enumerate(texts)] + [(None, texts[5], 1.0, ""), (7, texts[7], None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double, key string").repartition(3)
    learnt = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))
    check(rows, document_scores.score_documents(df, learnt).collect(), lambda i: i is None or i % 4 != 0)


def test_no_documents_and_none_to_learn_from(spark):
    rows = [(1, "a b", ""), (2, None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n string")
    check(rows, document_scores.score_documents(df, F.lit(False)).collect(), lambda i: False)
    assert document_scores.score_documents(df.limit(0), F.lit(True)).count() == 0


def test_held_out_documents_are_likelier_than_by_counts_alone(spark, data_root):
    found = document_scores.document_likelihoods(spark, f"{data_root}/sf0.01").where("held_out").collect()
    words = sum(r.n_tokens for r in found)
    assert sum(r.score - r.base_score for r in found) / words > 0.2


def small_model():
    random = np.random.default_rng(0)
    layout = model.Layout(np.array([0, 2, 3, 9]), 12)
    weights = model.first_weights(layout, random.integers(1, 9, 12), 5)
    for a in weights.each():
        a += random.standard_normal(a.shape).astype(np.float32) * np.float32(0.3)
    sizes = np.array([7, 1, 12, 4])
    tokens = random.integers(0, 12, sizes.sum()).astype(np.int16)
    return layout, weights, tokens, document_scores._before(tokens, sizes), sizes


def test_probabilities_add_up_and_do_not_depend_on_the_layout():
    layout, weights, tokens, before, sizes = small_model()
    found = [model.log_probabilities(weights, layout, model.lay_out(tokens, before, sizes, n), window) for n, window in ((1, 3), (4, 64), (3, 5))]
    assert found[0] == pytest.approx(found[1], abs=1e-5) and found[0] == pytest.approx(found[2], abs=1e-5)
    last = np.cumsum(sizes)[2] - 1  # every symbol in turn as the longest text's last one
    total = 0
    for symbol in range(12):
        changed = tokens.copy()
        changed[last] = symbol
        total += math.exp(model.log_probabilities(weights, layout, model.lay_out(changed, before, sizes))[last])
    assert total == pytest.approx(1, abs=1e-5)


def test_gradients_equal_differences():
    layout, weights, tokens, before, sizes = small_model()
    streams = model.lay_out(tokens, before, sizes, 2)
    learner = model.Learner(weights, layout, rate=0.0)
    learner.learn(streams, window=len(streams.targets))
    loss = lambda: -float(model.log_probabilities(weights, layout, streams).mean(dtype=np.float64))
    for values, gradient in zip(weights.each(), learner.gradient.each(), strict=True):
        for at in np.argsort(-np.abs(gradient).ravel())[:4]:
            kept = values.ravel()[at]
            values.ravel()[at] = kept + 0.01
            above = loss()
            values.ravel()[at] = kept - 0.01
            assert (above - loss()) / 0.02 == pytest.approx(gradient.ravel()[at], rel=0.02, abs=1e-4)
            values.ravel()[at] = kept
