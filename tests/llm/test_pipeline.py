"""The corpus pipeline as a whole, on documents made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, _row int, score string"


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    syllables = ["an", "the", "ing", "er", "on", "st", "re", "ly", "ou", "ti"]
    words = ["".join(random.choice(syllables, random.integers(1, 5))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts, junk of one repeated word, copies, a shared passage, repeated and missing ids, NULL and empty texts."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = prose(999, 30)
    texts = {i: prose(i, 120) for i in range(60)} | {100 + i: f"win{i}!! " * 80 for i in range(40)}
    texts |= {70: texts[5], 71: texts[6] + " End", 72: f"{prose(72, 80)} {shared}", 73: f"{shared} {prose(73, 80)}", 74: None, 75: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), f"own {i}", i, "mine") for i, t in texts.items()]
    rows += [rows[8], (9, prose(500, 100), "en", None, 1, "own 9b", -9, None), (None, prose(501, 100), None, "s1", 1, "none", None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in texts if i < 50 or 100 <= i < 130]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, shared


def test_stages_keep_what_they_should(spark, corpus):
    folder, rows, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = {r[5]: r for r in rows}
    good, unlike, cut = [], [], []
    for kept, (_, stage) in zip((good, unlike, cut), corpus_pipeline.STAGES, strict=False):
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        kept += docs.collect()
        assert all(tuple(r)[5:] == columns[r.kept][5:] and r.source == columns[r.kept][3] for r in kept)
    ids = [r.doc_id for r in good]
    assert set(range(60)) <= set(ids) and not [i for i in ids if i is not None and i >= 100]
    ids = [r.doc_id for r in unlike]
    assert ids.count(8) == 1 and ids.count(9) == 2 and None in ids and 70 not in ids and 71 not in ids and {72, 73} <= set(ids)
    texts = {r.kept: r.text for r in cut}
    assert shared in texts["own 72"] and shared[10:-10] not in texts["own 73"] and texts["own 9b"] == columns["own 9b"][1]
    assert all(r.n_chars == len(r.text) for r in cut)


def test_packed_sequences_hold_the_texts_that_stay(spark, corpus):
    folder, _, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.sum("length")).first()[0] == expected
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
