"""Whole jobs over tables with NULLs, repeated rows and repeated keys, and documents that have no id."""

import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lodgelake.llm import (
    document_scores,
    encoding,
    exact_top_k,
    hash_forest,
    license_scan,
    near_duplicates,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
    vector_codes,
    whitening,
)


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}


def test_pieces_equal_the_library_s(spark, data_root, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert "" in texts.values()
    found = {r.doc_id: tuple(r)[1:] for r in encoding.document_pieces(spark, f"{data_root}/odd").collect()}
    for i, text in texts.items():
        ids = model.encode(text)
        assert found[i] == (len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)), len(text.encode()))
    assert len(found) == len(texts)


@pytest.mark.parametrize("job", [
    license_scan.document_licenses, packing.packed_documents, substring_dedup.documents_without_passages, near_duplicates.document_groups,
    suffix_dedup.documents_without_strings, quality.document_quality, document_scores.document_likelihoods])
def test_every_document_has_a_result(spark, data_root, texts, job):
    assert {r.doc_id for r in job(spark, f"{data_root}/odd").select("doc_id").collect()} == set(texts)


@pytest.mark.parametrize(("job", "id_col", "one_in"), [
    (exact_top_k.embedding_neighbours, "query_id", 20), (hash_forest.similar_embeddings, "query_id", 50),
    (vector_codes.embedding_codes, "vec_id", 1), (whitening.whitened_embeddings, "vec_id", 1)])
def test_every_usable_vector_takes_part(spark, data_root, job, id_col, one_in):
    usable = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").where("embedding IS NOT NULL")
    assert job(spark, f"{data_root}/odd").select(id_col).distinct().count() == usable.where(F.col("vec_id") % one_in == 0).count()


def test_texts_without_ids_are_told_apart(spark):
    # Made-up texts: of the first kind an earlier document has nearly all, of the second nobody has anything.
    known, new = (" ".join(f"{kind}{i}" for i in range(60)) for kind in "kn")
    many = spark.range(120_000).select(
        F.explode(F.array(*[F.concat(F.lit(f"{t} "), "id") for t in (known, new)])).alias("text")).withColumn("hash", F.hash("text"))
    pairs = many.groupBy("hash").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a LIKE 'k%' AND b LIKE 'n%'").collect()
    assert pairs  # texts of both kinds with the same 32-bit hash
    docs = spark.createDataFrame([(1, known), (None, pairs[0].a), (None, pairs[0].b)], "doc_id long, text string")
    words = {r.n_removed for r in substring_dedup.remove_repeated_passages(docs).where("doc_id IS NULL").collect()}
    assert words == {0, 60}
    kept = [r.kept.decode() for r in suffix_dedup.remove_repeated_strings(docs).where("doc_id IS NULL").collect()]
    assert pairs[0].b in kept
