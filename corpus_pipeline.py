"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept: documents of low quality
go, one document of each group of near-duplicates stays, strings that an
earlier document has too are cut out, and the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.near_duplicates import near_duplicates
from lodgelake.llm.packing import pack_documents
from lodgelake.llm.quality import score_quality, trained_weights
from lodgelake.llm.suffix_dedup import remove_repeated_strings, whole_characters
from lodgelake.operators.relational import bounded_broadcast_join
from lodgelake.session import new_run_folder

LEAST_QUALITY = 0.3


def whole() -> Column:
    """A document in one column, so that no name of its columns can clash with what a stage adds."""
    return F.struct("*").alias("document")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores at least LEAST_QUALITY; the labels lie beside the documents."""
    weights = trained_weights(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs.select(whole(), "text"), weights).where(F.col("score") >= LEAST_QUALITY).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a near-duplicate, and the one with the smallest id of every group.

    Two documents are near-duplicates when their five-word n-grams are 80 percent the same.
    Every row is a document of its own, also when rows share an id: of equal
    ids in a group one row stays, and a missing id ranks after every real one.
    """
    folder = new_run_folder(spark, "rows")
    docs.select(whole(), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicates(rows.select("row", "document.text"), id_col="row").select(F.col("doc_id").alias("row"), "component_id").checkpoint()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "document.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(rank)["row"].alias("row"))
    others = groups.join(first, "row", "left_anti").select("row")
    return bounded_broadcast_join(rows, others, "row", "left_anti").select("document.*")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes or more that an earlier one has; `n_chars` follows the text."""
    kept = remove_repeated_strings(docs.select(whole(), "doc_id", "text")).select("document", whole_characters("kept").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their place in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result; what each earlier one keeps is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *earlier, (_, last) = STAGES
    for _, stage in earlier:
        folder = new_run_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return last(spark, docs, sf_dir)
