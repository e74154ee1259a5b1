"""Gap-free row numbers in file order, computed in parallel.

A global ``row_number() OVER (ORDER BY file, line)`` would send every row to
one task. Instead the rows of each file are counted first:

1. per (file, block of ``block_rows`` line positions): row count, first and
   last line - a map-side combined aggregate over the two position columns;
2. per file: the same, and the number of rows before the file. A position
   identifies one row, so in a file whose row count equals its line range a
   row's id is ``rows before the file + line - first + 1``. Those rows are
   numbered where they are read, however large the file is: only the file
   table, one row per file, is joined to them;
3. in files with gaps the same is done per block. The rows before each block
   come from two bounded running sums, over the blocks of a chunk and the
   chunks of a file. Only rows of blocks with gaps are shuffled and ranked with
   ``row_number``, at most one block per window partition.

The joined tables are broadcast while their counted rows stay within a bound
and take a sort-merge join otherwise. The numbers depend only on the (file,
line) order, never on how the input is split, so reruns and recomputed
partitions give the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.operators.relational import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast_join
from lodgelake.session import shared_folder

DEFAULT_BLOCK_ROWS = 1 << 20
DEFAULT_CHUNK_BLOCKS = 1 << 10
# Block tables up to this many rows (about 16 MB) are broadcast to the scan.
DEFAULT_MAX_BROADCAST_BLOCKS = 200_000


def _running_before(df: DataFrame, partition: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add `name` = sum of `value` over earlier rows of the same partition."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)))


def _gap_free() -> Column:
    return F.col("_nb_rows") == F.col("_nb_last") - F.col("_nb_first") + F.lit(1)


def block_offsets(blocks: DataFrame, files: DataFrame, chunk_blocks: int = DEFAULT_CHUNK_BLOCKS) -> DataFrame:
    """The blocks of `files` with `_nb_offset`, the rows before each block.

    `files` has the rows before each file under the same name.
    """
    blocks = blocks.join(files.select("_nb_file", F.col("_nb_offset").alias("_nb_before_file")), "_nb_file")
    blocks = blocks.withColumn("_nb_chunk", F.floor(F.col("_nb_block") / F.lit(chunk_blocks)).cast("bigint"))
    in_chunk = _running_before(blocks, ["_nb_file", "_nb_chunk"], "_nb_block", "_nb_rows", "_nb_before_block")

    chunks = blocks.groupBy("_nb_file", "_nb_chunk").agg(F.sum("_nb_rows").alias("_nb_chunk_rows"))
    in_file = _running_before(chunks, ["_nb_file"], "_nb_chunk", "_nb_chunk_rows", "_nb_before_chunk")

    offset = F.col("_nb_before_file") + F.col("_nb_before_chunk") + F.col("_nb_before_block")
    return (in_chunk.join(in_file.drop("_nb_chunk_rows"), ["_nb_file", "_nb_chunk"])
                    .select("_nb_file", "_nb_block", "_nb_first", _gap_free().alias("_nb_dense"),
                            offset.alias("_nb_offset")))


def sequential_ids(
    df: DataFrame,
    line: str,
    file: str | None = None,
    id_col: str = "id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    chunk_blocks: int = DEFAULT_CHUNK_BLOCKS,
    max_broadcast_blocks: int = DEFAULT_MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Add `id_col` = 1 + number of rows before this one in (file, line) order.

    `line` is an integral position and (file, line) identifies a row; `file`
    is an optional string column ordered by binary string comparison, where
    NULL counts as the empty name. Runs small jobs that count the rows of
    files and blocks before the plan is returned.
    """
    file_key: Column = F.coalesce(F.col(file), F.lit("")) if file is not None else F.lit("")
    keyed = df.withColumn("_nb_file", file_key).withColumn(
        "_nb_block", F.floor(F.col(line) / F.lit(block_rows)).cast("bigint"))
    # Materialise both tables once, in the session's shared checkpoint folder:
    # they are counted here and then read without recomputing the scan.
    shared_folder(df.sparkSession)
    blocks = keyed.groupBy("_nb_file", "_nb_block").agg(
        F.count(F.lit(1)).alias("_nb_rows"), F.min(line).alias("_nb_first"), F.max(line).alias("_nb_last")).checkpoint()
    files = blocks.groupBy("_nb_file").agg(
        F.sum("_nb_rows").alias("_nb_rows"), F.min("_nb_first").alias("_nb_first"), F.max("_nb_last").alias("_nb_last"))
    files = _running_before(files, [], "_nb_file", "_nb_rows", "_nb_offset").withColumn("_nb_dense", _gap_free()).checkpoint()
    facts = files.agg(F.count(F.lit(1)).alias("files"), F.count_if("_nb_dense").alias("dense")).first()

    by_line = (F.col("_nb_offset") + F.col(line) - F.col("_nb_first") + F.lit(1)).cast("bigint")
    whole = files.where("_nb_dense").select("_nb_file", "_nb_offset", "_nb_first")
    if facts["dense"] <= DEFAULT_MAX_BROADCAST_ROWS:
        whole = F.broadcast(whole)
    numbered = keyed.join(whole, "_nb_file").select(*df.columns, by_line.alias(id_col))
    if facts["dense"] == facts["files"]:
        return numbered

    table = block_offsets(blocks, files.where("NOT _nb_dense"), chunk_blocks)
    joined = bounded_broadcast_join(keyed, table, ["_nb_file", "_nb_block"], max_rows=max_broadcast_blocks)
    within = Window.partitionBy("_nb_file", "_nb_block").orderBy(F.col(line))
    by_rank = (F.col("_nb_offset") + F.row_number().over(within)).cast("bigint")
    gappy = (joined.where("_nb_dense").select(*df.columns, by_line.alias(id_col))
             .unionByName(joined.where("NOT _nb_dense").select(*df.columns, by_rank.alias(id_col))))
    return numbered.unionByName(gappy) if facts["dense"] else gappy
