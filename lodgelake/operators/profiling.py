"""Column profiles computed in a single aggregation pass.

Each profile is one global ``agg`` with a count per column (partial counts
per task, one tiny final merge), then ``unpivot`` turns the single wide row
into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long_form(wide: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn per-column fields named '<field>__<i>' into rows (column_name, fields...)."""
    structs = [
        F.struct(F.lit(name).alias("column_name"),
                 *[F.col(f"{field}__{i}").alias(field) for field in fields])
        for i, name in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, rows, nulls, null_rate) for every column, in column order.

    null_rate is NULL for an empty table.
    """
    names = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(n).isNull()).alias(f"nulls__{i}") for i, n in enumerate(names)]
    wide = df.agg(*aggs)
    wide = wide.select("*", *[F.col("_rows").alias(f"rows__{i}") for i in range(len(names))])
    out = _long_form(wide, names, ["rows", "nulls"])
    return out.select(
        "column_name", "rows", "nulls",
        F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")).alias("null_rate"))


def parse_failures(df: DataFrame, parsed: Mapping[str, Column]) -> DataFrame:
    """(column_name, present, unparseable) for text columns and their parsed forms.

    present counts non-NULL texts; unparseable counts those whose parsed value
    is NULL.
    """
    names = list(parsed)
    aggs = []
    for i, n in enumerate(names):
        aggs.append(F.count(F.col(n)).alias(f"present__{i}"))
        aggs.append(F.count_if(F.col(n).isNotNull() & parsed[n].isNull()).alias(f"unparseable__{i}"))
    return _long_form(df.agg(*aggs), names, ["present", "unparseable"])
