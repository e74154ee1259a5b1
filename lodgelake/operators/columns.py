"""Schema checks and projections that run on the driver without a Spark job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MissingColumnsError(KeyError):
    """Raised once with every required column that a table lacks."""

    def __init__(self, missing: Sequence[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} lacks required columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Required names absent from df, compared case-sensitively and untrimmed.

    Spark resolves names case-insensitively by default, so the check reads
    the schema's field names rather than trying to select the columns.
    """
    present = set(df.schema.fieldNames())
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names: Sequence[str], where: str = "input") -> DataFrame:
    """Return df unchanged, or fail once listing every missing column."""
    missing = missing_columns(df, names)
    if missing:
        raise MissingColumnsError(missing, where)
    return df


def column_presence(spark: SparkSession, df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per required name with `present` telling whether df has it."""
    present = set(df.schema.fieldNames())
    schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ])
    return spark.createDataFrame([(n, n in present) for n in names], schema)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly `names`, in that order, after checking they all exist."""
    require_columns(df, names)
    return df.select(*[df[n] for n in names])


def conform(df: DataFrame, schema: T.StructType, where: str = "table") -> DataFrame:
    """Fail unless df has every field of `schema` with the same type; then
    return exactly those fields in schema order."""
    require_columns(df, schema.fieldNames(), where)
    types = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f"{f.name} is {types[f.name].simpleString()}, expected {f.dataType.simpleString()}"
             for f in schema.fields if types[f.name] != f.dataType]
    if wrong:
        raise TypeError(f"{where} has columns of the wrong type: " + "; ".join(wrong))
    return df.select(*[df[f.name] for f in schema.fields])
