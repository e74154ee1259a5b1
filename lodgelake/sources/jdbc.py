"""Publishing stored gold tables to a serving database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodgelake.sources.layers import read_layer
from lodgelake.sources.raw import SourceUnavailableError


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    url: str,
    properties: Mapping[str, str] | None = None,
    truncate: bool = False,
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> DataFrame:
    """Replace each database table `name` with the layer stored at `tables[name]`.

    Every dataset is opened before any table is touched, so a missing gold
    table stops the publish with an error naming it and nothing is replaced.
    `truncate` keeps the database table (and indexes the serving team made on
    it) and only replaces its rows. Writes use at most `num_partitions`
    parallel connections. Returns (table_name, rows) with the rows the
    database holds after publishing.
    """
    opened: dict[str, DataFrame] = {}
    missing = []
    for name, path in tables.items():
        try:
            opened[name] = read_layer(spark, path)
        except SourceUnavailableError:
            missing.append(f"{name} ({path})")
    if missing:
        raise SourceUnavailableError("gold tables missing, nothing published: " + ", ".join(missing))

    props = dict(properties or {})
    props.update({"batchsize": str(batch_size), "numPartitions": str(num_partitions),
                  "truncate": "true" if truncate else "false"})
    counts = []
    for name, df in opened.items():
        df.write.jdbc(url, name, mode="overwrite", properties=props)
        counts.append((name, spark.read.jdbc(url, name, properties=props).count()))
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)


def serving_index_statements(catalog: str, tables: Mapping[str, tuple[str, ...]]) -> list[str]:
    """CREATE INDEX statements for a JDBC table catalog registered in the session.

    With ``spark.sql.catalog.<catalog>`` set to Spark's JDBCTableCatalog for
    the serving database, running these through ``spark.sql`` makes lookups
    by neighbourhood, or neighbourhood and room type, cheap on the served
    tables.
    """
    out = []
    for table, keys in tables.items():
        name = f"idx_{table}_{'_'.join(keys)}"
        out.append(f"CREATE INDEX IF NOT EXISTS {name} ON {catalog}.{table} ({', '.join(keys)})")
    return out
