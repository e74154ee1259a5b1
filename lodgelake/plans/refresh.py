"""The full refresh: raw export -> bronze -> silver -> gold [-> serving database].

Each stage reads the layer stored by the stage before it, so any stage can
be restarted on its own, and every layer is replaced in full. Readers are
switched to all layers of a run at once, when the last one is complete. Reading
the stored layer back also cuts the lineage between stages: a lost executor
recomputes from the last stored layer, never from the raw export.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodgelake.functions.room_types import DEFAULT_SEED
from lodgelake.operators.columns import conform
from lodgelake.plans.gold import (
    availability_from_measures,
    gold_cost_benefit_from_tables,
    gold_reviews,
    listing_measures,
    price_from_measures,
)
from lodgelake.plans.quality import gate_verdict, quality_gate, silver_null_profile
from lodgelake.plans.schema import (
    GOLD_AVAILABILITY,
    GOLD_COST_BENEFIT,
    GOLD_PRICE,
    GOLD_REVIEWS,
    GOLD_SCHEMAS,
    GOLD_TABLES,
)
from lodgelake.plans.silver import silver_listings
from lodgelake.session import shared_folder
from lodgelake.sources.jdbc import publish_tables
from lodgelake.sources.layers import (
    LayerPath,
    discard_versions,
    read_layer,
    switch_layers,
    write_layer,
    write_version,
)
from lodgelake.sources.raw import scan_listings_table

STAGES = ("bronze", "silver", "gold", "publish")

REPORT_SCHEMA = T.StructType([T.StructField("layer", T.StringType(), False),
                              T.StructField("rows", T.LongType(), False)])


@dataclass(frozen=True)
class Lake:
    """Locations of the stored layers below one root folder."""

    root: str

    @property
    def bronze(self) -> LayerPath:
        return LayerPath(self.root, "bronze")

    @property
    def silver(self) -> LayerPath:
        return LayerPath(self.root, "silver")

    def gold(self, table: str) -> LayerPath:
        return LayerPath(self.root, f"gold/{table}")

    def layer(self, name: str) -> LayerPath:
        return {"bronze": self.bronze, "silver": self.silver}.get(name) or self.gold(name)


class Run:
    """The layers that one run writes. Others see them from `switch` on; the run itself reads them at once."""

    def __init__(self, spark: SparkSession, lake: Lake, on_layer: Callable[[str, int], None] | None = None):
        self.spark, self.lake, self.on_layer = spark, lake, on_layer
        self.versions: dict[str, str] = {}
        self.report: list[tuple[str, int]] = []

    def write(self, name: str, df: DataFrame) -> None:
        version, rows = write_version(df, self.lake.layer(name))
        self.versions[self.lake.layer(name)] = version
        self.report.append((name, rows))
        if self.on_layer is not None:
            self.on_layer(name, rows)

    def read(self, name: str) -> DataFrame:
        return read_layer(self.spark, self.lake.layer(name), self.versions)

    def switch(self) -> None:
        switch_layers(self.spark, self.versions)
        self.versions = {}

    def __enter__(self) -> Run:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            self.switch()
        else:
            discard_versions(self.spark, self.versions)


def write_gold(df: DataFrame, lake: Lake, table: str) -> int:
    """Write a gold table after checking it has exactly the agreed schema."""
    return write_layer(conform(df, GOLD_SCHEMAS[table], table), lake.gold(table))


def build_silver(run: Run, seed: int = DEFAULT_SEED) -> None:
    run.write("silver", silver_listings(run.read("bronze"), seed))


def build_gold(run: Run) -> None:
    """The four gold tables from stored silver, each with exactly the agreed schema.

    Price and availability come from one per-group measures table (one
    histogram pass over silver, checkpointed: it has one row per group); the
    ranking joins the stored price and availability tables.
    """
    silver = run.read("silver")
    shared_folder(run.spark)
    measures = listing_measures(silver).checkpoint(eager=True)
    write = lambda table, df: run.write(table, conform(df, GOLD_SCHEMAS[table], table))
    write(GOLD_PRICE, price_from_measures(measures))
    write(GOLD_AVAILABILITY, availability_from_measures(measures))
    write(GOLD_REVIEWS, gold_reviews(silver))
    write(GOLD_COST_BENEFIT, gold_cost_benefit_from_tables(run.read(GOLD_PRICE), run.read(GOLD_AVAILABILITY)))


def refresh(
    spark: SparkSession,
    source: str,
    lake: Lake,
    stages: Sequence[str] = ("bronze", "silver", "gold"),
    url: str | None = None,
    properties: dict[str, str] | None = None,
    seed: int = DEFAULT_SEED,
    scan: Callable[[SparkSession, str], DataFrame] = scan_listings_table,
    stage_by_stage: bool = False,
    on_layer: Callable[[str, int], None] | None = None,
) -> DataFrame:
    """Run `stages` in order and report (layer, rows) for every layer written.

    A stage that is not run is taken from the stored layer, so
    stages=("gold",) rebuilds gold from stored silver without reading the
    raw export. The run stops at the first stage that fails, and then all
    layers stay as they were. With `stage_by_stage` each finished stage is
    kept, so that a later run can begin at the one that failed. `on_layer` is
    told of every layer and its rows before the run goes on, and may stop it by
    raising an error. `publish` runs only when a database `url` is given.
    """
    unknown = [s for s in stages if s not in STAGES]
    if unknown:
        raise ValueError(f"unknown stages {unknown}; choose from {STAGES}")
    with Run(spark, lake, on_layer) as run:
        if "bronze" in stages:
            run.write("bronze", scan(spark, source))
        if "silver" in stages:
            if stage_by_stage:
                run.switch()
            build_silver(run, seed)
        if "gold" in stages:
            if stage_by_stage:
                run.switch()
            build_gold(run)
    if "publish" in stages and url is not None:
        publish_tables(spark, {t: lake.gold(t) for t in GOLD_TABLES}, url, properties)
    return spark.createDataFrame(run.report, REPORT_SCHEMA)


def quality_gated_refresh(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    lake: Lake,
    seed: int = DEFAULT_SEED,
    scan: Callable[[SparkSession, str], DataFrame] = scan_listings_table,
) -> DataFrame:
    """Bronze and silver, then gold only when silver passes the quality gate.

    Returns one row: promoted, and the failing columns sorted. When the gate
    fails, the stored gold tables are left as they were.
    """
    with Run(spark, lake) as run:
        run.write("bronze", scan(spark, source))
        build_silver(run, seed)
        promoted, failed = gate_verdict(quality_gate(silver_null_profile(run.read("silver")), rules))
        if promoted:
            build_gold(run)
    schema = T.StructType([T.StructField("promoted", T.BooleanType(), False),
                           T.StructField("failed_columns", T.ArrayType(T.StringType(), False), False)])
    return spark.createDataFrame([(promoted, failed)], schema)


def stored_layer_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """(layer, rows) counted from the stored layers: bronze, silver and gold."""
    parts = None
    for name in ("bronze", "silver", *GOLD_TABLES):
        counted = read_layer(spark, lake.layer(name)).groupBy().count().selectExpr(
            f"'{name}' AS layer", "count AS rows")
        parts = counted if parts is None else parts.unionByName(counted)
    return parts


def stored_gold_schemas(spark: SparkSession, lake: Lake) -> DataFrame:
    """(table_name, position, column_name, data_type) of every stored gold table."""
    rows = []
    for table in GOLD_TABLES:
        for i, f in enumerate(read_layer(spark, lake.gold(table)).schema.fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString()))
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False)])
    return spark.createDataFrame(rows, schema)
