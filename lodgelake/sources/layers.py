"""Stored layers that are replaced in one step.

Every write goes to a folder of its own. A small manifest names the folder that
each layer of a store now consists of, so readers see the old rows until the
new ones are complete, and several layers can change at once:

    <store>/_versions/<id>/<layer>/part-*.parquet
    <store>/_manifests/000000000007.json      {"silver": "_versions/<id>/silver", ...}

The manifest with the highest number counts. One that was cut off while it was
written is passed over.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgelake.sources.raw import SourceUnavailableError, read_parquet

# Versions of a layer that stay, the current one included, so that running reads of an older one can end.
KEPT_VERSIONS = 3
# What this process has written, by store and layer, the oldest first: only this is ever removed.
_written: dict[tuple[str, str], list[str]] = defaultdict(list)


class LayerPath(str):
    """Where a layer of a store lies. A plain path is a store with one layer."""

    store: str
    name: str

    def __new__(cls, store: str, name: str):
        path = super().__new__(cls, f"{store.rstrip('/')}/{name}")
        path.store, path.name = store.rstrip("/"), name
        return path


def _place(path: str) -> tuple[str, str]:
    return (path.store, path.name) if isinstance(path, LayerPath) else (path.rstrip("/"), "rows")


def _files(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as it knows it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _manifest(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """The highest manifest number so far, and the folder of each layer."""
    files, folder = _files(spark, f"{store}/_manifests")
    if not files.exists(folder):
        return 0, {}
    names = sorted((f.getPath().getName() for f in files.listStatus(folder)), reverse=True)
    for name in names:
        stream = files.open(_files(spark, f"{store}/_manifests/{name}")[1])
        try:
            return int(names[0].split(".")[0]), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            continue
        finally:
            stream.close()
    return int(names[0].split(".")[0]) if names else 0, {}


def keep_latest(spark: SparkSession, store: str, name: str, *new: str) -> None:
    """Note what was newly written for a layer, and remove all but the last KEPT_VERSIONS that this process wrote."""
    written = _written[store, name]
    written += [folder for folder in new if folder not in written]
    for old in written[:-KEPT_VERSIONS]:
        files, at = _files(spark, old)
        files.delete(at, True)
        written.remove(old)


def write_version(df: DataFrame, path: str) -> tuple[str, int]:
    """Store df beside the current version of a layer; its folder within the store, and its rows."""
    store, name = _place(path)
    folder, seen = f"_versions/{uuid.uuid4().hex}", Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{store}/{folder}/{name}")
    _written[store, name].append(f"{store}/{folder}")
    return f"{folder}/{name}", int(seen.get["rows"])


def switch_layers(spark: SparkSession, versions: dict[str, str]) -> None:
    """Make the given versions the current ones, all layers of a store in one step."""
    by_store: dict[str, dict[str, str]] = defaultdict(dict)
    for path, version in versions.items():
        store, name = _place(path)
        by_store[store][name] = version
    for store, changed in by_store.items():
        while True:
            number, current = _manifest(spark, store)
            target = f"{store}/_manifests/{number + 1:012d}.json"
            files, at = _files(spark, target)
            try:
                stream = files.create(at, False)
            except Py4JJavaError:
                if files.exists(at):  # another writer was faster: go on from what it wrote
                    continue
                raise
            stream.write(bytearray(json.dumps(current | changed), "utf-8"))
            stream.close()
            break
        keep_latest(spark, store, "_manifests", target)
        for name in changed:
            keep_latest(spark, store, name)


def discard_versions(spark: SparkSession, versions: dict[str, str]) -> None:
    """Remove versions that this process has written and that never became current."""
    for path, version in versions.items():
        store, name = _place(path)
        folder = f"{store}/{version.removesuffix('/' + name)}"
        if folder in _written[store, name]:
            files, at = _files(spark, folder)
            files.delete(at, True)
            _written[store, name].remove(folder)


def write_layer(df: DataFrame, path: str) -> int:
    """Replace the layer at `path` with df and return the rows written.

    The rows are written once. Until that is complete the old layer stays
    readable, and so it does when the write fails or the process is lost. A
    layer may be built from itself.
    """
    version, rows = write_version(df, path)
    switch_layers(df.sparkSession, {path: version})
    return rows


def read_layer(spark: SparkSession, path: str, versions: dict[str, str] | None = None) -> DataFrame:
    """A stored layer as written: same columns, types and values.

    `versions` are read instead of the current ones where they name the layer.
    A folder that was not written here is read with all the folders in it, such
    as a stream's, which has one for each batch.
    """
    store, name = _place(path)
    version = (versions or {}).get(path) or _manifest(spark, store)[1].get(name)
    return read_parquet(spark, f"{store}/{version}") if version else read_parquet(spark, path, recursiveFileLookup=True)


def layer_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a readable layer."""
    try:
        read_layer(spark, path)
        return True
    except SourceUnavailableError:
        return False


def write_keyed_layer(df: DataFrame, path: str, keys: Sequence[str], ranges: int = 16) -> int:
    """Write df sorted by `keys` as up to `ranges` files, each with a key range of its own.

    Every file's min/max statistics are tight, so a filter on the leading key
    (or on all keys) skips the files of other keys at the scan.
    """
    cols = [F.col(k).asc_nulls_first() for k in keys]
    return write_layer(df.repartitionByRange(ranges, *cols).sortWithinPartitions(*cols), path)
