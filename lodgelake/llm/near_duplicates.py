"""Groups of near-duplicate texts: a Jaccard join of word n-gram sets with prefix trees.

Every text is the set of its n-grams' hashes in one global order. Two sets that
are similar enough differ in so few n-grams that, when the order is cut into a
few more stretches than that, they agree on a whole stretch. Texts that share
a stretch are brought together, each group's sets are stored in a prefix tree,
and a set is compared with a whole subtree at once until too little is left to
reach the threshold. Large groups are split; what stays unlinked there is
compared with the rest of its group block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelake.llm.components import connected_components
from lodgelake.llm.text import Block, RollingHash, blocks, keyed_texts, lower_ascii, mix, original_id, words
from lodgelake.operators.relational import bounded_broadcast_join
from lodgelake.session import shared_folder

# Sets of one group, and n-grams in them, that a task compares at once; larger groups are split, with some sets common to all parts.
GROUP_SETS = 1000
GROUP_GRAMS = 4_000_000
GUIDE_SETS = 48
CLASS_GROWTH = 1.25
# One text in so many is searched for n-grams that many texts share.
SAMPLED_ONE_IN = 8
MAX_FREQUENT = 1_000_000


def shingle_sets(block: Block, n: int) -> Iterator[np.ndarray]:
    """For each document of a block, its distinct n-grams as sorted hashes.

    A document with fewer than n words has all of them as its only n-gram, one without words has none.
    """
    found = words(block, lower_ascii(block.data))
    rolling = RollingHash(found.hashes)
    grams = mix(rolling.windows(n))
    for start, end in zip(found.doc_starts.tolist(), found.doc_ends.tolist(), strict=True):
        if end - start >= n:
            yield np.unique(grams[start:end - n + 1])
        else:
            yield mix(rolling.ranges(np.array([start]), np.array([end]))) if end > start else grams[:0]


def set_key(grams: np.ndarray) -> int:
    """A number that names a set: equal sets have the same."""
    return int((mix(grams ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(grams))).view(np.int64))


def stretch_keys(grams: np.ndarray, min_percent: int, frequent: np.ndarray) -> np.ndarray:
    """Hashes of the stretches on one of which any set similar enough agrees.

    Many unlike texts share the `frequent` n-grams (sorted), so those are left
    out, unless the rest of a set fills too few stretches to be sure of one.
    """
    at = np.minimum(np.searchsorted(frequent, grams), max(len(frequent) - 1, 0))
    rare = grams[frequent[at] != grams] if len(frequent) else grams
    keys = []
    for number, parts, differ in _classes(len(grams), min_percent):
        found, filled = _stretches(rare, parts, 2 * number)
        keys.append(found[filled])
        if filled.sum() <= differ:
            found, filled = _stretches(grams, parts, 2 * number + 1)
            keys.append(found if filled.sum() <= differ else found[filled])
    return np.concatenate(keys) if keys else grams[:0]


def _classes(size: int, min_percent: int) -> Iterator[tuple[int, int, int]]:
    """The size classes a set takes part in: number, stretches, and in how many n-grams a similar set may differ.

    A set takes part in each class in which a similar set at least as large may
    lie. In a class where similar sets differ by at most d n-grams, the order is
    cut into more than d stretches.
    """
    for number in count():
        low, high = largest_size(number - 1) + 1, largest_size(number)
        if low * min_percent > size * 100:
            break
        most = 2 * high * (100 - min_percent) // (100 + min_percent)
        if high < size or not most:
            continue
        other = min(high, size * 100 // min_percent)
        yield number, most + most // 10 + 3, (size + other) * (100 - min_percent) // (100 + min_percent)


def _stretches(grams: np.ndarray, parts: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each of the equal stretches that the global order is cut into, and which of them hold n-grams."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x3C3C3C3C)), dtype=np.uint64)]
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
    cuts = np.r_[0, np.searchsorted(grams, edges), len(grams)]
    place = np.arange(parts, dtype=np.uint64) + np.uint64(salt << 40)
    return mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(place)), cuts[1:] > cuts[:-1]


def largest_size(number: int) -> int:
    """The largest set size of a class; the first class has number 0."""
    return int(CLASS_GROWTH ** (number + 1)) + number if number >= 0 else 0


class Node:
    """A subtree of sets: the n-grams on the way to it, and the sizes of the sets below."""

    __slots__ = ("children", "edge", "largest", "only", "sets", "smallest")

    def __init__(self, edge: np.ndarray, size: int, only: int | None):
        self.edge, self.smallest, self.largest, self.only = edge, size, size, only
        self.children: dict[int, Node] = {}
        self.sets: list[int] = []


class PrefixTree:
    """Sets in global order, and which of them are linked so far."""

    def __init__(self, min_percent: int):
        self.percent, self.root, self.sets, self.parent = min_percent, Node(np.zeros(0, np.uint64), 0, None), [], []

    def group_of(self, number: int) -> int:
        while self.parent[number] != number:
            self.parent[number] = self.parent[self.parent[number]]
            number = self.parent[number]
        return number

    def add(self, grams: np.ndarray) -> int:
        """Link a set to the similar ones already here, then store it."""
        number = len(self.sets)
        self.sets.append(grams)
        self.parent.append(number)
        self._link(grams, number)
        self._insert(grams, number)
        return number

    def _link(self, grams: np.ndarray, number: int) -> None:
        size, todo = len(grams), [(node, 0, 0, 0) for node in self.root.children.values()]
        while todo:
            node, place, depth, common = todo.pop()
            if node.only is not None and self.group_of(node.only) == self.group_of(number):
                continue
            if node.largest * 100 < size * self.percent or size * 100 < node.smallest * self.percent:
                continue
            at = np.searchsorted(grams, node.edge)
            common += int((grams[np.minimum(at, size - 1)] == node.edge).sum())
            depth += len(node.edge)
            place = int(at[-1]) + int(at[-1] < size and grams[at[-1]] == node.edge[-1])
            if node.sets and common * 100 >= self.percent * (size + depth - common):
                for other in node.sets:
                    self.parent[self.group_of(other)] = self.group_of(number)
            best = common + min(size - place, node.largest - depth)
            if best * (100 + self.percent) >= self.percent * (size + max(node.smallest, depth)):
                todo += [(child, place, depth, common) for child in node.children.values()]

    def _insert(self, grams: np.ndarray, number: int) -> None:
        node, depth, size = self.root, 0, len(grams)
        while True:
            node.smallest, node.largest = min(node.smallest, size), max(node.largest, size)
            if depth == size:
                node.sets.append(number)
                return
            child = node.children.get(int(grams[depth]))
            if child is None:
                node.children[int(grams[depth])] = new = Node(grams[depth:], size, number)
                new.sets.append(number)
                return
            rest = grams[depth:depth + len(child.edge)]
            differ = np.flatnonzero(child.edge[:len(rest)] != rest)
            same = int(differ[0]) if len(differ) else len(rest)
            if same < len(child.edge):
                upper = Node(child.edge[:same], size, None)
                upper.smallest, upper.largest = child.smallest, child.largest
                child.edge = child.edge[same:]
                upper.children[int(child.edge[0])] = child
                node.children[int(upper.edge[0])] = child = upper
            child.only = None
            node, depth = child, depth + same


def _links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar within each group and part; `sets` has group, part, set_key, grams."""
    def join(table: pa.Table) -> pa.Table:
        tree, keys = PrefixTree(min_percent), table.column("set_key").to_pylist()
        for grams in table.column("grams"):
            tree.add(np.frombuffer(grams.as_buffer(), np.uint64))
        linked = [(key, keys[tree.group_of(i)]) for i, key in enumerate(keys) if tree.group_of(i) != i]
        return pa.table({"a": pa.array([x[0] for x in linked], pa.int64()), "b": pa.array([x[1] for x in linked], pa.int64())})

    return sets.groupBy("group", "part").applyInArrow(join, "a long, b long")


def similar_sets(asking: list[np.ndarray], others: list[np.ndarray], min_percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (asking, other) that connect every asking set with all others similar to it."""
    order = np.argsort([len(g) for g in others], kind="stable")
    sizes = np.array([len(others[i]) for i in order], np.int64)
    starts = np.r_[0, np.cumsum(sizes)]
    grams, places = np.unique(np.concatenate([others[i] for i in order]), return_inverse=True)
    marked, piece = np.zeros(len(grams), np.int32), np.arange(len(others))
    for number, own in enumerate(asking):
        low, high = np.searchsorted(sizes * 100, len(own) * min_percent), np.searchsorted(sizes * min_percent, len(own) * 100, "right")
        if low >= high:
            continue
        at = np.searchsorted(grams, own)
        at = at[grams[np.minimum(at, len(grams) - 1)] == own]
        marked[at] = 1
        common = np.add.reduceat(marked[places[starts[low]:starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
        marked[at] = 0
        similar = common * 100 >= min_percent * (len(own) + sizes[low:high] - common)
        # Others that an earlier pair connects need one link together.
        found = np.unique(piece[low:high][similar])
        yield from ((number, int(order[i])) for i in found)
        if len(found) > 1:
            piece[np.isin(piece, found)] = found[0]


def _stray_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between the sets that are `asking` and the others of each group and part."""
    def join(table: pa.Table) -> pa.Table:
        asking, keys = table.column("asking").to_numpy(), table.column("set_key").to_numpy()
        grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in table.column("grams")]
        left, right = np.flatnonzero(asking), np.flatnonzero(~asking)
        pairs = similar_sets([grams[i] for i in left], [grams[i] for i in right], min_percent) if len(right) else ()
        a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[left[a]], "b": keys[right[b]]})

    return sets.groupBy("group", "part").applyInArrow(join, "a long, b long")


def _n_blocks() -> Column:
    """How many blocks of bounded size the sets of a group fill."""
    return F.ceil(F.greatest(F.count("*") / GROUP_SETS, F.sum("size") / GROUP_GRAMS)).cast("int")


def frequent_grams(texts: DataFrame, n: int) -> np.ndarray:
    """N-grams that different texts of a sample share, the most frequent MAX_FREQUENT at most, sorted.

    They only save comparisons; which ones are found never changes a result.
    """
    def grams(batches):
        for block in blocks(batches):
            sets = list(shingle_sets(block, n))
            keys = block.rows.column("text_key").take(pa.array(np.repeat(np.arange(len(sets)), list(map(len, sets)))))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), keys], ["gram", "text_key"])

    few = texts.where(F.abs(F.xxhash64("text_key")) % SAMPLED_ONE_IN == 0)
    shared = (few.mapInArrow(grams, "gram long, text_key long").groupBy("gram")
              .agg(F.count("*").alias("n"), F.min("text_key").alias("first"), F.max("text_key").alias("last"))
              .where("first != last").orderBy(F.desc("n"), "gram").limit(MAX_FREQUENT).select("gram"))
    return np.sort(shared.toArrow().column(0).to_numpy().view(np.uint64))


def _set_links(texts: DataFrame, sets: DataFrame, n: int, min_percent: int) -> DataFrame:
    """Links between different sets that are similar enough, sufficient to connect all that are."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_grams(texts, n))

    def keys(batches):
        for block in blocks(batches):
            own = {set_key(g): g for g in shingle_sets(block, n) if len(g)}
            found = [stretch_keys(g, min_percent, frequent.value) for g in own.values()]
            if found:
                names = np.repeat(np.array(list(own), np.int64), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(names)], ["stretch", "set_key"])

    same = Window.partitionBy("stretch")
    shared = (texts.select("text").mapInArrow(keys, "stretch long, set_key long")
              .select("set_key", F.min("set_key").over(same).alias("first"), F.max("set_key").over(same).alias("last"))
              .where("first != last").select("set_key", "first").distinct())
    groups = connected_components(shared, "set_key", "first").withColumnsRenamed({"node": "set_key", "component": "group"}).checkpoint()
    one = sets.groupBy("set_key").agg(F.min(F.struct("row_id", "text_key")).alias("row"), F.min("n_shingles").alias("size"))
    members = groups.join(one, "set_key").checkpoint()
    parts = members.groupBy("group").agg(_n_blocks().alias("parts"))
    members = members.join(parts, "group").select("row.*", "set_key", "size", "group", "parts").checkpoint()

    def read(batches):
        for block in blocks(batches):
            grams = list(shingle_sets(block, n))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("group"), block.rows.column("parts"), pa.array([set_key(g) for g in grams], pa.int64()),
                 pa.array([g.tobytes() for g in grams], pa.binary())], ["group", "parts", "set_key", "grams"])

    def with_grams(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select("row_id", "text_key", "group", "parts")
        found = bounded_broadcast_join(texts, wanted, ["row_id", "text_key"]).mapInArrow(
            read, "group long, parts int, set_key long, grams binary")
        return found.dropDuplicates(["set_key"])  # repeated rows have the same keys

    # Sets that guide a split group are in all of its parts, so that parts that belong together connect.
    spread = F.abs(F.xxhash64("set_key"))
    own_part = (spread % F.col("parts")).cast("int")
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    guides = (F.col("parts") > 1) & (F.shiftright(spread, 20) % (F.col("parts") * GROUP_SETS) < GUIDE_SETS)
    placed = with_grams(members).withColumn("part", F.explode(F.when(guides, every_part).otherwise(F.array(own_part))))
    links = _links(placed, min_percent).checkpoint()
    split = members.where("parts > 1")
    if split.isEmpty():
        return links
    # Similar sets may still lie in different parts: all but the largest connected piece meet every set of the group.
    pieces = connected_components(links, "a", "b").withColumnsRenamed({"node": "set_key"})
    pieces = split.join(pieces, "set_key", "left").withColumn("piece", F.coalesce("component", "set_key"))
    sizes = pieces.groupBy("group", "piece").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("n", "piece"))["piece"].alias("largest"))
    strays = pieces.join(largest, "group").where("piece != largest").select("group", "set_key", "size").checkpoint()
    if strays.isEmpty():
        return links
    # A task has one block of strays and one of all sets. A stray is among the latter only for its own and later blocks of strays.
    stray_parts = strays.groupBy("group").agg(_n_blocks().alias("stray_parts"))
    again = bounded_broadcast_join(with_grams(split), stray_parts, "group")
    again = again.join(strays.select("set_key", F.lit(True).alias("stray")), "set_key", "left")
    own_block = F.when(F.col("stray"), (spread % F.col("stray_parts")).cast("int"))
    asked = F.transform(F.sequence(F.coalesce(own_block, F.lit(0)), F.col("stray_parts") - 1),
                        lambda block: F.struct((block.cast("long") * F.col("parts") + own_part).alias("part"), F.lit(False).alias("asking")))
    asks = F.transform(every_part, lambda part: F.struct((own_block.cast("long") * F.col("parts") + part).alias("part"), F.lit(True).alias("asking")))
    cells = F.explode(F.when(F.col("stray"), F.concat(asked, asks)).otherwise(asked)).alias("cell")
    again = again.select("group", "set_key", "grams", cells).select("group", "set_key", "grams", "cell.*")
    return links.unionByName(_stray_links(again, min_percent)).checkpoint()


def near_duplicates(docs: DataFrame, n: int = 5, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked when their sets of distinct word n-grams have a
    Jaccard similarity of at least `min_percent` percent; a document with fewer
    words has one n-gram, all of them. `component_id` is the smallest id that
    links reach, the document's own included. Words are separated by white
    space and compared with A to Z in lower case.

    NULL texts and texts without words have no n-grams and link to nothing.
    Repeated rows keep a row each. Documents without an id keep a NULL id, and
    a NULL component unless they link to one with an id. Other columns are not
    read.
    """
    shared_folder(docs.sparkSession)
    texts = keyed_texts(docs, id_col, text_col)

    def measure(batches):
        for block in blocks(batches):
            grams = list(shingle_sets(block, n))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("row_id"), block.rows.column("text_key"),
                 pa.array([set_key(g) if len(g) else None for g in grams], pa.int64()), pa.array(map(len, grams), pa.int64())],
                ["row_id", "text_key", "set_key", "n_shingles"])

    rows = texts.mapInArrow(measure, "row_id long, text_key long, set_key long, n_shingles long").checkpoint()
    sets = rows.where("set_key IS NOT NULL")
    pieces = connected_components(_set_links(texts, sets, n, min_percent), "a", "b").withColumnsRenamed({"node": "set_key"})
    ids = sets.groupBy("set_key").agg(F.min("row_id").alias("first_id")).join(pieces, "set_key", "left")
    ids = ids.withColumn("piece", F.coalesce("component", "set_key"))
    first = ids.groupBy("piece").agg(F.min("first_id").alias("component_id"))
    named = ids.join(first, "piece").select("set_key", "component_id")
    own = F.coalesce("component_id", "row_id")
    return (rows.join(named, "set_key", "left").withColumn("component_id", own)
            .select(original_id().alias("doc_id"), "n_shingles", original_id("component_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 90 percent over three-word n-grams."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), n=3, min_percent=90)
