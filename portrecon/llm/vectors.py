"""Near-duplicate embeddings by neighbour descent.

The search starts from vectors that fall on the same side of random planes.
There are as many sets of planes as it takes for two vectors at the threshold
to meet with a fixed chance, whatever the size of the table. All vectors that
meet are compared, and those that are linked, directly or through others, form
groups. Every vector then keeps a short list of near neighbours outside its
group, and comparing the neighbours of each vector with one another finds the
links between groups that are still missing. A sample of vectors held against
all others measures how many links were found; more steps follow while too few
were, and at last a comparison of all vectors. Links are counted within the
groups, each compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.llm.common import read, stored
from portrecon.llm.components import components

THRESHOLD = 0.93
NEIGHBOURS = 8
MISSED = 0.001  # chance that two vectors at the threshold share a side of all planes in no set of planes
BUCKET = 128  # vectors that share a side of all planes, on average
STEPS = 2
MORE_STEPS = 4
RECALL = 0.95
SAMPLE = 500
LINKED = 200  # vectors with links that a sample must hold
FEW = 10  # vectors with fewer links are also measured by themselves
WHOLE = 512  # vectors compared in one piece
BLOCK = 1024


def _unit(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """The vectors of a column of lists of one length, scaled to length 1."""
    lists = batch.column(column)
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def different_vectors(table: DataFrame) -> DataFrame:
    """``space``, ``vec``, the smallest id ``node`` and ``copies`` of each different vector that can have links.

    Vectors are comparable when they have the same label and length. Those that
    are null, zero or hold a null or non-finite number, or have no label, can't be linked.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = table.filter(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    space = F.concat_ws("/", F.size("embedding"), F.col("label").cast("string"))
    return usable.groupBy(space.alias("space"), F.col("embedding").alias("vec")).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"))


def _each(work: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], names: list[str]) -> Callable:
    """Runs ``work`` on each set of vectors and returns what it gives in columns, one batch for each that comes in."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [work(pa.RecordBatch.from_struct_array(members.values)) for members in batch.column(0)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in zip(*found, strict=True)], names)

    return run


def plane_sets(vectors: int, threshold: float) -> tuple[int, int]:
    """How many planes a set has for so many vectors, and how many sets it takes."""
    planes = max(0, int(np.log2(max(1, vectors / BUCKET))))
    meet = (1 - np.arccos(threshold) / np.pi) ** planes
    return planes, 1 if meet == 1 else int(np.ceil(np.log(MISSED) / np.log1p(-meet)))


def _sides(nodes: DataFrame, threshold: float) -> DataFrame:
    """``place`` and ``node``: for each set of planes the vectors that lie on the same sides of all."""
    sizes = nodes.groupBy("space").agg(F.count("*").alias("n")).collect()  # one number per label
    sets = {r.space: plane_sets(r.n, threshold) for r in sizes}

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column(0).to_pylist())
            for space in np.unique(spaces):
                own = batch.filter(pa.array(spaces == space))
                x = _unit(own, 1)
                bits, tables = sets[space]
                for table in range(tables):
                    planes = np.random.default_rng(table).normal(size=(x.shape[1], bits))
                    side = ((x @ planes) > 0) @ (1 << np.arange(bits))
                    yield pa.RecordBatch.from_pydict({
                        "place": pa.array([f"{space}/{table}/{s}" for s in side]), "node": own.column(2)})

    return nodes.select("space", "vec", "node").mapInArrow(place, "place string, node long")


def _sets(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """``members``: sets of vectors such that any two that share a ``place`` are together in one.

    A place with many vectors is dealt into blocks, and every two blocks make a
    set; ``side`` is -1 and 1 for the vectors of either, and 0 in a set of one block.
    """
    n = F.col("n")
    blocks = F.when(n <= WHOLE, 1).otherwise(F.greatest(F.ceil(F.sqrt(n / 16)), F.ceil(n / BLOCK))).cast("long")
    sizes = places.groupBy("place").agg(F.count("*").alias("n")).filter("n > 1").select("place", blocks.alias("blocks"))
    dealt = places.join(sizes, "place").withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.signum(F.col("own") - F.col("other")).cast("int").alias("side")
    return dealt.join(nodes, "node").groupBy("place", F.least("own", "other"), F.greatest("own", "other")).agg(
        F.collect_list(F.struct("node", "vec", "copies", "root", side)).alias("members")).select("members")


def _reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the first row that it is linked with, directly or through others."""
    first = np.arange(len(linked))
    left = linked.any(axis=1)
    for i in np.flatnonzero(left):
        front = np.array([i]) if left[i] else np.empty(0, np.int64)
        while len(front):
            first[front], left[front] = i, False
            front = np.flatnonzero(linked[front].any(axis=0) & left)
    return first


def _compare(places: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """What vectors that share a place have outside their groups: ``u``, ``v``, ``near``, ``linked``.

    Where vectors are linked, directly or through others, the root of each one's
    group is returned with that of the first of them, so no link between two
    groups is lost. Of the others, each vector's three nearest are returned.
    """
    def nearest(own: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ids, root, x = own.column(0).to_numpy(), own.column(3).to_numpy(), _unit(own, 1)
        near = x @ x.T
        near[root[:, None] == root] = -2
        close = near >= threshold
        first = _reached(close)
        linked = np.flatnonzero(first != np.arange(len(ids)))
        near[close] = -2
        count = min(3, len(ids))
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(near, best, 1).ravel()
        real = value > -2
        return (np.concatenate([root[linked], np.repeat(ids, count)[real]]), np.concatenate([root[first[linked]], ids[best.ravel()[real]]]),
                np.concatenate([np.ones(len(linked)), value[real]]), np.arange(len(linked) + real.sum()) < len(linked))

    return _sets(places, nodes).mapInArrow(_each(nearest, ["u", "v", "near", "linked"]), "u long, v long, near double, linked boolean")


def _shortened(found: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each vector's nearest neighbours among those found outside its group."""
    order = Window.partitionBy("u").orderBy(F.desc("near"), "v")
    u, v = (nodes.select(F.col("node").alias(k), F.col("root").alias(f"root_{k}")) for k in "uv")
    outside = found.groupBy("u", "v").agg(F.max("near").alias("near")).join(u, "u").join(v, "v").filter("root_u <> root_v")
    return outside.select("u", "v", "near").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= NEIGHBOURS).drop("_n")


def _grouped(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``nodes`` with ``root``, the smallest node of a group, after joining the groups that ``found`` links."""
    links = found.filter("linked")
    if links.isEmpty():
        return nodes
    joined = components(links.select(F.col("u").alias("a"), F.col("v").alias("b")), "vectors").select(
        F.col("node").alias("root"), F.col("root").alias("_root"))
    return stored(nodes.join(joined, "root", "left").withColumn("root", F.coalesce("_root", "root")).select(nodes.columns), "vectors")


def _group_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``links`` of every vector that has any, counted within its group."""
    def count(own: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ids, copies, side, x = own.column(0).to_numpy(), own.column(2).to_numpy(), own.column(4).to_numpy(), _unit(own, 1)
        near = x @ x.T >= threshold
        near &= (side[:, None] != side) if side.any() else ~np.eye(len(ids), dtype=bool)
        return ids, near @ copies

    places = nodes.select(F.col("root").alias("place"), "node")
    return _sets(places, nodes).mapInArrow(_each(count, ["node", "links"]), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _sampled_links(nodes: DataFrame, share: float, threshold: float) -> DataFrame:
    """``node`` and ``links`` of a share of the vectors, each compared with all of its space."""
    def count(own: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ids, copies, x = own.column(0).to_numpy(), own.column(2).to_numpy(), _unit(own, 1)
        asked = own.column(3).to_numpy(zero_copy_only=False)
        near = (x[asked] @ x[~asked].T >= threshold) & (ids[asked][:, None] != ids[~asked])
        return ids[asked], near @ copies[~asked]

    sizes = nodes.groupBy("space").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = nodes.select("space", "node", "vec", "copies").join(sizes, "space")
    sample = rows.filter(F.pmod(F.xxhash64("node", F.lit(5)), F.lit(10**12)) < 10**12 * share).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn("asked", F.lit(True))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("asked", F.lit(False))
    sets = dealt.unionByName(sample).groupBy("space", "block").agg(F.collect_list(F.struct("node", "vec", "copies", "asked")).alias("members"))
    return sets.select("members").mapInArrow(_each(count, ["node", "links"]), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def measured_recall(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of its links that ``links`` has for a vector, on average over a sample of those that have any.

    Vectors with few links are also averaged by themselves, and the lower figure
    counts. The sample grows until it holds enough vectors with links, or all vectors.
    """
    total, size = nodes.count(), SAMPLE
    while True:
        true = _sampled_links(nodes, size / max(1, total), threshold).filter("links > 0")
        share = F.least("links", F.coalesce("got", F.lit(0))) / F.col("links")
        both = true.join(links.withColumnRenamed("links", "got"), "node", "left").agg(
            F.count("*").alias("n"), F.avg(share).alias("all"), F.avg(F.when(F.col("links") < FEW, share)).alias("few")).first()
        if both["n"] >= LINKED or size >= total:
            return min((x for x in (both["all"], both["few"]) if x is not None), default=1.0)
        size *= 8


def link_vectors(table: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table`` (vec_id, embedding, label).

    Equal vectors are linked with each other and handled as one. Rows that
    can't be linked stand alone. Rows that repeat an id count as vectors of
    their own, and one group's smallest id is kept as often as it occurs.
    """
    nodes = stored(different_vectors(table).withColumn("root", F.col("node")), "vectors")
    found = stored(_compare(_sides(nodes, threshold), nodes, threshold), "vectors")
    nodes, found = _grouped(nodes, found), found.filter("not linked")
    for turn in range(1, STEPS + MORE_STEPS + 1):
        lists = stored(_shortened(found, nodes), "vectors")
        around = lists.select(F.col("u").alias("place"), F.col("v").alias("node")).unionAll(
            lists.select(F.col("v").alias("place"), F.col("u").alias("node"))).unionAll(
            lists.select(F.col("u").alias("place"), F.col("u").alias("node"))).distinct()
        new = stored(_compare(around, nodes, threshold), "vectors")
        nodes, found = _grouped(nodes, new), lists.unionAll(new.filter("not linked").select("u", "v", "near"))
        if turn >= STEPS:
            links = stored(_group_links(nodes, threshold), "vectors")
            if measured_recall(nodes, links, threshold) >= recall:
                break
    else:
        everything = _compare(nodes.select(F.col("space").alias("place"), "node"), nodes, threshold)
        nodes = _grouped(nodes, stored(everything, "vectors"))
        links = stored(_group_links(nodes, threshold), "vectors")

    known = nodes.join(links, "node", "left").select(
        "space", "vec", "root", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    space = F.concat_ws("/", F.size("embedding"), F.col("label").cast("string"))
    rows = table.select("vec_id", "embedding", F.when(F.col("label").isNotNull(), space).alias("space"))
    result = rows.join(known, (rows["space"] == known["space"]) & (rows["embedding"] == known["vec"]), "left")
    group = F.coalesce("root", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         group.alias("component_id"), F.col("vec_id").eqNullSafe(group).alias("kept"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of every vector of the embeddings table, at a cosine of 0.93 or more within a label."""
    return link_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
