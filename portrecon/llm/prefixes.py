"""The tree of common beginnings of conversations, with what sharing them saves.

Conversations are dealt into ranges of their turns, so that those with the same
beginning are neighbours. Each range becomes a matrix of turn numbers, a row a
conversation, padded where one ends. Sorted, a node of the tree starts wherever a
row differs from the one above in any column so far, and sums over such runs
give the figures of every depth. Only the nodes on a range's first and last row
can go on in its neighbours; they are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portrecon.llm.common import stored

WIDTH = 16  # columns of a matrix; longer conversations go on in the next one, where they still tie
RANGE_TURNS = 1_000_000  # turns and conversations that a task holds
IDS = 50_000  # conversation ids in one row, where a list is put together from several ranges
DIGEST = 16
NO_ENDS = sha256(b"").hexdigest()

_FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *((f, pa.int64()) for f in _FIGURES),
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
    # What only the first and last row of a range have: their turns, and the ends of nodes that may go on elsewhere.
    ("range", pa.int32()), ("place", pa.int64()), ("ids", pa.string()),
    ("first", pa.binary()), ("last", pa.binary()), ("points", pa.list_(pa.int32())),
])
_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
            "ends_sha256 string, key binary, parent_key binary, range int, place long, ids string, first binary, last binary, points array<int>")


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), with its turns in order in an array.

    A null turn number comes first. Turns that share a number are ordered by role and text; null ones count as empty.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", text("role"), text("text"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def in_order(ids: np.ndarray, start: np.ndarray, length: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows sorted by their turns and then by ``conv``, and how many turns each shares with the row above it.

    Row r has the turns ``ids[start[r]:start[r] + length[r]]``.
    """
    ids = np.append(ids, -1)
    order = np.argsort(conv, kind="stable")
    shared, group = np.zeros(len(conv), np.int64), np.zeros(len(conv), np.int64)
    at, column = np.arange(len(conv)), np.arange(WIDTH)
    while len(at):
        rows = order[at]
        cells = np.minimum(start[rows, None] + column, len(ids) - 1)
        turns = np.where(column < length[rows, None], ids[cells], -1)
        by = np.lexsort((*turns.T[::-1], group[at]))
        order[at], turns = rows[by], turns[by]
        changed = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
        tied = group[at[1:]] == group[at[:-1]]
        shared[at[1:]] += np.where(tied, (~changed).sum(1), 0)
        tied &= ~changed[:, -1]
        first = np.append(True, ~tied)
        group[at] = at[first][np.cumsum(first) - 1]
        # Rows that are still alike, unless they have ended.
        at = at[(np.append(False, tied) | np.append(tied, False)) & (length[order[at]] >= column[-1] + 1)]
        column = column + WIDTH
    shared[1:] = np.minimum(shared[1:], np.minimum(length[order][1:], length[order][:-1]))
    return order, shared


def _beginnings(path: bytes) -> list[bytes]:
    """A digest of every beginning of a row's turns, the empty one first."""
    so_far, found = md5(), []
    for end in range(0, len(path) + 1, DIGEST):
        so_far.update(path[max(end - DIGEST, 0):end])
        found.append(so_far.digest())
    return found


def _nodes(conv: np.ndarray, paths: list[bytes], points: np.ndarray, number: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations, depth by depth."""
    length = np.array([len(p) // DIGEST for p in paths])
    start = np.cumsum(length) - length
    high, low = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2).T
    by = np.lexsort((low, high))
    ids = np.zeros(len(by), np.int64)
    ids[by[1:]] = np.cumsum((high[by][1:] != high[by][:-1]) | (low[by][1:] != low[by][:-1]))
    order, shared = in_order(ids, start, length, conv)

    conv, start, length = conv[order], start[order], length[order]
    total = np.append(0, np.cumsum(points))
    new = total[start + length] - total[start + shared]  # characters of the turns that the row above doesn't have
    leaf = np.append(shared[1:] < length[:-1], True)
    first, last = paths[order[0]], paths[order[-1]]
    yield pa.RecordBatch.from_pylist([{
        "range": number, "first": first, "last": last, "points": points[start[-1]:start[-1] + length[-1]].tolist()}], _NODE)

    first_keys, last_keys = _beginnings(first), _beginnings(last)
    alive, node = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    above, above_keys = np.zeros(1, np.int64), [None]
    for depth in range(length.max() + 1):
        alive = alive[length[alive] >= depth]
        starts = shared[alive] < depth
        starts[0] = True
        at = np.flatnonzero(starts)
        parents = node[alive[at]]
        node[alive] = np.cumsum(starts) - 1
        rest = total[start[alive] + length[alive]] - total[start[alive] + max(depth - 1, 0)]
        summed = lambda values: np.add.reduceat(values.astype(np.int64), at)
        least = np.minimum.reduceat(conv[alive], at)
        keys: list[bytes | None] = [None] * len(at)
        if alive[-1] == len(conv) - 1:
            keys[-1] = last_keys[depth]
        if alive[0] == 0:
            keys[0] = first_keys[depth]

        ends, here = [NO_ENDS] * len(at), alive[length[alive] == depth]
        runs = np.flatnonzero(np.append(True, node[here][1:] != node[here][:-1])) if len(here) else []
        for i, run in zip(runs, np.split(here, runs[1:]) if len(here) else [], strict=True):
            k = node[here[i]]
            if keys[k] is None:
                ends[k] = sha256(",".join(map(str, conv[run].tolist())).encode()).hexdigest()
                continue
            yield pa.RecordBatch.from_pylist([
                {"key": keys[k], "range": number, "place": p, "ids": ",".join(map(str, conv[run[p:p + IDS]].tolist()))}
                for p in range(0, len(run), IDS)], _NODE)

        parent_keys = [above_keys[p] for p in parents] if any(above_keys) else [None] * len(at)
        unknown = np.array([k is not None for k in parent_keys]) | (depth == 0)
        found = {
            "conv_id": least, "depth": np.full(len(at), depth), "parent_conv_id": pa.array(above[parents], mask=unknown),
            "n_convs": np.diff(np.append(at, len(alive))), "n_children": summed((shared[alive] <= depth) & (length[alive] > depth)),
            "n_leaves": summed(leaf[alive]), "saved_tokens": summed(rest) - summed(np.where(starts, rest, new[alive])),
            "ends_sha256": ends, "key": keys, "parent_key": parent_keys,
        }
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[f.name], f.type) if f.name in found else pa.nulls(len(at), f.type) for f in _NODE], schema=_NODE)
        above, above_keys = least, keys


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches, pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("points", pa.list_(pa.int32()))]))
    if not len(rows):
        return
    points = rows["points"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    small: list[pa.RecordBatch] = []
    for batch in _nodes(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), points, TaskContext.get().partitionId()):
        small.append(batch)
        if sum(map(len, small)) > 10_000:  # a long conversation has as many depths, most of one node
            yield from pa.Table.from_batches(small).combine_chunks().to_batches()
            small = []
    yield from pa.Table.from_batches(small, _NODE).combine_chunks().to_batches()


def _counted_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What to take back from the nodes that a range's last row shares with the first row of the next range."""
    for batch in batches:
        for last, first, points in zip(batch["last"], batch["next"], batch["points"], strict=True):
            shared, both = 0, min(len(last), len(first)) // DIGEST
            while shared < both and last[shared * DIGEST:(shared + 1) * DIGEST] == first[shared * DIGEST:(shared + 1) * DIGEST]:
                shared += 1
            rest = np.cumsum(np.array(points[:shared], np.int64)[::-1])[::-1]
            yield pd.DataFrame({
                "key": _beginnings(last[:shared * DIGEST]), "n_convs": 0, "n_children": [-1] * shared + [0],
                "n_leaves": -int(shared * DIGEST == len(last)), "saved_tokens": np.append(rest[:1], rest) if shared else [0]})


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each key's ids, which come in order of key and place."""
    key, so_far = None, sha256()
    for batch in batches:
        done = []
        for k, ids in zip(batch["key"], batch["ids"], strict=True):
            if k != key:
                if key is not None:
                    done.append((key, so_far.hexdigest()))
                key, so_far = k, sha256()
                so_far.update(ids.encode())
            else:
                so_far.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, so_far.hexdigest())], columns=["key", "ends_sha256"])


def prefix_tree(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per node of the tree of beginnings of ``conversations`` (conv_id, and turns with role and text).

    The root, at depth 0, has no turn and every conversation as a member; one without turns ends there. A node is
    named by its depth and the smallest id among its members. ``saved_tokens`` are the characters that its subtree
    needn't repeat when each node's text is kept once, and ``ends_sha256`` hashes the ascending ids of the members
    that end there. Repeated ids are separate members. Null turns count as none, null roles and texts as empty, and
    conversations without an id stay outside. A conversation counts as one row, so its turns must fit into a task.
    """
    spark = conversations.sparkSession
    text = lambda c: F.coalesce(c, F.lit(""))
    name = lambda t: F.md5(F.concat_ws(":", F.length(text(t["role"])), text(t["role"]), text(t["text"])))
    turns = F.coalesce("turns", F.array())
    rows = stored(conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, name), "")).alias("path"),
        F.transform(turns, lambda t: F.length(text(t["text"]))).alias("points")), "prefixes")
    size = rows.agg(F.sum(F.size("points") + 1)).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, -(-size // range_turns))
    # Copies of a popular conversation spread over ranges by their ids.
    found = stored(rows.repartitionByRange(ranges, "path", "conv_id").mapInArrow(_range_nodes, _COLUMNS), "prefixes")

    rims = found.where("last is not null").select("range", "first", "last", "points")  # one row per range
    after = rims.selectExpr("last", "points", "lead(first) over (order by range) as next").where("next is not null")
    twice = after.mapInPandas(_counted_twice, "key binary, " + ", ".join(f"{f} long" for f in _FIGURES))
    parts = found.where("key is not null and depth is not null").select("key", "parent_key", "depth", "conv_id", *_FIGURES)
    ends = found.where("ids is not null").select("key", "range", "place", "ids").repartition("key").sortWithinPartitions(
        "key", "range", "place").mapInPandas(_hashed, "key binary, ends_sha256 string")
    joined = stored(parts.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(f).alias(f) for f in _FIGURES)).join(ends, "key", "left"), "prefixes")

    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, "ends_sha256"]
    inner = found.where("key is null and depth is not null")
    below = inner.where("parent_key is not null").select("parent_key", "depth", "conv_id", *_FIGURES, "ends_sha256").unionByName(
        joined.select("parent_key", "depth", "conv_id", *_FIGURES, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent_key is null").select(*columns).unionByName(below.join(parents, "parent_key", "left").select(*columns))
