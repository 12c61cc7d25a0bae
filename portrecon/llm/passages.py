"""Removes passages of 100 bytes or more that an earlier document already has.

Windows of 100 bytes are compared bucket by bucket: a sample of places that
covers every pair of equal windows names the buckets, and within a bucket
windows count as equal when their hashes are, so no task reads on in the texts.
The sample is chosen by content. Neighbouring windows with one name travel as
one block; only blocks that share a name but not their content are taken apart,
first into shorter blocks, then into single windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.llm.blocks import WINDOW, blocks
from portrecon.llm.common import read, stored

LEVELS = (1, 2, 0)
LAST = 2**63 - 1  # stands for a null id, which comes last
SLICE = 2_000_000
_PLACE = ("doc_id", "text_key", "start")
_ORDER = ("name", "content", *_PLACE)
_RANGE = "doc_id long, text_key long, start long, count long"
_BLOCK = f"name long, content long, {_RANGE}, inside boolean, repeated boolean"


def _judged(c: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For blocks in order of name, content and place: which repeat an earlier one, which are the first of their content
    but may share windows with others of their name or within themselves, and which are first at all."""
    n = len(c["name"])
    named = np.ones(n, bool)
    named[1:] = c["name"][1:] != c["name"][:-1]
    first = named.copy()
    first[1:] |= c["content"][1:] != c["content"][:-1]
    leader = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    repeated = np.zeros(n, bool)  # a row that repeats an id and text is the same document
    for k in _PLACE:
        repeated |= c[k] != c[k][leader]
    contents = np.bincount(np.cumsum(named) - 1, first)[np.cumsum(named) - 1]
    return repeated, first & ((contents > 1) | c["inside"]), first


def _in_parts(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts long texts so that every window is in one part, ``most`` to each: text, first byte and length of the parts."""
    parts = np.maximum(-(-(sizes - WINDOW + 1) // most), 1)
    text = np.repeat(np.arange(len(sizes)), parts)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    return text, at, np.minimum(most + WINDOW - 1, sizes[text] - at)


def _named_blocks(pieces: DataFrame, parts: int) -> DataFrame:
    """The blocks of every piece; those that a task has met before in an earlier place are marked at once."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, starts, texts = (batch.column(k) for k in range(4))
            bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            text, at, sizes = _in_parts(np.diff(bounds), SLICE)
            held = memoryview(texts.buffers()[2] or b"")
            run = np.cumsum(sizes) // SLICE
            for k in np.unique(run):
                a, b = np.searchsorted(run, [k, k + 1])
                low = bounds[text[a:b]] + at[a:b]
                data = np.frombuffer(b"".join(held[i:j] for i, j in zip(low, low + sizes[a:b], strict=True)), np.uint8)
                ends = np.cumsum(sizes[a:b])
                name, content, first, count, inside = blocks(data, ends, parts)
                part = np.searchsorted(ends, first, "right")
                piece = text[a:b][part]
                rows = {"name": name.view(np.int64), "content": content.view(np.int64), "doc_id": ids.to_numpy()[piece],
                        "text_key": keys.to_numpy()[piece],
                        "start": starts.to_numpy()[piece] + at[a:b][part] + first - (ends - sizes[a:b])[part], "count": count,
                        "inside": inside}
                order = np.lexsort([rows[c] for c in reversed(_ORDER)])
                repeated = np.zeros(len(order), bool)
                repeated[order] = _judged({c: v[order] for c, v in rows.items()})[0]
                # What is settled only passes through, and is dealt out evenly.
                rows["name"] = np.where(repeated, rows["content"] ^ rows["start"] * 31 ^ rows["doc_id"], rows["name"])
                yield pa.RecordBatch.from_pydict({**rows, "repeated": repeated})

    return pieces.mapInArrow(cut, _BLOCK)


def _sorted_buckets(named: DataFrame) -> DataFrame:
    """Ranges of windows that repeat earlier ones, and with ``repeated`` false those that need a closer look.

    Spark sorts each bucket, spilling where it must. The task then reads it in
    batches and keeps two blocks from one to the next: the first of the current
    name and the first of the current content.
    """
    def found(rows: dict[str, np.ndarray], mask: np.ndarray, repeated: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({**{c: rows[c][mask] for c in (*_PLACE, "count")}, "repeated": np.full(mask.sum(), repeated)})

    def bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
            settled = rows.pop("repeated")
            yield found(rows, settled, True)
            rows = {c: v[~settled] for c, v in rows.items()}
            rows["told"] = np.zeros(len(rows["name"]), bool)
            if kept:
                rows = {c: np.concatenate([kept[c], v]) for c, v in rows.items()}
            if not len(rows["name"]):
                continue
            repeated, mixed, first = _judged(rows)
            yield found(rows, repeated, True)
            yield found(rows, mixed & ~rows["told"], False)
            rows["told"] |= mixed
            current = np.flatnonzero(first & (rows["name"] == rows["name"][-1]))
            kept = {c: v[np.unique(current[[0, -1]])] for c, v in rows.items()}

    return named.repartition("name").sortWithinPartitions(*_ORDER).mapInArrow(bucket, f"{_RANGE}, repeated boolean")


def _ranges(found: DataFrame) -> DataFrame:
    """All ranges of a document in one row; there are never more than its bytes."""
    return found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))


def _cut_out(pieces: DataFrame, found: DataFrame) -> DataFrame:
    """The bytes of the windows in ``found``, as pieces of their own."""
    ranges = F.filter("ranges", lambda r: (r["start"] >= F.col("start")) & (r["start"] + WINDOW <= F.col("start") + F.length("data")))
    cut = pieces.join(_ranges(found), ["doc_id", "text_key"]).select("doc_id", "text_key", "start", "data", F.explode(ranges).alias("r"))
    return cut.select("doc_id", "text_key", F.col("r.start").alias("start"), F.substring(
        "data", (F.col("r.start") - F.col("start") + 1).cast("int"), (F.col("r.count") + WINDOW - 1).cast("int")).alias("data"))


def _as_pieces(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       F.lit(0).cast("long").alias("start"), F.encode(text, "UTF-8").alias("data"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Ranges of 100-byte windows that occur earlier: in a smaller id (null last), or before in the same text."""
    pieces, found = _as_pieces(docs), []
    for parts in LEVELS:
        judged = stored(_sorted_buckets(_named_blocks(pieces, parts)), "passages")
        found.append(judged.filter("repeated").drop("repeated"))
        if parts:
            pieces = stored(_cut_out(pieces, judged.filter("not repeated")), "passages")
    return found[0].unionAll(found[1]).unionAll(found[2])


def _strip(data: bytes, first: np.ndarray, end: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the stretches from ``first`` to ``end``, and how many separate ones that takes out."""
    if not len(first):
        return data, 0
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.append(True, first[1:] > end[:-1])
    removed_from, removed_to = first[new], end[np.append(new[1:], True)]
    held = memoryview(data)
    kept = [held[a:b] for a, b in zip(np.append(0, removed_to), np.append(removed_from, len(data)), strict=True)]
    return b"".join(kept), len(removed_from)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, size, what was removed and the bytes ``kept`` of every row of ``docs``.

    Null texts count as empty. Rows with one id but different texts are
    different documents, in the order of a hash; rows that repeat both are one.
    What is left may end within a character.
    """
    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(2)
            first = ranges.values.field(0).to_numpy()
            end = first + ranges.values.field(1).to_numpy() + WINDOW - 1
            at = ranges.offsets.to_numpy()
            rows = [(d, *_strip(d, first[a:b], end[a:b])) for d, a, b in zip(batch.column(1).to_pylist(), at, at[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([None if i == LAST else i for i in batch.column(0).to_pylist()], pa.int64()),
                "n_bytes": pa.array([len(d) for d, _, _ in rows], pa.int64()),
                "n_removed": pa.array([len(d) - len(k) for d, k, _ in rows], pa.int64()),
                "n_spans": pa.array([n for _, _, n in rows], pa.int64()), "kept": pa.array([k for _, k, _ in rows], pa.binary())})

    joined = _as_pieces(docs).join(_ranges(repeated_windows(docs)), ["doc_id", "text_key"], "left")
    return joined.select("doc_id", "data", "ranges").mapInArrow(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document of the table loses to passages that occur earlier, and the hash of what stays."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
