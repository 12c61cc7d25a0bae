"""Packs documents into training sequences of a fixed length with large-item matching.

Documents are interchangeable when their token counts are equal, so only the
count of pieces per length (at most as many rows as a sequence has tokens)
decides the packing. Spark numbers the pieces of each length and looks their
places up in the resulting slots; no document passes through the driver.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.llm.common import document_texts, in_slices, read, stored, tokenizer_file
from portrecon.llm.tokens import encoder

CAPACITY = 1024
END = 2
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, at long"


def pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END, tokenizer: str | None = None,
           special_as_text: bool = False) -> DataFrame:
    """Token counts and checksums of each document's pieces.

    A document is its ids and ``end_id``. One longer than ``capacity`` is cut
    into full pieces, the first of which takes the remainder. Null and empty
    texts make one piece that holds only the end id; repeated rows are packed
    as often as they occur.
    """
    path = tokenizer_file(tokenizer)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path, special_as_text).encode
        for batch in batches:
            doc_ids, rows = batch.column(0).to_pylist(), []
            for first, texts in in_slices(batch.column(1).to_pylist()):
                ids, bounds = encode(texts)
                for i in range(len(texts)):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    starts = [0, *range(len(own) % capacity or capacity, len(own), capacity)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(own)], strict=True)):
                        rows.append((doc_ids[first + i], k, a, b - a, zlib.crc32(own[a:b].tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return document_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(cut, _PIECES)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Slots for ``counts`` pieces of each length, as rows of (length, first rank, end rank, pieces per
    sequence, first sequence, offset).

    Pieces over a third of the capacity fit at most twice into a sequence: from
    the longest down, each takes the longest partner that fits. Shorter pieces
    then go, longest first, where they leave the smallest gap. Equal sequences
    are handled together, so the work depends on the lengths that occur, not on
    how many pieces there are.
    """
    left = {n: c for n, c in counts.items() if c}
    open_: dict[int, list[tuple[list, int]]] = defaultdict(list)  # gap: (contents, number of sequences)
    gaps: list[int] = []
    done: list[tuple[list, int]] = []

    def put(contents: list, number: int, gap: int) -> None:
        if not gap:
            done.append((contents, number))
            return
        if not open_[gap]:
            insort(gaps, gap)
        open_[gap].append((contents, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        fits = bisect_left(large, capacity - n + 1)
        partner = large[fits - 1] if fits else 0
        if partner == n and left[n] == 1:
            partner = large[fits - 2] if fits > 1 else 0
        number = left[n] // 2 if partner == n else min(left[n], left[partner]) if partner else left[n]
        for k in (n, partner) if partner else (n,):
            left[k] -= number
            if not left[k] and k in large:
                large.remove(k)
        put([(n, 2)] if partner == n else [(n, 1), (partner, 1)] if partner else [(n, 1)], number, capacity - n - partner)

    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                each = capacity // n
                put([], -(-left[n] // each), capacity)
                at = len(gaps) - 1
            gap = gaps[at]
            contents, number = open_[gap].pop()
            if not open_[gap]:
                gaps.pop(at)
            each = min(gap // n, left[n])
            full = min(number, left[n] // each)
            put([*contents, (n, each)], full, gap - each * n)
            if number > full:
                put(contents, number - full, gap)
            left[n] -= full * each

    slots, ranks, sequence = [], defaultdict(int), 0
    for contents, number in [*done, *(x for g in gaps for x in open_[g])]:
        at = 0
        for n, each in contents:
            slots.append((n, ranks[n], ranks[n] + number * each, each, sequence, at))
            ranks[n] += number * each
            at += n * each
        sequence += number if contents else 0
    return slots


def pack(parts: DataFrame, capacity: int = CAPACITY, rows_per_task: int = 100_000) -> DataFrame:
    """``parts`` (any table with ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces of one length are numbered in hashed buckets of about
    ``rows_per_task``, so a length that most pieces share is spread over tasks.
    """
    spark = parts.sparkSession
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(plan_sequences(counts, capacity), _SLOTS)
    buckets = 1 + sum(counts.values()) // rows_per_task
    names = parts.columns
    dealt = parts.withColumn("_bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    before = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")).drop("_n")
    own = Window.partitionBy("length", "_bucket").orderBy(*names)
    ranked = dealt.withColumn("_own", F.row_number().over(own) - 1).join(before, ["length", "_bucket"]) \
        .withColumn("_rank", F.col("_own") + F.col("_before"))
    s, p = F.broadcast(slots).alias("s"), ranked.alias("p")  # a few slots per length
    nth = F.col("_rank") - F.col("first_rank")
    within = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    return p.join(s, (F.col("p.length") == F.col("s.length")) & within).select(
        *(F.col(f"p.{c}") for c in names),
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("at") + F.pmod(nth, F.col("per_sequence")) * F.col("p.length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                   special_as_text: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack(stored(pieces(docs, capacity, tokenizer=tokenizer, special_as_text=special_as_text), "packing"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the whole documents table into sequences of 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"))
