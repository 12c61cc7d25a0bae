"""Near-duplicate documents by SimHash fingerprints, searched with a pigeonring filter.

A fingerprint's 64 bits are cut into segments that form a ring. Two fingerprints
that differ in few bits must have a segment from which every chain of
consecutive segments stays within its share of the allowed difference. The
search joins fingerprints on what such a chain leaves equal at its start, checks
the longer chains, and only then counts all differing bits. The more fingerprints
there are, the longer the start that it joins on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.llm.common import document_texts, read, stored
from portrecon.llm.components import components

SHINGLE = 4
MAX_BITS = 4
PAIR = 2  # cost of comparing what random fingerprints would meet, against that of moving a row; texts are more alike
WAYS = 500  # ways to look a fingerprint up, at most


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, 16_384):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[i:i + 16_384], ends[i:i + 16_384], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, a hash of the text and its fingerprint ``fp`` for every row; null text counts as empty."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["doc_id", "text_key", "fp"])

    texts = document_texts(docs).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(compute, "doc_id long, text_key long, fp long")


class Ring:
    """Masks of the segments of a 64-bit ring for ``count`` fingerprints, near when they differ in at most ``max_bits`` bits."""

    def __init__(self, max_bits: int = MAX_BITS, count: int = 0):
        self.max_bits, self.segments = max_bits, max_bits + 1
        cuts = [64 * i // self.segments for i in range(self.segments + 1)]
        self.bits = [list(range(a, b)) for a, b in zip(cuts, cuts[1:], strict=False)]
        length, parts = self._start(count)
        self.keys: list[tuple[int, int]] = []  # start of the chain, mask of what stays equal
        for start in range(self.segments):
            rest = [b for k in range(1, length) for b in self.bits[(start + k) % self.segments]]
            pieces = [rest[len(rest) * i // parts:len(rest) * (i + 1) // parts] for i in range(parts)]
            for equal in combinations(pieces, parts - self.budget(length)):
                self.keys.append((start, self._mask(self.bits[start] + [b for piece in equal for b in piece])))

    def _start(self, count: int) -> tuple[int, int]:
        """How many segments to join on, and into how many parts to cut those after the first.

        The first segment of a chain is equal. Of the parts of the others, as many may differ as the chain has bits to
        spare. More parts leave more bits equal, so fewer fingerprints meet, but each is looked up in more ways.
        """
        def cost(choice: tuple[int, int]) -> float:
            length, parts = choice
            spare, segment = self.budget(length), 64 / self.segments
            equal = segment * (1 + (length - 1) * (1 - spare / parts))
            return comb(parts, spare) * (1 + PAIR * count / 2 ** equal)

        choices = [(n, parts) for n in range(1, self.segments + 1) for parts in range(n, n + 8)
                   if self.segments * comb(parts, self.budget(n)) <= WAYS or n == 1]
        return min(choices, key=cost)

    @staticmethod
    def _mask(bits: list[int]) -> int:
        mask = sum(1 << b for b in bits)
        return mask - (1 << 64) if mask >> 63 else mask

    def budget(self, length: int) -> int:
        """Bits by which a chain of ``length`` segments may differ."""
        return length * self.max_bits // self.segments

    def keyed(self, fps: DataFrame) -> DataFrame:
        """One row for each fingerprint and way in which a chain can start: ``way`` and the bits ``equal`` there."""
        ways = [F.struct(F.lit(k).alias("way"), F.col("fp").bitwiseAND(F.lit(mask)).alias("equal"))
                for k, (_, mask) in enumerate(self.keys)]
        return fps.select("*", F.inline(F.array(*ways)))

    def near(self, way: Column, a: Column, b: Column) -> Column:
        """Whether the chains from the start of ``way`` keep to their budgets, and then the whole ring."""
        differ = a.bitwiseXOR(b)
        chains = F.lit(False)
        for start in range(self.segments):
            ways = [k for k, (s, _) in enumerate(self.keys) if s == start]
            ok = way.between(ways[0], ways[-1])
            bits = list(self.bits[start])
            for length in range(2, self.segments):
                bits += self.bits[(start + length - 1) % self.segments]
                ok &= F.bit_count(differ.bitwiseAND(F.lit(self._mask(bits)))) <= self.budget(length)
            chains |= ok
        return chains & (F.bit_count(differ) <= self.max_bits)


def near_groups(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp`` and ``root`` for each different fingerprint; those linked by steps of ``max_bits`` bits share a root.

    Large groups of near copies would give a pair for every two members. So
    each fingerprint is first held against the smallest one that starts a chain
    alike. What that joins counts as one from then on, and a second pass only
    compares fingerprints of different groups, of which one is outside the
    group that leads their bucket. No link between groups is lost.
    """
    distinct = stored(fps.select("fp").distinct(), "simhash")
    ring = Ring(max_bits, distinct.count())
    keyed = ring.keyed(distinct)
    leaders = keyed.groupBy("way", "equal").agg(F.min("fp").alias("lead"), F.max("fp").alias("last")).filter("lead <> last")
    first = keyed.join(leaders, ["way", "equal"]).filter(
        (F.col("fp") != F.col("lead")) & ring.near(F.col("way"), F.col("fp"), F.col("lead")))
    roots = components(first.select(F.col("fp").alias("a"), F.col("lead").alias("b")), "simhash")
    grouped = stored(distinct.join(roots, F.col("fp") == F.col("node"), "left")
                     .select("fp", F.coalesce("root", "fp").alias("root")), "simhash")

    keyed = ring.keyed(grouped)
    mixed = keyed.groupBy("way", "equal").agg(F.min("root").alias("lead"), F.max("root").alias("last")).filter("lead <> last")
    members = stored(keyed.join(mixed, ["way", "equal"]).select("way", "equal", "fp", "root", "lead"), "simhash")
    a, b = members.filter("root <> lead").alias("a"), members.alias("b")
    links = a.join(b, (F.col("a.way") == F.col("b.way")) & (F.col("a.equal") == F.col("b.equal"))
                   & (F.col("a.root") != F.col("b.root")) & ring.near(F.col("a.way"), F.col("a.fp"), F.col("b.fp")))
    joined = components(links.select(F.col("a.root").alias("a"), F.col("b.root").alias("b")), "simhash") \
        .withColumnRenamed("root", "top")
    return grouped.join(joined, F.col("root") == F.col("node"), "left").select("fp", F.coalesce("top", "root").alias("root"))


def near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hex and ``component_id``, the smallest id of the document's group.

    Texts without words have fingerprint zero and are linked like any other.
    Every row gets a result; a null id never leads a group that has another.
    """
    fps = stored(fingerprints(docs, shingle), "simhash")
    groups = stored(near_groups(fps, max_bits), "simhash")
    firsts = fps.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).join(groups, "fp") \
        .groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return fps.join(groups.join(firsts, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of each group of near copies: the smallest id, null last.

    A row that repeats another's id and text goes or stays with it.
    """
    fps = stored(fingerprints(docs, shingle), "simhash")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = fps.join(near_groups(fps, max_bits), "fp").groupBy("root").agg(F.min(order).alias("first")) \
        .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_id"))
    return docs.join(kept, same & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_key")), "left_semi")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document of the table: shingles of four words, up to four bits apart."""
    return near_copies(read(spark, folder, "documents"))
