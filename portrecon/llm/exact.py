"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they match after white space is taken out. Equal texts meet
under a 64-bit hash of that form and are compared in full; of each, the index
keeps one entry. The index's buckets cover ranges of the hash: a directory over
the leading bits doubles its depth wherever a bucket would hold too many
entries, and one task owns and writes each bucket. Different texts that share a
hash are chained in their bucket and told apart by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.llm.common import SPACES, read, stored
from portrecon.session import run_folder

ROOM = 50_000  # entries that a bucket holds before it splits
DEPTH = 16  # leading bits of a hash that the directory can use, so it has at most 65,536 places


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with the hash and SHA-256 of each text without white space, and the text's length."""
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, SPACES, "")
    return docs.withColumns({"_key": F.xxhash64(bare), "_sha256": F.sha2(bare, 256), "_points": F.length(text)})


def directory(counts: dict[int, int], room: int = ROOM, depth: int = DEPTH) -> list[tuple[int, int]]:
    """The bucket of every place, for ``counts`` of entries by the hash's first ``depth`` bits.

    A bucket that holds more than ``room`` entries splits in two at its next
    bit. At full depth it stays whole, however many entries it has.
    """
    places, bucket, open_ = [], 0, [(0, 2 ** depth, sorted(counts))]
    while open_:
        low, high, used = open_.pop()
        if high - low > 1 and sum(counts[p] for p in used) > room:
            middle = (low + high) // 2
            open_ += [(middle, high, [p for p in used if p >= middle]), (low, middle, [p for p in used if p < middle])]
            continue
        places += [(p, bucket) for p in used]
        bucket += bool(used)
    return places


def build_index(docs: DataFrame, folder: str, room: int = ROOM) -> None:
    """Write the index of ``docs``: for each different text its size of group and the document that stays.

    That is the one with the most characters as written, then the smallest id
    (null last). Copies are merged in the task that reads them before anything
    moves, so a text that fills a third of the table costs one row per task.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", F.length(text).alias("points"), F.translate(text, SPACES, "").alias("bare"))
    texts = bare.groupBy(F.xxhash64("bare").alias("key"), "bare", "points").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    entries = stored(texts.select("key", F.sha2("bare", 256).alias("text_sha256"), "points", "doc_id", "n"), "exact")

    place = F.shiftrightunsigned("key", 64 - DEPTH).cast("int")
    counts = {r.place: r.n for r in entries.groupBy(place.alias("place")).agg(F.count("*").alias("n")).collect()}
    places = directory(counts, room)
    buckets = spark.createDataFrame(places, "place int, bucket int")
    owned = entries.withColumn("place", place).join(F.broadcast(buckets), "place")  # at most 65,536 rows
    owned = owned.repartitionById(1 + max((b for _, b in places), default=0), F.col("bucket"))
    first = F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id"))
    owned.groupBy("bucket", "key", "text_sha256").agg(
        F.sum("n").alias("group_size"), F.min_by("doc_id", first).alias("keep_id"),
        F.max("points").alias("keep_points")).write.parquet(folder)


def look_up(docs: DataFrame, index: DataFrame) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` from the index.

    Null and empty texts, and those of white space only, are one group. Of rows
    that repeat the kept document with its id, one is kept. Columns of ``docs``
    that have one of these names give way.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    found = with_keys(docs).join(
        index.select(F.col("key").alias("_key"), F.col("text_sha256").alias("_sha256"), F.col("group_size").alias("_size"),
                     F.col("keep_id").alias("_keep"), F.col("keep_points").alias("_most")), ["_key", "_sha256"])
    chosen = F.col("doc_id").eqNullSafe(F.col("_keep")) & (F.col("_points") == F.col("_most"))
    repeat = F.row_number().over(Window.partitionBy("doc_id", "_sha256", "_points").orderBy(F.lit(0)))
    return found.select(*(docs[c] for c in docs.columns), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
                        (chosen & (repeat == 1)).alias("kept"), F.col("_sha256").alias("text_sha256"))


def find_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with what the index of ``docs`` says about it."""
    folder = run_folder(docs.sparkSession, "exact-index")
    build_index(docs, folder)
    return look_up(docs, docs.sparkSession.read.parquet(folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of the table, the copy that stays in its place."""
    return find_copies(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


EXACT_COPIES_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER w = 1 AS kept, sha256(bare) AS text_sha256
FROM bare WINDOW w AS (PARTITION BY bare ORDER BY points DESC, doc_id)
"""
