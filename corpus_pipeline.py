"""From raw documents to packed training sequences: score, deduplicate, mix and pack.

Each stage takes the documents its predecessor kept, and its decisions take
effect in what it returns. ``run`` writes every stage as Parquet in a shared
folder and starts the next one from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.llm import exact, mixing, packing, quality, simhash
from portrecon.llm.common import keeping_columns, read, stored, temporary_tables
from portrecon.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones among them, doesn't reject."""
    network = quality.train(docs, read(spark, sf_dir, "labels"))
    return keeping_columns(docs, ["score"], lambda d: quality.score(d, network).filter(F.col("score") >= quality.THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keeping_columns(docs, ["keep_id", "group_size", "kept", "text_sha256"], lambda d: exact.find_copies(d).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks."""
    return keeping_columns(docs, ["size", "source_size", "target", "copies"], mixing.mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed documents. Of all tables written on the way only the last stays."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "pipeline")
    with temporary_tables(spark):
        for _, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir), "pipeline")
        STAGES[-1][1](spark, docs, sf_dir).write.parquet(folder)
    return spark.read.parquet(folder)
