"""Readers for landed files: delimited indexes, name lists, entity extracts and report files."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ENTITY_SCHEMA = StructType([
    StructField("entity_id", LongType()),
    StructField("short_name", StringType()),
    StructField("long_name", StringType()),
    StructField("entity_type", StringType()),
    StructField("aliases", ArrayType(StringType())),
    StructField("seq", LongType()),
])

RELATIONSHIP_SCHEMA = StructType([
    StructField("rel_id", LongType()),
    StructField("rel_type", StringType()),
    StructField("rel_type_id", IntegerType()),
    StructField("parent_id", LongType()),
    StructField("parent_short_name", StringType()),
    StructField("child_id", LongType()),
    StructField("child_name", StringType()),
    StructField("child_short_name", StringType()),
    StructField("seq", LongType()),
])

# A task hands on the files it has read once they hold this many bytes.
READ_BYTES = 16 * 2**20


def scan_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """One name per line, upper-cased, as a set; lines are kept exactly, blanks included."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.upper("value").alias("name")).distinct()


def scan_entities(spark: SparkSession, path: str, fmt: str = "json", entity_type: str | None = None,
                  row_tag: str = "entity") -> DataFrame:
    """Landed research-system entity pages (JSON lines, XML or Parquet) with a fixed schema."""
    df = _read_landed(spark, path, fmt, ENTITY_SCHEMA, row_tag)
    return df.where(F.col("entity_type") == entity_type) if entity_type is not None else df


def scan_relationships(spark: SparkSession, path: str, fmt: str = "json", row_tag: str = "relationship") -> DataFrame:
    """Landed research-system relationship pages with a fixed schema."""
    return _read_landed(spark, path, fmt, RELATIONSHIP_SCHEMA, row_tag)


def _read_landed(spark: SparkSession, path: str, fmt: str, schema: StructType, row_tag: str) -> DataFrame:
    if fmt == "xml":
        return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)
    if fmt == "parquet":
        return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.read.schema(schema).json(path)


def scan_attachments(spark: SparkSession, folder: str, glob: str = "*.pdf") -> DataFrame:
    """Landed report files below ``folder``: the name of the folder each lies in, its own name, length and content.

    A query that doesn't ask for the content reads no file. The driver keeps a list of all files; where their names are
    known, :func:`read_attachments` does without one.
    """
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(folder)
    part = lambda k: F.regexp_extract("path", r"([^/]+)/([^/]+)$", k)
    return df.select(part(1).alias("folder"), part(2).alias("file_name"), "length", "content")


def read_attachments(places: DataFrame, root: str) -> DataFrame:
    """The report files that ``places`` (folder, file_name) name below ``root``, with length and content.

    Tasks open the files by name, so no folder is listed and the driver learns of no file. A file that isn't there
    has no row. A query that doesn't ask for the content reads no file.
    """

    def file_lengths(folders: pd.Series, names: pd.Series) -> pd.Series:
        store, base = FileSystem.from_uri(root)
        found = store.get_file_info([f"{base}/{folder}/{name}" for folder, name in zip(folders, names, strict=True)])
        return pd.Series([f.size if f.type == FileType.File else None for f in found], dtype="Int64")

    def file_contents(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        store, base = FileSystem.from_uri(root)
        for folders, names in batches:
            read, size = [], 0
            for folder, name in zip(folders, names, strict=True):
                with store.open_input_stream(f"{base}/{folder}/{name}") as file:
                    read.append(file.read())
                size += len(read[-1])
                if size >= READ_BYTES:
                    yield pd.Series(read)
                    read, size = [], 0
            if read:
                yield pd.Series(read)

    # Files can change, so Spark must not ask for a length twice.
    length = F.pandas_udf(file_lengths, "long").asNondeterministic()
    content = F.pandas_udf(file_contents, "binary").asNondeterministic()
    named = places.select("folder", "file_name").dropna().distinct()
    return named.withColumn("length", length("folder", "file_name")).where("length is not null").withColumn(
        "content", content("folder", "file_name"))
