"""Writers: symbol lists, feeds, reports, dated archives and outboxes.

All writes go through Spark's commit protocol, so a failed job leaves no
partial output behind its final names: plain writes commit on success, and
dynamic partition overwrites stage the new partitions and swap them in at
commit. Tables that readers use while they change are kept as
:class:`portrecon.sinks.stored_table.StoredTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import delimited_line
from portrecon.session import run_folder
from portrecon.sinks import fs


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint root and read back, so that nothing upstream of
    it runs again for the next output."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_symbol_lists(lists: DataFrame, names: DataFrame, folder: str, header: str = "symbol",
                       trailer: str | None = None, list_col: str = "export_list", value_col: str = "ticker") -> None:
    """One single-column text file per list: the header line, the values, then an optional trailer.

    ``names`` holds every list that must be written (one row per list name),
    so a list without values still gets a file with its header. Rows of one
    list go to one task (one file per ``list=`` folder); the sort starts with
    the list column so the partitioned writer keeps header, values and trailer
    in order.
    """
    header_rows = names.select(F.col(list_col).alias("_list"), F.lit(0).alias("_ord"), F.lit(header).alias("value"))
    value_rows = lists.select(F.col(list_col).alias("_list"), F.lit(1).alias("_ord"), F.col(value_col).alias("value"))
    rows = header_rows.unionByName(value_rows)
    if trailer is not None:
        rows = rows.unionByName(
            names.select(F.col(list_col).alias("_list"), F.lit(2).alias("_ord"), F.lit(trailer).alias("value"))
        )
    (rows.repartition("_list").sortWithinPartitions("_list", "_ord", "value")
     .select(F.col("_list").alias("list"), "value")
     .write.mode("overwrite").partitionBy("list").text(folder))


def write_lines(lines: DataFrame, path: str, col: str = "line") -> None:
    """Headerless text lines written as one file (``path`` is the folder of the part file)."""
    lines.select(col).repartition(1).write.mode("overwrite").text(path)


def delimited_lines(df: DataFrame, columns: list, sep: str = "|") -> DataFrame:
    """One text line per row: the given columns (names or Columns), nulls as '', joined by ``sep``."""
    return df.select(delimited_line(columns, sep).alias("line"))


def write_delimited_feed(df: DataFrame, path: str, columns: list, sep: str = "|") -> None:
    """Headerless delimited feed written as one text file under ``path``."""
    write_lines(delimited_lines(df, columns, sep), path)


def write_report(sections: dict[str, DataFrame], folder: str, fmt: str = "csv") -> DataFrame:
    """One dataset per named section, written even when empty; returns (section, rows) counts.

    Only the write of a section's single file runs in one task; its rows are
    counted as they are written.
    """
    spark = next(iter(sections.values())).sparkSession
    counts = []
    for name, df in sections.items():
        seen = Observation()
        writer = df.repartition(1).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(f"{folder}/{name}")
        else:
            writer.parquet(f"{folder}/{name}")
        counts.append((name, seen.get["rows"]))
    return spark.createDataFrame(counts, "section string, rows bigint")


def write_partitions(df: DataFrame, folder: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Rebalancing groups the rows by output partition; adaptive execution gives
    a large date as many tasks as its size asks for and joins small ones.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(folder))


def archive_snapshot(df: DataFrame, folder: str, date_col: str = "run_date", dates: list | None = None) -> None:
    """Dated archive: replaces the dates present in ``df`` and those in ``dates``, which may have no rows left.

    Dynamic partition overwrite stages the new partitions and swaps them in
    when the job commits, so a failed run leaves the previous copy of its
    date untouched and no partial date behind. A date without rows has no
    partition to swap in; its stored rows give way to an empty dataset.
    """
    spark, filled = df.sparkSession, set()
    if dates:
        df = stored(df, "archive")
        filled = {r[0] for r in df.select(date_col).distinct().collect()}
    write_partitions(df, folder, date_col)
    # Dates that held rows before, and one date where nothing is stored at all, so that the archive can be read.
    have, empty = set(fs.list_dirs(spark, folder)), sorted(set(dates or []) - filled)
    for day in [d for d in empty if f"{date_col}={d}" in have] or empty[:not have]:
        spark.createDataFrame([], df.drop(date_col).schema).write.mode("overwrite").parquet(f"{folder}/{date_col}={day}")


def append_new(spark: SparkSession, df: DataFrame, folder: str, key: str) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet stored; returns the rows appended.

    Re-running with the same input appends nothing, so a restarted run never
    stores a row twice. Earlier rows are never rewritten.
    """
    if fs.exists(spark, folder):
        stored = spark.read.parquet(folder).select(key)
        fresh = df.join(stored, key, "left_anti")
    else:
        fresh = df
    fresh = fresh.dropDuplicates([key])
    fresh.write.mode("append").parquet(folder)
    return fresh
