"""Loads of delivered files into tables, each checked before it replaces what readers see.

A load writes a new version of its table, or replaces single dates, and what
breaks the table's rules is set aside beside it. A load that fails leaves the
earlier tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import norm
from portrecon.operators.relational import check_constraints, require_non_empty
from portrecon.session import run_folder
from portrecon.sinks import archive_snapshot
from portrecon.sinks.stored_table import StoredTable
from portrecon.sources import read_table, scan_entities, scan_relationships, scan_ticker_list

INDEX_COLUMNS = ("meeting_id", "company_name", "ticker", "voting_policy_id", "meeting_date", "sedol", "cusip", "isin")


def checked(df: DataFrame, key: str) -> DataFrame:
    """``df``, refused when it is empty or its ``key`` is missing or repeated."""
    broken = check_constraints(require_non_empty(df, key), [key], [key]).take(5)
    if broken:
        raise ValueError(f"delivery not published: {[f'{r.constraint} {r.detail}: {r.rows} rows' for r in broken]}")
    return df


def publish(df: DataFrame, root: str) -> DataFrame:
    """Exchange the table at ``root`` for ``df`` and return the stored rows."""
    table = StoredTable(df.sparkSession, root)
    table.replace(df)
    return table.read()


def load_research_extract(spark: SparkSession, delivery: str, tables: str) -> DataFrame:
    """Load the research system's entities, relationships and excluded names; returns every loaded record.

    ``delivery`` holds the folders ``entities`` and ``relationships`` (JSON
    lines) and ``excluded_names`` (one name a line, kept exactly but for case).
    Nothing is published unless both extracts have rows and sound ids.
    """
    entities = checked(scan_entities(spark, f"{delivery}/entities"), "entity_id")
    edges = checked(scan_relationships(spark, f"{delivery}/relationships"), "rel_id")
    entities, edges = publish(entities, f"{tables}/entities"), publish(edges, f"{tables}/relationships")
    names = publish(scan_ticker_list(spark, f"{delivery}/excluded_names"), f"{tables}/excluded_names")
    return entities.select(
        F.lit("entity").alias("record"), F.col("entity_id").alias("id"), F.col("entity_type").alias("type"),
        "short_name", "long_name", "aliases",
    ).unionByName(edges.select(
        F.lit("relationship").alias("record"), F.col("rel_id").alias("id"), F.col("rel_type").alias("type"),
        F.col("child_short_name").alias("short_name"), F.col("child_name").alias("long_name"), "parent_id", "child_id",
    ), allowMissingColumns=True).unionByName(
        names.select(F.lit("excluded_name").alias("record"), F.col("name").alias("short_name")), allowMissingColumns=True,
    ).select("record", "id", "type", "short_name", "long_name", "aliases", "parent_id", "child_id")


def load_proxy_index(spark: SparkSession, delivery: str, table: str, quarantine: str) -> DataFrame:
    """Load delivered proxy index files, each named with its date (``..._yyyyMMdd.txt``), into ``table``.

    A file's first line names its columns, in any order; values are raw text
    between '|'. Lines with another number of fields go to ``quarantine`` with
    their file's name. The files' dates are replaced, other dates stay. A file
    that lacks a named column, or has no date in its name, fails the load.
    """
    lines = spark.read.option("lineSep", "\n").text(delivery).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line"),
    )
    # The first line of a file is the earliest of its first block.
    headers = lines.groupBy("file").agg(F.min(F.struct("_block", "_place", "line")).alias("_h")).select(
        "file", F.col("_h._place").alias("_header"), F.split("_h.line", r"\|").alias("_names"),
        F.try_to_date(F.regexp_extract("file", r"(\d{8})\.txt$", 1), "yyyyMMdd").alias("index_date"),
    )
    files = headers.select(
        "file", "index_date", F.array_except(F.array(*map(F.lit, INDEX_COLUMNS)), "_names").alias("missing")).collect()
    bad = [f"{f.file}: {', '.join(f.missing) or 'no date in its name'}" for f in files if f.missing or not f.index_date]
    if bad:
        raise ValueError(f"proxy index files without a named column or date: {bad[:5]}")
    dates = sorted({f.index_date for f in files})

    rows = lines.join(headers, "file").where(F.col("_place") != F.col("_header")).withColumn(
        "_values", F.split("line", r"\|", -1))
    readable = F.size("_values") == F.size("_names")
    fields = [F.get("_values", (F.array_position("_names", F.lit(c)) - 1).cast("int")).alias(c) for c in INDEX_COLUMNS]
    archive_snapshot(rows.where(~readable).select("index_date", "file", "line"), quarantine, "index_date", dates)
    archive_snapshot(rows.where(readable).select("index_date", *fields), table, "index_date", dates)
    return spark.read.parquet(table).select("index_date", *INDEX_COLUMNS)


def screening_status(delivered: DataFrame) -> DataFrame:
    """Delivered screening records with ``status``: loaded, superseded or missing_key.

    The table's key is the short name, ignoring case and trailing blanks; the
    latest record of a key is loaded. Winners join back on the record id, so a
    name delivered very often makes no large group.
    """
    latest = delivered.where(F.col("short_name").isNotNull()).groupBy(norm("short_name")).agg(
        F.max("metric_id").alias("metric_id")).select("metric_id", F.lit(True).alias("_latest"))
    status = F.when(F.col("short_name").isNull(), F.lit("missing_key")).when(
        F.col("_latest"), F.lit("loaded")).otherwise(F.lit("superseded"))
    return delivered.join(latest, "metric_id", "left").withColumn("status", status).drop("_latest")


def load_screening_metrics(delivered: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Replace the screening table by the delivery's loadable records and set the others aside; returns both."""
    judged = screening_status(delivered)
    aside = publish(judged.where(F.col("status") != "loaded"), quarantine)
    loaded = publish(judged.where(F.col("status") == "loaded").drop("status"), table)
    return loaded.withColumn("status", F.lit("loaded")).unionByName(aside)


def screening_metrics_load_job(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "screening_metrics")
    rows = load_screening_metrics(read_table(spark, folder, "screening_metrics"), f"{out}/table", f"{out}/quarantine")
    return rows.select("metric_id", "short_name", "status", "asof_date")
