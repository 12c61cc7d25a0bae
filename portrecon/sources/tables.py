"""Landed tables: names, columns and readers.

Every reader selects the columns a job needs by name, so the Parquet scan
reads only those columns (``ReadSchema`` in the plan) and filters written on
raw columns reach the scan as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed tables the jobs read, by logical name.
TABLES = (
    "positions",
    "security_master",
    "symbol_map",
    "symbol_rules",
    "portfolios",
    "rms_entities",
    "rms_relationships",
    "market_data",
    "data_requests",
    "proxy_index",
    "rating_responses",
    "rating_state",
    "rating_audit",
    "screening_metrics",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed Parquet table from ``folder``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def load_tables(spark: SparkSession, folder: str, names=TABLES) -> dict[str, DataFrame]:
    """All named tables of a folder, lazily."""
    return {name: read_table(spark, folder, name) for name in names}


def scan_table(spark: SparkSession, source: str, fmt: str = "parquet", query: str | None = None,
               options: dict | None = None) -> DataFrame:
    """Read a table from a path, a catalog name or a JDBC source.

    ``fmt='jdbc'`` reads ``query`` (or ``options['dbtable']``) from the URL in
    ``source``; pass ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` in ``options`` so the read is split across executors.
    ``fmt='catalog'`` reads a table registered in the session catalog.
    """
    options = dict(options or {})
    if fmt == "catalog":
        return spark.table(source)
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", source)
        if query is not None:
            reader = reader.option("query", query)
        return reader.options(**options).load()
    return spark.read.format(fmt).options(**options).load(source)
