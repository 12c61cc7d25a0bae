"""Position-history reports: as-of snapshots, first-seen dates, holding periods, late loads and key checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import norm
from portrecon.operators.relational import require_non_empty
from portrecon.sources import read_table


def _date(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def latest_date_at_or_before(df: DataFrame, date_col: str, cutoff=None) -> DataFrame:
    """One-row DataFrame with the table-wide latest ``date_col`` at or before ``cutoff``."""
    if cutoff is not None:
        df = df.where(F.col(date_col) <= _date(cutoff))
    return df.agg(F.max(date_col).alias("_snapshot_date"))


def snapshot_asof(df: DataFrame, date_col: str = "asof_date", cutoff=None) -> DataFrame:
    """Rows on the latest date at or before ``cutoff``; the date is taken over the whole table.

    The latest date is a scalar subquery, whose value Spark hands to the scan
    as a pushed filter.
    """
    latest = latest_date_at_or_before(df.select(date_col), date_col, cutoff)
    return df.where(F.col(date_col) == latest.scalar())


def first_seen(positions: DataFrame) -> DataFrame:
    """Per symbol (ignoring case and trailing blanks): first and last as-of date and distinct dates."""
    return positions.groupBy(norm("symbol").alias("symbol")).agg(
        F.min("asof_date").alias("first_seen"),
        F.max("asof_date").alias("last_seen"),
        F.count_distinct("asof_date").alias("dates"),
    )


def merge_first_seen(stored: DataFrame | None, positions: DataFrame) -> DataFrame:
    """(symbol, first_seen) kept up to date from newly loaded positions.

    A daily job merges the day's rows into the stored table (a minimum per
    symbol) instead of scanning the whole position history again.
    """
    fresh = positions.groupBy(norm("symbol").alias("symbol")).agg(F.min("asof_date").alias("first_seen"))
    if stored is None:
        return fresh
    return stored.select("symbol", "first_seen").unionByName(fresh).groupBy("symbol").agg(
        F.min("first_seen").alias("first_seen")
    )


def holding_periods(positions: DataFrame) -> DataFrame:
    """Per (portfolio, symbol): first and last as-of date, distinct dates and rows."""
    return positions.groupBy(norm("portfolio").alias("portfolio"), norm("symbol").alias("symbol")).agg(
        F.min("asof_date").alias("first_date"),
        F.max("asof_date").alias("last_date"),
        F.count_distinct("asof_date").alias("dates"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_restatements(positions: DataFrame, grace_days: int = 2) -> DataFrame:
    """Snapshots that received rows at or after midnight of as-of date + ``grace_days``."""
    late = F.col("loaded_at") >= F.date_add("asof_date", grace_days).cast("timestamp_ntz")
    return (
        positions.groupBy(norm("portfolio").alias("portfolio"), "asof_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("late_rows") > 0)
    )


def duplicate_keys(df: DataFrame, keys: dict, full_columns: list[str]) -> DataFrame:
    """Keys held by more than one row, with row count and count of distinct full rows.

    ``keys`` maps output names to key expressions. Rows are first reduced to
    distinct full rows with their multiplicity (a map-side partial aggregate),
    so a hot key never gathers all of its raw rows in one task.
    """
    per_row = df.groupBy(*full_columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*[expr.alias(name) for name, expr in keys.items()])
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def position_key_check(positions: DataFrame) -> DataFrame:
    keys = {"portfolio": norm("portfolio"), "asof_date": F.col("asof_date"), "symbol": norm("symbol")}
    return duplicate_keys(positions, keys, positions.columns)


def master_figi_duplicates(master: DataFrame) -> DataFrame:
    """FIGIs with more than one master row: rows, distinct full rows, distinct client ids."""
    per_row = master.groupBy(*master.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("figi")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("client_security_id").alias("client_ids"),
        )
        .where(F.col("rows") > 1)
    )


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables

POSITION_TABLE_COLUMNS = [
    "seq", "portfolio", "portfolio_name", "symbol", "cusip", "security_name", "security_type_code",
    "market_value", "percent_assets", "side", "asof_date", "loaded_at",
]


def positions_asof_snapshot_job(spark: SparkSession, folder: str, cutoff="2024-06-15") -> DataFrame:
    return snapshot_asof(read_table(spark, folder, "positions", POSITION_TABLE_COLUMNS), "asof_date", cutoff)


def symbol_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_seen(read_table(spark, folder, "positions", ["symbol", "asof_date"]))


def holding_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return holding_periods(read_table(spark, folder, "positions", ["portfolio", "symbol", "asof_date"]))


def late_position_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_restatements(read_table(spark, folder, "positions", ["portfolio", "asof_date", "loaded_at"]))


def position_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys of the delivered positions; an empty delivery is refused."""
    return position_key_check(require_non_empty(read_table(spark, folder, "positions", POSITION_TABLE_COLUMNS), "positions"))


def master_figi_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return master_figi_duplicates(read_table(spark, folder, "security_master"))


# ---------------------------------------------------------------------------
# reference SQL (DuckDB dialect)

POSITIONS_ASOF_SNAPSHOT_SQL = """
SELECT * FROM positions
WHERE asof_date = (SELECT max(asof_date) FROM positions WHERE asof_date <= DATE '2024-06-15')
"""

SYMBOL_FIRST_SEEN_SQL = """
SELECT upper(rtrim(symbol)) AS symbol, min(asof_date) AS first_seen, max(asof_date) AS last_seen,
       count(DISTINCT asof_date) AS dates
FROM positions GROUP BY 1
"""

HOLDING_PERIODS_SQL = """
SELECT upper(rtrim(portfolio)) AS portfolio, upper(rtrim(symbol)) AS symbol, min(asof_date) AS first_date,
       max(asof_date) AS last_date, count(DISTINCT asof_date) AS dates, count(*) AS rows
FROM positions GROUP BY 1, 2
"""

LATE_POSITION_RESTATEMENTS_SQL = """
SELECT upper(rtrim(portfolio)) AS portfolio, asof_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(asof_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM positions GROUP BY 1, 2 HAVING late_rows > 0
"""

POSITION_KEY_CHECK_SQL = """
SELECT upper(rtrim(portfolio)) AS portfolio, asof_date, upper(rtrim(symbol)) AS symbol, count(*) AS rows,
       count(DISTINCT (seq, portfolio, portfolio_name, symbol, cusip, security_name, security_type_code,
                       market_value, percent_assets, side, asof_date, loaded_at)) AS distinct_rows
FROM positions GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

MASTER_FIGI_DUPLICATES_SQL = """
SELECT figi, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM security_master) x WHERE x.figi = s.figi) AS distinct_rows,
       count(DISTINCT client_security_id) AS client_ids
FROM security_master s GROUP BY figi HAVING count(*) > 1
"""
