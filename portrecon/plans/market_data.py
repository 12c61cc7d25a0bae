"""Vendor market data: requester attachment and one preferred row per FIGI and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.functions import norm
from portrecon.operators.relational import exclude_security_types
from portrecon.plans.positions import snapshot_asof
from portrecon.sources import read_table

MARKET_COLUMNS = [
    "asof_date", "request_identifier", "figi", "ticker", "exch_code", "market_sector", "security_type",
    "market_status", "name", "cusip", "sedol", "isin",
]

# Requester ranking: accounting first, research system second, anything else last.
SOURCE_PRIORITY = {"ACCT": 1, "RMS": 2}


def attach_request_source(market: DataFrame, requests: DataFrame, request_id: str = "rms") -> DataFrame:
    """Left join of market rows to the requests of ``request_id`` on identifier and date.

    The request-id test belongs to the join, so market rows without such a
    request stay (with null source columns). Identifier and request id
    compare ignoring case and trailing blanks.
    """
    reqs = requests.where(norm("request_id") == request_id.upper()).select(
        norm("request_identifier").alias("_rid"), F.col("asof_date").alias("_rdate"),
        "source_system", F.col("source_security_id"),
    )
    cond = (norm(market["request_identifier"]) == reqs["_rid"]) & (market["asof_date"] == reqs["_rdate"])
    return market.join(reqs, cond, "left").drop("_rid", "_rdate")


def source_rank(source: str = "source_system") -> Column:
    rank = F.lit(3)
    for name, value in sorted(SOURCE_PRIORITY.items(), key=lambda kv: -kv[1]):
        rank = F.when(norm(source) == name, F.lit(value)).otherwise(rank)
    return rank


def not_index(df: DataFrame) -> DataFrame:
    """Drops index rows; a null security type is dropped too."""
    return exclude_security_types(df, ["Equity Index"], keep_null=False)


def preferred_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` (null keys form one group): best source rank, then smallest
    source id, request identifier and source system, nulls first.

    Implemented as a min over a struct of the ordering columns followed by
    the row itself, so the pick is a hash aggregate with map-side partial
    aggregation: a FIGI holding a large share of the rows is reduced inside
    each task before the shuffle instead of being sorted in one task. The
    row fields make ties between identical orderings deterministic.
    """
    value_cols = [c for c in df.columns if c not in keys]
    order = F.struct(
        source_rank().alias("r"),
        F.col("source_security_id").alias("sid"),
        F.col("request_identifier").alias("rid"),
        F.col("source_system").alias("src"),
        F.struct(*value_cols).alias("row"),
    )
    picked = df.groupBy(*keys).agg(F.min(order).alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in value_cols])


def latest_market_data(market: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per FIGI on the table-wide latest pull date, accounting requester first."""
    latest = snapshot_asof(market, "asof_date")
    rows = attach_request_source(not_index(latest), requests)
    out = preferred_rows(rows, ["figi"])
    return out.select(*MARKET_COLUMNS, "source_system", "source_security_id")


def priority_dedupe(market: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (asof_date, FIGI) over the whole history."""
    rows = attach_request_source(not_index(market), requests)
    out = preferred_rows(rows, ["asof_date", "figi"])
    return out.select("asof_date", "figi", "request_identifier", "ticker", "security_type",
                      "source_system", "source_security_id")


def dedupe_by_priority_window(df: DataFrame, keys: list[str]) -> DataFrame:
    """Window form of :func:`preferred_rows` (row_number over the same order)."""
    w = Window.partitionBy(*keys).orderBy(
        source_rank().asc(), F.col("source_security_id").asc_nulls_first(),
        F.col("request_identifier").asc_nulls_first(), F.col("source_system").asc_nulls_first(),
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def latest_market_data_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_market_data(read_table(spark, folder, "market_data"), read_table(spark, folder, "data_requests"))


def market_data_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = attach_request_source(read_table(spark, folder, "market_data"), read_table(spark, folder, "data_requests"))
    return rows.select("asof_date", "request_identifier", "figi", "ticker", "security_type",
                       "source_system", "source_security_id")


def market_data_priority_dedupe_job(spark: SparkSession, folder: str) -> DataFrame:
    return priority_dedupe(read_table(spark, folder, "market_data"), read_table(spark, folder, "data_requests"))

