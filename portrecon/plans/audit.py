"""ESG batch audit: status overlay of one batch and its research-system upload failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import canonical_ticker, fallback, norm
from portrecon.plans.frontsheet import front_sheet
from portrecon.sources import read_table


def _day(d):
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def audit_overlay(audit: DataFrame, state: DataFrame, market: DataFrame, batch_id: int, asof) -> DataFrame:
    """Status of every security of one batch; ISIN and name fall back to market data; processed first.

    The market-data side is filtered to one pull date, which makes its join
    an inner join: securities without a pull on that date drop out.
    """
    aud = audit.where(F.col("batch_id") == batch_id)
    st = state.select("state_id", F.col("isin").alias("_s_isin"), F.col("security_name").alias("_s_name"),
                      "rms_ticker")
    mkt = market.where(F.col("asof_date") == F.lit(_day(asof))).select(
        F.col("figi").alias("_m_figi"), F.col("isin").alias("_m_isin"), F.col("name").alias("_m_name")
    ).dropDuplicates(["_m_figi", "_m_isin", "_m_name"])
    out = aud.join(st, "state_id", "left").join(mkt, aud["figi"] == mkt["_m_figi"], "inner")
    return out.select(
        fallback("_s_isin", "_m_isin").alias("isin"), fallback("_s_name", "_m_name").alias("security_name"),
        "rms_ticker", "is_processed", "figi",
    ).orderBy(F.col("is_processed").desc(), "figi")


def audit_failures(audit: DataFrame, market: DataFrame, sheet: DataFrame, batch_id: int, asof,
                   stage: str = "rms") -> DataFrame:
    """Unprocessed securities of one batch that failed at ``stage``, with ticker, return code and message.

    Each is paired with every market-data pull of its figi on ``asof``, and that with every sheet row of the
    pull's canonical ticker, so repeated pulls and sheet rows repeat it. Texts compare without case and
    trailing blanks.
    """
    failed = audit.where((F.col("batch_id") == batch_id) & (F.col("is_processed") == 0) & (norm("error_in") == norm(F.lit(stage))))
    pulls = market.where(F.col("asof_date") == F.lit(_day(asof))).select(
        norm("figi").alias("_figi"), norm(canonical_ticker("ticker", "exch_code")).alias("_ticker"))
    rows = sheet.select(norm("ticker").alias("_ticker"), F.col("rms_symbol").alias("ticker"))
    out = failed.join(pulls, norm(failed["figi"]) == F.col("_figi")).join(rows, "_ticker")
    return out.select("ticker", "figi", "security_name", "upload_rc", "upload_path", "error_message", "asof_date")


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def esg_audit_overlay_job(spark: SparkSession, folder: str, batch_id: int = 1011, asof="2024-12-31") -> DataFrame:
    return audit_overlay(read_table(spark, folder, "rating_audit"), read_table(spark, folder, "rating_state"),
                         read_table(spark, folder, "market_data"), batch_id, asof)


def esg_audit_failures_job(spark: SparkSession, folder: str, batch_id: int = 1011, asof="2024-12-31") -> DataFrame:
    sheet = front_sheet(read_table(spark, folder, "security_master"), f"{asof} 00:00:00")
    return audit_failures(read_table(spark, folder, "rating_audit"), read_table(spark, folder, "market_data"), sheet, batch_id, asof)
