"""Formatted screening display of precomputed per-ticker metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from portrecon.functions import format_price, format_whole
from portrecon.sources import read_table

# Ratio metrics shown to two decimal places, in display order.
TWO_PLACE_METRICS = (
    "rev_growth_next_qtr_vs_pri_yr_pct", "rev_growth_ntm_vs_pri_yr_pct", "op_margin_next_qtr_pct",
    "op_margin_ntm_vs_pri_yr_pct", "eps_next_qtr_pct", "eps_growth_ntm_vs_pri_yr_pct", "ev_to_ntm_ebit",
    "pe_ntm", "pe_ntm_plus1", "rev_growth_ttm_vs_pri_yr_pct", "eps_growth_ttm_vs_pri_yr_pct",
    "eps_growth_ntm_plus1_vs_pri_yr_pct", "short_interest", "days_to_cover", "dividend_yield",
    "insider_ownership_pct", "stock_perf_ttm", "stock_perf_ttm_minus_eps_growth_ttm", "sell_side_buy_rating",
    "op_margin_ntm_pct", "sales_4wk_pct_chg", "eps_4wk_pct_chg", "return_to_sell_side_px_target",
)
# Valuation history shown to one decimal place.
ONE_PLACE_METRICS = ("min_pe_last_5yrs", "max_pe_last_5yrs", "avg_pe_last_5yrs")


def screening_view(metrics: DataFrame) -> DataFrame:
    """33 display columns: rounded ratios (half away from zero), money-formatted price,
    comma-grouped enterprise value and market cap in millions."""
    return metrics.select(
        "short_name", "long_name",
        *[F.col(c).cast(DecimalType(20, 2)).alias(c) for c in TWO_PLACE_METRICS],
        *[F.col(c).cast(DecimalType(20, 1)).alias(c) for c in ONE_PLACE_METRICS],
        "crncy",
        format_price("crncy", "px_last").alias("share_price"),
        format_whole("cur_entp_val").alias("cur_entp_val"),
        format_whole("cur_mkt_cap", millions=True).alias("cur_mkt_cap"),
        "asof_date",
    )


def screening_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening_view(read_table(spark, folder, "screening_metrics"))
