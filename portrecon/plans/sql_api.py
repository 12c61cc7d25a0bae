"""SQL surface: the security list as a SQL table function, plus export and weight table functions.

Positions joined to the stored symbol resolution are registered as a view; each
function filters that view, so only the asked-for date's positions are read and
no symbol is resolved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portrecon.plans import holdings, resolution
from portrecon.session import run_folder
from portrecon.sources import read_table

_LIST_COLUMNS = """ticker, symbol, cusip, security_name, portfolio, market_value, percent_assets, asset_type,
         side, asof_date AS report_date, crosswalk_type, crosswalk_symbol, crosswalk_figi, figi,
         client_security_id, master_name, master_cusip, master_sedol, gics_sector, gics_industry, security_type"""

SECURITY_LIST_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION security_list(
    p_portfolio STRING, p_date DATE, p_side STRING DEFAULT '')
RETURNS TABLE (
    ticker STRING, symbol STRING, cusip STRING, security_name STRING, portfolio STRING,
    market_value DECIMAL(18,6), percent_assets DECIMAL(18,6), asset_type STRING, side STRING, report_date DATE,
    crosswalk_type STRING, crosswalk_symbol STRING, crosswalk_figi STRING, figi STRING,
    client_security_id STRING, master_name STRING, master_cusip STRING, master_sedol STRING,
    gics_sector STRING, gics_industry STRING, security_type STRING)
RETURN
  SELECT """ + _LIST_COLUMNS + """
  FROM portrecon_resolved_positions
  WHERE asof_date = p_date AND upper(rtrim(portfolio)) = upper(rtrim(p_portfolio))
    AND (coalesce(lower(rtrim(p_side)), '') NOT IN ('long', 'short') OR exposure = lower(rtrim(p_side)))
"""

SYMBOL_EXPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION portfolio_symbol_export(p_date DATE)
RETURNS TABLE (export_list STRING, ticker STRING)
RETURN
  SELECT c.export_list, min(r.ticker) AS ticker
  FROM portrecon_resolved_positions r
  JOIN portrecon_portfolios c ON upper(rtrim(r.portfolio)) = upper(rtrim(c.portfolio))
  WHERE r.asof_date = p_date AND c.export_list IS NOT NULL AND r.ticker IS NOT NULL
    AND (coalesce(lower(rtrim(c.side)), '') NOT IN ('long', 'short') OR r.exposure = lower(rtrim(c.side)))
  GROUP BY c.export_list, upper(rtrim(r.ticker))
"""

PORTFOLIO_WEIGHTS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION portfolio_weights(p_date DATE)
RETURNS TABLE (weight_column STRING, ticker STRING, weight DECIMAL(19,8))
RETURN
  SELECT c.weight_column, min(r.ticker) AS ticker, CAST(sum(CAST(r.percent_assets AS DECIMAL(18,10))) AS DECIMAL(19,8)) AS weight
  FROM portrecon_resolved_positions r
  JOIN portrecon_portfolios c ON upper(rtrim(r.portfolio)) = upper(rtrim(c.portfolio))
  WHERE r.asof_date = p_date AND c.weight_column IS NOT NULL AND r.ticker IS NOT NULL
  GROUP BY c.weight_column, upper(rtrim(r.ticker))
"""


def register_sql_api(spark: SparkSession, positions: DataFrame, resolved_symbols: DataFrame, portfolios: DataFrame) -> None:
    """Register views and the table functions ``security_list``, ``portfolio_symbol_export`` and
    ``portfolio_weights`` for SQL users of this session."""
    rows = holdings.with_resolution(holdings.eligible_positions(positions), resolved_symbols)
    rows.createOrReplaceTempView("portrecon_resolved_positions")
    portfolios.createOrReplaceTempView("portrecon_portfolios")
    spark.sql(SECURITY_LIST_FUNCTION)
    spark.sql(SYMBOL_EXPORT_FUNCTION)
    spark.sql(PORTFOLIO_WEIGHTS_FUNCTION)


def register_from_folder(spark: SparkSession, folder: str, root: str) -> None:
    """Bring the symbol resolution under ``root`` up to date with the tables of ``folder`` and register the functions."""
    positions, *inputs = holdings.load_inputs(spark, folder)
    resolution.refresh_resolution(spark, root, positions, *inputs)
    register_sql_api(spark, positions, resolution.resolution(spark, root), read_table(spark, folder, "portfolios"))


def security_list_sql_function_job(spark: SparkSession, folder: str, portfolio: str = "@allfunds",
                                   asof: str = "2024-12-31") -> DataFrame:
    """The firm-wide security list through the SQL table function, side omitted."""
    register_from_folder(spark, folder, run_folder(spark, "resolution"))
    return spark.sql("SELECT * FROM security_list(:portfolio, CAST(:asof AS DATE))",
                     args={"portfolio": portfolio, "asof": asof})
