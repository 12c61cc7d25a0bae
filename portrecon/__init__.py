"""portrecon: portfolio holdings and security reference data jobs on Spark.

The package resolves accounting positions to canonical tickers, computes
portfolio weights and market-data snapshots, reconciles holdings, names and
industry classifications against a research system, routes proxy-voting
reports to securities and keeps ESG ratings current. Every job is a
DataFrame plan; I/O lives in ``sources`` and ``sinks``.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
