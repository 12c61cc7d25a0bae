"""Scalar Column functions shared by the jobs. All are built-in Spark expressions."""

from portrecon.functions.scalar import (
    asset_type,
    best_identifier,
    canonical_ticker,
    clean_class_value,
    crosswalk_root,
    delimited_line,
    exposure_side,
    fallback,
    format_date,
    format_price,
    format_whole,
    holding_key,
    norm,
    normalize_name,
    option_root,
    parse_date,
    render_proxy_note,
    report_file_names,
    round_metrics,
    strip_class_suffix,
    usd_price,
)

__all__ = [
    "asset_type",
    "best_identifier",
    "canonical_ticker",
    "clean_class_value",
    "crosswalk_root",
    "delimited_line",
    "exposure_side",
    "fallback",
    "format_date",
    "format_price",
    "format_whole",
    "holding_key",
    "norm",
    "normalize_name",
    "option_root",
    "parse_date",
    "render_proxy_note",
    "report_file_names",
    "round_metrics",
    "strip_class_suffix",
    "usd_price",
]
