"""Readers for landed tables and files."""

from portrecon.sources.files import (
    read_attachments,
    scan_attachments,
    scan_entities,
    scan_relationships,
    scan_ticker_list,
)
from portrecon.sources.tables import TABLES, load_tables, read_table, scan_table

__all__ = [
    "TABLES",
    "load_tables",
    "read_attachments",
    "read_table",
    "scan_table",
    "scan_attachments",
    "scan_entities",
    "scan_relationships",
    "scan_ticker_list",
]
