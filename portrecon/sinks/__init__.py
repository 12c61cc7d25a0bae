"""Writers for reloads, lists, feeds, reports, archives, outboxes and versioned tables."""

from portrecon.sinks.writers import (
    append_new,
    archive_snapshot,
    delimited_lines,
    stored,
    write_lines,
    write_report,
    write_symbol_lists,
    write_delimited_feed,
)

__all__ = [
    "append_new",
    "archive_snapshot",
    "delimited_lines",
    "stored",
    "write_lines",
    "write_report",
    "write_symbol_lists",
    "write_delimited_feed",
]
