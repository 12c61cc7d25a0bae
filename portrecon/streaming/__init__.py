"""Structured Streaming versions of the weights, market-data and ESG rating jobs."""

from portrecon.streaming.jobs import stream_market_dedupe, stream_position_weights, stream_rating_sync

__all__ = ["stream_market_dedupe", "stream_position_weights", "stream_rating_sync"]
