"""Streams fed as many small files: split batches, restarts on the same checkpoint, replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from portrecon.plans import holdings, market_data, ratings
from portrecon.sources import read_table
from portrecon.streaming import jobs as streaming
from tests.compare import assert_same_rows, spark_rows


def _land(df, folder: str, chunks: list) -> None:
    """Write each chunk as its own file, in order (later chunks land later)."""
    for cond in chunks:
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_rating_stream_with_batches_split_over_micro_batches(spark, sf_dir, scratch):
    responses = read_table(spark, sf_dir, "rating_responses")
    batches = [r.batch_id for r in responses.select("batch_id").distinct().orderBy("batch_id").collect()]
    landed = f"{scratch}/landed"
    chunks = []
    for b in batches:
        chunks += [(F.col("batch_id") == b) & (F.col("response_id") % 2 == 0),
                   (F.col("batch_id") == b) & (F.col("response_id") % 2 == 1)]
    _land(responses, landed, chunks)
    state = read_table(spark, sf_dir, "rating_state")
    got = streaming.stream_rating_sync(spark, landed, state, f"{scratch}/stream", max_files=1)
    want = ratings.sync_ratings(spark, responses, state, f"{scratch}/batch")
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns), "split batches")


def test_weights_stream_restarted_after_more_files_land(spark, sf_dir, scratch):
    positions = read_table(spark, sf_dir, "positions")
    landed = f"{scratch}/landed"
    pos, cw, ms, rules = holdings.load_inputs(spark, sf_dir)
    _land(positions, landed, [F.col("seq") % 3 == 0, F.col("seq") % 3 == 1])
    streaming.stream_position_weights(spark, landed, cw, ms, rules, f"{scratch}/w", max_files=1)
    _land(positions, landed, [F.col("seq") % 3 == 2])
    got = streaming.stream_position_weights(spark, landed, cw, ms, rules, f"{scratch}/w", max_files=1)
    want = holdings.portfolio_weight_history(pos, cw, ms, rules)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns), "restart")


def test_market_stream_in_any_order_with_repeats(spark, sf_dir, scratch):
    market = read_table(spark, sf_dir, "market_data")
    requests = read_table(spark, sf_dir, "data_requests")
    landed = f"{scratch}/landed"
    _land(market, landed, [F.col("asof_date") > "2024-12-26", F.col("asof_date") <= "2024-12-26",
                           F.col("asof_date") == "2024-12-31"])
    got = streaming.stream_market_dedupe(spark, landed, requests, f"{scratch}/m", max_files=1)
    want = market_data.priority_dedupe(market, requests)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns), "any order")
