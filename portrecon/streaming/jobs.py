"""Structured Streaming jobs: continuous position weights, market-data dedupe and ESG rating state.

Each stream hands its micro-batches to ``foreachBatch``, which reuses the
batch plans of :mod:`portrecon.plans` and updates a stored table so that a
replayed micro-batch (after a restart from the checkpoint) changes nothing:

* weights: every micro-batch stores its partial sums under its own batch id
  (an overwrite, so a replay rewrites the same rows); the weights of the
  (portfolio, date) keys it touches are then recomputed from all partials of
  those dates and their date partitions overwritten;
* market data: the kept row per (date, FIGI) is a minimum over a total order,
  so merging a replayed micro-batch again gives the same row;
* ratings: every response is kept once; the batches a micro-batch touches are
  applied again to the state before them, with all their rows seen so far, so
  a batch split across micro-batches ends with the same state as the whole
  batch at once.

No watermark is set: late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from portrecon.plans import holdings, market_data, ratings
from portrecon.session import run_folder
from portrecon.sinks import fs
from portrecon.sinks.stored_table import StoredTable
from portrecon.sinks.writers import write_partitions
from portrecon.sources import read_table
from portrecon.sources.tables import table_path


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream.

    ``path`` is normally a folder new files land in; a single landed file is
    streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# position weights


def weights_handler(spark: SparkSession, crosswalk: DataFrame, master: DataFrame, rules: DataFrame, root: str):
    """foreachBatch handler keeping ``root/weights`` (partitioned by report_date) current."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = holdings.portfolio_weight_history(batch, crosswalk, master, rules)
        partial.write.mode("overwrite").partitionBy("report_date").parquet(f"{root}/partials/batch={batch_id}")
        dates = [n.split("=", 1)[1] for n in fs.list_dirs(spark, f"{root}/partials/batch={batch_id}")
                 if n.startswith("report_date=")]
        if not dates:
            return
        # report_date is a partition column of the partials, so this reads only the touched dates.
        parts = spark.read.parquet(f"{root}/partials").where(F.col("report_date").isin(dates))
        merged = parts.groupBy("portfolio", F.col("report_date").cast("date").alias("report_date"), "ticker").agg(
            F.sum("weight").cast(DecimalType(38, 10)).alias("weight"),
            F.sum("positions").cast("bigint").alias("positions"),
        )
        write_partitions(merged, f"{root}/weights", "report_date")

    return handle


def stream_position_weights(spark: SparkSession, positions_path: str, crosswalk: DataFrame, master: DataFrame,
                            rules: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Run the weights stream over everything available and return the stored weights."""
    handler = weights_handler(spark, crosswalk, master, rules, root)
    _run(_stream(spark, positions_path, max_files), handler, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/weights").select("portfolio", "report_date", "ticker", "weight", "positions")


# ---------------------------------------------------------------------------
# market data


def market_handler(spark: SparkSession, requests: DataFrame, root: str):
    """foreachBatch handler keeping the preferred row per (asof_date, figi) in ``root/kept``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = market_data.preferred_rows(
            market_data.attach_request_source(market_data.not_index(batch), requests), ["asof_date", "figi"]
        )
        fresh.write.mode("overwrite").parquet(f"{root}/incoming/batch={batch_id}")
        stored = spark.read.parquet(f"{root}/incoming/batch={batch_id}")
        dates = [r.asof_date for r in stored.select("asof_date").distinct().collect()]
        if not dates:
            return
        candidates = spark.read.parquet(f"{root}/incoming").where(F.col("asof_date").isin(dates)).drop("batch")
        best = market_data.preferred_rows(candidates, ["asof_date", "figi"])
        write_partitions(best, f"{root}/kept", "asof_date")

    return handle


def stream_market_dedupe(spark: SparkSession, market_path: str, requests: DataFrame, root: str,
                         max_files: int | None = None) -> DataFrame:
    _run(_stream(spark, market_path, max_files), market_handler(spark, requests, root), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/kept").select(
        "asof_date", "figi", "request_identifier", "ticker", "security_type", "source_system", "source_security_id"
    )


# ---------------------------------------------------------------------------
# ESG ratings


def ratings_handler(spark: SparkSession, initial_state: DataFrame, root: str):
    """foreachBatch handler that keeps the state under ``root`` current as responses land."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = StoredTable(spark, f"{root}/requests")
        if requests.note.get("micro_batch", -1) < batch_id:
            requests.append(ratings.judged_requests(batch), {"micro_batch": batch_id})
        touched = [r.batch_id for r in batch.select("batch_id").distinct().collect()]
        if touched:
            ratings.apply_from(spark, initial_state, root, touched)

    return handle


def stream_rating_sync(spark: SparkSession, responses_path: str, initial_state: DataFrame, root: str,
                       max_files: int | None = None) -> DataFrame:
    _run(_stream(spark, responses_path, max_files), ratings_handler(spark, initial_state, root), f"{root}/checkpoint")
    return ratings.state_after(StoredTable(spark, f"{root}/state").read())


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def position_stream_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_position_weights(
        spark, table_path(folder, "positions"), read_table(spark, folder, "symbol_map"),
        read_table(spark, folder, "security_master"), read_table(spark, folder, "symbol_rules"),
        run_folder(spark, "position_weights_stream"),
    )


def market_data_stream_dedupe_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_market_dedupe(spark, table_path(folder, "market_data"), read_table(spark, folder, "data_requests"),
                                run_folder(spark, "market_stream"))


def rating_response_stream_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_rating_sync(spark, table_path(folder, "rating_responses"), read_table(spark, folder, "rating_state"),
                              run_folder(spark, "rating_stream"))
