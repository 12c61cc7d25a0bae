"""Research-note search over the outbox: by entity, submitter and top-level notes only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.plans import proxy
from portrecon.plans.reconciliation import active_corporate_entities, ticker_exclusion_list
from portrecon.sources import read_table


def with_note_fields(outbox: DataFrame, submitter: str) -> DataFrame:
    """Outbox notes as searchable notes: entity list, submitter and (no) parent note."""
    return outbox.select(
        "note_id", F.array("entity").alias("entities"), "subject", "body", "note_type",
        F.lit(submitter).alias("submitter"), F.lit(None).cast("string").alias("parent_note_id"),
        "attachment_name",
    )


def find_notes(notes: DataFrame, entities: DataFrame | None = None, submitter: str | None = None,
               parents_only: bool = True) -> DataFrame:
    """Notes naming any of ``entities`` (one ``name`` column), by ``submitter``, top-level only if asked.

    The entity test is an equi-join on the exploded entity list, so searching
    for many entities at once stays one shuffle.
    """
    out = notes
    if submitter is not None:
        out = out.where(F.col("submitter") == submitter)
    if parents_only:
        out = out.where(F.col("parent_note_id").isNull())
    if entities is not None:
        hits = out.select("note_id", F.explode("entities").alias("name")).join(entities, "name").select(
            "note_id", "name"
        )
        out = out.join(hits, "note_id")
    return out


def note_search_job(spark: SparkSession, folder: str, submitter: str = "proxy_feed") -> DataFrame:
    """Top-level notes of the proxy feed about any active research-system company."""
    work = proxy.report_worklist(read_table(spark, folder, "proxy_index"))
    master = read_table(spark, folder, "security_master")
    outbox = proxy.as_notes(proxy.render_notes(work, proxy.company_matches(work, master)))
    notes = with_note_fields(outbox, submitter)
    active = active_corporate_entities(
        read_table(spark, folder, "rms_entities"), ticker_exclusion_list(read_table(spark, folder, "symbol_rules"))
    ).select(F.col("short_name").alias("name")).distinct()
    found = find_notes(notes, active, submitter, parents_only=True)
    return found.select("note_id", "name", "subject", "note_type", "submitter", "attachment_name")
