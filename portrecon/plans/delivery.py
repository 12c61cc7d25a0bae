"""Delivers report files to the research system as notes that carry the file itself.

Notes go to an outbox that takes each one once. For proxy reports every attempt is
logged, and a later run tries only what has failed so far; what can't be delivered
is listed with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import norm
from portrecon.plans import proxy
from portrecon.sinks import stored
from portrecon.sinks.stored_table import StoredTable

FILE = ["folder", "file_name"]  # where a report lies among the landed files
NOTE_COLUMNS = ["note_id", "entity", "subject", "body", "attachment_name", "content"]


def put_notes(notes: DataFrame, files: DataFrame, outbox: str) -> None:
    """Add ``notes`` (note_id, entity, subject, body, attachment_name and the file's place) that the outbox lacks.

    Only the files of new notes are read. The outbox's notes are never rewritten.
    """
    table = StoredTable(notes.sparkSession, outbox)
    if table.version:
        notes = notes.join(table.read().select("note_id"), "note_id", "left_anti")
    table.append(notes.dropDuplicates(["note_id"]).join(files.select(*FILE, "content"), FILE).select(*NOTE_COLUMNS))


def _note_id(*parts: str) -> F.Column:
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256)


def is_company(entities: DataFrame) -> DataFrame:
    """The entities that take notes about a company."""
    return entities.where(F.col("entity_type") == "Corporate")


# ---------------------------------------------------------------------------
# reports behind changed ESG ratings


def rating_report_status(changes: DataFrame, entities: DataFrame) -> DataFrame:
    """``changes`` of the rating sync with ``entity``, who gets the report, and ``status``.

    That is the request's own ticker, else the first company known by its ISIN. The status is 'note', or the first
    reason against one: 'no_change', 'no_report' or 'no_entity'.
    """
    by_isin = is_company(entities).select(F.explode("aliases").alias("isin"), "short_name").where(F.trim("isin") != "").groupBy(
        "isin").agg(F.min("short_name").alias("_company"))
    status = (
        F.when(F.col("action") == "none", "no_change")
        .when(F.col("report_file").isNull(), "no_report")
        .when(F.col("entity").isNull(), "no_entity")
        .otherwise("note")
    )
    return changes.join(by_isin, "isin", "left").withColumn("entity", F.coalesce("rms_ticker", "_company")).withColumn(
        "status", status).drop("_company")


def deliver_rating_reports(changes: DataFrame, entities: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Put the report of every changed rating into ``root``/outbox and list the others in ``root``/undelivered.

    A request's report lies in the folder named by its response id. Returns every compared request with its status
    and the size of the delivered file.
    """
    judged = stored(rating_report_status(changes, entities).withColumns(
        {"folder": F.col("response_id").cast("string"), "file_name": F.col("report_file")}), "rating_reports")
    text = lambda label, c: F.concat(F.lit(f"{label}: "), F.coalesce(F.col(c).cast("string"), F.lit("")))
    put_notes(judged.where("status = 'note'").select(
        _note_id("folder", "file_name", "entity").alias("note_id"), "entity",
        F.concat("entity", F.lit(" ESG Rating "), F.coalesce("current_rating", F.lit(""))).alias("subject"),
        F.concat_ws("\n", text("Security", "security_name"), text("Rating", "current_rating"), text("Previous Rating", "previous_rating"),
                    text("Rating Trend", "rating_trend"), text("Rating Date", "rating_date")).alias("body"),
        F.col("report_file").alias("attachment_name"), *FILE), files, f"{root}/outbox")
    StoredTable(changes.sparkSession, f"{root}/undelivered").replace(
        judged.where("status <> 'note'").select("batch_id", "symbol", "response_id", "entity", F.col("status").alias("reason")))
    sizes = files.select(*FILE, F.col("length").alias("attachment_bytes"))
    return judged.join(sizes, [(judged[c] == sizes[c]) & (judged["status"] == "note") for c in FILE], "left").select(
        "batch_id", "symbol", "response_id", "entity", "status",
        F.when(F.col("status") == "note", F.col("report_file")).alias("attachment_name"), "attachment_bytes")


# ---------------------------------------------------------------------------
# proxy reports, tried at every ticker of their company


def deliver_proxy_reports(spark: SparkSession, index: DataFrame, master: DataFrame, entities: DataFrame, files: DataFrame,
                          root: str) -> tuple[DataFrame, int]:
    """Try every report at each ticker that hasn't taken it yet; returns each report's status and the undelivered ones' number.

    An upload succeeds when a company goes by that ticker and the report's file has landed, in the folder named by
    the index date. Under ``root``: ``attempts`` with each outcome, ``outbox`` and ``errors``.
    """
    key = proxy.REPORT_KEY
    work = proxy.report_worklist(index)
    rendered = stored(proxy.render_notes(work, proxy.company_matches(work, master)).withColumns(
        {"folder": F.col("index_date").cast("string"), "file_name": F.col("source_file")}), "proxy_reports")
    attempts = StoredTable(spark, f"{root}/attempts")
    run = attempts.note.get("run", 0) + 1
    left = rendered
    if attempts.version:
        left = rendered.join(attempts.read().where("outcome = 'accepted'").select(*key, "ticker"), [*key, "ticker"], "left_anti")
    companies = is_company(entities).select(norm("short_name").alias("_name")).distinct().withColumn("_known", F.lit(True))
    landed = files.select(*FILE, "length")
    outcome = F.when(F.col("_known").isNull(), "no_entity").when(F.col("length").isNull(), "no_file").otherwise("accepted")
    tried = left.join(companies, norm("ticker") == F.col("_name"), "left").join(landed, FILE, "left").select(
        *key, "ticker", F.lit(run).alias("run"), outcome.alias("outcome"), F.col("length").alias("attachment_bytes"))
    # The notes follow from the log, so a run that stops between the two is made good by the next one.
    attempts.append(tried, {"run": run})
    accepted = attempts.read().where("outcome = 'accepted'").select(*key, "ticker")
    put_notes(rendered.join(accepted, [*key, "ticker"], "left_semi").select(
        _note_id(*FILE, "ticker").alias("note_id"), F.col("ticker").alias("entity"), "subject", "body",
        F.col("target_file").alias("attachment_name"), *FILE), files, f"{root}/outbox")

    listed = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")  # the listings of one report's companies
    took = F.col("outcome") == "accepted"
    per_report = attempts.read().groupBy(*key).agg(
        listed("ticker").alias("tried"), listed(F.when(took, F.col("ticker"))).alias("accepted"),
        F.max(F.when(took, F.col("attachment_bytes"))).alias("attachment_bytes"))
    status = F.when(F.col("tried").isNull(), "no_tickers").when(F.col("accepted") != "", "delivered").otherwise("all_failed")
    rows = stored(work.join(per_report, key, "left").withColumn("status", status), "proxy_delivery")
    errors = StoredTable(spark, f"{root}/errors")
    errors.replace(rows.where("status <> 'delivered'").select(*key, "status", "tried", "company_name", "sedol", "cusip", "isin"))
    return rows.select(*key, "status", *(F.coalesce(c, F.lit("")).alias(c) for c in ("tried", "accepted")), "attachment_bytes"), errors.read().count()
