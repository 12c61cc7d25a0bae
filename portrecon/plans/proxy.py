"""Proxy-vote feed: the outbound holdings file and inbound research reports routed to tickers as notes.

Each landed index row is a report (meeting, voting policy, index date). A
report is routed to every listing ticker of every company whose SEDOL,
CUSIP or ISIN matches it. Matching is one equi-join on (identifier kind,
value) over the unpivoted identifiers of both sides, so no report is looked
up on its own.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.functions import (
    canonical_ticker,
    delimited_line,
    norm,
    parse_date,
    render_proxy_note,
    report_file_names,
)
from portrecon.plans.positions import first_seen, snapshot_asof
from portrecon.session import run_folder
from portrecon.sinks import append_new, archive_snapshot, stored, write_lines
from portrecon.sources import read_table

_log = logging.getLogger(__name__)

REPORT_KEY = ["meeting_id", "voting_policy_id", "index_date"]
INDEX_FIELDS = ["company_name", "ticker", "meeting_date", "sedol", "cusip", "isin"]
IDENTIFIER_KINDS = ("sedol", "cusip", "isin")

# Voting policies the research team files reports under: id -> (description, file code).
DEFAULT_POLICIES = {
    "1": ("Benchmark Policy Voting Recommendations", "BenchmarkPolicy"),
    "166": ("Social Advisory Policy Voting Recommendations", "SocialAdvisoryPolicy"),
}


# ---------------------------------------------------------------------------
# outbound holdings feed


def holdings_feed(positions: DataFrame, asof, group: str = "@allfunds", seen: DataFrame | None = None) -> DataFrame:
    """Firm-wide common-stock CUSIPs on the latest snapshot at or before ``asof``, with first-seen dates.

    Not de-duplicated: one line per qualifying position row. ``seen`` is a
    maintained (symbol, first_seen) table (see ``positions.merge_first_seen``);
    without it the first-seen dates come from the whole position history.
    """
    snap = snapshot_asof(positions, "asof_date", asof)
    rows = snap.where(
        (norm("portfolio_name") == group.upper())
        & norm("security_type_code").startswith("CS")
        & F.col("cusip").isNotNull()
    )
    seen = (first_seen(positions.select("symbol", "asof_date")) if seen is None else seen).select(
        F.col("symbol").alias("_sym"), "first_seen"
    )
    out = rows.join(seen, norm(rows["symbol"]) == seen["_sym"], "left")
    cusip = F.upper("cusip")
    line = delimited_line([cusip, F.lit("NONE"), F.date_format("first_seen", "MM/dd/yyyy")], "|")
    return out.select(cusip.alias("cusip"), "first_seen", line.alias("line"))


def publish_holdings_feed(spark: SparkSession, positions: DataFrame, asof, out_folder: str,
                          archive: str, run_date, seen: DataFrame | None = None) -> DataFrame:
    """Write the feed to a file named with the run date, archive a dated copy, and return its rows.

    Fails without writing anything when no row qualifies. With ``seen``, the stored first-seen dates (see
    :mod:`portrecon.plans.upkeep`), only the snapshot's positions are read.
    """
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    feed = stored(holdings_feed(positions, asof, seen=seen), "proxy_feed")
    if feed.isEmpty():
        raise ValueError("proxy holdings feed: no rows qualify; nothing published")
    write_lines(feed, f"{out_folder}/holdings_{day:%Y%m%d}")
    archive_snapshot(feed.select("line", F.lit(day).alias("run_date")), archive, "run_date")
    return feed


# ---------------------------------------------------------------------------
# inbound reports


def report_worklist(index: DataFrame) -> DataFrame:
    """One work item per (meeting, policy, index date); the least row supplies the other fields."""
    best = index.groupBy(*REPORT_KEY).agg(F.min(F.struct(*INDEX_FIELDS)).alias("_r"))
    policy = F.when(F.col("voting_policy_id").rlike("^[0-9]+$"),
                    F.col("voting_policy_id").try_cast("int"))
    return best.select(
        *REPORT_KEY, *[F.col(f"_r.{c}").alias(c) for c in INDEX_FIELDS],
    ).select(
        *REPORT_KEY, *INDEX_FIELDS,
        policy.alias("policy_id"),
        parse_date("meeting_date", ("yyyy-MM-dd", "MM/dd/yyyy")).alias("meeting_on"),
        F.concat("meeting_id", F.lit("_"), "voting_policy_id", F.lit(".pdf")).alias("report_name"),
    )


def _identifiers(df: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., kind, value) per non-blank identifier; value upper-cased, trailing blanks removed."""
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), norm(k).alias("value")) for k in IDENTIFIER_KINDS])
    return df.select(*keep, F.inline(pairs)).where(F.col("value").isNotNull() & (F.col("value") != ""))


def matched_companies(worklist: DataFrame, master: DataFrame, keep: list[str]) -> DataFrame:
    """(``keep``..., company_id): the companies that share an identifier with each report."""
    have = _identifiers(master, ["company_id"]).distinct()
    return _identifiers(worklist, keep).join(have, ["kind", "value"]).select(*keep, "company_id").distinct()


def meeting_holdings(index: DataFrame, master: DataFrame, positions: DataFrame) -> DataFrame:
    """Which portfolios go into each shareholder meeting with shares of the company, and how much.

    Holdings are long common stock on the last snapshot at or before the
    meeting. They are summed per date, CUSIP and portfolio before they meet
    the reports; a position delivered twice counts once.
    """
    keep = [*REPORT_KEY, "meeting_on"]
    work = report_worklist(index).where(F.col("meeting_on").isNotNull())
    dates = positions.select("asof_date").distinct()
    days = work.select(F.col("meeting_on").alias("_day"), F.lit(None).cast("date").alias("asof_date")).distinct().unionByName(
        dates.select(F.col("asof_date").alias("_day"), "asof_date"))
    latest = F.last("asof_date", True).over(Window.orderBy("_day"))  # one row a day; equal days share a frame
    snapshots = days.select(F.col("_day").alias("meeting_on"), latest.alias("snapshot_date")).where(
        F.col("snapshot_date").isNotNull()).distinct()
    cusips = master.select("company_id", norm("cusip").alias("_cusip")).where(F.col("_cusip") != "").distinct()
    wanted = matched_companies(work, master, keep).join(cusips, "company_id").select(*keep, "_cusip").distinct().join(
        snapshots, "meeting_on")
    held = positions.where(
        norm("security_type_code").startswith("CS") & (norm("side") == "L") & (norm("cusip") != "")
    ).dropDuplicates(["seq"]).groupBy(
        F.col("asof_date").alias("snapshot_date"), norm("cusip").alias("_cusip"), norm("portfolio").alias("portfolio"),
    ).agg(F.sum(F.col("market_value").cast("decimal(38,6)")).alias("_value"), F.count(F.lit(1)).alias("_positions"))
    return wanted.join(held, ["snapshot_date", "_cusip"]).groupBy(*REPORT_KEY, "portfolio", "meeting_on", "snapshot_date").agg(
        F.sum("_value").cast("decimal(38,6)").alias("market_value"), F.sum("_positions").alias("positions"))


def meeting_holdings_job(spark: SparkSession, folder: str) -> DataFrame:
    return meeting_holdings(*(read_table(spark, folder, t) for t in ("proxy_index", "security_master", "positions")))


def company_matches(worklist: DataFrame, master: DataFrame) -> DataFrame:
    """(report key, ticker): every listing ticker of each company matching the report by any identifier."""
    companies = matched_companies(worklist, master, REPORT_KEY)
    tickers = master.select("company_id", canonical_ticker("ticker", "exch_code").alias("ticker")).where(
        F.col("ticker").isNotNull()
    ).distinct()
    return companies.join(tickers, "company_id").select(*REPORT_KEY, "ticker").distinct()


def policy_lookup(worklist: DataFrame, policies: dict | None = None) -> DataFrame:
    """Description and file code of each report's voting policy (exact text match), else null."""
    policies = DEFAULT_POLICIES if policies is None else policies
    entries = []
    for key, (desc, code) in policies.items():
        entries += [F.lit(key), F.struct(F.lit(desc).alias("description"), F.lit(code).alias("file_code"))]
    found = F.try_element_at(F.create_map(*entries), F.col("voting_policy_id"))
    return worklist.select(*REPORT_KEY, found.description.alias("description"), found.file_code.alias("file_code"))


def render_notes(worklist: DataFrame, matches: DataFrame, policies: dict | None = None) -> DataFrame:
    """Subject, body and report file names for every (report, matched ticker)."""
    looked = policy_lookup(worklist, policies)
    rows = matches.withColumnRenamed("ticker", "note_ticker").join(worklist, REPORT_KEY).join(looked, REPORT_KEY)
    subject, body = render_proxy_note("note_ticker", "file_code", [
        "company_name", "ticker", "meeting_id", "voting_policy_id", "description", "meeting_date",
        "sedol", "cusip", "isin",
    ])
    _, target = report_file_names("meeting_id", "voting_policy_id", "note_ticker", "file_code", "index_date")
    return rows.select(
        *REPORT_KEY, F.col("note_ticker").alias("ticker"), subject.alias("subject"), body.alias("body"),
        F.col("report_name").alias("source_file"), target.alias("target_file"),
    )


def as_notes(rendered: DataFrame, note_type: str = "Proxy Vote") -> DataFrame:
    """Outbox notes; ``note_id`` is a hash of (entity, subject, body, attachment name) alone."""
    ident = F.sha2(F.to_json(F.struct(
        F.col("ticker").alias("e"), F.col("subject").alias("s"), F.col("body").alias("b"),
        F.col("target_file").alias("a"),
    )), 256)
    return rendered.select(
        ident.alias("note_id"), F.col("ticker").alias("entity"), "subject", "body",
        F.lit(note_type).alias("note_type"), F.col("target_file").alias("attachment_name"), "source_file",
    )


def append_notes(spark: SparkSession, notes: DataFrame, outbox: str) -> DataFrame:
    """Append notes not yet in the outbox; earlier notes are never rewritten. Returns the appended notes."""
    return append_new(spark, notes, outbox, "note_id")


def delivery_status(worklist: DataFrame, matches: DataFrame) -> DataFrame:
    """Per report: matched tickers (sorted, comma-joined), their count and delivered / no_tickers."""
    per = matches.groupBy(*REPORT_KEY).agg(
        F.array_join(F.sort_array(F.collect_list("ticker")), ",").alias("tickers"),
        F.count(F.lit(1)).alias("ticker_count"),
    )
    out = worklist.select(*REPORT_KEY).join(per, REPORT_KEY, "left").select(
        *REPORT_KEY, F.coalesce("tickers", F.lit("")).alias("tickers"),
        F.coalesce("ticker_count", F.lit(0)).cast("bigint").alias("ticker_count"),
    )
    return out.withColumn(
        "status", F.when(F.col("ticker_count") > 0, F.lit("delivered")).otherwise(F.lit("no_tickers"))
    )


def routing_rows(worklist: DataFrame, rendered: DataFrame) -> DataFrame:
    """Routed notes plus one 'no_tickers' row per report that matched nothing."""
    routed = rendered.select(*REPORT_KEY, "ticker", "subject", "target_file", F.lit("routed").alias("status"))
    unmatched = worklist.select(*REPORT_KEY).join(rendered.select(*REPORT_KEY), REPORT_KEY, "left_anti").select(
        *REPORT_KEY, *[F.lit(None).cast("string").alias(c) for c in ("ticker", "subject", "target_file")],
        F.lit("no_tickers").alias("status"),
    )
    return routed.unionByName(unmatched)


class UnmatchedReports(RuntimeError):
    """Raised after a routing run when some reports matched no ticker."""


def run_proxy_routing(spark: SparkSession, index: DataFrame, master: DataFrame, outbox: str,
                      errors: str | None = None, log=_log.warning, fail_on_unmatched: bool = True) -> DataFrame:
    """Daily inbound job: append the notes (no duplicates on rerun), record every unmatched
    report with its identifiers in the ``errors`` dataset, log their number, and fail when
    any report matched nothing. Returns the routing rows."""
    work = report_worklist(index)
    rendered = stored(render_notes(work, company_matches(work, master)), "rendered_notes")
    append_notes(spark, as_notes(rendered), outbox)
    rows = stored(routing_rows(work, rendered), "routed_reports")
    errors = errors or f"{outbox.rstrip('/')}_errors"
    unmatched = rows.where(F.col("status") == "no_tickers").select(*REPORT_KEY).join(work, REPORT_KEY).select(
        *REPORT_KEY, "company_name", "ticker", "sedol", "cusip", "isin"
    )
    days = [r.index_date for r in work.select("index_date").distinct().collect()]
    archive_snapshot(unmatched, errors, "index_date", days)
    count = rows.where(F.col("status") == "no_tickers").count()
    if count:
        log(f"{count} proxy reports matched no ticker; identifiers in {errors}")
        if fail_on_unmatched:
            raise UnmatchedReports(f"{count} proxy reports matched no ticker")
    return rows


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def report_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(worklist, master) of a folder of landed tables."""
    work = report_worklist(read_table(spark, folder, "proxy_index"))
    master = read_table(spark, folder, "security_master")
    return work, master


def proxy_holdings_feed_job(spark: SparkSession, folder: str, asof="2024-12-31") -> DataFrame:
    """Publish and archive the day's feed; fails when no position qualifies. Returns its rows."""
    out = run_folder(spark, "proxy_holdings_feed")
    return publish_holdings_feed(spark, read_table(spark, folder, "positions"), asof, out, f"{out}/archive", asof)


def proxy_report_worklist_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_worklist(read_table(spark, folder, "proxy_index"))


def proxy_company_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return company_matches(*report_inputs(spark, folder))


def proxy_policy_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return policy_lookup(report_worklist(read_table(spark, folder, "proxy_index")))


def proxy_note_render_job(spark: SparkSession, folder: str) -> DataFrame:
    work, master = report_inputs(spark, folder)
    return render_notes(work, company_matches(work, master))


def proxy_note_outbox_job(spark: SparkSession, folder: str, note_type: str = "Proxy Vote") -> DataFrame:
    """Append every index date's notes, then the latest date's again; returns the outbox."""
    work, master = report_inputs(spark, folder)
    notes = stored(as_notes(render_notes(work, company_matches(work, master)), note_type), "rendered_notes")
    outbox = run_folder(spark, "proxy_outbox")
    append_notes(spark, notes, outbox)
    last = work.agg(F.max("index_date").alias("index_date"))
    again = render_notes(work.join(last, "index_date"), company_matches(work.join(last, "index_date"), master))
    append_notes(spark, as_notes(again, note_type), outbox)
    return spark.read.parquet(outbox)


def proxy_delivery_status_job(spark: SparkSession, folder: str) -> DataFrame:
    work, master = report_inputs(spark, folder)
    return delivery_status(work, company_matches(work, master))


def proxy_report_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route every report of the index and return the rows; unmatched reports are listed, not raised."""
    return run_proxy_routing(spark, read_table(spark, folder, "proxy_index"), read_table(spark, folder, "security_master"),
                             f"{run_folder(spark, 'proxy_routing')}/outbox", fail_on_unmatched=False)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB dialect)

PROXY_REPORT_WORKLIST_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY meeting_id, voting_policy_id, index_date
      ORDER BY company_name, ticker, meeting_date, sedol, cusip, isin) AS rn
  FROM proxy_index)
SELECT meeting_id, voting_policy_id, index_date, company_name, ticker, meeting_date, sedol, cusip, isin,
       CASE WHEN regexp_full_match(voting_policy_id, '[0-9]+') THEN TRY_CAST(voting_policy_id AS INTEGER) END
         AS policy_id,
       coalesce(try_strptime(meeting_date, '%Y-%m-%d'), try_strptime(meeting_date, '%m/%d/%Y'))::DATE AS meeting_on,
       meeting_id || '_' || voting_policy_id || '.pdf' AS report_name
FROM r WHERE rn = 1
"""

PROXY_COMPANY_MATCHES_SQL = """
WITH w AS (SELECT DISTINCT meeting_id, voting_policy_id, index_date, sedol, cusip, isin FROM proxy_index),
m AS (SELECT DISTINCT w.meeting_id, w.voting_policy_id, w.index_date, s.company_id
      FROM (""" + PROXY_REPORT_WORKLIST_SQL + """) w JOIN security_master s ON
        (upper(rtrim(w.sedol)) = upper(rtrim(s.sedol)) AND rtrim(w.sedol) <> '')
     OR (upper(rtrim(w.cusip)) = upper(rtrim(s.cusip)) AND rtrim(w.cusip) <> '')
     OR (upper(rtrim(w.isin)) = upper(rtrim(s.isin)) AND rtrim(w.isin) <> ''))
SELECT DISTINCT m.meeting_id, m.voting_policy_id, m.index_date,
       CASE WHEN upper(rtrim(s.exch_code)) = 'US' THEN s.ticker ELSE s.ticker || ' ' || s.exch_code END AS ticker
FROM m JOIN security_master s ON s.company_id = m.company_id
WHERE (CASE WHEN upper(rtrim(s.exch_code)) = 'US' THEN s.ticker ELSE s.ticker || ' ' || s.exch_code END) IS NOT NULL
"""

PROXY_POLICY_LOOKUP_SQL = """
SELECT meeting_id, voting_policy_id, index_date,
  CASE voting_policy_id WHEN '1' THEN 'Benchmark Policy Voting Recommendations'
                        WHEN '166' THEN 'Social Advisory Policy Voting Recommendations' END AS description,
  CASE voting_policy_id WHEN '1' THEN 'BenchmarkPolicy' WHEN '166' THEN 'SocialAdvisoryPolicy' END AS file_code
FROM (SELECT DISTINCT meeting_id, voting_policy_id, index_date FROM proxy_index)
"""

PROXY_DELIVERY_STATUS_SQL = """
WITH m AS (""" + PROXY_COMPANY_MATCHES_SQL + """)
SELECT w.meeting_id, w.voting_policy_id, w.index_date,
       coalesce(array_to_string(list_sort(list(m.ticker) FILTER (WHERE m.ticker IS NOT NULL)), ','), '') AS tickers,
       count(m.ticker) AS ticker_count,
       CASE WHEN count(m.ticker) > 0 THEN 'delivered' ELSE 'no_tickers' END AS status
FROM (SELECT DISTINCT meeting_id, voting_policy_id, index_date FROM proxy_index) w
LEFT JOIN m USING (meeting_id, voting_policy_id, index_date)
GROUP BY 1, 2, 3
"""

_RENDER_SQL = (
    "WITH w AS (" + PROXY_REPORT_WORKLIST_SQL + "), m AS (" + PROXY_COMPANY_MATCHES_SQL + "),"
    " r AS (SELECT w.*, m.ticker AS note_ticker,"
    " CASE w.voting_policy_id WHEN '1' THEN 'Benchmark Policy Voting Recommendations'"
    " WHEN '166' THEN 'Social Advisory Policy Voting Recommendations' END AS description,"
    " CASE w.voting_policy_id WHEN '1' THEN 'BenchmarkPolicy' WHEN '166' THEN 'SocialAdvisoryPolicy' END AS file_code"
    " FROM w JOIN m USING (meeting_id, voting_policy_id, index_date))"
    " SELECT meeting_id, voting_policy_id, index_date, note_ticker AS ticker,"
    " note_ticker || ' Proxy Vote (' || coalesce(file_code, '') || ')' AS subject,"
    " 'Company Name: ' || coalesce(company_name, '') || chr(10) || 'Ticker: ' || coalesce(ticker, '') || chr(10)"
    " || 'Meeting ID: ' || coalesce(meeting_id, '') || chr(10) || 'Voting Policy ID: ' || coalesce(voting_policy_id, '')"
    " || chr(10) || 'Voting Policy Description: ' || coalesce(description, '') || chr(10) || 'Meeting Date: '"
    " || coalesce(meeting_date, '') || chr(10) || 'SEDOL: ' || coalesce(sedol, '') || chr(10) || 'CUSIP: '"
    " || coalesce(cusip, '') || chr(10) || 'ISIN: ' || coalesce(isin, '') || chr(10) AS body,"
    " report_name AS source_file,"
    " translate(note_ticker || '_' || coalesce(file_code, '') || '_' || strftime(index_date, '%Y%m%d') || '.pdf',"
    " '/*', '__') AS target_file FROM r"
)

PROXY_NOTE_RENDER_SQL = _RENDER_SQL

PROXY_REPORT_ROUTING_SQL = (
    "WITH n AS (" + _RENDER_SQL + ")"
    " SELECT meeting_id, voting_policy_id, index_date, ticker, subject, target_file, 'routed' AS status FROM n"
    " UNION ALL SELECT meeting_id, voting_policy_id, index_date, NULL, NULL, NULL, 'no_tickers'"
    " FROM (SELECT DISTINCT meeting_id, voting_policy_id, index_date FROM proxy_index) w"
    " WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.meeting_id = w.meeting_id AND n.voting_policy_id = w.voting_policy_id"
    " AND n.index_date = w.index_date)"
)
