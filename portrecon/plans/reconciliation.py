"""Holdings and security-name reconciliation between accounting, the master and the research system.

Four break sections: holdings missing in the research system, holdings
missing a mapping, name mismatches and invalid research-system tickers.
A holding matches when *any* reconciled research-system portfolio holds it,
so membership is a single anti join against the union of their holdings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.functions import canonical_ticker, holding_key, norm, normalize_name
from portrecon.operators.relational import unmatched_keys, valid_listings
from portrecon.plans import holdings
from portrecon.session import run_folder
from portrecon.sinks import archive_snapshot, stored, write_report
from portrecon.sources import read_table

# Short-name markers of companies acquired, taken private or delisted.
INACTIVE_MARKERS = ("_ACQRD", "_PRVT", "_DLST")

SECTIONS = ("missing_in_rms", "missing_mapping", "name_mismatch", "invalid_ticker")

REPORT_COLUMNS = [
    "section", "portfolio", "key", "symbol", "cusip", "security_name", "entity_id", "master_name", "rms_name",
]


def ticker_exclusion_list(rules: DataFrame) -> DataFrame:
    """The research-system name exclusion list as upper-cased names, lines kept exactly."""
    return rules.where(F.col("rule_kind") == "name_exclusion").select(F.upper("pattern").alias("name")).distinct()


def active_corporate_entities(entities: DataFrame, exclusions: DataFrame, fold_case: bool = False) -> DataFrame:
    """Corporate entities not on the exclusion list and not marked acquired, private or delisted.

    With ``fold_case`` the tests use the upper-cased short name, else the
    stored one. Entities sharing a short name all stay.
    """
    corp = entities.where(F.col("entity_type") == "Corporate")
    name = F.upper("short_name") if fold_case else F.col("short_name")
    corp = corp.withColumn("_test", name)
    kept = corp.join(exclusions.select(F.col("name").alias("_test")), "_test", "left_anti")
    inactive = F.lit(False)
    for marker in INACTIVE_MARKERS:
        inactive = inactive | F.col("_test").contains(marker)
    return kept.where(~inactive).select("entity_id", "short_name", "long_name")


def priced_listings(master: DataFrame) -> DataFrame:
    """Distinct (canonical ticker, name) of listings with a price; tickers compare ignoring case and trailing blanks."""
    rows = valid_listings(master, "priced").select(
        canonical_ticker("ticker", "exch_code").alias("ticker"), "name"
    ).where(F.col("ticker").isNotNull())
    return rows.groupBy(F.upper(F.rtrim("ticker")).alias("_t"), "name").agg(F.min("ticker").alias("ticker")).select(
        "ticker", "name"
    )


def reconciling_config(portfolios: DataFrame) -> DataFrame:
    return portfolios.where(F.col("reconcile"))


def system_holding_keys(relationships: DataFrame, portfolios: DataFrame) -> DataFrame:
    """(parent_short_name, key): research-system holdings of the reconciled portfolios."""
    names = reconciling_config(portfolios).where(F.col("rms_name").isNotNull()).select(
        F.col("rms_name").alias("parent_short_name")
    ).distinct()
    edges = relationships.where(F.col("rel_type") == "Includes").join(
        names, "parent_short_name", "left_semi"
    )
    return edges.select("parent_short_name", F.upper("child_short_name").alias("key"), "child_short_name")


def accounting_holdings(positions: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame,
                        portfolios: DataFrame, asof) -> DataFrame:
    """Security-list rows (both exposures) of every distinct reconciled portfolio code on one date."""
    return accounting_from_resolved(holdings.resolve_date(positions, crosswalk, master, rules, asof), portfolios)


def accounting_from_resolved(rows: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Resolved rows of the reconciled portfolio codes, with the holding key."""
    codes = reconciling_config(portfolios).groupBy(F.upper(F.rtrim("portfolio")).alias("_code")).agg(
        F.min("portfolio").alias("config_portfolio")
    )
    rows = rows.join(codes, F.upper(F.rtrim(rows["portfolio"])) == codes["_code"])
    return rows.withColumn("key", holding_key("ticker", "symbol"))


def missing_holdings(account: DataFrame, system_keys: DataFrame, by: list[str] = ()) -> DataFrame:
    """Accounting holdings whose key no reconciled research-system portfolio holds, one row per
    (``by``..., portfolio, key)."""
    missing = account.join(system_keys.select("key").distinct(), "key", "left_anti")
    pick = F.min(F.struct(
        F.col("symbol").isNull().alias("_s"), "symbol", F.col("cusip").isNull().alias("_c"), "cusip",
        F.col("security_name").isNull().alias("_n"), "security_name", "ticker", "figi",
    )).alias("r")
    grouped = missing.groupBy(*by, F.col("config_portfolio").alias("portfolio"), "key").agg(pick)
    unmapped = ((F.col("r.ticker").isNull()) | (F.col("r.ticker") == "")) & F.col("r.figi").isNull()
    return grouped.select(
        *by, "portfolio", "key", F.col("r.symbol").alias("symbol"), F.col("r.cusip").alias("cusip"),
        F.col("r.security_name").alias("security_name"),
        F.when(unmapped, F.lit("missing_mapping")).otherwise(F.lit("missing_in_rms")).alias("status"),
    )


def name_mismatches(listings: DataFrame, active: DataFrame) -> DataFrame:
    """Pairs of priced listing and active entity with equal ticker whose normalised names differ."""
    pairs = listings.join(active, F.upper(listings["ticker"]) == F.upper(active["short_name"]))
    return pairs.where(normalize_name("name") != normalize_name("long_name")).select(
        "ticker", "entity_id", F.col("name").alias("master_name"), F.col("long_name").alias("rms_name")
    )


def invalid_rms_tickers(listings: DataFrame, active: DataFrame) -> DataFrame:
    """Active entities whose short name matches no priced listing (ignoring case)."""
    return unmatched_keys(active, listings, F.upper(active["short_name"]), F.upper(listings["ticker"]))


def break_counts(missing: DataFrame, mismatches: DataFrame, invalid: DataFrame) -> DataFrame:
    """Exactly four rows (section, breaks, alert); alert is true everywhere when any section has breaks."""
    spark = missing.sparkSession
    by_status = missing.groupBy(F.col("status").alias("section")).agg(F.count_distinct("key").alias("breaks"))
    others = mismatches.agg(F.count(F.lit(1)).alias("breaks")).select(F.lit("name_mismatch").alias("section"), "breaks")
    invalid_n = invalid.agg(F.count_distinct(F.upper("short_name")).alias("breaks")).select(
        F.lit("invalid_ticker").alias("section"), "breaks"
    )
    all_sections = spark.createDataFrame([(s,) for s in SECTIONS], "section string")
    counts = all_sections.join(by_status.unionByName(others).unionByName(invalid_n), "section", "left").select(
        "section", F.coalesce("breaks", F.lit(0)).cast("bigint").alias("breaks")
    )
    return counts.withColumn("alert", F.max(F.col("breaks") > 0).over(_everything()))


def _everything():
    return Window.partitionBy(F.lit(1))


def membership_matrix(relationships: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Per research-system holding key: the reconciled portfolios holding it.

    ``holders`` is the sorted, comma-joined list of distinct holders; it is
    bounded by the number of configured portfolios.
    """
    keys = system_holding_keys(relationships, portfolios)
    return keys.groupBy("key").agg(
        F.array_join(F.sort_array(F.collect_set("parent_short_name")), ",").alias("holders"),
        F.count_distinct("parent_short_name").alias("holder_count"),
    )


class Inputs:
    """The landed tables one reconciliation run reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.positions = read_table(spark, folder, "positions")
        self.crosswalk = read_table(spark, folder, "symbol_map")
        self.master = read_table(spark, folder, "security_master")
        self.rules = read_table(spark, folder, "symbol_rules")
        self.portfolios = read_table(spark, folder, "portfolios")
        self.relationships = read_table(spark, folder, "rms_relationships")
        self.entities = read_table(spark, folder, "rms_entities")


def reconcile(inp: Inputs, asof, resolved: DataFrame | None = None) -> dict[str, DataFrame]:
    """All reconciliation datasets for one date, lazily (from ``resolved`` rows when given)."""
    if resolved is None:
        account = accounting_holdings(inp.positions, inp.crosswalk, inp.master, inp.rules, inp.portfolios, asof)
    else:
        account = accounting_from_resolved(resolved, inp.portfolios)
    missing = missing_holdings(account, system_holding_keys(inp.relationships, inp.portfolios))
    return {"missing": missing, **reconcile_names(inp)}


def reconcile_names(inp: Inputs) -> dict[str, DataFrame]:
    """The two reconciliation datasets that need no positions."""
    listings = priced_listings(inp.master)
    active = active_corporate_entities(inp.entities, ticker_exclusion_list(inp.rules), fold_case=False)
    return {"name_mismatch": name_mismatches(listings, active), "invalid_ticker": invalid_rms_tickers(listings, active)}


def report_rows(parts: dict[str, DataFrame]) -> DataFrame:
    """The four sections stacked into one report; columns a section does not fill are null."""
    missing = parts["missing"].select(
        F.col("status").alias("section"), "portfolio", "key", "symbol", "cusip", "security_name"
    )
    mism = parts["name_mismatch"].select(
        F.lit("name_mismatch").alias("section"), F.col("ticker").alias("key"), "entity_id", "master_name", "rms_name"
    )
    inval = parts["invalid_ticker"].select(
        F.lit("invalid_ticker").alias("section"), F.col("short_name").alias("key"), "entity_id",
        F.col("long_name").alias("rms_name"),
    )
    stacked = missing.unionByName(mism, allowMissingColumns=True).unionByName(inval, allowMissingColumns=True)
    return stacked.select(*REPORT_COLUMNS)


def run_reconciliation(spark: SparkSession, folder: str, out_folder: str, asof, notify=None) -> DataFrame:
    """Reconcile one date and publish the report; returns the break counts."""
    return publish_report(_stored_parts(Inputs(spark, folder), asof), out_folder, notify)


def _stored_parts(inp: Inputs, asof) -> dict[str, DataFrame]:
    return {name: stored(df, "reconciliation_parts") for name, df in reconcile(inp, asof).items()}


def publish_report(parts: dict[str, DataFrame], out_folder: str, notify=None) -> DataFrame:
    """Write one dataset per section (even when empty), their row counts and the break counts, and alert (through
    ``notify``) only when some section has breaks. Returns the break counts."""
    missing = parts["missing"]
    sections = {
        "missing_in_rms": missing.where(F.col("status") == "missing_in_rms"),
        "missing_mapping": missing.where(F.col("status") == "missing_mapping"),
        "name_mismatch": parts["name_mismatch"],
        "invalid_ticker": parts["invalid_ticker"],
    }
    write_report(sections, out_folder).write.mode("overwrite").parquet(f"{out_folder}/_section_rows")
    counts = break_counts(missing, parts["name_mismatch"], parts["invalid_ticker"])
    counts.write.mode("overwrite").parquet(f"{out_folder}/_break_counts")
    summary = counts.sparkSession.read.parquet(f"{out_folder}/_break_counts")
    if notify is not None and summary.where(F.col("alert")).limit(1).count() > 0:
        notify(summary)
    return summary


def archive_reconciliation(spark: SparkSession, folder: str, archive: str, run_date) -> None:
    """Store one run's report under its run date, replacing only that date."""
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    rows = report_rows(reconcile(Inputs(spark, folder), day)).withColumn("run_date", F.lit(day))
    archive_snapshot(rows, archive, "run_date", [day])


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def ticker_exclusion_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticker_exclusion_list(read_table(spark, folder, "symbol_rules"))


def active_corporate_entities_job(spark: SparkSession, folder: str, fold_case: bool = False) -> DataFrame:
    return active_corporate_entities(
        read_table(spark, folder, "rms_entities"), ticker_exclusion_list(read_table(spark, folder, "symbol_rules")),
        fold_case,
    )


def priced_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    return priced_listings(read_table(spark, folder, "security_master"))


def holdings_missing_in_rms_job(spark: SparkSession, folder: str, asof="2024-12-31") -> DataFrame:
    return reconcile(Inputs(spark, folder), asof)["missing"]


def name_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_names(Inputs(spark, folder))["name_mismatch"]


def invalid_rms_tickers_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_names(Inputs(spark, folder))["invalid_ticker"]


def reconciliation_break_counts_job(spark: SparkSession, folder: str, asof="2024-12-31", notify=None) -> DataFrame:
    return run_reconciliation(spark, folder, run_folder(spark, "reconciliation"), asof, notify)


def holdings_reconciliation_job(spark: SparkSession, folder: str, asof="2024-12-31", notify=None) -> DataFrame:
    """Publish the report of one date; returns its sections stacked."""
    parts = _stored_parts(Inputs(spark, folder), asof)
    publish_report(parts, run_folder(spark, "reconciliation"), notify)
    return report_rows(parts)


def missing_holdings_trend(inp: Inputs) -> DataFrame:
    """Missing-in-system and missing-mapping keys per as-of date over the whole position history.

    System holdings are the research system's current ones, so the trend shows
    how today's research-system coverage compares with each past snapshot.
    """
    resolved = holdings.resolve_positions(holdings.eligible_positions(inp.positions), inp.crosswalk, inp.master,
                                          inp.rules, "")
    account = accounting_from_resolved(resolved, inp.portfolios)
    missing = missing_holdings(account, system_holding_keys(inp.relationships, inp.portfolios), by=["asof_date"])
    return missing.groupBy(F.col("asof_date").alias("report_date"), F.col("status").alias("section")).agg(
        F.count_distinct("key").alias("breaks"), F.count(F.lit(1)).alias("holdings")
    )


def missing_holdings_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_holdings_trend(Inputs(spark, folder))


def archive_history(inp: Inputs, archive: str) -> None:
    """Archive one run for every as-of date of the positions, each against today's master and research system.

    All dates are resolved together. The two sections that do not depend on
    positions are the same in every run's report.
    """
    dates = [r[0] for r in inp.positions.select("asof_date").distinct().collect()]
    resolved = holdings.resolve_positions(holdings.eligible_positions(inp.positions), inp.crosswalk, inp.master,
                                          inp.rules, "")
    missing = missing_holdings(accounting_from_resolved(resolved, inp.portfolios),
                               system_holding_keys(inp.relationships, inp.portfolios), by=["asof_date"])
    parts = reconcile(inp, None, resolved=resolved.where(F.lit(False)))
    standing = report_rows(parts).withColumn("run_date", F.explode(F.array(*[F.lit(d) for d in dates])))
    dated = missing.select(F.col("status").alias("section"), "portfolio", "key", "symbol", "cusip", "security_name",
                           F.col("asof_date").alias("run_date"))
    archive_snapshot(standing.unionByName(dated, allowMissingColumns=True), archive, "run_date", dates)


def break_trend(archive: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Distinct breaks per run date and section, with those new and resolved since the previous run date.

    Every run date has all four sections. New and resolved are null on the first date.
    """
    order = Window.orderBy("run_date")  # one row a date
    runs = run_dates.select("run_date").distinct().withColumn("_run", F.row_number().over(order))
    section = F.col("section")
    breaks = archive.select(
        "run_date", "section", F.when(section == "invalid_ticker", F.upper("key")).otherwise(F.col("key")).alias("_key"),
        *[F.when(section == "name_mismatch", F.col(c)).alias(f"_{c}") for c in ("entity_id", "master_name")],
    ).distinct().join(runs, "run_date")
    same = Window.partitionBy("section", "_key", "_entity_id", "_master_name").orderBy("_run")
    counts = breaks.select(
        "_run", "section",
        F.coalesce(F.lag("_run").over(same) != F.col("_run") - 1, F.lit(True)).alias("_new"),
        F.coalesce(F.lead("_run").over(same) != F.col("_run") + 1, F.lit(True)).alias("_last"),
    ).groupBy("_run", "section").agg(
        F.count(F.lit(1)).alias("breaks"), F.count_if("_new").alias("_new"), F.count_if("_last").alias("_last"))
    grid = runs.withColumn("section", F.explode(F.array(*map(F.lit, SECTIONS)))).join(
        counts, ["_run", "section"], "left").fillna(0, ["breaks", "_new", "_last"])
    return grid.select(
        "run_date", "section", "breaks", F.when(F.col("_run") > 1, F.col("_new")).alias("new_breaks"),
        F.lag("_last").over(Window.partitionBy("section").orderBy("_run")).alias("resolved_breaks"),
    )


def reconciliation_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    archive = run_folder(spark, "reconciliation_history")
    inp = Inputs(spark, folder)
    archive_history(inp, archive)
    return break_trend(spark.read.parquet(archive), inp.positions.select(F.col("asof_date").alias("run_date")))


def short_name_mismatches(entities: DataFrame, master: DataFrame) -> DataFrame:
    """Corporate entities whose short name is no ticker of the listings their identifiers belong to.

    One row per entity and listing ticker; ``active`` when any of the entity's
    listings with that ticker trades.
    """
    wanted = entities.where(F.col("entity_type") == "Corporate").select(
        "entity_id", "short_name", "long_name", F.explode("aliases").alias("_alias"),
    ).withColumn("_id", norm("_alias")).drop("_alias").where(F.col("_id") != "").distinct()
    listings = master.select(
        F.explode(F.array(norm("isin"), norm("cusip"))).alias("_id"),
        canonical_ticker("ticker", "exch_code").alias("listing_ticker"), "market_status",
    ).where((F.col("_id") != "") & F.col("listing_ticker").isNotNull()).groupBy("_id", "listing_ticker").agg(
        F.coalesce(F.max(F.col("market_status") == "ACTV"), F.lit(False)).alias("active"))
    found = wanted.join(listings, "_id").groupBy("entity_id", "short_name", "long_name", "listing_ticker").agg(
        F.max("active").alias("active"))
    named = found.where(norm("short_name") == norm("listing_ticker")).select("entity_id").distinct()
    return found.join(named, "entity_id", "left_anti")


def short_name_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    return short_name_mismatches(read_table(spark, folder, "rms_entities"), read_table(spark, folder, "security_master"))


def holding_membership_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return membership_matrix(read_table(spark, folder, "rms_relationships"), read_table(spark, folder, "portfolios"))


def reconciliation_archive_job(spark: SparkSession, folder: str,
                               run_dates=("2024-11-30", "2024-12-31", "2024-12-31")) -> DataFrame:
    """Archive runs for each date in order (a repeated date replaces its partition); returns the archive."""
    archive = run_folder(spark, "reconciliation_archive")
    for day in run_dates:
        archive_reconciliation(spark, folder, archive, day)
    return spark.read.parquet(archive).select("run_date", *REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB dialect)

TICKER_EXCLUSION_LIST_SQL = "SELECT DISTINCT upper(pattern) AS name FROM symbol_rules WHERE rule_kind = 'name_exclusion'"

ACTIVE_CORPORATE_ENTITIES_SQL = """
SELECT entity_id, short_name, long_name FROM rms_entities
WHERE entity_type = 'Corporate'
  AND short_name NOT IN (SELECT upper(pattern) FROM symbol_rules WHERE rule_kind = 'name_exclusion')
  AND NOT (contains(short_name, '_ACQRD') OR contains(short_name, '_PRVT') OR contains(short_name, '_DLST'))
"""

PRICED_LISTINGS_SQL = """
SELECT min(ticker) AS ticker, name FROM (
  SELECT CASE WHEN upper(rtrim(exch_code)) = 'US' THEN ticker ELSE ticker || ' ' || exch_code END AS ticker, name
  FROM security_master WHERE px_last IS NOT NULL)
WHERE ticker IS NOT NULL GROUP BY upper(rtrim(ticker)), name
"""


_ACTIVE_PRICED_SQL = (
    "WITH act AS (" + ACTIVE_CORPORATE_ENTITIES_SQL + "), pl AS (" + PRICED_LISTINGS_SQL + ")"
)

NAME_MISMATCHES_SQL = _ACTIVE_PRICED_SQL + """
SELECT pl.ticker, act.entity_id, pl.name AS master_name, act.long_name AS rms_name
FROM pl JOIN act ON upper(pl.ticker) = upper(act.short_name)
WHERE upper(replace(replace(coalesce(pl.name, ''), '.', ''), ',', ''))
   <> upper(replace(replace(coalesce(act.long_name, ''), '.', ''), ',', ''))
"""

INVALID_RMS_TICKERS_SQL = _ACTIVE_PRICED_SQL + """
SELECT entity_id, short_name, long_name FROM act
WHERE upper(short_name) NOT IN (SELECT upper(ticker) FROM pl)
"""

HOLDING_MEMBERSHIP_MATRIX_SQL = """
WITH e AS (SELECT DISTINCT upper(child_short_name) AS key, parent_short_name FROM rms_relationships
           WHERE rel_type = 'Includes'
             AND parent_short_name IN (SELECT rms_name FROM portfolios WHERE reconcile AND rms_name IS NOT NULL))
SELECT key, array_to_string(list_sort(list(parent_short_name)), ',') AS holders, count(*) AS holder_count
FROM e GROUP BY key
"""
