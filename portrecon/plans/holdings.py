"""Holdings resolution: accounting positions to canonical tickers.

Plan shape (one Spark plan per call):

1. positions are filtered (portfolio, date, asset type) as early as possible;
   the date test is on the raw column and reaches the Parquet scan.
2. every rule and crosswalk condition depends only on the position's symbol,
   so they are evaluated once per *distinct* symbol (a map-side partial
   aggregate, then a small shuffle) instead of once per position row;
3. the per-symbol resolution (crosswalk rows, master rows, override rows) is
   joined back to the positions on the symbol text, which keeps repeated
   positions and real crosswalk or override fan-out as repeated rows.

The crosswalk condition of the accounting database is an OR of two
equalities; it is split into two equi-joins whose union is de-duplicated,
so no nested-loop join is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from portrecon.functions import asset_type, canonical_ticker, exposure_side, norm, option_root
from portrecon.operators.patterns import match_patterns
from portrecon.operators.relational import exclude_security_types, filter_exposure
from portrecon.session import run_folder
from portrecon.sinks.writers import write_partitions
from portrecon.sources import read_table

# Asset types that are not securities (deposits, cash, futures, bills, money
# market, commitments, private equity); their positions are never resolved.
NON_SECURITY_TYPES = ("DS", "CA", "FC", "TB", "MC", "CM", "PE")
# Asset types excluded from the direct crosswalk arm (the above plus options
# other than plain 'op', which also resolves directly).
NO_DIRECT_MATCH_TYPES = ("DS", "CA", "FC", "TB", "MC", "CM", "CL", "PT", "PE", "PO", "CO")
# Option asset types resolved through the option root.
OPTION_TYPES = ("CL", "PT", "PO", "CO", "OP")

MASTER_DETAIL_COLUMNS = [
    "figi", "client_security_id", "name", "cusip", "sedol",
    "gics_sector", "gics_industry", "security_type", "exch_code", "ticker",
]

SECURITY_LIST_COLUMNS = [
    "ticker", "symbol", "cusip", "security_name", "portfolio", "market_value", "percent_assets",
    "asset_type", "side", "report_date", "crosswalk_type", "crosswalk_symbol", "crosswalk_figi",
    "figi", "client_security_id", "master_name", "master_cusip", "master_sedol",
    "gics_sector", "gics_industry", "security_type",
]

POSITION_COLUMNS = [
    "seq", "portfolio", "symbol", "cusip", "security_name", "market_value",
    "percent_assets", "side", "asof_date",
]


def _date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


# ---------------------------------------------------------------------------
# building blocks


def eligible_positions(positions: DataFrame, portfolio: str | None = None, asof=None) -> DataFrame:
    """Positions of a portfolio on a date, without non-security asset types.

    ``portfolio`` compares ignoring case and trailing blanks; ``None`` keeps
    every portfolio (and ``asof=None`` every date). ``asset_type`` is added
    as stored.
    """
    df = positions
    if asof is not None:
        df = df.where(F.col("asof_date") == _date(asof))
    if portfolio is not None:
        df = df.where(norm("portfolio") == norm(F.lit(portfolio)))
    return df.withColumn("asset_type", asset_type("symbol")).where(
        ~norm("asset_type").isin(*NON_SECURITY_TYPES)
    )


def position_exposure(positions: DataFrame) -> DataFrame:
    """Exposure side of every position row (see :func:`exposure_side`)."""
    return positions.select(
        "seq", "symbol", asset_type("symbol").alias("asset_type"), "side",
        exposure_side(asset_type("symbol"), "side").alias("exposure"),
    )


def _symbol_keys(symbols: DataFrame) -> DataFrame:
    return symbols.select(
        "symbol",
        norm("symbol").alias("_sym"),
        norm(asset_type("symbol")).alias("_type"),
        F.upper(option_root("symbol")).alias("_root"),
    )


def _arm(name: str, key: Column) -> Column:
    return F.struct(F.lit(name).alias("arm"), key.alias("key"))


def map_symbols(symbols: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows each distinct symbol maps to (left match).

    Direct arm: crosswalk type + crosswalk symbol equals the symbol, for asset
    types outside :data:`NO_DIRECT_MATCH_TYPES`. Option arm: the crosswalk
    symbol without '.%' equals the option root, for :data:`OPTION_TYPES`.
    A crosswalk row reached by both arms counts once; a symbol matching
    nothing keeps one row with null crosswalk columns.
    Output: symbol, crosswalk_type, crosswalk_symbol, crosswalk_figi.

    The OR of the two arms becomes one equi-join on (arm, key): each symbol
    and each crosswalk row carries one key per arm. The result is then
    reduced per symbol (window and distinct on the same partitioning), so
    the symbol-level tables of the resolution stay co-partitioned.
    """
    keys = _symbol_keys(symbols)
    sym_keys = keys.select("symbol", F.explode(F.array(
        F.when(~F.col("_type").isin(*NO_DIRECT_MATCH_TYPES), _arm("direct", F.col("_sym"))),
        F.when(F.col("_type").isin(*OPTION_TYPES), _arm("option", F.col("_root"))),
    )).alias("_k")).select("symbol", F.col("_k.arm").alias("_arm"), F.col("_k.key").alias("_key"))
    cw = crosswalk.select("crosswalk_type", "crosswalk_symbol", "figi").distinct()
    cw_keys = cw.select(
        "crosswalk_type", "crosswalk_symbol", F.col("figi").alias("crosswalk_figi"),
        F.inline(F.array(
            _arm("direct", norm(F.concat("crosswalk_type", "crosswalk_symbol"))),
            _arm("option", norm(F.replace("crosswalk_symbol", F.lit(".%"), F.lit("")))),
        )),
    ).where(F.col("key").isNotNull()).withColumnRenamed("arm", "_arm").withColumnRenamed("key", "_key")
    joined = sym_keys.join(cw_keys, ["_arm", "_key"], "left")
    matched_any = F.max(F.col("crosswalk_type").isNotNull()).over(Window.partitionBy("symbol"))
    return (
        joined.withColumn("_any", matched_any)
        .where(F.col("crosswalk_type").isNotNull() | ~F.col("_any"))
        .select("symbol", "crosswalk_type", "crosswalk_symbol", "crosswalk_figi")
        .distinct()
    )


def master_details(master: DataFrame) -> DataFrame:
    """Distinct master detail rows per FIGI (several variants stay)."""
    return master.select(*MASTER_DETAIL_COLUMNS).distinct()


def rules_of_kind(rules: DataFrame, *kinds: str) -> DataFrame:
    return rules.where(F.col("rule_kind").isin(*kinds)).select("rule_kind", "rule_id", "pattern", "short_name")


def rule_hits(symbols: DataFrame, rules: DataFrame, *kinds: str) -> DataFrame:
    """(symbol, rule_kind, rule_id, pattern, short_name) for every rule of ``kinds`` a symbol contains."""
    return match_patterns(symbols.select("symbol"), "symbol", rules_of_kind(rules, *kinds))


def excluded_symbols(symbols: DataFrame, rules: DataFrame) -> DataFrame:
    """(symbol, rule_id, pattern) for each symbol an exclude rule matches."""
    return rule_hits(symbols, rules, "exclude").select("symbol", "rule_id", "pattern")


def override_matches(symbols: DataFrame, rules: DataFrame) -> DataFrame:
    """(symbol, rule_id, pattern, short_name) for each override rule a symbol matches."""
    return rule_hits(symbols, rules, "override").select("symbol", "rule_id", "pattern", "short_name")


def resolve_symbols(symbols: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct symbol, every resolved (crosswalk, master, override) row.

    Symbols matched by an exclude rule are removed. Master rows whose security
    type is ETP are dropped (a null type is kept). ``ticker`` is the override
    short name when a matching override has one, else the canonical master
    ticker. Exclude and override rules are matched in one pass over the
    distinct symbols.
    """
    # Both uses of the symbols below filter out nulls; doing so here lets them share one scan and shuffle.
    symbols = symbols.select("symbol").where(norm("symbol").isNotNull()).distinct()
    # One pass over the rules, reduced to one row per matched symbol: whether an exclude
    # rule matched, and the override names (one entry per matching rule, nulls kept).
    hits = rule_hits(symbols, rules, "exclude", "override").groupBy("symbol").agg(
        F.max(F.col("rule_kind") == "exclude").alias("_excluded"),
        F.collect_list(F.when(F.col("rule_kind") == "override", F.struct(F.col("short_name").alias("name"))))
        .alias("_overrides"),
    )
    mapped = map_symbols(symbols, crosswalk)
    m = master_details(master).select(
        F.col("figi"), "client_security_id", F.col("name").alias("master_name"),
        F.col("cusip").alias("master_cusip"), F.col("sedol").alias("master_sedol"),
        "gics_sector", "gics_industry", "security_type", "exch_code",
        F.col("ticker").alias("master_ticker"),
    )
    enriched = mapped.join(m, mapped["crosswalk_figi"] == m["figi"], "left")
    enriched = exclude_security_types(enriched, ["ETP"], keep_null=True)
    resolved = (
        enriched.join(hits, "symbol", "left")
        .where(F.col("_excluded").isNull() | ~F.col("_excluded"))
        .withColumn("_override", F.explode_outer("_overrides"))
        .withColumn("override_name", F.col("_override.name"))
        .drop("_excluded", "_overrides", "_override")
    )
    return resolved.withColumn(
        "ticker", F.coalesce("override_name", canonical_ticker("master_ticker", "exch_code"))
    )


def resolve_positions(positions: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame,
                      side: str | None = "") -> DataFrame:
    """Join eligible positions to their symbol resolution and apply the side filter.

    ``positions`` must already carry ``asset_type`` (see
    :func:`eligible_positions`). ``side`` 'long' or 'short' (any case,
    trailing blanks ignored) keeps that exposure; anything else keeps both.
    Rows with a null exposure always drop. Adds ``exposure``.
    """
    return with_resolution(positions, resolve_symbols(positions, crosswalk, master, rules), side)


def with_resolution(positions: DataFrame, resolution: DataFrame, side: str | None = "") -> DataFrame:
    """Eligible ``positions`` with the rows of ``resolution`` for their symbols (see :func:`resolve_symbols`)."""
    # Rebalancing ends the resolution in a shuffle of its own; a join of two shuffles is one that adaptive
    # execution can split where many positions hold the same symbol.
    rows = positions.join(resolution.hint("rebalance"), "symbol", "inner").withColumn(
        "exposure", exposure_side("asset_type", "side")
    )
    return filter_exposure(rows, side)


def resolve_weights(positions: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame,
                    asof=None) -> DataFrame:
    """Positions summed per portfolio, date, symbol and side, then resolved; ``rows`` counts the positions of each.

    All positions in a symbol resolve to the same rows, so sums over the
    result equal sums over single positions, while far fewer rows are joined.
    """
    eligible = eligible_positions(positions, None, asof)
    return with_resolution(summed_positions(eligible), resolve_symbols(eligible, crosswalk, master, rules))


def summed_positions(eligible: DataFrame) -> DataFrame:
    """Percent of assets per portfolio, date, symbol and side, and how many positions each sum holds."""
    return eligible.groupBy("portfolio", "asof_date", "symbol", "asset_type", "side").agg(
        F.sum(F.col("percent_assets").cast(DecimalType(38, 10))).alias("percent_assets"),
        F.count(F.lit(1)).alias("rows"),
    )


def single_positions(eligible: DataFrame) -> DataFrame:
    """Positions with the columns of :func:`summed_positions`, not summed: cheaper where hardly any two share their keys."""
    return eligible.select("portfolio", "asof_date", "symbol", "asset_type", "side",
                           F.col("percent_assets").cast(DecimalType(38, 10)).alias("percent_assets"), F.lit(1).alias("rows"))


def security_list(positions: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame,
                  portfolio: str, asof, side: str = "") -> DataFrame:
    """One portfolio's resolved positions on one date, 21 columns.

    Unmapped positions stay with a null ticker; repeated positions and
    crosswalk or override fan-out stay as repeated rows; the side column is
    the raw accounting side.
    """
    eligible = eligible_positions(positions, portfolio, asof)
    rows = resolve_positions(eligible, crosswalk, master, rules, side)
    return rows.select(*_security_list_select())


def _security_list_select() -> list:
    return [
        "ticker", "symbol", "cusip", "security_name", "portfolio", "market_value", "percent_assets",
        "asset_type", "side", F.col("asof_date").alias("report_date"), "crosswalk_type",
        "crosswalk_symbol", "crosswalk_figi", "figi", "client_security_id", "master_name",
        "master_cusip", "master_sedol", "gics_sector", "gics_industry", "security_type",
    ]


def position_history_resolution(positions: DataFrame, crosswalk: DataFrame, master: DataFrame,
                                rules: DataFrame) -> DataFrame:
    """Every portfolio's resolved positions on every as-of date, both exposures."""
    rows = resolve_positions(eligible_positions(positions), crosswalk, master, rules, "")
    return rows.select(
        "ticker", "symbol", "portfolio", F.col("asof_date").alias("report_date"), "percent_assets",
        "market_value", "asset_type", "side", "exposure", "figi", "crosswalk_type",
        "crosswalk_symbol", "security_type",
    )


def write_position_history(resolved: DataFrame, path: str) -> None:
    """Store resolved rows partitioned by report date, replacing only the dates present."""
    write_partitions(resolved, path, "report_date")


# ---------------------------------------------------------------------------
# weights


def sum_weights(rows: DataFrame, keys: list, also: list = ()) -> DataFrame:
    """Summed percent-of-assets per key over rows with a non-null ticker.

    Values are summed with 10 decimals; the sum is rounded half away from zero to 8.
    Signs are kept; nulls are ignored and an all-null group sums to null. ``also`` are further aggregates.
    """
    total = F.sum(F.col("percent_assets").cast(DecimalType(38, 10))).cast(DecimalType(19, 8))
    return rows.where(F.col("ticker").isNotNull()).groupBy(*keys).agg(total.alias("weight"), *also)


def resolve_date(positions: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame,
                 asof) -> DataFrame:
    """Every portfolio's resolved positions on one date, both exposures (with ``exposure``)."""
    return resolve_positions(eligible_positions(positions, None, asof), crosswalk, master, rules, "")


def ticker_weights_from_resolved(rows: DataFrame) -> DataFrame:
    """Summed weight per (portfolio code, ticker) of resolved rows."""
    return sum_weights(rows.withColumn("portfolio", norm("portfolio")), ["portfolio", "ticker"])


def ticker_weights(positions: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame,
                   asof) -> DataFrame:
    """Every portfolio's summed weight per resolved ticker on one date, both sides."""
    return ticker_weights_from_resolved(resolve_weights(positions, crosswalk, master, rules, asof))


def portfolio_weight_history(positions: DataFrame, crosswalk: DataFrame, master: DataFrame,
                             rules: DataFrame) -> DataFrame:
    """Weights per (portfolio, report date, ticker) across the whole history, unrounded."""
    return weight_history(resolve_weights(positions, crosswalk, master, rules))


def weight_history(rows: DataFrame) -> DataFrame:
    """Unrounded weights per (portfolio, report date, ticker) of resolved sums."""
    return rows.where(F.col("ticker").isNotNull()).groupBy(norm("portfolio").alias("portfolio"), F.col("asof_date").alias("report_date"), "ticker").agg(
        F.sum("percent_assets").cast(DecimalType(38, 10)).alias("weight"), F.sum("rows").alias("positions"))


def weight_changes(history: DataFrame) -> DataFrame:
    """Each (portfolio, ticker) weight against the portfolio's previous as-of date.

    A ticker that the portfolio did not hold on that date has no previous
    weight and changes from zero; one that it held and sold appears once with
    weight zero. The first date has no previous date.
    """
    exact = DecimalType(38, 10)
    dates = history.select("portfolio", "report_date").distinct().withColumn(
        "previous_date", F.lag("report_date").over(Window.partitionBy("portfolio").orderBy("report_date")))
    now = history.select("portfolio", "ticker", "report_date", "weight")
    before = history.select("portfolio", "ticker", F.col("report_date").alias("previous_date"),
                            F.col("weight").alias("previous_weight"))
    before = before.join(dates, ["portfolio", "previous_date"]).drop("previous_date")
    both = now.join(before, ["portfolio", "ticker", "report_date"], "full").join(dates, ["portfolio", "report_date"])
    zero = F.lit(0).cast(DecimalType(30, 10))
    held = F.coalesce(F.col("weight").cast(DecimalType(30, 10)), zero)
    change = held - F.coalesce(F.col("previous_weight").cast(DecimalType(30, 10)), zero)
    return both.select("portfolio", "ticker", "report_date", "previous_date", held.cast(exact).alias("weight"),
                       F.col("previous_weight").cast(exact).alias("previous_weight"), change.cast(exact).alias("change"))


# ---------------------------------------------------------------------------
# reports on the resolution


def position_symbol_map(positions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows of every distinct position symbol (null row when none match)."""
    mapped = map_symbols(positions.select("symbol").distinct(), crosswalk)
    return mapped.select("symbol", "crosswalk_type", "crosswalk_symbol", F.col("crosswalk_figi").alias("figi"))


def security_enrichment(crosswalk: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct master variants of every distinct non-null crosswalk FIGI."""
    figis = crosswalk.where(F.col("figi").isNotNull()).select("figi").distinct()
    cols = [c for c in MASTER_DETAIL_COLUMNS if c != "figi"]
    return figis.join(master_details(master), "figi", "left").select("figi", *cols)


def excluded_positions(positions: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct position symbols removed by exclude rules, per rule, with row counts."""
    counts = positions.groupBy("symbol").agg(F.count(F.lit(1)).alias("position_rows"))
    return excluded_symbols(counts, rules).join(counts, "symbol").select(
        "symbol", "rule_id", "pattern", "position_rows"
    )


def overridden_positions(positions: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct position symbols whose ticker an override rule replaces, one row per rule."""
    return override_matches(positions.select("symbol").distinct(), rules)


def master_canonical_tickers(master: DataFrame) -> DataFrame:
    return master.select("figi", "ticker", "exch_code", canonical_ticker("ticker", "exch_code").alias("canonical"))


def unmapped_symbol_report(resolved: DataFrame, crosswalk_figi: str = "crosswalk_figi") -> DataFrame:
    """Resolved rows with no ticker, grouped by symbol text and reason."""
    reason = (
        F.when(F.col(crosswalk_figi).isNull(), F.lit("no_crosswalk"))
        .when(F.col("figi").isNull(), F.lit("no_master"))
        .otherwise(F.lit("no_ticker"))
    )
    return (
        resolved.where(F.col("ticker").isNull())
        .groupBy("symbol", reason.alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(norm("portfolio")).alias("portfolios"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )


def unmapped_symbols(positions: DataFrame, crosswalk: DataFrame, master: DataFrame, rules: DataFrame) -> DataFrame:
    """Unmapped-symbol report over the whole position history."""
    rows = resolve_positions(eligible_positions(positions), crosswalk, master, rules, "")
    rows = rows.withColumn("report_date", F.col("asof_date"))
    return unmapped_symbol_report(rows)


def crosswalk_suggestions(unmapped: DataFrame, positions: DataFrame, master: DataFrame) -> DataFrame:
    """Crosswalk entries proposed for the symbols of ``unmapped`` that have none.

    Candidates are master listings that share a CUSIP with any position in the
    symbol. A symbol without candidates keeps one row with a null figi.
    Options are left out: they resolve through their root.
    """
    wanted = unmapped.where((F.col("reason") == "no_crosswalk") & ~norm(asset_type("symbol")).isin(*OPTION_TYPES)).select(
        norm("symbol").alias("_sym")).distinct()
    held = positions.groupBy(norm("symbol").alias("_sym"), norm("cusip").alias("_cusip")).agg(
        F.max("asof_date").alias("_held"), F.min(F.lower(F.rtrim("symbol"))).alias("_text"))
    listings = master.select(norm("cusip").alias("_cusip"), "figi").where(F.col("_cusip") != "").distinct()
    found = held.join(wanted, "_sym").join(listings, "_cusip", "left").groupBy("_sym", "figi").agg(
        F.max("_held").alias("_held"), F.min("_text").alias("_text"))
    symbol = Window.partitionBy("_sym")
    out = found.select(
        "figi", F.min("_text").over(symbol).alias("_text"), F.count("figi").over(symbol).alias("candidates"),
        F.max("_held").over(symbol).alias("last_held"),
    ).where(F.col("figi").isNotNull() | (F.col("candidates") == 0))
    return out.select(F.rtrim(F.substring("_text", 1, 4)).alias("crosswalk_type"),
                      F.expr("substring(_text, 5)").alias("crosswalk_symbol"), "figi", "candidates", "last_held")


def crosswalk_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    positions, crosswalk, master, rules = load_inputs(spark, folder)
    return crosswalk_suggestions(unmapped_symbols(positions, crosswalk, master, rules), positions, master)


def crosswalk_fanout_report(positions: DataFrame, crosswalk: DataFrame, master: DataFrame,
                            rules: DataFrame) -> DataFrame:
    """Symbols whose resolution gives several rows per position (before ETP and side filters)."""
    counts = (
        eligible_positions(positions).groupBy("symbol").agg(F.count(F.lit(1)).alias("position_rows"))
    )
    symbols = counts.select("symbol")
    kept = symbols.join(excluded_symbols(symbols, rules).select("symbol"), "symbol", "left_anti")
    mapped = map_symbols(kept, crosswalk)
    variants = security_enrichment(crosswalk, master).groupBy("figi").agg(F.count(F.lit(1)).alias("_variants"))
    per_row = mapped.join(variants, mapped["crosswalk_figi"] == variants["figi"], "left")
    cw = per_row.groupBy("symbol").agg(
        F.count("crosswalk_type").alias("crosswalk_rows"),
        F.sum(F.when(F.col("crosswalk_type").isNotNull(), F.greatest(F.coalesce("_variants", F.lit(0)), F.lit(1)))
              .otherwise(F.lit(0))).cast("bigint").alias("master_rows"),
    )
    ovr = override_matches(kept, rules).groupBy("symbol").agg(F.count(F.lit(1)).alias("overrides"))
    out = (
        cw.join(ovr, "symbol", "left")
        .withColumn("overrides", F.coalesce("overrides", F.lit(0)).cast("bigint"))
        .withColumn("fanout", (F.greatest("master_rows", F.lit(1)) * F.greatest("overrides", F.lit(1))).cast("bigint"))
        .where(F.col("fanout") > 1)
        .join(counts, "symbol")
    )
    return out.select("symbol", "crosswalk_rows", "master_rows", "overrides", "fanout", "position_rows")


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def load_inputs(spark: SparkSession, folder: str):
    """(positions, crosswalk, master, rules) of a folder of landed tables."""
    return (
        read_table(spark, folder, "positions"),
        read_table(spark, folder, "symbol_map"),
        read_table(spark, folder, "security_master"),
        read_table(spark, folder, "symbol_rules"),
    )


def security_list_job(spark: SparkSession, folder: str, portfolio: str = "@allfunds",
                      asof="2024-12-31", side: str = "") -> DataFrame:
    """Security list of one portfolio on one date (the firm-wide group by default)."""
    return security_list(*load_inputs(spark, folder), portfolio, asof, side)


def eligible_positions_job(spark: SparkSession, folder: str, portfolio: str = "@allfunds",
                           asof="2024-12-31") -> DataFrame:
    pos = read_table(spark, folder, "positions", POSITION_COLUMNS)
    return eligible_positions(pos, portfolio, asof)


def position_exposure_job(spark: SparkSession, folder: str) -> DataFrame:
    return position_exposure(read_table(spark, folder, "positions", ["seq", "symbol", "side"]))


def position_symbol_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return position_symbol_map(read_table(spark, folder, "positions", ["symbol"]), read_table(spark, folder, "symbol_map"))


def security_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    return security_enrichment(read_table(spark, folder, "symbol_map"), read_table(spark, folder, "security_master"))


def excluded_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return excluded_positions(read_table(spark, folder, "positions", ["symbol"]), read_table(spark, folder, "symbol_rules"))


def overridden_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return overridden_positions(read_table(spark, folder, "positions", ["symbol"]), read_table(spark, folder, "symbol_rules"))


def master_canonical_tickers_job(spark: SparkSession, folder: str) -> DataFrame:
    return master_canonical_tickers(read_table(spark, folder, "security_master"))


def ticker_weights_job(spark: SparkSession, folder: str, asof="2024-12-31") -> DataFrame:
    return ticker_weights(*load_inputs(spark, folder), asof)


def position_history_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store every resolved position partitioned by report date; returns the stored rows."""
    resolved = position_history_resolution(*load_inputs(spark, folder))
    path = run_folder(spark, "position_history")
    write_position_history(resolved, path)
    return spark.read.schema(resolved.schema).parquet(path).select(*resolved.columns)


def portfolio_weight_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio_weight_history(*load_inputs(spark, folder))


def portfolio_weight_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return weight_changes(portfolio_weight_history(*load_inputs(spark, folder)))


def unmapped_symbol_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmapped_symbols(*load_inputs(spark, folder))


def crosswalk_fanout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk_fanout_report(*load_inputs(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) in the literal form of the rules, with LIKE joins
# to the rule table. Tests run it over the same tables and compare the results.


ELIGIBLE_POSITIONS_SQL = """
SELECT seq, portfolio, symbol, cusip, security_name, market_value, percent_assets, side, asof_date,
       substr(symbol, 1, 2) AS asset_type
FROM positions
WHERE upper(rtrim(portfolio)) = '@ALLFUNDS' AND asof_date = DATE '2024-12-31'
  AND upper(rtrim(substr(symbol, 1, 2))) NOT IN ('DS','CA','FC','TB','MC','CM','PE')
"""

SECURITY_ENRICHMENT_SQL = """
WITH f AS (SELECT DISTINCT figi FROM symbol_map WHERE figi IS NOT NULL),
ms AS (SELECT DISTINCT figi, client_security_id, name, cusip, sedol, gics_sector, gics_industry,
                       security_type, exch_code, ticker FROM security_master)
SELECT f.figi, ms.client_security_id, ms.name, ms.cusip, ms.sedol, ms.gics_sector, ms.gics_industry,
       ms.security_type, ms.exch_code, ms.ticker
FROM f LEFT JOIN ms ON f.figi = ms.figi
"""

EXCLUDED_POSITIONS_SQL = """
WITH s AS (SELECT symbol, count(*) AS position_rows FROM positions GROUP BY symbol)
SELECT s.symbol, r.rule_id, r.pattern, s.position_rows FROM s JOIN symbol_rules r
  ON r.rule_kind = 'exclude' AND upper(rtrim(s.symbol)) LIKE '%' || upper(rtrim(r.pattern)) || '%'
"""

OVERRIDDEN_POSITIONS_SQL = """
WITH s AS (SELECT DISTINCT symbol FROM positions)
SELECT s.symbol, r.rule_id, r.pattern, r.short_name FROM s JOIN symbol_rules r
  ON r.rule_kind = 'override' AND upper(rtrim(s.symbol)) LIKE '%' || upper(rtrim(r.pattern)) || '%'
"""

MASTER_CANONICAL_TICKERS_SQL = """
SELECT figi, ticker, exch_code,
       CASE WHEN upper(rtrim(exch_code)) = 'US' THEN ticker ELSE ticker || ' ' || exch_code END AS canonical
FROM security_master
"""
