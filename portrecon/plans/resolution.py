"""The resolution of accounting symbols, stored and kept up to date.

Every position in a symbol resolves alike, so jobs can join positions to this
table instead of resolving them again. It remembers the crosswalk, master and
rule rows it was made from; a refresh compares them with today's, finds the
symbols that a changed row matches, and resolves only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import norm
from portrecon.plans import holdings
from portrecon.session import run_folder
from portrecon.sinks import stored
from portrecon.sinks.stored_table import StoredTable

KEPT_COLUMNS = ["symbol", "figi", "ticker"]


def _inputs(crosswalk: DataFrame, master: DataFrame, rules: DataFrame) -> dict[str, DataFrame]:
    """The rows that resolution depends on, each once."""
    return {
        "crosswalk": crosswalk.select("crosswalk_type", "crosswalk_symbol", "figi").distinct(),
        "master": holdings.master_details(master),
        "rules": holdings.rules_of_kind(rules, "exclude", "override").distinct(),
    }


def _touched(symbols: DataFrame, name: str, changed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The symbols that a changed row of the named input matches."""
    if name == "rules":
        return holdings.rule_hits(symbols, changed, "exclude", "override").select("symbol")
    if name == "master":
        changed = crosswalk.join(changed.select("figi").distinct(), "figi", "left_semi")
    return holdings.map_symbols(symbols, changed).where("crosswalk_type is not null").select("symbol")


def refresh_resolution(spark: SparkSession, root: str, symbols: DataFrame, crosswalk: DataFrame, master: DataFrame,
                       rules: DataFrame) -> DataFrame:
    """Bring the resolution under ``root`` up to date, and return the symbols that were resolved anew.

    ``symbols`` are added to those it holds already. The result equals a full resolution. A run that stops before its
    end is made good by the next one, since the inputs are only remembered after the rows made from them.
    """
    inputs = _inputs(crosswalk, master, rules)
    kept = {name: StoredTable(spark, f"{root}/{name}") for name in inputs}
    known, rows = StoredTable(spark, f"{root}/symbols"), StoredTable(spark, f"{root}/resolution")
    new = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    if known.version:
        new = new.join(known.read(), "symbol", "left_anti")
    new, changed = stored(new, "new_symbols"), {}
    touched = new
    if known.version:
        for name, now in inputs.items():
            before = kept[name].read()
            rows_changed = stored(now.subtract(before).unionByName(before.subtract(now)), "changed_inputs")
            if not rows_changed.isEmpty():
                changed[name] = now
                touched = touched.unionByName(_touched(known.read(), name, rows_changed, inputs["crosswalk"]))
    touched = stored(touched.distinct(), "touched_symbols")
    if not rows.version or not touched.isEmpty():
        rows.exchange(touched, holdings.resolve_symbols(touched, crosswalk, master, rules))
    for name, now in (changed if known.version else inputs).items():
        kept[name].replace(now)
    if not known.version or not new.isEmpty():
        known.append(new)
    return touched


def resolution(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows, as :func:`portrecon.plans.holdings.resolve_symbols` gives them."""
    return StoredTable(spark, f"{root}/resolution").read()


# ---------------------------------------------------------------------------
# accepting crosswalk suggestions


def accept_suggestions(crosswalk: DataFrame, suggestions: DataFrame) -> DataFrame:
    """``crosswalk`` with the suggestions that have a single candidate.

    Each replaces rows of the same type and symbol without a figi; one that is there already isn't added again. Texts
    are compared ignoring case and trailing blanks.
    """
    accepted = suggestions.where("candidates = 1").select("crosswalk_type", "crosswalk_symbol", "figi")
    key = [norm("crosswalk_type").alias("_type"), norm("crosswalk_symbol").alias("_symbol")]
    keys = accepted.select(*key).distinct().withColumn("_accepted", F.lit(True))
    left = crosswalk.withColumns({"_type": key[0], "_symbol": key[1]}).join(keys, ["_type", "_symbol"], "left").where(
        F.col("_accepted").isNull() | F.col("figi").isNotNull()).select(*crosswalk.columns)
    have = left.select(*key, norm("figi").alias("_figi")).distinct()
    new = accepted.withColumns({"_type": key[0], "_symbol": key[1], "_figi": norm("figi")}).join(
        have, ["_type", "_symbol", "_figi"], "left_anti").select("crosswalk_type", "crosswalk_symbol", "figi")
    return left.unionByName(new, allowMissingColumns=True)


def resolved_counts(positions: DataFrame, resolved: DataFrame, name: str) -> DataFrame:
    """How many rows the ``positions`` of each symbol resolve to, by listing and ticker."""
    held = positions.groupBy("symbol").agg(F.count(F.lit(1)).alias("_positions"))
    return resolved.join(held, "symbol").groupBy(*KEPT_COLUMNS).agg(F.sum("_positions").alias(name))


def apply_suggestions(spark: SparkSession, root: str, positions: DataFrame, crosswalk: DataFrame, master: DataFrame,
                      rules: DataFrame) -> DataFrame:
    """Accept the unambiguous suggestions and return which symbols' positions resolve differently from then on.

    Under ``root``: the new ``accepted_crosswalk``, the ``ambiguous`` suggestions, and the stored resolution before
    and after, where only symbols that an accepted row matches are resolved again.
    """
    symbols = positions.select("symbol").distinct()
    refresh_resolution(spark, root, symbols, crosswalk, master, rules)
    before = StoredTable(spark, f"{root}/resolution")
    eligible = holdings.filter_exposure(holdings.eligible_positions(positions).withColumn(
        "exposure", holdings.exposure_side("asset_type", "side")), "")
    unmapped = holdings.unmapped_symbol_report(holdings.with_resolution(
        eligible.drop("exposure"), before.read()).withColumn("report_date", F.col("asof_date")))
    suggestions = stored(holdings.crosswalk_suggestions(unmapped, positions, master), "suggestions")
    StoredTable(spark, f"{root}/ambiguous").replace(suggestions.where("candidates > 1"))
    accepted = StoredTable(spark, f"{root}/accepted_crosswalk")
    accepted.replace(accept_suggestions(crosswalk, suggestions))

    touched = refresh_resolution(spark, root, symbols, accepted.read(), master, rules)
    counts = [resolved_counts(eligible, rows.join(touched, "symbol", "left_semi"), name)
              for name, rows in (("rows_before", before.read()), ("rows_after", resolution(spark, root)))]
    both = counts[0].unionByName(counts[1], allowMissingColumns=True).groupBy(*KEPT_COLUMNS).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after")))
    return both.where("rows_before <> rows_after")


def crosswalk_apply_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    return apply_suggestions(spark, run_folder(spark, "resolution"), *holdings.load_inputs(spark, folder))
