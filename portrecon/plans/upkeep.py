"""Stored results that rest on positions, kept up to date by as-of date.

When positions arrive, late ones included, only their dates are computed again:
the weights of those dates, the sheet's weight columns, and the first-seen dates of
the symbols held on them. Every value that changes is reported.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import norm
from portrecon.plans import frontsheet, holdings, resolution
from portrecon.sinks import stored
from portrecon.sinks.stored_table import StoredTable

WEIGHT = "decimal(38,10)"


def refresh_first_seen(spark: SparkSession, root: str, positions: DataFrame, dates: DataFrame) -> DataFrame:
    """Bring ``root``/first_seen up to date with what ``positions`` hold on ``dates``; returns the symbols looked at.

    ``root``/held keeps the symbols of each date, so a date can also lose symbols, and a symbol's first date can move
    both ways, without reading the position history. A symbol that no date holds any more has no row.
    """
    held, seen = StoredTable(spark, f"{root}/held"), StoredTable(spark, f"{root}/first_seen")
    now = stored(positions.join(dates, "asof_date", "left_semi").select("asof_date", norm("symbol").alias("symbol")).where(
        "symbol is not null").distinct(), "held_symbols")
    looked_at = now.select("symbol")
    if held.version:
        looked_at = looked_at.unionByName(held.read().join(dates, "asof_date", "left_semi").select("symbol"))
    looked_at = stored(looked_at.distinct(), "held_symbols")
    held.exchange(dates, now)
    seen.exchange(looked_at, held.read().join(looked_at, "symbol", "left_semi").groupBy("symbol").agg(
        F.min("asof_date").alias("first_seen")))
    return looked_at


def refresh_weights(spark: SparkSession, root: str, positions: DataFrame, dates: DataFrame) -> None:
    """Compute the weights of ``dates`` again, from the stored resolution, and put them into ``root``/weights."""
    rows = holdings.eligible_positions(positions).join(dates, "asof_date", "left_semi")
    # A portfolio rarely holds a symbol twice on a date, so sums before the join would cost a shuffle and save no rows.
    weights = holdings.weight_history(holdings.with_resolution(holdings.single_positions(rows), resolution.resolution(spark, root)))
    StoredTable(spark, f"{root}/weights").exchange(dates.withColumnRenamed("asof_date", "report_date"), weights)


def refresh_sheet(spark: SparkSession, root: str, positions: DataFrame, master: DataFrame, portfolios: DataFrame, day: dt.date) -> int:
    """Put the weights of ``day`` on the stored front sheet; returns how many of its files changed.

    The sheet is made from the master when there is none yet. ``root``/sheet_weights keeps what was placed.
    """
    sheet = StoredTable(spark, f"{root}/sheet")
    columns = sorted(r.weight_column for r in portfolios.where("weight_column is not null").select("weight_column").distinct().collect())
    if not sheet.version:
        empty = frontsheet.front_sheet(master, day).withColumns({c: F.lit(None).cast(frontsheet.WEIGHT_TYPE) for c in columns})
        sheet.replace(empty.repartitionByRange("ticker"))
    rows = holdings.eligible_positions(positions, None, day)
    weights = stored(frontsheet.weights_from_resolved(holdings.with_resolution(
        holdings.summed_positions(rows), resolution.resolution(spark, root)), portfolios), "column_weights")
    StoredTable(spark, f"{root}/sheet_weights").replace(frontsheet.place_weights(sheet.read(), weights))
    return sheet.update(lambda df: frontsheet.sheet_with_weights(df.drop(*columns), weights, columns), columns)


def _ticker() -> Column:
    return norm("ticker").alias("key")


def _values(table: StoredTable, output: str, day: dt.date) -> DataFrame:
    """A stored result as name, asof_date, key and value; spellings of one ticker have the same key."""
    if output == "first_seen":
        return table.read().select(F.lit(None).cast("string").alias("name"), F.lit(None).cast("date").alias("asof_date"),
                                   F.col("symbol").alias("key"), F.col("first_seen").alias("value"))
    name, date = ("portfolio", F.col("report_date")) if output == "weight" else ("weight_column", F.lit(day))
    return table.read().select(F.col(name).alias("name"), date.alias("asof_date"), _ticker(), F.col("weight").cast(WEIGHT).alias("value"))


def differences(before: DataFrame, after: DataFrame, total: Callable[[str], Column] = F.sum) -> DataFrame:
    """Keys whose value changed, with ``old`` and ``new``, each the ``total`` of the key's rows; a missing value counts as null."""
    none = F.lit(None).cast(after.schema["value"].dataType)
    both = before.select("name", "asof_date", "key", F.col("value").alias("old"), none.alias("new")).unionByName(
        after.select("name", "asof_date", "key", none.alias("old"), F.col("value").alias("new")))
    return both.groupBy("name", "asof_date", "key").agg(total("old").alias("old"), total("new").alias("new")).where("not old <=> new")


def take_in_positions(spark: SparkSession, root: str, positions: DataFrame, dates: DataFrame, inputs: tuple[DataFrame, DataFrame, DataFrame],
                      portfolios: DataFrame, sheet_date: dt.date) -> DataFrame:
    """Bring every stored result under ``root`` up to date after positions of ``dates`` (asof_date) came or changed.

    ``positions`` are all positions there are now; only those of ``dates`` are read, and of the sheet's date.
    ``inputs`` are crosswalk, master and rules. Returns the values that changed. Each result changes as a whole or
    not at all, and a run that failed can be repeated.
    """
    tables = {"weight": "weights", "sheet_weight": "sheet_weights", "first_seen": "first_seen"}
    before = {output: StoredTable(spark, f"{root}/{name}") for output, name in tables.items()}
    dates = stored(dates.select("asof_date").where("asof_date is not null").distinct(), "changed_dates")
    resolution.refresh_resolution(spark, root, positions.join(dates, "asof_date", "left_semi"), *inputs)
    refresh_weights(spark, root, positions, dates)
    refresh_first_seen(spark, root, positions, dates)
    if not before["sheet_weight"].version or not dates.where(F.col("asof_date") == sheet_date).isEmpty():
        refresh_sheet(spark, root, positions, inputs[1], portfolios, sheet_date)

    changed = None
    for output, name in tables.items():
        now = StoredTable(spark, f"{root}/{name}")
        after = _values(now, output, sheet_date)
        old = _values(before[output], output, sheet_date) if before[output].version else after.where("false")
        if output == "weight":  # other dates are as they were
            old, after = (df.join(dates, "asof_date", "left_semi") for df in (old, after))
        is_date = output == "first_seen"
        pair = lambda kind, has: [(F.col(c) if has else F.lit(None)).cast(kind).alias(f"{c}_{'date' if kind == 'date' else 'weight'}")
                                  for c in ("old", "new")]
        rows = differences(old, after, F.max if is_date else F.sum).select(
            F.lit(output).alias("output"), "name", "asof_date", "key", *pair(WEIGHT, not is_date), *pair("date", is_date))
        changed = rows if changed is None else changed.unionByName(rows)
    return changed
