"""Generic relational building blocks the jobs are composed of.

Each is a thin, named DataFrame step so job code reads like the rules it
implements; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portrecon.functions import norm


def exclude_security_types(df: DataFrame, types, keep_null: bool, col: str = "security_type") -> DataFrame:
    """Drop rows whose type is in ``types`` (ignoring case and trailing blanks); a null type is
    kept only with ``keep_null``."""
    test = ~norm(col).isin(*[t.rstrip().upper() for t in types])
    return df.where(test | F.col(col).isNull()) if keep_null else df.where(test)


def filter_exposure(df: DataFrame, side: str | None, exposure_col: str = "exposure") -> DataFrame:
    """'long' or 'short' (any case, trailing blanks ignored) keeps that exposure; anything else keeps both.

    A null exposure always drops.
    """
    wanted = (side or "").rstrip().lower()
    if wanted in ("long", "short"):
        return df.where(F.col(exposure_col) == wanted)
    return df.where(F.col(exposure_col).isNotNull())


def valid_listings(master: DataFrame, rule: str) -> DataFrame:
    """Listings passing one validity rule: 'priced' (price present) or 'vendor_code' (code longer than 7)."""
    if rule == "priced":
        return master.where(F.col("px_last").isNotNull())
    if rule == "vendor_code":
        return master.where(F.length(F.rtrim("vendor_code")) > 7)
    raise ValueError(f"unknown rule {rule!r}")


def restrict_to_universe(df: DataFrame, universe: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` equals (exactly) a key of ``universe``; duplicates on the left stay."""
    return df.join(universe.select(key), key, "left_semi")


def last_value_per_key(df: DataFrame, keys: list[str], order: str, values: list[str],
                       first: bool = False) -> DataFrame:
    """Per key, the ``values`` of the row with the greatest (or, with ``first``, least) ``order``.

    A max/min over a struct is a hash aggregate with map-side partial
    aggregation, so a hot key is reduced inside each task before the shuffle.
    """
    pick = F.min if first else F.max
    agg = df.groupBy(*keys).agg(pick(F.struct(order, *values)).alias("_pick"))
    return agg.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def first_row_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per key in ``order`` (window rank; ties broken by the order given)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def unmatched_keys(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Rows of ``left`` whose key expression matches no key of ``right``."""
    keys = right.select(right_key.alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return left.join(keys, left_key == keys["_k"], "left_anti")


def drop_ambiguous_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Remove every row of a key held by more than one row (not de-duplication)."""
    single = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    return df.join(single, key, "left_semi")


def entities_in_set(entities: DataFrame, names: DataFrame, entity_col: str = "short_name",
                    name_col: str = "name") -> DataFrame:
    """Entities whose name is in ``names`` (exact); entities sharing a name all stay."""
    return entities.join(names, entities[entity_col] == names[name_col], "left_semi")


def normalized_equal(a: Column, b: Column) -> Column:
    """Equality of two keys ignoring case and trailing blanks."""
    return norm(a) == norm(b)


# ---------------------------------------------------------------------------
# table maintenance


def update_where(df: DataFrame, cond: Column | None, assignments: dict) -> DataFrame:
    """Conditional (or, with ``cond`` None, blanket) column update.

    Chained calls see earlier updates, as consecutive UPDATE statements do;
    Catalyst collapses the projections into one.
    """
    if cond is None:
        return df.withColumns(assignments)
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from(target: DataFrame, source: DataFrame, on: list[str], column: str,
                value: str | None = None) -> DataFrame:
    """Clear ``column`` then fill it from ``source`` (unique on ``on``) through a left join.

    Target rows without a source row end null; source rows without a target row vanish.
    """
    value = value or column
    src = source.select(*on, F.col(value).alias("_new"))
    return target.drop(column).join(src, on, "left").withColumnRenamed("_new", column)


def check_constraints(df: DataFrame, key: list[str], not_null: list[str] = ()) -> DataFrame:
    """Violations as (constraint, detail, rows): duplicate keys and nulls in required columns.

    An empty result means the table may be published.
    """
    out = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit("primary_key").alias("constraint"),
                F.to_json(F.struct(*key)).alias("detail"), F.col("rows"))
    )
    for c in not_null:
        nulls = df.where(F.col(c).isNull()).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0).select(
            F.lit("not_null").alias("constraint"), F.lit(c).alias("detail"), "rows"
        )
        out = out.unionByName(nulls)
    return out


def require_non_empty(df: DataFrame, what: str) -> DataFrame:
    """Refuse to publish an empty feed."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows to publish")
    return df
