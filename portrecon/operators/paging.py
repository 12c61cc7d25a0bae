"""Pages of a sorted table, where a late page costs as much as an early one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.sinks.stored_table import StoredTable

_ID_BITS = 33  # a row's place within its task, in the lower bits of the ids Spark hands out


def store_listing(df: DataFrame, order: list[Column], root: str) -> None:
    """Store ``df`` in ``order`` under ``root``, with the number of rows of each sorted range.

    ``order`` must tell all rows apart. Every task sorts and writes one range.
    """
    spark = df.sparkSession
    rows = StoredTable(spark, f"{root}/rows")
    rows.replace(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    ranges = rows.read().groupBy(F.shiftright("_id", _ID_BITS).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.orderBy("range"))  # one row per range
    StoredTable(spark, f"{root}/ranges").replace(ranges.select("range", "rows", (upto - F.col("rows")).alias("before")).coalesce(1))


def read_page(spark: SparkSession, root: str, size: int, page: int) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows of a stored listing, with a 1-based ``position``.

    Only the ranges that hold the page are read, and of those only the parts with its rows.
    """
    if page < 1:
        raise ValueError("pages start at 1")
    first, last = (page - 1) * size, page * size
    wanted, position = F.lit(False), F.lit(None).cast("bigint")
    for r in StoredTable(spark, f"{root}/ranges").read().where((F.col("before") < last) & (F.col("before") + F.col("rows") > first)).collect():
        start = r["range"] << _ID_BITS
        low, high = max(first - r.before, 0), min(last - r.before, r.rows)
        here = F.col("_id").between(start + low, start + high - 1)
        wanted = wanted | here
        position = F.when(here, F.col("_id") - F.lit(start) + F.lit(r.before + 1)).otherwise(position)
    return StoredTable(spark, f"{root}/rows").read().where(wanted).withColumn("position", position).drop("_id")
