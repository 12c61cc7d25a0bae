"""Stored tables: all or nothing, one writer at a time, and only the files that change. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portrecon.operators.relational import update_from, update_where
from portrecon.sinks.stored_table import ChangedMeanwhileError, StoredTable


def _rows(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_updates_rewrite_only_the_files_they_touch(spark, scratch):
    table = StoredTable(spark, scratch)
    table.replace(spark.range(100).selectExpr("id", "cast(null as int) w").repartitionByRange(10, "id"))
    before = set(table.files)
    assert len(before) == 10
    assert table.update(lambda df: update_where(df, F.col("id") == 5, {"w": F.lit(1)}), ["w"]) == 1
    weights = spark.createDataFrame([(5, 1), (95, 2), (500, 3)], "id long, w int")
    assert table.update(lambda df: update_from(df, weights, ["id"], "w"), ["w"]) == 1
    assert len(before & set(table.files)) == 8
    assert [r for r in _rows(table) if r[1]] == [(5, 1), (95, 2)] and len(_rows(table)) == 100
    assert table.update(lambda df: df.withColumn("w", F.col("w")), ["w"]) == 0
    assert [r for r in _rows(table.at(2)) if r[1]] == [(5, 1)]


def test_a_failed_change_leaves_the_table_as_it_was(spark, scratch):
    table = StoredTable(spark, scratch)
    table.replace(spark.range(3).selectExpr("id"))
    broken = spark.range(3).select(F.when(F.col("id") > 1, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        table.replace(broken)
    assert _rows(StoredTable(spark, scratch)) == [(0,), (1,), (2,)]


def test_of_two_writers_one_fails(spark, scratch):
    StoredTable(spark, scratch).replace(spark.range(1).selectExpr("id"))
    one, other = StoredTable(spark, scratch), StoredTable(spark, scratch)
    one.append(spark.range(1, 2).selectExpr("id", "'new' as extra"))
    with pytest.raises(ChangedMeanwhileError):
        other.replace(other.read().where("false"))
    assert sorted(tuple(r) for r in StoredTable(spark, scratch).read().fillna("").collect()) == [(0, ""), (1, "new")]


def test_exchanged_rows_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def count(n: int) -> int:
        computed.add(1)
        return n

    table = StoredTable(spark, scratch)
    keys = spark.range(100).selectExpr("id % 10 as day").distinct()
    for run in (1, 2):
        table.exchange(keys, spark.range(100).select((F.col("id") % 10).alias("day"), F.udf(count, "long")("id").alias("n")))
        assert computed.value == 100 * run
        assert _rows(table) == sorted((n % 10, n) for n in range(100))
