"""The generic operators on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from portrecon.operators import (
    check_constraints,
    drop_ambiguous_keys,
    exclude_security_types,
    filter_exposure,
    first_row_per_key,
    last_value_per_key,
    require_non_empty,
    update_from,
    update_where,
)


def test_update_where_sees_earlier_updates(spark):
    df = spark.createDataFrame([(1, "USD", 10), (2, "EUR", 20)], "id int, c string, p int")
    df = update_where(df, None, {"rate": F.when(F.col("c") == "USD", 1).otherwise(0)})
    df = update_where(df, F.col("rate") > 0, {"p": F.col("p") * F.col("rate")})
    df = update_where(df, F.col("rate") == 0, {"p": F.lit(0)})
    assert [(r.id, r.p) for r in df.orderBy("id").collect()] == [(1, 10), (2, 0)]


def test_update_from_clears_unmatched(spark):
    target = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "t string, w double")
    source = spark.createDataFrame([("A", 5.0), ("C", 7.0)], "t string, w double")
    got = {r.t: r.w for r in update_from(target, source, ["t"], "w").collect()}
    assert got == {"A": 5.0, "B": None}


def test_check_constraints_and_empty_feed(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "k string, v int")
    got = sorted((r.constraint, r.rows) for r in check_constraints(df, ["k"], ["v"]).collect())
    assert got == [("not_null", 1), ("primary_key", 2)]
    try:
        require_non_empty(df.where("k = 'z'"), "feed")
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_drop_ambiguous_keys_drops_all_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    assert [r.k for r in drop_ambiguous_keys(df, ["k"]).collect()] == ["b"]


def test_last_and_first_value_per_key(spark):
    df = spark.createDataFrame([("p", 1, "x"), ("p", 3, "y"), ("p", 2, "z")], "k string, seq int, v string")
    assert last_value_per_key(df, ["k"], "seq", ["v"]).first().v == "y"
    assert last_value_per_key(df, ["k"], "seq", ["v"], first=True).first().v == "x"
    assert first_row_per_key(df, ["k"], [F.col("seq").desc()]).first().v == "y"


def test_type_and_exposure_filters(spark):
    df = spark.createDataFrame([("ETP", "long"), ("etp ", "short"), (None, None), ("CS", "short")],
                               "security_type string, exposure string")
    assert exclude_security_types(df, ["ETP"], keep_null=True).count() == 2
    assert exclude_security_types(df, ["ETP"], keep_null=False).count() == 1
    assert filter_exposure(df, "SHORT ").count() == 2
    assert filter_exposure(df, "").count() == 3


def test_size_for_input(spark):
    from portrecon.session import size_for_input

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_for_input(spark, 10 * 2**40) == 40960
        assert size_for_input(spark, 1) == 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
