"""Second runs on the same store, and holdings rules against rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from portrecon.plans import holdings, market_data, positions, ratings
from portrecon.sinks import archive_snapshot
from portrecon.sinks.stored_table import StoredTable
from portrecon.sources import read_table
from tests.compare import assert_same_rows, spark_rows
from tests.test_edge_cases import CW_SCHEMA, MASTER_SCHEMA, RULE_SCHEMA, D, _pos

EARLIER = dt.date(2024, 11, 30)
HISTORY = "portfolio string, report_date date, ticker string, weight decimal(38,10)"


def test_batches_count_in_their_order_whenever_they_arrive(spark, sf_dir, scratch):
    """Batches 1 and 3, then 2 alone, then a run without news, then 4 with all of them."""
    responses, state = read_table(spark, sf_dir, "rating_responses"), read_table(spark, sf_dir, "rating_state")
    ids = [r[0] for r in responses.select("batch_id").distinct().orderBy("batch_id").limit(4).collect()]
    some = lambda *which: responses.where(F.col("batch_id").isin([ids[k] for k in which]))
    for which in ((0, 2), (1,), (0, 1, 2)):
        grown = ratings.sync_ratings(spark, some(*which), state, f"{scratch}/grown")
    clean = ratings.sync_ratings(spark, some(0, 1, 2), state, f"{scratch}/clean")
    assert_same_rows(spark_rows(grown), spark_rows(clean), "late batch")
    grown = ratings.sync_ratings(spark, some(0, 1, 2, 3), state, f"{scratch}/grown")
    clean = ratings.sync_ratings(spark, some(0, 1, 2, 3), state, f"{scratch}/all")
    assert_same_rows(spark_rows(grown), spark_rows(clean), "next batch")
    history = StoredTable(spark, f"{scratch}/grown/state").read()
    first = ratings.sync_ratings(spark, some(0), state, f"{scratch}/first")
    assert_same_rows(spark_rows(ratings.state_after(history, ids[0])), spark_rows(first), "state after the first batch")


def test_archive_clears_a_date_without_rows(spark, scratch):
    rows = spark.createDataFrame([("a", D), ("b", EARLIER)], "key string, run_date date")
    archive_snapshot(rows, f"{scratch}/archive", "run_date", [D, EARLIER])
    archive_snapshot(rows.where("false"), f"{scratch}/archive", "run_date", [D])
    assert [r.key for r in spark.read.parquet(f"{scratch}/archive").collect()] == ["b"]


def test_resolution_by_hand(spark):
    pos = _pos(spark, [("csusabc", "1.5", "L"), ("csusetf", "2", "L"), ("csusout", "3", "L"), ("csusold", "4", "S"),
                       ("csusnone", "5", "L"), ("CSUSABC ", "0.5", "L")])
    cw = spark.createDataFrame([("csus", "abc", "F1"), ("csus", "etf", "F2"), ("csus", "out", "F3"), ("csus", "old", "F4")], CW_SCHEMA)
    master = spark.createDataFrame([(f"F{i}", f"c{i}", "n", None, None, None, None, kind, exchange, ticker) for i, kind, exchange, ticker in (
        (1, "Common Stock", "LN", "ABC"), (2, "ETP", "US", "ETF"), (3, "REIT", "US", "OUT"), (4, None, "US", "OLD"))], MASTER_SCHEMA)
    rules = spark.createDataFrame([(1, "exclude", "sou", None), (2, "override", "usold", "NEW")], RULE_SCHEMA)
    rows = holdings.security_list(pos, cw, master, rules, "p1", D).collect()
    assert sorted((str(r.ticker), float(r.percent_assets)) for r in rows) == [
        ("ABC LN", 0.5), ("ABC LN", 1.5), ("NEW", 4.0), ("None", 5.0)]
    assert [r.ticker for r in holdings.security_list(pos, cw, master, rules, "p1", D, "short").collect()] == ["NEW"]


def test_weight_changes_follow_the_portfolios_dates(spark):
    days = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    rows = [("p", days[0], "A", Decimal(1)), ("p", days[0], "B", Decimal(2)), ("p", days[1], "B", Decimal(3)), ("p", days[2], "A", Decimal(4)),
            ("p", days[2], "B", Decimal(3))]
    got = holdings.weight_changes(spark.createDataFrame(rows, HISTORY)).orderBy("report_date", "ticker").collect()
    assert [(r.ticker, r.report_date.month, r.previous_date and r.previous_date.month, float(r.weight), float(r.change)) for r in got] == [
        ("A", 1, None, 1, 1), ("B", 1, None, 2, 2), ("A", 2, 1, 0, -1), ("B", 2, 1, 3, 1), ("A", 3, 2, 4, 4), ("B", 3, 2, 3, 0)]


def test_latest_date_reaches_the_scan(spark, sf_dir):
    plan = positions.snapshot_asof(read_table(spark, sf_dir, "positions"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(asof_date" in plan or "(asof_date" in plan and "subquery" in plan.lower()


def test_accounting_request_is_preferred(spark):
    rows = [("F1", "r2", "rms", "s1"), ("F1", "r1", "acct", "s9"), ("F2", "r3", None, None), ("F2", "r4", "manual", "s1")]
    df = spark.createDataFrame(rows, "figi string, request_identifier string, source_system string, source_security_id string")
    got = {r.figi: r.request_identifier for r in market_data.preferred_rows(df, ["figi"]).collect()}
    assert got == {"F1": "r1", "F2": "r3"}
