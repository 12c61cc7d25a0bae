"""Laws the jobs must keep: reruns change nothing, applied fixes do not come back, streams equal batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from portrecon.plans import classification, holdings, market_data, proxy, ratings, reconciliation
from portrecon.sources import read_table
from portrecon.streaming import jobs as streaming
from tests.compare import assert_same_rows, spark_rows


def test_repartitioning_changes_nothing(spark, sf_dir):
    pos, cw, ms, rules = holdings.load_inputs(spark, sf_dir)
    a = holdings.portfolio_weight_history(pos, cw, ms, rules)
    b = holdings.portfolio_weight_history(pos.repartition(7, "seq"), cw.repartition(3), ms, rules)
    assert_same_rows(spark_rows(a), spark_rows(b), "repartitioned")


def test_reconciling_the_system_with_itself_finds_no_missing_holdings(spark, sf_dir):
    account = spark.createDataFrame([("p", "K1", "s", None, "n", "K1", "F")],
                                    "config_portfolio string, key string, symbol string, cusip string, "
                                    "security_name string, ticker string, figi string")
    system = account.select(F.lit("P").alias("parent_short_name"), "key", F.col("key").alias("child_short_name"))
    assert reconciliation.missing_holdings(account, system).count() == 0


def test_applied_classification_changes_do_not_come_back(spark, sf_dir):
    sync = classification.Sync.from_folder(spark, sf_dir)
    applicable = sync.triaged.where(F.col("status") == "applicable").select("ticker", "field")
    assert applicable.count() > 0
    edges, counts = classification.apply_changes(spark, sync.edges, sync.plan, sync.entities, dry_run=False)
    assert counts["inserts"] > 0
    again = classification.Sync.from_folder(spark, sf_dir, edges=edges)
    replanned = again.plan.join(applicable, ["ticker", "field"], "left_semi")
    assert replanned.count() == 0


def test_dry_run_changes_nothing(spark, sf_dir):
    sync = classification.Sync.from_folder(spark, sf_dir)
    edges, _ = classification.apply_changes(spark, sync.edges, sync.plan, sync.entities, dry_run=True)
    assert_same_rows(spark_rows(edges), spark_rows(sync.edges), "dry run")


def test_outbox_rerun_adds_nothing(spark, sf_dir, scratch):
    work, master = proxy.report_inputs(spark, sf_dir)
    notes = proxy.as_notes(proxy.render_notes(work, proxy.company_matches(work, master)))
    out = f"{scratch}/outbox"
    proxy.append_notes(spark, notes, out)
    first = spark.read.parquet(out).count()
    proxy.append_notes(spark, notes, out)
    assert spark.read.parquet(out).count() == first == notes.select("note_id").distinct().count()


def test_archive_rerun_replaces_only_that_date(spark, sf_dir, scratch):
    archive = f"{scratch}/archive"
    reconciliation.archive_reconciliation(spark, sf_dir, archive, "2024-11-30")
    reconciliation.archive_reconciliation(spark, sf_dir, archive, "2024-12-31")
    before = spark_rows(spark.read.parquet(archive))
    reconciliation.archive_reconciliation(spark, sf_dir, archive, "2024-12-31")
    assert_same_rows(spark_rows(spark.read.parquet(archive)), before, "rerun")
    dates = {r.run_date.isoformat() for r in spark.read.parquet(archive).select("run_date").distinct().collect()}
    assert dates == {"2024-11-30", "2024-12-31"}


def test_second_sync_pass_only_refreshes_null_dates(spark, sf_dir, scratch):
    responses = read_table(spark, sf_dir, "rating_responses")
    state = read_table(spark, sf_dir, "rating_state")
    once = ratings.sync_ratings(spark, responses, state, f"{scratch}/a")
    twice = ratings.sync_ratings(spark, responses, once, f"{scratch}/b")
    inserted = twice.join(once.select("state_id"), "state_id", "left_anti")
    assert inserted.count() == 0
    cols = [c for c in once.columns if c != "updated_on"]
    changed = twice.select(*cols).subtract(once.select(*cols))
    null_dated = once.where(F.col("rating_date").isNull()).select("symbol")
    assert changed.join(null_dated, "symbol", "left_anti").count() == 0


def test_sync_resumes_after_a_stop(spark, sf_dir, scratch):
    responses = read_table(spark, sf_dir, "rating_responses")
    state = read_table(spark, sf_dir, "rating_state")
    clean = ratings.sync_ratings(spark, responses, state, f"{scratch}/clean")
    root = f"{scratch}/stopped"
    ratings.sync_ratings(spark, responses, state, root, until_batch=1002)
    resumed = ratings.sync_ratings(spark, responses, state, root)
    assert_same_rows(spark_rows(resumed), spark_rows(clean), "resumed")


@pytest.mark.parametrize("name", ["weights", "market", "ratings"])
def test_streams_equal_batches(spark, sf_dir, name):
    if name == "weights":
        a, b = streaming.position_stream_weights_job(spark, sf_dir), holdings.portfolio_weight_history_job(spark, sf_dir)
    elif name == "market":
        a = streaming.market_data_stream_dedupe_job(spark, sf_dir)
        b = market_data.market_data_priority_dedupe_job(spark, sf_dir)
    else:
        a, b = streaming.rating_response_stream_sync_job(spark, sf_dir), ratings.esg_rating_sync_job(spark, sf_dir)
    assert_same_rows(spark_rows(a), spark_rows(b, a.columns), name)


def test_weights_stream_restart_does_not_double_count(spark, sf_dir, scratch):
    """A second run over the same checkpoint finds nothing new and leaves the weights unchanged."""
    args = (spark, os.path.join(sf_dir, "positions.parquet"), read_table(spark, sf_dir, "symbol_map"),
            read_table(spark, sf_dir, "security_master"), read_table(spark, sf_dir, "symbol_rules"), scratch)
    first = spark_rows(streaming.stream_position_weights(*args))
    again = spark_rows(streaming.stream_position_weights(*args))
    assert_same_rows(again, first, "restart")


def test_incremental_first_seen_equals_full_history(spark, sf_dir):
    from portrecon.plans import positions as pos_reports
    from portrecon.plans import proxy as proxy_plans

    pos = read_table(spark, sf_dir, "positions")
    stored = None
    for half in ("asof_date < '2024-01-01'", "asof_date >= '2024-01-01'"):
        stored = pos_reports.merge_first_seen(stored, pos.where(half))
    full = pos_reports.first_seen(pos).select("symbol", "first_seen")
    assert_same_rows(spark_rows(stored), spark_rows(full, stored.columns), "first seen")
    a = proxy_plans.holdings_feed(pos, "2024-12-31", seen=stored)
    b = proxy_plans.holdings_feed(pos, "2024-12-31")
    assert_same_rows(spark_rows(a), spark_rows(b), "feed")
