"""The jobs that write: their files exist, hold the query rows, and fail where they must."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from portrecon.plans import classification, graph, holdings, proxy, reconciliation
from portrecon.sinks.stored_table import StoredTable
from portrecon.sources import read_table
from tests.compare import assert_same_rows, spark_rows


def test_position_history_is_stored_by_date(spark, sf_dir, scratch):
    resolved = holdings.position_history_resolution(*holdings.load_inputs(spark, sf_dir))
    holdings.write_position_history(resolved, scratch)
    dates = {d.split("=", 1)[1] for d in os.listdir(scratch) if d.startswith("report_date=")}
    assert dates == {str(r.report_date) for r in resolved.select("report_date").distinct().collect()}
    assert_same_rows(spark_rows(holdings.position_history_resolution_job(spark, sf_dir)), spark_rows(resolved), "history")


def test_weights_summed_before_the_join_equal_sums_of_single_rows(spark, sf_dir):
    resolved = holdings.position_history_resolution(*holdings.load_inputs(spark, sf_dir)).where("ticker IS NOT NULL")
    want = resolved.groupBy(F.upper(F.rtrim("portfolio")).alias("portfolio"), "report_date", "ticker").agg(
        F.sum("percent_assets").cast("decimal(38,10)").alias("weight"), F.count("*").alias("positions"))
    assert_same_rows(spark_rows(holdings.portfolio_weight_history_job(spark, sf_dir)), spark_rows(want), "weights")


def test_reconciliation_run_writes_sections_and_alerts(spark, sf_dir, scratch):
    alerts = []
    counts = reconciliation.run_reconciliation(spark, sf_dir, scratch, "2024-12-31", notify=alerts.append)
    for section in reconciliation.SECTIONS:
        assert os.path.isdir(os.path.join(scratch, section))
    assert len(alerts) == (1 if counts.where("alert").count() else 0)


def test_proxy_feed_written_and_empty_feed_refused(spark, sf_dir, scratch):
    pos = read_table(spark, sf_dir, "positions")
    feed = proxy.publish_holdings_feed(spark, pos, "2024-12-31", f"{scratch}/out", f"{scratch}/arch", "2025-01-02")
    lines = [r.value for r in spark.read.text(f"{scratch}/out/holdings_20250102").collect()]
    assert sorted(lines) == sorted(r.line for r in feed.collect())
    with pytest.raises(ValueError):
        proxy.publish_holdings_feed(spark, pos.where("false"), "2024-12-31", f"{scratch}/out2", f"{scratch}/arch2",
                                    "2025-01-02")
    assert not os.path.exists(f"{scratch}/out2/holdings_20250102")


def test_proxy_routing_fails_on_unmatched_and_never_repeats_notes(spark, sf_dir, scratch):
    index = read_table(spark, sf_dir, "proxy_index")
    master = read_table(spark, sf_dir, "security_master")
    logged = []
    with pytest.raises(proxy.UnmatchedReports):
        proxy.run_proxy_routing(spark, index, master, f"{scratch}/outbox", f"{scratch}/errors", log=logged.append)
    assert logged
    unmatched = proxy.proxy_report_routing_job(spark, sf_dir).where("status = 'no_tickers'")
    assert spark.read.parquet(f"{scratch}/errors").count() == unmatched.count()
    first = spark.read.parquet(f"{scratch}/outbox").count()
    proxy.run_proxy_routing(spark, index, master, f"{scratch}/outbox", f"{scratch}/errors", log=logged.append,
                            fail_on_unmatched=False)
    assert spark.read.parquet(f"{scratch}/outbox").count() == first


def test_coverage_file_has_header_and_sentinel(spark, sf_dir, scratch):
    names = graph.run_analyst_coverage(spark, sf_dir, scratch, "2024-12-31")
    lines = [r.value for r in spark.read.text(f"{scratch}/file/list=coverage").collect()]
    assert lines[0] == "rms_symbol" and lines[-1] == "RMS_DUMMY_SYMBOL"
    assert sorted(lines[1:-1]) == sorted(r.short_name for r in names.collect())


def test_classification_sync_writes_and_second_run_is_clean(spark, sf_dir, scratch):
    counts = classification.run_classification_sync(spark, sf_dir, scratch, dry_run=False)[1]
    assert counts["inserts"] > 0
    diffs = spark.read.option("header", True).csv(f"{scratch}/differences")
    values = [r.rms_value or "" for r in diffs.collect()]
    assert values == sorted(values, reverse=True)
    edges = StoredTable(spark, f"{scratch}/edges").read()
    again = classification.Sync.from_folder(spark, sf_dir, edges=edges)
    assert again.triaged.where("status = 'applicable'").count() == 0


def test_stacked_report_equals_sections(spark, sf_dir):
    parts = reconciliation.reconcile(reconciliation.Inputs(spark, sf_dir), "2024-12-31")
    stacked = reconciliation.report_rows(parts)
    assert_same_rows(
        spark_rows(stacked.where("section = 'name_mismatch'"), ["key", "entity_id", "master_name", "rms_name"]),
        spark_rows(parts["name_mismatch"], ["ticker", "entity_id", "master_name", "rms_name"]), "mismatch")
