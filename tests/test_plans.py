"""Plan shapes: no Python evaluation, no Cartesian products, no nested-loop joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from portrecon.plans import classification, graph, holdings, positions
from portrecon.plans import reconciliation
from portrecon.sources import read_table



def _history(spark, folder):
    return holdings.position_history_resolution(*holdings.load_inputs(spark, folder))


def _reconciliation(spark, folder):
    return reconciliation.report_rows(reconciliation.reconcile(reconciliation.Inputs(spark, folder), "2024-12-31"))


def _break_counts(spark, folder):
    parts = reconciliation.reconcile(reconciliation.Inputs(spark, folder), "2024-12-31")
    return reconciliation.break_counts(parts["missing"], parts["name_mismatch"], parts["invalid_ticker"])


def _unknown_values(spark, folder):
    return classification.Sync.from_folder(spark, folder).unknown


def _analyst_coverage(spark, folder):
    return graph.analyst_coverage(read_table(spark, folder, "rms_entities"), read_table(spark, folder, "rms_relationships"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(holdings.eligible_positions_job(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(asof_date), EqualTo(asof_date" in plan


def test_resolution_reads_only_needed_position_columns(spark, sf_dir):
    plan = _plan(_history(spark, sf_dir))
    schemas = re.findall(r"Location: [^\]]*positions\.parquet\][^\n]*ReadSchema: (struct<[^>]*>)", plan)
    assert schemas
    for schema in schemas:
        for unused in ("loaded_at", "portfolio_name", "security_name", "security_type_code", "seq"):
            assert unused not in schema, schema


def test_sums_come_before_the_join_and_symbols_are_read_once(spark, sf_dir):
    weights = holdings.portfolio_weight_history_job(spark, sf_dir)
    weights.collect()
    plan = _plan(weights).split("== Initial Plan ==")[0]
    assert plan.count("positions.parquet") == 2  # one scan for the sums, one for the distinct symbols
    assert "ReusedExchange" in plan
