"""Queries without reference SQL, checked against plain Python over the same rows or exact round trips."""

from __future__ import annotations

import pandas as pd

from portrecon.plans import classification, graph, notes, proxy, ratings, reconciliation
from portrecon.sources import read_table
from tests.compare import _canon, assert_same_rows, spark_rows
from tests.test_ratings_bruteforce import brute_force


def test_entity_nesting_against_python(spark, sf_dir):
    got = {r.entity_id: [tuple(x) for x in r.relationships]
           for r in graph.entity_relationship_nesting_job(spark, sf_dir).collect()}
    ents = read_table(spark, sf_dir, "rms_entities").toPandas()
    edges = read_table(spark, sf_dir, "rms_relationships").toPandas().sort_values("seq")
    want = {}
    for eid in ents.entity_id:
        mine = edges[edges.parent_id == eid]
        want[int(eid)] = [(int(e.rel_id), e.rel_type, int(e.rel_type_id), int(e.child_id), e.child_short_name)
                          for e in mine.itertuples()]
    assert got == want


def test_one_batch_upsert_against_python(spark, sf_dir):
    responses = read_table(spark, sf_dir, "rating_responses")
    state = read_table(spark, sf_dir, "rating_state")
    got = ratings.rating_state_upsert_job(spark, sf_dir, batch_id=1005)
    resp_pd = responses.where("batch_id = 1005").toPandas().astype(object).where(lambda d: d.notna(), None)
    resp_pd["requested_at"] = pd.to_datetime(resp_pd["requested_at"])
    state_pd = state.toPandas().astype(object).where(lambda d: d.notna(), None)
    want = brute_force(resp_pd, state_pd)
    want["state_id"] = want["state_id"].astype(object)
    rows = [tuple(_canon(None if (isinstance(v, float) and pd.isna(v)) else v) for v in r)
            for r in want[ratings.STATE_COLUMNS].itertuples(index=False)]
    assert_same_rows(spark_rows(got, ratings.STATE_COLUMNS), rows, "upsert")


def test_sync_report_is_triage_plus_unknown_values(spark, sf_dir):
    sync = classification.Sync.from_folder(spark, sf_dir)
    report = classification.classification_sync_job(spark, sf_dir)
    assert report.where("section = 'difference'").count() == sync.triaged.count()
    assert report.where("section = 'unknown_values'").count() == sync.unknown.count()


def test_note_search_against_python(spark, sf_dir):
    got = sorted((r.note_id, r.name) for r in notes.note_search_job(spark, sf_dir).collect())
    work, master = proxy.report_inputs(spark, sf_dir)
    outbox = proxy.as_notes(proxy.render_notes(work, proxy.company_matches(work, master))).collect()
    active = {r.short_name for r in reconciliation.active_corporate_entities_job(spark, sf_dir).collect()}
    want = sorted((n.note_id, n.entity) for n in outbox if n.entity in active)
    assert got == want
