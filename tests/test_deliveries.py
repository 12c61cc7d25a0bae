"""Loads of delivered files, requests, profiles and trends against results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from portrecon.plans import classification, holdings, landing, proxy, ratings, reconciliation
from portrecon.sinks.stored_table import StoredTable

D1, D2, D3 = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 29)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
        out.write(text)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_proxy_index_files(spark, scratch):
    names = list(landing.INDEX_COLUMNS)
    row = ["007", ' "Quoted" \\ Zoë ', "ABC", "1", "2024-05-01", "", "C1", "I1"]
    other = dict(zip(names, row)) | {"meeting_id": "8"}
    turned = names[::-1]
    _write(f"{scratch}/one", "index_20240131.txt", "\n".join(["|".join(names), "|".join(row), "|".join(row), "|".join(names), "damaged|line", ""]))
    _write(f"{scratch}/one", "index_20240229.txt", "\n".join(["|".join(turned), "|".join(other[c] for c in turned)]) + "\n")
    load = [f"{scratch}/table", f"{scratch}/quarantine"]
    got = landing.load_proxy_index(spark, f"{scratch}/one", *load)
    assert _rows(got) == sorted([(D1, *row), (D1, *row), (D1, *names), (D2, *(other[c] for c in names))], key=repr)
    assert [(r.file, r.line) for r in spark.read.parquet(load[1]).collect()] == [("index_20240131.txt", "damaged|line")]

    _write(f"{scratch}/two", "index_20240131.txt", "|".join(names) + "\n")
    assert [r.index_date for r in landing.load_proxy_index(spark, f"{scratch}/two", *load).collect()] == [D2]
    _write(f"{scratch}/three", "index_20240229.txt", "|".join(names[1:]) + "\n")
    with pytest.raises(ValueError, match="meeting_id"):
        landing.load_proxy_index(spark, f"{scratch}/three", *load)
    assert spark.read.parquet(load[0]).count() == 1


def test_research_extract_keeps_earlier_tables_when_refused(spark, scratch):
    entity = {"entity_id": 1, "short_name": ' <a> & "b"\r', "long_name": "", "entity_type": "Corporate", "aliases": []}
    edge = {"rel_id": 5, "rel_type": "Includes", "parent_id": 1, "child_id": 2, "child_name": "N", "child_short_name": "S"}
    for folder, entities in (("good", [entity]), ("bad", [entity, entity]), ("none", [])):
        _write(f"{scratch}/{folder}/entities", "part.json", "".join(json.dumps(e) + "\n" for e in entities))
        _write(f"{scratch}/{folder}/relationships", "part.json", json.dumps(edge) + "\n")
        _write(f"{scratch}/{folder}/excluded_names", "names.txt", "abc \nABC \nabc\n")
    for _ in range(2):
        got = landing.load_research_extract(spark, f"{scratch}/good", f"{scratch}/tables")
        assert _rows(got) == sorted([
            ("entity", 1, "Corporate", ' <a> & "b"\r', "", [], None, None),
            ("relationship", 5, "Includes", "S", "N", None, 1, 2),
            ("excluded_name", None, None, "ABC ", None, None, None, None),
            ("excluded_name", None, None, "ABC", None, None, None, None)], key=repr)
    for refused in ("bad", "none"):
        with pytest.raises(ValueError):
            landing.load_research_extract(spark, f"{scratch}/{refused}", f"{scratch}/tables")
    assert StoredTable(spark, f"{scratch}/tables/entities").version == 2


def test_screening_records(spark, scratch):
    rows = spark.createDataFrame([(1, "abc", 1.0), (2, "ABC ", 2.0), (3, None, 3.0), (4, "", 4.0)],
                                 "metric_id bigint, short_name string, price double")
    got = landing.load_screening_metrics(rows, f"{scratch}/table", f"{scratch}/quarantine")
    assert {r.metric_id: r.status for r in got.collect()} == {1: "superseded", 2: "loaded", 3: "missing_key", 4: "loaded"}
    assert _rows(StoredTable(spark, f"{scratch}/table").read()) == [(2, "ABC ", 2.0), (4, "", 4.0)]


def test_break_trend(spark):
    found = {D1: {"a", "b"}, D2: set(), D3: {"b", "c"}}
    rows = [(d, "missing_in_rms", k, None, None) for d, keys in found.items() for k in keys] * 2
    rows += [(d, "invalid_ticker", k, 7, "n") for d, k in ((D1, "x"), (D2, "X"))]
    archive = spark.createDataFrame(rows, "run_date date, section string, key string, entity_id bigint, master_name string")
    dates = spark.createDataFrame([(d,) for d in (D1, D2, D3, D3)], "run_date date")
    got = {(r.section, r.run_date): tuple(r)[2:] for r in reconciliation.break_trend(archive, dates).collect()}
    assert len(got) == 12
    assert [got["missing_in_rms", d] for d in (D1, D2, D3)] == [(2, None, None), (0, 0, 2), (2, 2, 0)]
    assert [got["invalid_ticker", d] for d in (D1, D2, D3)] == [(1, None, None), (1, 0, 0), (0, 0, 1)]
    assert got["name_mismatch", D3] == (0, 0, 0)


def test_short_name_mismatches(spark):
    entities = spark.createDataFrame([(1, "OLD", "One", "Corporate", ["i1 ", ""]), (2, "NEW LN", "Two", "Corporate", ["I2", "C1"]),
                                      (3, "OLD", "Fund", "Portfolio", ["I1"]), (4, "X", "None", "Corporate", None)],
                                     "entity_id bigint, short_name string, long_name string, entity_type string, aliases array<string>")
    master = spark.createDataFrame([("I1", None, "NEW", "US", "ACTV"), ("I1", "C1", "NEW", "US", None), ("I2", None, "new", "LN", "ACTV"),
                                    ("I1", None, None, "US", "ACTV"), ("", "", "BLANK", "US", "ACTV")],
                                   "isin string, cusip string, ticker string, exch_code string, market_status string")
    assert _rows(reconciliation.short_name_mismatches(entities, master).select("entity_id", "listing_ticker", "active")) == [(1, "NEW", True)]


def test_rating_requests(spark, scratch):
    held = spark.createDataFrame([("csUSa ", "CS", "F1", "T2", "a"), ("csusa", "CS", "F1", "T1", "b"), ("csusb", "cs", None, None, None),
                                  ("csusc", "cs", "F2", None, "c"), ("clusd", "CL", "F1", "T", "d")],
                                 "symbol string, asset_type string, figi string, ticker string, crosswalk_symbol string")
    master = spark.createDataFrame([("F1", "2", "OLD", "I", None, None), ("F1", "1", "ACTV", None, None, None), ("F1", None, "OLD", "I", None, None),
                                    ("F2", "3", None, "I", None, None)],
                                   "figi string, client_security_id string, market_status string, isin string, cusip string, sedol string")
    got = ratings.write_request_list(ratings.request_list(held, master), scratch)
    assert _rows(got) == sorted([("csusa", "F1", "T1", "ACTV", "request", "ticker", "a"), ("csusb", None, None, None, "no_master", None, None),
                                 ("csusc", "F2", None, None, "not_active", None, None)], key=repr)


def test_rating_profile(spark):
    positions = spark.createDataFrame([(1, "p1", "s1", D2, 1.5), (1, "p1", "s1", D2, 1.5), (2, "P1 ", "S1 ", D2, -0.5), (3, "p1", "s2", D2, None),
                                       (4, "p1", "s1", D1, 2.0), (5, "p1", "s1", D3, 4.0)],
                                      "seq bigint, portfolio string, symbol string, asof_date date, percent_assets double")
    body = json.dumps({"result": {"issuers": [{"IVA_RATING_DATE": "2024-02-29", "IVA_COMPANY_RATING": "AA"}]}})
    responses = spark.createDataFrame([(1, "s1", body), (2, "s1", body.replace("AA", "C") + " trailing")],
                                      "response_id bigint, symbol string, body string")
    state = spark.createDataFrame([(9, "s1", D2, "B"), (8, "s1", D3, " "), (7, "s1", None, "D")],
                                  "state_id bigint, symbol string, rating_date date, current_rating string")
    assert _rows(ratings.rating_profile(positions, responses, state)) == sorted([
        ("P1", D1, "unrated", Decimal("2.000000"), 1), ("P1", D2, "AA", Decimal("1.000000"), 2),
        ("P1", D2, "unrated", None, 1), ("P1", D3, "unrated", Decimal("4.000000"), 1)], key=repr)
    reasons = {r.response_id: r.reject_reason for r in ratings.parse_responses(responses).collect()}
    assert reasons == {1: None, 2: "malformed"}


def test_meeting_holdings(spark):
    index = spark.createDataFrame([("m1", "1", D1, "N", "T", day, "", "", isin) for day, isin in (("2024-03-01", "I1"),)] +
                                  [("m2", "1", D1, "N", "T", "2024-01-01", "", "", "I1")],
                                  "meeting_id string, voting_policy_id string, index_date date, company_name string, ticker string, "
                                  "meeting_date string, sedol string, cusip string, isin string")
    master = spark.createDataFrame([("k1", None, "C1", "I1"), ("k1", None, "c2 ", None), ("k2", None, "C3", "I3")],
                                   "company_id string, sedol string, cusip string, isin string")
    held = [(1, "p1", "csUS", "L", "c1", D2, 10), (1, "p1", "csUS", "L", "c1", D2, 10), (2, "P1", "cs", "L", "C2", D2, 5),
            (3, "p1", "cs", "S", "C1", D2, 7), (4, "p1", "bd", "L", "C1", D2, 7), (5, "p2", "cs", "L", "C1", D1, 7), (6, "p2", "cs", "L", "C3", D2, 7)]
    positions = spark.createDataFrame(held, "seq bigint, portfolio string, security_type_code string, side string, cusip string, "
                                            "asof_date date, market_value bigint")
    got = proxy.meeting_holdings(index, master, positions).collect()
    assert [(r.meeting_id, r.portfolio, r.snapshot_date, r.market_value, r.positions) for r in got] == [("m1", "P1", D2, Decimal(15), 2)]


def test_crosswalk_suggestions(spark):
    unmapped = spark.createDataFrame([("csusABC", "no_crosswalk"), ("csusabc ", "no_crosswalk"), ("csusnone", "no_crosswalk"),
                                      ("clusopt", "no_crosswalk"), ("csusfigi", "no_master")], "symbol string, reason string")
    positions = spark.createDataFrame([("csusABC", "c1", D1), ("csusabc ", None, D3), ("csusnone", "", D2), ("clusopt", "c1", D1), ("csusfigi", "c1", D1)],
                                      "symbol string, cusip string, asof_date date")
    master = spark.createDataFrame([("C1 ", "F1"), ("C1", "F1"), ("c1", "F2"), ("", "F3")], "cusip string, figi string")
    assert _rows(holdings.crosswalk_suggestions(unmapped, positions, master)) == sorted([
        ("csus", "abc", "F1", 2, D3), ("csus", "abc", "F2", 2, D3), ("csus", "none", None, 0, D2)], key=repr)


def test_second_classification_run_finds_nothing_to_apply(spark, sf_dir, scratch):
    first = classification.run_classification_sync(spark, sf_dir, scratch, dry_run=False)[1]
    second = classification.run_classification_sync(spark, sf_dir, scratch, dry_run=False)[1]
    assert first["inserts"] > 0 and (second["deletes"], second["inserts"]) == (0, 0)
