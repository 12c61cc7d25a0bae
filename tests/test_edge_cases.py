"""Hand-written inputs for the rules' edge cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from portrecon.functions import (
    canonical_ticker,
    exposure_side,
    format_price,
    format_whole,
    normalize_name,
    report_file_names,
)
from portrecon.operators.patterns import match_patterns
from portrecon.plans import classification, holdings, positions, proxy, ratings, reconciliation

D = dt.date(2024, 12, 31)
POS_SCHEMA = ("seq long, portfolio string, symbol string, cusip string, security_name string, "
              "market_value decimal(18,6), percent_assets decimal(18,6), side string, asof_date date")
MASTER_SCHEMA = ("figi string, client_security_id string, name string, cusip string, sedol string, "
                 "gics_sector string, gics_industry string, security_type string, exch_code string, ticker string")
RULE_SCHEMA = "rule_id long, rule_kind string, pattern string, short_name string"
CW_SCHEMA = "crosswalk_type string, crosswalk_symbol string, figi string"


def test_canonical_ticker(spark):
    df = spark.createDataFrame([("AA", "US"), ("AA", "JP"), ("AA", None), ("AA", "us ")], "t string, e string")
    got = [r[0] for r in df.select(canonical_ticker("t", "e")).collect()]
    assert got == ["AA", "AA JP", None, "AA"]


def test_exposure_side(spark):
    df = spark.createDataFrame([("pt", "L"), ("pt", "S"), ("cl", "S"), ("cl", "L"), ("cs", None), ("op", "l")],
                               "t string, s string")
    got = [r[0] for r in df.select(exposure_side("t", "s")).collect()]
    assert got == ["short", "short", "long", "long", None, "short"]


def _pos(spark, rows):
    return spark.createDataFrame([(i, "p1", s, None, "n", Decimal("1"), Decimal(w), side, D)
                                  for i, (s, w, side) in enumerate(rows)], POS_SCHEMA)


def test_option_matching_both_arms_counts_once(spark):
    pos = _pos(spark, [("opusabc", "1.5", "L")])
    cw = spark.createDataFrame([("opus", "abc", "F1")], CW_SCHEMA)
    master = spark.createDataFrame([("F1", "c1", "A", None, None, None, None, "Common Stock", "US", "ABC")],
                                   MASTER_SCHEMA)
    rules = spark.createDataFrame([], RULE_SCHEMA)
    rows = holdings.security_list(pos, cw, master, rules, "P1 ", D).collect()
    assert len(rows) == 1 and rows[0].ticker == "ABC"


def test_duplicates_and_override_fanout_stay(spark):
    pos = _pos(spark, [("csusabc", "1", "L"), ("csusabc", "1", "L")])
    cw = spark.createDataFrame([("csus", "abc", "F1")], CW_SCHEMA)
    master = spark.createDataFrame([("F1", "c1", "A", None, None, None, None, None, "US", "ABC")], MASTER_SCHEMA)
    rules = spark.createDataFrame([(1, "override", "abc", "X1"), (2, "override", "sab", "X2")], RULE_SCHEMA)
    rows = holdings.security_list(pos, cw, master, rules, "p1", D).collect()
    assert sorted(r.ticker for r in rows) == ["X1", "X1", "X2", "X2"]


def test_underscore_is_a_wildcard(spark):
    values = spark.createDataFrame([("csusa.b",), ("csusab",), ("csusa",)], "symbol string")
    rules = spark.createDataFrame([(1, "exclude", "a_b", None), (2, "exclude", "%", None),
                                   (3, "exclude", "__________", None)], RULE_SCHEMA)
    got = sorted((r.symbol, r.rule_id) for r in match_patterns(values, "symbol", rules).collect())
    assert got == [("csusa", 2), ("csusa.b", 1), ("csusa.b", 2), ("csusab", 2)]


def test_null_security_type_kept_by_list_etp_dropped(spark):
    pos = _pos(spark, [("csusabc", "1", "L"), ("csusetf", "1", "L")])
    cw = spark.createDataFrame([("csus", "abc", "F1"), ("csus", "etf", "F2")], CW_SCHEMA)
    master = spark.createDataFrame([("F1", "c1", "A", None, None, None, None, None, "US", "ABC"),
                                    ("F2", "c2", "E", None, None, None, None, "ETP", "US", "ETF")], MASTER_SCHEMA)
    rules = spark.createDataFrame([], RULE_SCHEMA)
    rows = holdings.security_list(pos, cw, master, rules, "p1", D).collect()
    assert [r.ticker for r in rows] == ["ABC"]


def test_snapshot_is_table_wide(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 31)), ("b", dt.date(2024, 2, 29))],
                               "portfolio string, asof_date date")
    snap = positions.snapshot_asof(df, "asof_date", "2024-03-01").where(F.col("portfolio") == "a")
    assert snap.count() == 0


def test_rounding_and_formatting(spark):
    df = spark.createDataFrame([(Decimal("2.345"), Decimal("1.00495"), Decimal("2.5"), Decimal("1234500000"))],
                               "a decimal(20,6), p decimal(20,8), w decimal(38,6), m decimal(38,6)")
    r = df.select(
        F.col("a").cast("decimal(20,2)").alias("a"), format_price(F.lit("USD"), "p").alias("price"),
        format_whole("w").alias("w"), format_whole("m", millions=True).alias("m"),
    ).first()
    assert (r.a, r.price, r.w, r.m) == (Decimal("2.35"), "USD 1.01", "3", "1,235")


def test_name_normalisation(spark):
    df = spark.createDataFrame([("Acme, Inc.", "ACME INC"), (None, "")], "a string, b string")
    assert all(r[0] for r in df.select(normalize_name("a") == normalize_name("b")).collect())


def test_ambiguous_master_ticker_dropped_whole(spark):
    master = spark.createDataFrame(
        [("T1 US Equity", "T1", "US", "S", "G", "Q"), ("T1 US Equity", "T1", "US", "S", "G", None),
         ("T2 US Equity", "T2", "US", "S,X", "G", "Q")],
        "vendor_code string, ticker string, exch_code string, gics_sector_name string, "
        "gics_industry_group_name string, gics_sub_industry_name string")
    tickers = spark.createDataFrame([("T1",), ("T2",)], "ticker string")
    rows = classification.unambiguous_master(master, tickers).collect()
    assert [(r.ticker, r.sector, r.sub_industry) for r in rows] == [("T2", "SX", None)]


def test_missing_holding_classification(spark):
    account = spark.createDataFrame(
        [("p", "k1", "s1", None, "n", None, None), ("p", "k2", "s2", None, "n", None, "F"),
         ("p", "k3", "s3", None, "n", "T", "F")],
        "config_portfolio string, key string, symbol string, cusip string, security_name string, "
        "ticker string, figi string")
    system = spark.createDataFrame([], "parent_short_name string, key string, child_short_name string")
    got = {r.key: r.status for r in reconciliation.missing_holdings(account, system).collect()}
    assert got == {"k1": "missing_mapping", "k2": "missing_in_rms", "k3": "missing_in_rms"}


def test_triage_splits_known_and_unknown(spark):
    diffs = spark.createDataFrame(
        [("T", "GICS Sector", "A", None), ("T", "GICS Industry", "A", "Known"), ("U", "GICS Industry", "", "Odd")],
        "ticker string, field string, rms_value string, master_value string")
    dictionary = spark.createDataFrame([("GICS Industry", "Known", 7)], "field string, name string, class_id long")
    got = {(r.ticker, r.field): (r.status, r.class_id) for r in classification.triage(diffs, dictionary).collect()}
    assert got == {("T", "GICS Industry"): ("applicable", 7), ("U", "GICS Industry"): ("unknown", None)}


def test_company_matching_ignores_blanks(spark):
    work = spark.createDataFrame([("m1", "1", D, "", " ", "ISIN1")],
                                 "meeting_id string, voting_policy_id string, index_date date, "
                                 "sedol string, cusip string, isin string")
    master = spark.createDataFrame(
        [(1, "", "", "isin1", "AAA", "US"), (1, "", "", "", "AAA", "LN"), (2, "", "", "", "BBB", "US")],
        "company_id long, sedol string, cusip string, isin string, ticker string, exch_code string")
    got = sorted(r.ticker for r in proxy.company_matches(work, master).collect())
    assert got == ["AAA", "AAA LN"]


def test_report_file_names(spark):
    df = spark.createDataFrame([("m", "1", "A/B*", "Code", D)],
                               "m string, p string, t string, c string, d date")
    src, tgt = report_file_names("m", "p", "t", "c", "d")
    r = df.select(src.alias("s"), tgt.alias("t")).first()
    assert (r.s, r.t) == ("m_1.pdf", "A_B__Code_20241231.pdf")


def test_issuer_count_rule(spark):
    issuer = {"IVA_RATING_DATE": "2024-01-02", "IVA_COMPANY_RATING": "A", "IVA_PREVIOUS_RATING": "B",
              "IVA_RATING_TREND": "UP", "IVA_RATING_ANALYSIS": "x"}
    bodies = [
        (1, json.dumps({"result": {"issuers": []}})),
        (2, json.dumps({"result": {"issuers": [issuer]}})),
        (3, json.dumps({"result": {"issuers": [issuer, issuer]}})),
        (4, '{"result": {"issuers": [{"IVA_RA'),  # made-up truncated response
        (5, None),
    ]
    df = spark.createDataFrame(bodies, "response_id long, body string")
    got = {r.response_id: (r.accepted, r.reject_reason) for r in ratings.parse_responses(df).collect()}
    assert got == {1: (False, "no_issuer"), 2: (True, None), 3: (False, "multiple_issuers"),
                   4: (False, "malformed"), 5: (False, "no_response")}


def test_change_detection_rules(spark):
    cand = spark.createDataFrame(
        [(1, "new", 1, dt.date(2024, 1, 1), "f"), (1, "newer", 2, dt.date(2024, 2, 1), "f"),
         (1, "equal", 3, dt.date(2024, 1, 1), "f"), (1, "older", 4, dt.date(2023, 1, 1), "f"),
         (1, "empty", 5, None, "f"), (1, "nofile", 6, dt.date(2024, 2, 1), None)],
        "batch_id long, symbol string, response_id long, rating_date date, report_file string")
    state = spark.createDataFrame(
        [(10, s, "R", dt.date(2024, 1, 1), "A") for s in ("newer", "equal", "older", "empty", "nofile")],
        "state_id long, symbol string, rms_ticker string, rating_date date, current_rating string")
    got = {r.symbol: (r.action, r.applied) for r in ratings.detect_changes(cand, state).collect()}
    assert got == {"new": ("insert", True), "newer": ("update", True), "equal": ("none", False),
                   "older": ("none", False), "empty": ("none", False), "nofile": ("update", False)}


def test_symbol_list_files_have_header_even_when_empty(spark, scratch):
    from portrecon.sinks import write_symbol_lists

    lists = spark.createDataFrame([("a", "X"), ("a", "Y")], "export_list string, ticker string")
    names = spark.createDataFrame([("a",), ("b",)], "export_list string")
    write_symbol_lists(lists, names, scratch, header="symbol", trailer="END")
    a = [r.value for r in spark.read.text(f"{scratch}/list=a").collect()]
    b = [r.value for r in spark.read.text(f"{scratch}/list=b").collect()]
    assert a == ["symbol", "X", "Y", "END"] and b == ["symbol", "END"]
