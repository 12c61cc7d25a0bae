"""Batch audit, request sources and the screening display on rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from portrecon.plans import audit, market_data, screening

DAY, EARLIER = dt.date(2024, 12, 31), dt.date(2024, 12, 30)


def test_overlay_takes_names_from_the_state_before_market_data(spark):
    attempts = spark.createDataFrame([(7, 1, "F1", 0), (7, 2, "F2", 1), (7, None, "F3", 1), (7, 4, "F4", 1), (8, 1, "F1", 1)],
                                     "batch_id int, state_id long, figi string, is_processed int")
    state = spark.createDataFrame([(1, "I1", "One", "ONE"), (2, None, "Two", "TWO"), (4, "I4", "Four", "FOUR")],
                                  "state_id long, isin string, security_name string, rms_ticker string")
    market = spark.createDataFrame([(DAY, "F1", "M1", "Market one"), (DAY, "F2", "M2", "Market two"), (DAY, "F2", "M2", "Market two"),
                                    (DAY, "F3", "M3", "Market three"), (EARLIER, "F4", "M4", "Market four")],
                                   "asof_date date, figi string, isin string, name string")
    got = [tuple(r) for r in audit.audit_overlay(attempts, state, market, 7, DAY).collect()]
    assert got == [("M2", "Two", "TWO", 1, "F2"), ("M3", "Market three", None, 1, "F3"), ("I1", "One", "ONE", 0, "F1")]


def test_failures_repeat_with_pulls_and_sheet_rows(spark):
    failed = [(7, "f1 ", 0, "RMS"), (7, "F2", 0, "rms"), (7, "F3", 1, "rms"), (7, "F4", 0, "vendor"), (8, "F1", 0, "rms"), (7, "F5", 0, "rms")]
    attempts = spark.createDataFrame(
        [(*f, "name", 500, "/up", "refused", EARLIER) for f in failed],
        "batch_id int, figi string, is_processed int, error_in string, security_name string, upload_rc int, upload_path string, "
        "error_message string, asof_date date")
    market = spark.createDataFrame(
        [(DAY, "F1", "abc", "US"), (DAY, "F1", "ABC", "US"), (DAY, "F2", "XYZ", "LN"), (DAY, "F3", "ABC", "US"), (DAY, "F4", "ABC", "US"),
         (EARLIER, "F5", "ABC", "US")], "asof_date date, figi string, ticker string, exch_code string")
    sheet = spark.createDataFrame([("ABC", "ABC-R"), ("XYZ LN", "XYZ-1"), ("xyz ln ", "XYZ-2"), ("XYZ", "no")], "ticker string, rms_symbol string")
    rest = ("name", 500, "/up", "refused", EARLIER)
    got = Counter(tuple(r) for r in audit.audit_failures(attempts, market, sheet, 7, DAY).collect())
    assert got == {("ABC-R", "f1 ", *rest): 2, ("XYZ-1", "F2", *rest): 1, ("XYZ-2", "F2", *rest): 1}


def test_market_rows_keep_every_request_and_stay_without_one(spark):
    market = spark.createDataFrame([(DAY, "id1 "), (DAY, "ID2"), (DAY, "ID2"), (EARLIER, "ID1"), (DAY, None)],
                                   "asof_date date, request_identifier string")
    requests = spark.createDataFrame([("RMS ", "ID1", DAY, "ACCT", "a"), ("rms", "id1", DAY, "RMS", "b"), ("other", "ID2", DAY, "ACCT", "c"),
                                      ("rms", None, DAY, "ACCT", "d")],
                                     "request_id string, request_identifier string, asof_date date, source_system string, source_security_id string")
    got = Counter((r.asof_date, r.request_identifier, r.source_system, r.source_security_id)
                  for r in market_data.attach_request_source(market, requests).collect())
    assert got == {(DAY, "id1 ", "ACCT", "a"): 1, (DAY, "id1 ", "RMS", "b"): 1, (DAY, "ID2", None, None): 2, (EARLIER, "ID1", None, None): 1,
                   (DAY, None, None, None): 1}


def test_screening_rounds_half_away_from_zero_and_formats_money(spark):
    ratios = [*screening.TWO_PLACE_METRICS, *screening.ONE_PLACE_METRICS]
    schema = "short_name string, long_name string, " + "".join(f"{c} decimal(20,6), " for c in ratios) + \
        "crncy string, px_last decimal(20,8), cur_entp_val decimal(38,6), cur_mkt_cap decimal(38,6), asof_date date"
    rows = [("S", "Long", *[Decimal("-1.255")] * len(ratios), "USD", Decimal("1234.565"), Decimal("1234567.5"), Decimal("9876543210"), DAY),
            ("N", None, *[None] * len(ratios), None, None, None, None, None)]
    shown, empty = screening.screening_view(spark.createDataFrame(rows, schema)).orderBy("asof_date", ascending=False).collect()
    assert len(shown) == 33 and {shown[c] for c in screening.TWO_PLACE_METRICS} == {Decimal("-1.26")}
    assert {shown[c] for c in screening.ONE_PLACE_METRICS} == {Decimal("-1.3")}
    assert (shown.share_price, shown.cur_entp_val, shown.cur_mkt_cap) == ("USD 1,234.57", "1,234,568", "9,877")
    assert all(empty[c] is None for c in ratios) and empty.short_name == "N"
