"""Reports delivered as notes with their files, worked out by hand. All rows and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from portrecon.plans import delivery
from portrecon.sinks.stored_table import StoredTable
from portrecon.sources import scan_attachments

DAY = dt.date(2024, 12, 30)
ENTITIES = "short_name string, entity_type string, aliases array<string>"
INDEX = ("meeting_id string, company_name string, ticker string, voting_policy_id string, meeting_date string, sedol string, "
         "cusip string, isin string, index_date date")


def _land(root: str, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as file:
            file.write(content)


def test_rating_reports_become_notes_once(spark, scratch):
    _land(f"{scratch}/files", {"1/a.pdf": b"\x00\xffone", "2/a.pdf": b"second", "3/c.pdf": b"", "4/d.pdf": b"x"})
    entities = spark.createDataFrame([("ZED", "Corporate", ["I2", " "]), ("ABLE", "Corporate", ["I2"]), ("AAA", "Person", ["I2"]),
                                      ("NIL", "Corporate", None)], ENTITIES)
    changes = spark.createDataFrame([
        (7, "s1", 1, "TKR", None, "insert", "a.pdf"), (7, "s2", 2, None, "I2", "update", "a.pdf"), (7, "s3", 3, None, "I2", "none", "c.pdf"),
        (8, "s4", 4, None, " ", "update", "d.pdf"), (8, "s5", 5, "TKR", None, "insert", None)],
        "batch_id long, symbol string, response_id long, rms_ticker string, isin string, action string, report_file string").selectExpr(
        "*", "'Name' security_name", "date'2024-01-02' rating_date", "'AA' current_rating", "'A' previous_rating", "'UP' rating_trend")
    for _ in range(2):
        rows = delivery.deliver_rating_reports(changes, entities, scan_attachments(spark, f"{scratch}/files"), f"{scratch}/out")
        assert {tuple(r)[1:] for r in rows.collect()} == {
            ("s1", 1, "TKR", "note", "a.pdf", 5), ("s2", 2, "ABLE", "note", "a.pdf", 6), ("s3", 3, "ABLE", "no_change", None, None),
            ("s4", 4, None, "no_entity", None, None), ("s5", 5, "TKR", "no_report", None, None)}
        notes = StoredTable(spark, f"{scratch}/out/outbox").read().collect()
        assert sorted((n.entity, bytes(n.content)) for n in notes) == [("ABLE", b"second"), ("TKR", b"\x00\xffone")]
    assert notes[0].subject.endswith("ESG Rating AA") and "Previous Rating: A\n" in notes[0].body
    undelivered = StoredTable(spark, f"{scratch}/out/undelivered").read().collect()
    assert {(r.symbol, r.reason) for r in undelivered} == {("s3", "no_change"), ("s4", "no_entity"), ("s5", "no_report")}


def test_proxy_reports_are_tried_until_they_arrive(spark, scratch):
    index = spark.createDataFrame([(m, name, "", "1", "2025-01-15", "", "", isin, DAY) for m, name, isin in (
        ("m1", "One", "I1"), ("m2", "Two", "I2"), ("m3", "Three", "I3"), ("m4", "Four", "none"))], INDEX)
    master = spark.createDataFrame([(1, "", "", "I1", "ONE", "US"), (1, "", "", "", "ONE", "LN"), (2, "", "", "I2", "TWO", "US"),
                                    (3, "", "", "I3", "THREE", "US")],
                                   "company_id long, sedol string, cusip string, isin string, ticker string, exch_code string")
    known = [("one ", "Corporate", None), ("ONE", "Corporate", None), ("TWO", "Person", None), ("THREE", "Corporate", None)]
    _land(f"{scratch}/files", {f"{DAY}/m1_1.pdf": b"1", f"{DAY}/m2_1.pdf": b"22"})

    def run(entities: list[tuple]) -> tuple[set, int]:
        rows, errors = delivery.deliver_proxy_reports(spark, index, master, spark.createDataFrame(entities, ENTITIES),
                                                      scan_attachments(spark, f"{scratch}/files"), f"{scratch}/out")
        return {(r.meeting_id, r.status, r.tried, r.accepted, r.attachment_bytes) for r in rows.collect()}, errors

    one, four = ("m1", "delivered", "ONE,ONE LN", "ONE", 1), ("m4", "no_tickers", "", "", None)
    first = {one, ("m2", "all_failed", "TWO", "", None), ("m3", "all_failed", "THREE", "", None), four}
    assert run(known) == (first, 3)
    assert run(known) == (first, 3)
    _land(f"{scratch}/files", {f"{DAY}/m3_1.pdf": b"333"})
    assert run([*known, ("TWO", "Corporate", None)]) == (
        {one, ("m2", "delivered", "TWO", "TWO", 2), ("m3", "delivered", "THREE", "THREE", 3), four}, 1)
    attempts = StoredTable(spark, f"{scratch}/out/attempts").read().collect()
    assert sorted((a.run, a.ticker, a.outcome) for a in attempts if a.run != 2) == [
        (1, "ONE", "accepted"), (1, "ONE LN", "no_entity"), (1, "THREE", "no_file"), (1, "TWO", "no_entity"),
        (3, "ONE LN", "no_entity"), (3, "THREE", "accepted"), (3, "TWO", "accepted")]
    notes = StoredTable(spark, f"{scratch}/out/outbox").read().collect()
    assert sorted((n.entity, bytes(n.content)) for n in notes) == [("ONE", b"1"), ("THREE", b"333"), ("TWO", b"22")]
