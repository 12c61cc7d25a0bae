"""Round trips through every reader and writer, each in a new folder. All rows are made up for the tests."""

from __future__ import annotations

import os

from portrecon.sinks import write_report
from portrecon.sources import (
    files,
    read_attachments,
    scan_attachments,
    scan_entities,
    scan_relationships,
    scan_ticker_list,
)


def test_ticker_list_keeps_lines_exactly(spark, scratch):
    path = os.path.join(scratch, "names.txt")
    with open(path, "w", newline="") as f:
        f.write("abc_dlst\r\n Lead\r\nABC_DLST\r\nx y\r\n")
    names = sorted(r.name for r in scan_ticker_list(spark, path).collect())
    assert names == [" LEAD\r", "ABC_DLST\r", "X Y\r"]


def test_entities_and_relationships_from_json_and_xml(spark, scratch):
    ent = os.path.join(scratch, "entities.json")
    with open(ent, "w") as f:
        f.write('{"entity_id": 1, "short_name": "AAA", "long_name": "Acme", "entity_type": "Corporate", '
                '"aliases": ["I1"], "seq": 5}\n')
        f.write('{"entity_id": 2, "short_name": "P", "entity_type": "Portfolio", "seq": 6}\n')
    df = scan_entities(spark, ent, "json", entity_type="Corporate")
    assert [(r.entity_id, r.aliases) for r in df.collect()] == [(1, ["I1"])]
    rel = os.path.join(scratch, "rels.xml")
    with open(rel, "w") as f:
        f.write("<rows><relationship><rel_id>9</rel_id><rel_type>Includes</rel_type><rel_type_id>101</rel_type_id>"
                "<parent_id>2</parent_id><child_id>1</child_id><child_short_name>AAA</child_short_name>"
                "<seq>1</seq></relationship></rows>")
    r = scan_relationships(spark, rel, "xml").first()
    assert (r.rel_id, r.rel_type, r.child_short_name, r.parent_short_name) == (9, "Includes", "AAA", None)


def test_attachments_by_name(spark, scratch):
    for name, data in (("a.pdf", b"%PDF-1 a"), ("b.txt", b"no")):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    got = {r.file_name: bytes(r.content) for r in scan_attachments(spark, scratch).collect()}
    assert got == {"a.pdf": b"%PDF-1 a"}


def test_attachments_are_read_where_they_are_named(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "READ_BYTES", 10)
    for folder in range(60):
        os.makedirs(f"{scratch}/a b%20/{folder}")
        with open(f"{scratch}/a b%20/{folder}/r #1.pdf", "wb") as f:
            f.write(b"\xff" * folder)
    places = spark.range(70).selectExpr("cast(id as string) folder", "'r #1.pdf' file_name")
    got = read_attachments(places.union(places), f"{scratch}/a b%20")
    assert sorted((int(r.folder), r.length, bytes(r.content)) for r in got.collect()) == [(n, n, b"\xff" * n) for n in range(60)]
    assert got.select("folder", "length").count() == 60


def test_report_sections_written_even_when_empty(spark, scratch):
    full = spark.createDataFrame([("a",)], "k string")
    counts = write_report({"one": full, "none": full.where("false")}, scratch)
    assert {r.section: r.rows for r in counts.collect()} == {"one": 1, "none": 0}
    assert spark.read.option("header", True).csv(os.path.join(scratch, "none")).count() == 0
