"""Pages of a stored listing, whatever ranges it is stored in. All rows are made up."""

from __future__ import annotations

import pytest

from portrecon.operators.paging import read_page, store_listing


def test_pages_follow_the_order(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "case when id % 50 > 0 then cast(id % 7 as string) end as name").repartition(5)
    store_listing(rows, [rows["name"].asc(), rows["id"].asc()], scratch)
    want = sorted(((r.name or "", r.id) for r in rows.collect()))
    for size, page in ((10, 1), (300, 2), (300, 4), (7, 100), (1000, 1), (10, 101)):
        got = sorted((r.position, r.name or "", r.id) for r in read_page(spark, scratch, size, page).collect())
        first = (page - 1) * size
        assert got == [(first + i + 1, *r) for i, r in enumerate(want[first:first + size])]
    with pytest.raises(ValueError):
        read_page(spark, scratch, 10, 0)
    store_listing(rows.where("false"), [rows["name"].asc(), rows["id"].asc()], f"{scratch}/none")
    assert read_page(spark, f"{scratch}/none", 10, 1).isEmpty()
