"""Holdings rules, the proxy feed and the SQL functions on rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from portrecon.plans import holdings, proxy
from tests.test_edge_cases import CW_SCHEMA, MASTER_SCHEMA, RULE_SCHEMA, _pos

CALL, PUT = "clusabc   250117C", "ptusabc   250117P"


def _master(spark, rows):
    """figi, variant, type, exchange and ticker of each listing."""
    return spark.createDataFrame([(f, v, "n", None, None, None, None, kind, exchange, ticker) for f, v, kind, exchange, ticker in rows],
                                 MASTER_SCHEMA)


def test_exposure_flips_options(spark):
    held = [("csusa", "L"), ("csusb", "s "), (CALL, "L"), (CALL, "S"), (PUT, "L"), (PUT, "S"), ("OPusx", "L"), ("pousx", "l"), ("cousx", "S"),
            ("csusc", "X"), ("csusd", None)]
    rows = spark.createDataFrame([(i, *h) for i, h in enumerate(held)], "seq long, symbol string, side string")
    got = [r.exposure for r in holdings.position_exposure(rows).orderBy("seq").collect()]
    assert got == ["long", "short", "long", "long", "short", "short", "short", "short", "long", None, None]


def test_symbols_map_directly_or_by_option_root(spark):
    symbols = spark.createDataFrame([("csusabc",), ("CSUSabc ",), (CALL,), ("opusxyz",), ("causabc",), ("csusnone",)], "symbol string")
    crosswalk = spark.createDataFrame([("csus", "abc", "F1"), ("csus", "abc", "F1"), ("csus", "ABC.%", "F2"), ("opus", "xyz", "F3"),
                                       ("caus", "abc", "F4")], CW_SCHEMA)
    got = {(r.symbol, r.figi) for r in holdings.position_symbol_map(symbols, crosswalk).collect()}
    assert got == {("csusabc", "F1"), ("CSUSabc ", "F1"), (CALL, "F1"), (CALL, "F2"), (CALL, "F4"), ("opusxyz", "F3"), ("causabc", None),
                   ("csusnone", None)}


def test_fanout_multiplies_crosswalk_master_and_override_rows(spark):
    positions = _pos(spark, [("csusabc", "1", "L"), ("csusabc", "1", "L"), ("csusone", "1", "L"), ("csusout", "1", "L"), ("csusnil", "1", "L")])
    crosswalk = spark.createDataFrame([("csus", "abc", "F1"), ("csus", "abc", "F2"), ("csus", "one", "F1"), ("csus", "out", "F1"),
                                       ("csus", "out", "F2")], CW_SCHEMA)
    master = _master(spark, [("F1", "v1", None, "US", "A")])
    rules = spark.createDataFrame([(1, "exclude", "sou", None), (2, "override", "usabc", "X"), (3, "override", "abc", "Y"),
                                   (4, "override", "usnil", "Z"), (5, "override", "snil", "Z")], RULE_SCHEMA)
    got = {tuple(r) for r in holdings.crosswalk_fanout_report(positions, crosswalk, master, rules).collect()}
    assert got == {("csusabc", 2, 2, 2, 4, 2), ("csusnil", 0, 0, 2, 2, 1)}


def test_proxy_feed_lists_the_group_with_first_seen_dates(spark):
    early, late = dt.date(2024, 1, 31), dt.date(2024, 11, 29)
    rows = [("csusa", "p1", "x", early, "CSUS"), ("CSUSA ", "@ALLFUNDS", "12ab", late, "csus"), ("csusa", "@allfunds", "12ab", late, "csus"),
            ("csusb", "@allfunds", "", late, "csus"), ("csusc", "@allfunds", None, late, "csus"), ("pfusd", "@allfunds", "9", late, "pfus"),
            ("csuse", "p1", "8", late, "csus"), ("csusf", "@allfunds", "7", dt.date(2025, 1, 31), "csus")]
    positions = spark.createDataFrame(rows, "symbol string, portfolio_name string, cusip string, asof_date date, security_type_code string")
    got = sorted(r.line for r in proxy.holdings_feed(positions, "2024-12-31").collect())
    assert got == ["12AB|NONE|01/31/2024", "12AB|NONE|01/31/2024", "|NONE|11/29/2024"]
