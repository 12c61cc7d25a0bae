"""The stored symbol resolution: equal to a full one after every change, and only what changed is resolved again."""

from __future__ import annotations

from pyspark.sql import functions as F

from portrecon.plans import holdings, resolution
from tests.compare import assert_same_rows, spark_rows


def test_refresh_equals_a_full_resolution(spark, sf_dir, scratch):
    positions, crosswalk, master, rules = holdings.load_inputs(spark, sf_dir)
    symbols = positions.select("symbol").distinct()
    some = symbols.where("hash(symbol) % 5 <> 0")
    rule = rules.where("rule_kind = 'override'").orderBy("rule_id").first()
    figi = crosswalk.where("figi is not null and crosswalk_type = 'csus'").orderBy("figi").first().figi

    def check(symbols, crosswalk, master, rules) -> int:
        touched = resolution.refresh_resolution(spark, scratch, symbols, crosswalk, master, rules).count()
        full = holdings.resolve_symbols(symbols, crosswalk, master, rules)
        assert_same_rows(spark_rows(resolution.resolution(spark, scratch), full.columns), spark_rows(full), "resolution")
        return touched

    assert check(some, crosswalk, master, rules) == some.count()
    assert check(symbols, crosswalk, master, rules) == symbols.count() - some.count()
    assert check(symbols, crosswalk, master, rules) == 0
    rules = rules.withColumn("short_name", F.when(F.col("rule_id") == rule.rule_id, "CHANGED").otherwise(F.col("short_name")))
    assert check(symbols, crosswalk, master, rules) == holdings.override_matches(symbols, rules).where(
        F.col("rule_id") == rule.rule_id).select("symbol").distinct().count()
    master = master.withColumn("ticker", F.when(F.col("figi") == figi, "CHANGED").otherwise(F.col("ticker")))
    assert 0 < check(symbols, crosswalk, master, rules) < 20
    assert 0 < check(symbols, crosswalk.where(F.col("figi") != figi), master, rules) < symbols.count() / 2


def test_accepted_suggestions_equal_resolving_anew(spark, sf_dir, scratch):
    positions, crosswalk, master, rules = holdings.load_inputs(spark, sf_dir)
    got = resolution.apply_suggestions(spark, scratch, positions, crosswalk, master, rules)
    accepted = resolution.accept_suggestions(crosswalk, holdings.crosswalk_suggestions(
        holdings.unmapped_symbols(positions, crosswalk, master, rules), positions, master))
    counts = [holdings.position_history_resolution(positions, cw, master, rules).groupBy("symbol", "figi", "ticker").count().collect()
              for cw in (crosswalk, accepted)]
    before, after = ({(r.symbol, r.figi, r.ticker): r["count"] for r in rows} for rows in counts)
    want = {(*k, before.get(k, 0), after.get(k, 0)) for k in {*before, *after} if before.get(k, 0) != after.get(k, 0)}
    assert want and {tuple(r) for r in got.collect()} == want
