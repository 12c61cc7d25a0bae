"""The piece-indexed pattern join against a direct LIKE evaluation on made-up symbols and rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from portrecon.operators.patterns import _rule_keys, match_patterns, value_pieces


def _like(value: str, pattern: str) -> bool:
    v, p = value.rstrip().upper(), pattern.rstrip().upper()
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in p)
    return re.fullmatch(".*" + rx + ".*", v, flags=re.S) is not None


def test_pattern_join_equals_direct_like(spark):
    rng = random.Random(7)
    alphabet = "abcAB._ "
    values = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(300)})
    patterns = ["%", "_", "__", "a", "ab", "a_b", "b%a", "abc", "AB ", "._", "a%b%c", "%%", "c_", "zz"]
    patterns += ["".join(rng.choice("abc_%") for _ in range(rng.randint(1, 5))) for _ in range(40)]
    vdf = spark.createDataFrame([(v,) for v in values], "symbol string")
    rdf = spark.createDataFrame([(i, p) for i, p in enumerate(patterns)], "rule_id long, pattern string")
    got = sorted((r.symbol, r.rule_id) for r in match_patterns(vdf, "symbol", rdf).collect())
    want = sorted((v, i) for v in values for i, p in enumerate(patterns) if _like(v, p))
    assert got == want


def test_rules_that_start_alike_are_told_apart_by_their_pieces(spark):
    rules = spark.range(200).select("id", F.format_string("abc%03d", F.col("id")).alias("pattern"))
    pieces = value_pieces(spark.createDataFrame([("XABC123",)], "_val string"))
    candidates = pieces.join(_rule_keys(rules, "pattern"), (F.col("_n") == F.col("_keylen")) & (F.col("_g") == F.col("_key")))
    assert [r.id for r in candidates.collect()] == [123]
