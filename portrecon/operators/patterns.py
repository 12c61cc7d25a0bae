"""Substring-pattern joins ("value contains pattern", with % and _ wildcards).

A LIKE condition cannot drive a hash join, and a plain join on it becomes a
nested loop over all (value, rule) pairs. Both sides here grow with the data,
so instead every rule is indexed by one literal piece of its pattern (the start
of its longest wildcard-free run); every value emits each of its substrings of
the lengths in use. Equal pieces form the candidate pairs through an ordinary
equi-join (shuffled or, when adaptive execution measures a side as small,
broadcast), and each candidate is then confirmed. Pieces are long enough that few
candidates fail, however many rules there are, and only patterns with wildcards
need LIKE, which compiles an expression for every pair.
A value can only match a rule if it contains that literal piece, so the result
is exact. Patterns made only of wildcards match every value at least as long
as their '_' count; they join on that length instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portrecon.functions import norm

# Longest literal piece used as the join key of a rule.
KEY_CHARS = 6


def _rule_keys(rules: DataFrame, pattern_col: str) -> DataFrame:
    p = norm(pattern_col)
    longest = F.aggregate(
        F.split(p, "[%_]"), F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc)
    )
    return (
        rules.withColumn("_pat", p)
        .withColumn("_key", F.substring(longest, 1, KEY_CHARS))
        .withColumn("_keylen", F.length("_key"))
        .withColumn("_under", F.length(F.col("_pat")) - F.length(F.replace(F.col("_pat"), F.lit("_"), F.lit(""))))
        .withColumn("_wild", F.col("_pat").rlike("[%_]"))
        # Spark's LIKE treats backslash as its escape character; the rules use none.
        .withColumn("_like", F.concat(F.lit("%"), F.replace(F.col("_pat"), F.lit("\\"), F.lit("\\\\")), F.lit("%")))
    )


def value_pieces(values: DataFrame, key_col: str = "_val", lengths=range(1, KEY_CHARS + 1)) -> DataFrame:
    """Each row once per distinct substring of ``key_col`` of each length in ``lengths``.

    Adds ``_n`` (piece length) and ``_g`` (piece). Only the first occurrence
    of a repeated piece is kept, so a piece never yields a pair twice. Built
    from plain expressions so the whole step stays in generated code.
    """
    at = values.withColumn("_i", F.explode(F.sequence(F.lit(1), F.greatest(F.length(key_col), F.lit(1)))))
    pieces = at.withColumn(
        "_piece",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("n"), F.substring(key_col, F.col("_i"), F.lit(n)).alias("g"))
            for n in lengths
        ])),
    )
    return (
        pieces.select("*", F.col("_piece.n").alias("_n"), F.col("_piece.g").alias("_g"))
        .where((F.length("_g") == F.col("_n")) & (F.instr(F.col(key_col), F.col("_g")) == F.col("_i")))
        .drop("_piece", "_i")
    )


def match_patterns(values: DataFrame, value_col: str, rules: DataFrame, pattern_col: str = "pattern") -> DataFrame:
    """All (value row, rule row) pairs where the value contains the rule's pattern.

    Matching ignores case and trailing blanks on both sides. '%' in a pattern
    matches any run of characters and '_' any one character. Every column of
    ``values`` and ``rules`` is kept; a value matching two rules gives two rows.
    """
    v = values.withColumn("_val", norm(value_col))
    r = _rule_keys(rules, pattern_col)

    # The key lengths the rules use (at most KEY_CHARS + 1 values) decide which pieces are
    # generated and whether the length join for wildcard-only patterns is needed at all.
    used = sorted(row[0] for row in r.select("_keylen").distinct().collect())
    keyed = r.where(F.col("_keylen") > 0)
    grams = value_pieces(v, lengths=[n for n in used if n > 0] or [KEY_CHARS])
    pairs = grams.join(
        keyed, (grams["_n"] == keyed["_keylen"]) & (grams["_g"] == keyed["_key"]), "inner"
    ).drop("_n", "_g")

    if 0 in used:
        lengths = v.withColumn("_len", F.explode(F.sequence(F.lit(0), F.length("_val"))))
        bare = r.where(F.col("_keylen") == 0)
        pairs = pairs.unionByName(lengths.join(bare, lengths["_len"] == bare["_under"], "inner").drop("_len"))

    helper = ["_val", "_pat", "_key", "_keylen", "_under", "_wild", "_like"]
    return pairs.where(F.expr("if(_wild, _val LIKE _like, contains(_val, _pat))")).drop(*helper)
