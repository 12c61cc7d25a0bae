"""How text filters interact: what each removes in every order in which they could run.

Every document gets a mask of the filters it fails, and documents are counted by
mask. From there on the corpus doesn't matter: which filter of an order removes
a mask depends on the letters at the front of that order only, and all orders
with the same front are neighbours in lexicographic order. So each mask adds its
count at both ends of a few ranges of order ranks, and running sums over the
ranks give every order's figures at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.llm.common import SPACES, read, stored

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: Column) -> dict[str, Column]:
    """For each filter that looks at one text alone, whether the text fails it."""
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents by ``part``, ``mask`` (bit k for the k-th filter), and whether they are good or toxic.

    The last filter fails every document whose text a smaller id has already. Such texts are the same, so only the
    smallest id of each text is looked up again, and a text that fills a third of the table makes no large group.
    A null text counts as empty, a null language as ''. Ids that are null come last; rows that share the smallest
    id pass alike. A document without a label is neither good nor toxic, one with several is what any of them says.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 2 ** k).otherwise(0) for k, fails in enumerate(failures(text).values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"),
                              F.sha2(text, 256).alias("same")), "filters")
    least = rows.groupBy("same").agg(F.min("doc_id").alias("least"))
    first = rows.join(least, (rows["same"] == least["same"]) & rows["doc_id"].eqNullSafe(least["least"]), "left_semi")

    def counted(some: DataFrame, sign: int) -> DataFrame:
        no = F.lit(False)
        return some.join(marks, "doc_id", "left").groupBy(
            "part", "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"),
        ).agg((sign * F.count("*")).alias("n"))

    # All documents as if they were repeats, and the first ones moved from there to the masks without that filter.
    again = 2 ** len(failures(text))
    moved = counted(first, 1)
    return counted(rows, 1).unionAll(moved.withColumn("n", -F.col("n"))).withColumn("mask", F.col("mask") + again).unionAll(
        moved).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def ranges(mask: int, n: int) -> Iterator[tuple[str, int, int, int]]:
    """Where a document that fails the filters of ``mask`` counts: what as, at which step, from and up to which rank.

    A front of k filters stands at the start of (n - k)! neighbouring orders. The mask is removed by the first
    of its filters in the order, and redundant for those that follow.
    """
    for step in range(1, n + 1):
        width = factorial(n - step)
        for i, front in enumerate(permutations(range(n), step)):
            if not mask >> front[-1] & 1:
                continue
            gone = any(mask >> f & 1 for f in front[:-1])
            yield ("redundant" if gone else "removed"), step, i * width, (i + 1) * width
            if mask == 1 << front[-1]:
                yield "unique_fails", step, i * width, (i + 1) * width


def all_orders(counts: pd.DataFrame, letters: str) -> pd.DataFrame:
    """Every order's figures after each of its steps, for the counts by mask of one part."""
    n = len(letters)
    orders = list(permutations(range(n)))
    change = {name: np.zeros((n, len(orders) + 1), np.int64) for name in ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}
    for mask, rows in counts.groupby("mask"):
        docs, good, toxic = rows["n"].sum(), rows["n"][rows["good"]].sum(), rows["n"][rows["toxic"]].sum()
        for name, step, low, high in ranges(int(mask), n):
            for into, by in ((name, docs), *((("good_lost", good), ("toxic_lost", toxic)) if name == "removed" else ())):
                change[into][step - 1, low] += by
                change[into][step - 1, high] -= by
    found = {name: ends.cumsum(1)[:, :-1].T for name, ends in change.items()}  # order by step
    found["kept"] = counts["n"].sum() - found["removed"].cumsum(1)
    at = np.array(orders)
    found["shapley"] = np.bincount(at.ravel(), found["removed"].ravel(), n).astype(np.int64)[at]
    return pd.DataFrame({
        "part": counts["part"].iloc[0], "filter_order": np.repeat(["".join(letters[f] for f in o) for o in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)), **{c: found[c].ravel() for c in COUNTS}})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part and order of the filters, what each step keeps and removes; a table without rows has no parts.

    ``removed`` documents fall at this step, ``redundant`` ones fail its filter but fell before, ``unique_fails``
    fail no other filter, and ``shapley`` sums what its filter removes over all orders.
    """
    letters = "".join(failures(F.lit(""))) + "E"
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    # One group holds a row per mask and label, 128 at most.
    return failed_filters(docs, labels).groupBy("part").applyInPandas(lambda counts: all_orders(counts, letters), schema)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five text filters in all 120 orders, over every document of the table by language."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
