"""Finds secrets and tells widely copied examples from keys that only one owner has.

Patterns find candidates. Their hashes are then counted over the whole corpus by
owner and repository: a value that several owners publish is an example or a
shared default, one that stays with a single owner looks live. Everything runs
as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.llm.common import read, stored
from portrecon.llm.spans import find, merged, written

_VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?{_VALUE}++"""
ASSIGNED = rf"""^[A-Za-z_]++["']?\x20*+[:=]\x20*+["']?({_VALUE}++)$"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
WEB_TOKEN = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++"
KEY_BLOCK = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
BASE = ("assign", "access", "hex")
COPIED_BY = 3  # owners from which on a value counts as widely copied


def _secret(span: Column) -> Column:
    """What is secret about a span: the assigned value, or all of it."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNED, 1)).otherwise(span["value"])


def find_secrets(docs: DataFrame, owner: Column, repository: Column, copied_by: int = COPIED_BY) -> DataFrame:
    """For each row of ``docs`` its ``doc_id`` and ``found``: start, end, kind and SHA-256 of each secret, the numbers of
    ``owners`` and ``repositories`` that publish it, and ``live``, whether fewer than ``copied_by`` owners do.

    Null texts count as empty, and rows with a null owner or repository as of one unnamed. The secrets themselves are
    never stored. They are counted in two steps, so one that a third of all documents repeat is summed where it is
    read. Time grows with the length of a text, however many secrets it has.
    """
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda value: F.length(F.regexp_extract(value, ASSIGNED, 1)) >= 8
    spans = merged([("assign", find(text, ASSIGN, long_enough)), ("access", find(text, ACCESS)), ("hex", find(text, HEX)),
                    ("web_token", find(text, WEB_TOKEN)), ("key_block", find(text, KEY_BLOCK))])
    hashed = F.transform(spans, lambda s: s.withField("hash", F.sha2(_secret(s), 256)).dropFields("value", "before"))
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", name(owner).alias("owner"), name(repository).alias("repository"), hashed.alias("found"))
                  .withColumn("row", F.monotonically_increasing_id()), "secrets")

    each = rows.filter(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("span")).withColumn(
        "hash", F.col("span.hash"))
    spread = each.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("n")) \
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = each.join(spread, "hash").select("row", F.struct(
        "span.start", "span.place", "span.end", "span.kind", "span.hash", "owners", "repositories",
        (F.col("owners") < copied_by).alias("live")).alias("span"))
    found = judged.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("found"))  # the spans of one text
    return rows.select("doc_id", "row").join(found, "row", "left").select("doc_id", F.coalesce("found", F.array()).alias("found"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document of the table; a source is an owner, its languages are repositories."""
    docs = read(spark, folder, "documents")
    found = find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"),
                        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))
