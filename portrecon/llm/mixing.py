"""Mixes sources to target weights by Pareto order sampling.

Each source gets a target number of words and with it a rate of copies for its
documents. The whole part of the rate is certain. For the rest, longer documents
have a better chance than short ones, and the chances of a source add up to the
words it still needs. Every document draws a random number, and its odds divided
by the odds of being included rank it; the lowest ranks are taken until the
source's words are filled. Only a threshold per source comes out of the ranking,
so texts are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portrecon.llm.common import read, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
BINS = 4096
TYPICAL = 300  # words of a document that is neither long nor short
LEAN = 0.8  # how far length moves a chance, from 0 (not at all) to below 1


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``target`` words for each source of ``sizes`` (source, source_size and any others).

    Sources take the weights in turn, in code point order with null last, and
    together get ``share`` times all words. None gets over ``most`` times its
    own; what one leaves goes to the others by weight. The sources that reach
    their limit are those with the fewest words for their weight, so one pass in
    that order finds them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    ordered = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    spent = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - spent) / F.sum("weight").over(
        by_need.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    final = F.max(F.when(~full, F.col("level"))).over(everything)
    return ordered.withColumn("level", level).select(
        *sizes.columns, F.when(full, F.col("limit")).otherwise(final * F.col("weight")).alias("target"))


def _with_rank(docs: DataFrame, seed: int) -> DataFrame:
    """``_size`` in words and ``_draw``, the document's random odds, as a number from 0 to 1 that repeats with the id."""
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source")), 11)
    return docs.withColumns({"_size": word_count(F.col("text")), "_draw": (hashed + 0.5) / float(2 ** 53)})


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _length(size: Column) -> Column:
    """How long a document is, from 0 to 1."""
    return size / (size + F.lit(float(TYPICAL)))


def inclusion(size: Column, chance: Column, usual: Column) -> Column:
    """A document's own chance in a source where one word in 1 / ``chance`` is wanted and ``usual`` is the length at
    which a word stands on average. Over all words of the source these chances have the mean ``chance``."""
    return chance + LEAN * F.least(chance, 1 - chance) * (_length(size) - usual)


def plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """For each source its target, the certain ``copies`` and ``last``, the highest rank that gets one more."""
    # Rounded, so that the order in which rows are summed can't change a rank.
    usual = F.round(F.try_divide(F.sum(F.col("_size") * _length(F.col("_size"))), F.sum("_size")), 6)
    totals = sized.groupBy("source").agg(F.sum("_size").alias("source_size"), F.coalesce(usual, F.lit(0.0)).alias("usual"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = stored(targets(totals, weights, share, most).withColumn("copies", F.floor(rate).cast("int"))
                     .withColumn("chance", rate - F.col("copies")), "mixing")
    drawn = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).filter("chance > 0") \
        .select("s.source", "_size", "doc_id", "chance", _own_rank().alias("rank"), (F.col("chance") * F.col("source_size")).alias("wanted"))
    # A rank's bin: about evenly filled, since rank * odds(chance) are the odds of the even draw at the usual length.
    even = F.col("rank") * _odds(F.col("chance"))
    drawn = drawn.withColumn("bin", F.floor(BINS * even / (1 + even)))
    bins = drawn.groupBy("source", "bin", "wanted").agg(F.sum("_size").alias("words"), F.max("rank").alias("top"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    bins = bins.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
    whole = bins.filter("upto <= wanted").select("source", F.col("top").alias("rank"))
    edge = bins.filter("before <= wanted and upto > wanted").select("source", "bin", "before")
    d, e = drawn.alias("d"), edge.alias("e")
    within = d.join(e, F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.bin") == F.col("e.bin"))) \
        .select("d.source", "d.bin", "rank", "doc_id", "_size", "wanted", "before")
    reached = F.col("before") + F.sum("_size").over(Window.partitionBy("source", "bin").orderBy("rank", "doc_id"))
    partly = within.withColumn("reached", reached).filter("reached - _size / 2 <= wanted").select("source", "rank")
    last = whole.unionAll(partly).groupBy("source").agg(F.max("rank").alias("last"))
    s, x = sources.alias("s"), last.alias("x")
    return s.join(x, F.col("s.source").eqNullSafe(F.col("x.source")), "left").select("s.*", "last")


def rank(draw: Column, chance: Column) -> Column:
    """Random odds divided by the odds of being included."""
    return _odds(draw) / _odds(chance)


def _own_rank() -> Column:
    """The rank of a document joined to its source."""
    return rank(F.col("_draw"), inclusion(F.col("_size"), F.col("chance"), F.col("usual")))


def allot(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    The same seed gives the same mix. Rows that repeat an id and source are
    taken alike; null and empty texts have no words, so taking them or not
    changes nothing; a null source is a source. Columns of ``docs`` that have
    one of these names give way.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    drawn = _with_rank(docs, seed)
    sources = stored(plan(stored(drawn.select("doc_id", "source", "_size", "_draw"), "mixing"), **options), "mixing")
    d, s = drawn.alias("d"), sources.alias("s")
    more = (F.col("chance") > 0) & (_own_rank() <= F.col("last"))
    return d.join(s, F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        *(F.col(f"d.{c}") for c in docs.columns), F.col("_size").alias("size"), "source_size", "target",
        (F.col("copies") + F.coalesce(more, F.lit(False)).cast("int")).alias("copies"))


def mix(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    taken = allot(docs, seed, **options)
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).drop("_copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document of the table: sources weigh 5, 2, 1 in turn, 150% of all words."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return allot(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
