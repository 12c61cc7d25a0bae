"""Places of pattern matches in texts, with built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_LENGTH = 40
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
_BLOCK = 256
_REACH = 10  # matches that can stand within the length of a context; the shortest is five characters long


def none() -> Column:
    """No spans."""
    return F.from_json(F.lit("[]"), _SPAN)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often a lambda inside refers to it."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """The sum up to each element of an array of ints that has some.

    Appending to an array copies it, so the sums grow in blocks, and the time with the length of the array.
    """
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))

    def add(so_far: Column, n: Column) -> Column:
        total = so_far["total"] + n
        return F.struct(total.alias("total"), F.concat(so_far["sums"], F.array(total)).alias("sums"))

    def joined(blocks: Column) -> Column:
        upto = F.aggregate(blocks, start, lambda so_far, b: add(so_far, b["total"]), lambda x: x["sums"])
        return F.flatten(F.zip_with(blocks, upto, lambda b, u: F.transform(b["sums"], lambda s: s + u - b["total"])))

    return _with(numbers, lambda n: _with(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(n) - 1) / _BLOCK).cast("int")),
        lambda k: F.aggregate(F.slice(n, k * _BLOCK + 1, F.lit(_BLOCK)), start, add)), joined))


def find(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None, context: bool = False) -> Column:
    """Leftmost matches of ``pattern`` that don't overlap, as start, end and value, without those that fail ``valid``.

    Places count code points from 0, with the end exclusive. They add up from
    what lies between the matches, which splitting at the same pattern gives.
    A match that fails is dropped, and the search goes on behind it. With
    ``context``, ``before`` holds the characters right before each match.
    """
    def placed(steps: Column) -> Column:
        ends = running_sums(F.transform(steps, lambda s: s["gap"] + F.length(s["value"])))
        spans = F.zip_with(steps, ends, lambda s, end: F.struct(
            (end - F.length(s["value"])).alias("start"), end.alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.filter(spans, lambda s: valid(s["value"])) if valid else spans

    def near(steps: Column) -> Column:
        """``before`` reaching over the matches before, where they stand close together."""
        def reach(s: Column, k: Column) -> Column:
            earlier = F.slice(steps, F.greatest(k - _REACH, F.lit(0)) + 1, F.least(k, F.lit(_REACH)))
            text = F.array_join(F.transform(earlier, lambda e: F.concat(e["before"], F.right(e["value"], F.lit(CONTEXT_LENGTH)))), "")
            return s.withField("before", F.right(F.concat(text, s["before"]), F.lit(CONTEXT_LENGTH)))
        return F.transform(steps, reach)

    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = (lambda gap: F.right(gap, F.lit(CONTEXT_LENGTH))) if context else (lambda _: F.lit(""))
    steps = F.zip_with(found, between, lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"), before(gap).alias("before")))
    steps = F.filter(steps, lambda s: s["value"].isNotNull())  # one piece more than matches
    return F.when(text.rlike(pattern), _with(_with(steps, near) if context else steps, placed)).otherwise(none())


def merged(kinds: Sequence[tuple[str, Column]]) -> Column:
    """The spans of all kinds in order of start, then of the kinds as given."""
    def named(place: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value"), s["before"].alias("before")))

    return F.array_sort(F.concat(*(named(place, kind, spans) for place, (kind, spans) in enumerate(kinds))))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
