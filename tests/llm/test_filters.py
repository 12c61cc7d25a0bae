"""The audit of filters against applying them one after another in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from portrecon.llm.filters import COUNTS, audit_filters


def fails(text: str, i: int | None, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in rows),
    }
    return {f for f, bad in found.items() if bad}


def brute_force(rows: list[tuple], labels: dict[int, tuple[int, int]]) -> set[tuple]:
    found = set()
    for part in {r[2] or "" for r in rows}:
        docs = [(fails(t or "", i, rows), labels.get(i, (None, None))) for i, t, lang, *_ in rows if (lang or "") == part]
        shapley, steps = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                steps.append((part, order, step, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                              sum(d[0] == {f} for d in docs), sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone)))
        found |= {(*s, shapley[s[1][s[2] - 1]]) for s in steps}
    return found


def test_audit_matches_brute_force(spark, rows):
    loud = [(100 + i, "SALE $$$ " * (90 + 60 * (i % 3)), "de" if i % 2 else None, *r[3:]) for i, r in enumerate(rows[:12])]
    rows = rows + loud
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 120, 2)} | {7: (None, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good string, mask string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, marks).select("part", "filter_order", "step", *COUNTS).collect()
    assert len(got) == 3 * 600
    assert {tuple(r) for r in got} == brute_force(rows, labels)


def test_audit_of_an_empty_table(spark, no_docs):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(no_docs, marks).count() == 0
