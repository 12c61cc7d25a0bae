"""The stages from raw documents to packed sequences, over made-up rows with columns named like the stages' own."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline as pipeline
from portrecon.llm.common import read
from portrecon.session import checkpoint_root


def _table(spark, docs, folder: str) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").where("doc_id % 2 = 0").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_rows_and_columns_as_they_came(spark, docs, rows, scratch):
    folder = _table(spark, docs, scratch)
    given, docs = Counter(rows), read(spark, folder, "documents")
    good = pipeline.keep_good(spark, docs, folder)
    assert Counter(map(tuple, good.collect())) == given  # nothing speaks against any
    single = pipeline.drop_copies(spark, docs, folder)
    got = Counter(map(tuple, single.collect()))
    assert got <= given and single.columns == docs.columns
    bare = lambda text: "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
    assert Counter(bare(r[1]) for r in got) == Counter({bare(r[1]) for r in rows})
    near = Counter(map(tuple, pipeline.drop_near_copies(spark, single, folder).collect()))
    assert near <= got and not {2, 4} <= {r[0] for r in near}
    mixed = pipeline.mix_sources(spark, docs, folder)
    assert set(map(tuple, mixed.collect())) <= set(rows) and mixed.columns == docs.columns


def test_run_leaves_only_its_result(spark, docs, scratch):
    folder = _table(spark, docs, scratch)
    root = f"{checkpoint_root(spark)}/portrecon".removeprefix("file:")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}
    before = files()
    packed = pipeline.run(spark, folder)
    assert packed.count() > 0
    left = {f for f in files() - before if "/exact-index/" not in f}
    assert {os.path.dirname(f) for f in left} == {os.path.dirname(packed.inputFiles()[0].removeprefix("file://"))}


def test_run_over_an_empty_table(spark, no_docs, scratch):
    assert pipeline.run(spark, _table(spark, no_docs, scratch)).count() == 0
