"""Steps shared by the corpus jobs: reading tables, stored intermediate results, text batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.session import run_folder
from portrecon.sinks import fs

# The six ASCII white-space characters (space, tab to carriage return) that separate words.
SPACES = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


_folders: list[list[str]] = []  # what the open ``temporary_tables`` blocks have to remove


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Later steps then start from files that outlive any executor, and nothing
    upstream runs twice.
    """
    folder = run_folder(df.sparkSession, job)
    if _folders:
        _folders[-1].append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside the block when it ends well; a failed one keeps them."""
    _folders.append([])
    try:
        yield
    except BaseException:
        _folders.pop()
        raise
    for folder in _folders.pop():
        fs.delete(spark, folder)


def keeping_columns(docs: DataFrame, names: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` makes of ``docs``, with the columns of ``docs`` as they were.

    ``names`` are the columns that the step adds; those of ``docs`` that share one are put aside meanwhile.
    """
    own = {c: f"_own_{c}" for c in names if c in docs.columns}
    return step(docs.withColumnsRenamed(own)).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def tokenizer_file(path: str | None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_slices(texts: list[str | None], characters: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of ``texts`` of about ``characters`` each, with the position of the first; null counts as empty.

    Keeps the arrays that a task builds small whatever the batch holds; a
    longer single text makes a run of its own.
    """
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > characters:
            yield first, run
            first, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def document_texts(docs: DataFrame) -> DataFrame:
    """The two columns the jobs need, whatever else the table carries; null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
