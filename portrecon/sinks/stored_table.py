"""Stored tables that change as a whole or not at all.

A table is a folder of Parquet files and of numbered commits. A commit lists the
files that make up the table from then on, so readers see either all of a change
or nothing of it, and a job that fails leaves only files that no commit names.
Two writers can't both make the next commit: its file is created only if it
doesn't exist yet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portrecon.sinks import fs


class ChangedMeanwhileError(RuntimeError):
    """Another writer has committed since this one read the table."""


class StoredTable:
    """The table kept under ``root``; every instance starts from the commit that is latest when it is made."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        names = fs.list_files(spark, f"{self.root}/commits")
        self.version = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
        self._load()

    def _load(self) -> None:
        text = fs.read_marker(self.spark, self._commit_path(self.version)) if self.version else None
        commit = json.loads(text) if text else {"files": [], "schema": None, "note": {}}
        self.files: list[str] = commit["files"]
        self.note: dict = commit["note"]
        self.schema = StructType.fromJson(commit["schema"]) if commit["schema"] else None

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"

    def at(self, version: int) -> StoredTable:
        """The table as an earlier commit left it."""
        table = StoredTable.__new__(StoredTable)
        table.spark, table.root, table.version = self.spark, self.root, version
        table._load()
        return table

    def read(self) -> DataFrame:
        """The table's rows; files older than a column show null in it."""
        if self.schema is None:
            raise FileNotFoundError(f"nothing is stored under {self.root}")
        return self._read(self.files)

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{f}" for f in files))

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return [f"{folder}/{name}" for name in fs.list_files(self.spark, f"{self.root}/{folder}") if name.endswith(".parquet")]

    def _commit(self, files: list[str], schema: StructType, note: dict) -> None:
        text = json.dumps({"files": files, "schema": schema.jsonValue(), "note": note})
        if not fs.create_new(self.spark, self._commit_path(self.version + 1), text):
            raise ChangedMeanwhileError(f"{self.root} has a version {self.version + 1} already")
        self.version += 1
        self.files, self.schema, self.note = files, schema, note

    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        """Exchange all rows for those of ``df``, which may be computed from the table itself."""
        self._commit(self._write(df), df.schema, note or {})

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        """Add rows. New columns are null in the rows before."""
        schema = self.schema or StructType([])
        have = set(schema.names)
        schema = StructType(schema.fields + [f for f in df.schema.fields if f.name not in have])
        self._commit(self.files + self._write(df), schema, self.note if note is None else note)

    def update(self, change: Callable[[DataFrame], DataFrame], columns: list[str]) -> int:
        """Set ``columns`` of every row to what ``change`` makes of them, and return how many files that rewrote.

        ``change`` gets rows of the table and gives each back once, with its other columns as they were. Only files
        that hold a row whose values differ afterwards are written anew; all others stay part of the table.
        """
        before = {f"_before_{i}": F.col(c) for i, c in enumerate(columns)}
        rows = self.read().withColumns({**before, "_file": F.col("_metadata.file_name")})
        differs = F.lit(False)
        for i, c in enumerate(columns):
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_before_{i}"))
        names = {r[0] for r in change(rows).where(differs).select("_file").distinct().collect()}
        hit = [f for f in self.files if f.rsplit("/", 1)[1] in names]
        if hit:
            changed = change(self._read(hit)).select(*self.schema.names)
            self._commit([f for f in self.files if f not in set(hit)] + self._write(changed), self.schema, self.note)
        return len(hit)

    def exchange(self, keys: DataFrame, rows: DataFrame) -> int:
        """Put ``rows`` in the place of all rows that have one of ``keys``, and return how many files that rewrote.

        The rows of a key are kept together, so that later exchanges touch few files. ``rows`` may be computed from
        the table itself, and are computed once.
        """
        key, hit = keys.columns, []
        if self.version:
            found = self.read().withColumn("_file", F.col("_metadata.file_name")).join(keys, key, "left_semi")
            names = {r[0] for r in found.select("_file").distinct().collect()}
            hit = [f for f in self.files if f.rsplit("/", 1)[1] in names]
        if hit:
            rows = self._read(hit).join(keys, key, "left_anti").unionByName(rows)
        written = self._write(rows.hint("rebalance", *key))
        self._commit([f for f in self.files if f not in set(hit)] + written, self.schema or rows.schema, self.note)
        return len(hit)
