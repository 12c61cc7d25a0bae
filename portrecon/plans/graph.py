"""Research-system entity graph: edge filters, analyst coverage, nested views, paging and alias lookup."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.operators.paging import read_page, store_listing
from portrecon.operators.relational import entities_in_set
from portrecon.session import run_folder
from portrecon.sinks import archive_snapshot, stored, write_symbol_lists
from portrecon.sources import read_table

# Edge types that record analyst coverage of a company.
ANALYST_EDGE_TYPES = ("Lead Analyst", "Secondary Analyst")


# ---------------------------------------------------------------------------
# edge predicates: equals / contains on an edge field, combined with and / or


@dataclass(frozen=True)
class Test:
    """``field`` equals (or contains) ``text``; case-sensitive, no trimming; a null field fails."""

    field: str
    op: str
    text: str

    def column(self) -> Column:
        c = F.col(self.field)
        if self.op == "eq":
            cond = c == F.lit(self.text)
        elif self.op == "contains":
            cond = c.contains(self.text)
        else:
            raise ValueError(f"unknown test {self.op!r}")
        return F.coalesce(cond, F.lit(False))


@dataclass(frozen=True)
class AllOf:
    parts: tuple

    def column(self) -> Column:
        out = F.lit(True)
        for p in self.parts:
            out = out & p.column()
        return out


@dataclass(frozen=True)
class AnyOf:
    parts: tuple

    def column(self) -> Column:
        out = F.lit(False)
        for p in self.parts:
            out = out | p.column()
        return out


def equals(field: str, text: str) -> Test:
    return Test(field, "eq", text)


def contains(field: str, text: str) -> Test:
    return Test(field, "contains", text)


def filter_relationships(edges: DataFrame, predicate) -> DataFrame:
    """Edges satisfying ``predicate`` (built from :func:`equals`, :func:`contains`, :class:`AllOf`, :class:`AnyOf`)."""
    return edges.where(predicate.column())


# Classification and analyst edges: what the nightly jobs pull.
CLASSIFICATION_AND_ANALYST_EDGES = AnyOf((
    contains("rel_type", "GICS"), equals("rel_type", "Lead Analyst"), equals("rel_type", "Secondary Analyst"),
))


# ---------------------------------------------------------------------------
# analyst coverage


def analyst_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Distinct names at either end of analyst coverage edges."""
    analyst = edges.where(F.col("rel_type").isin(*ANALYST_EDGE_TYPES))
    return analyst.select(F.explode(F.array("parent_short_name", "child_short_name")).alias("name")).where(
        F.col("name").isNotNull()
    ).distinct()


def analyst_coverage(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Corporate entities whose short name is an analyst-edge endpoint; entities sharing a name all stay."""
    names = analyst_edge_endpoints(edges)
    corp = entities.where(F.col("entity_type") == "Corporate")
    return entities_in_set(corp, names).select("short_name")


def write_coverage_file(spark: SparkSession, coverage: DataFrame, folder: str, archive: str, run_date,
                        header: str = "rms_symbol", trailer: str = "RMS_DUMMY_SYMBOL") -> None:
    """The daily coverage file (header, names, sentinel last) plus a dated archive copy."""
    lists = coverage.select(F.lit("coverage").alias("export_list"), F.col("short_name").alias("ticker"))
    names = spark.createDataFrame([("coverage",)], "export_list string")
    write_symbol_lists(lists, names, folder, header=header, trailer=trailer)
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    archive_snapshot(coverage.withColumn("run_date", F.lit(day)), archive, "run_date", [day])


# ---------------------------------------------------------------------------
# expanded entity view, paging and alias lookup


def expand_entities(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Each entity with its outgoing edges nested, ordered by arrival; no edges gives an empty array.

    The array is the requested output shape; its size is the entity's own
    out-degree.
    """
    nested = edges.groupBy("parent_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "seq", "rel_id", "rel_type", "rel_type_id", "child_id", "child_short_name"
        ))).alias("_edges")
    )
    out = entities.join(nested, entities["entity_id"] == nested["parent_id"], "left")
    rels = F.transform(
        F.coalesce("_edges", F.array().cast(nested.schema["_edges"].dataType)),
        lambda e: F.struct(
            e["rel_id"].alias("rel_id"), e["rel_type"].alias("rel_type"), e["rel_type_id"].alias("rel_type_id"),
            e["child_id"].alias("child_id"), e["child_short_name"].alias("child_short_name"),
        ),
    )
    return out.select("entity_id", "short_name", "entity_type", rels.alias("relationships"))


def list_entities(entities: DataFrame, entity_type: str, root: str) -> None:
    """Store the entities of one type in the order their pages have, by short name and id."""
    store_listing(entities.where(F.col("entity_type") == entity_type).select("entity_id", "short_name", "long_name"),
                  [F.col("short_name").asc(), F.col("entity_id").asc()], root)


def entity_page(spark: SparkSession, root: str, size: int, page: int) -> DataFrame:
    """One page of stored entities; empty beyond the last one."""
    return read_page(spark, root, size, page).select("position", "entity_id", "short_name", "long_name")


def find_entities_by_alias(entities: DataFrame, values: DataFrame, entity_type: str = "Corporate") -> DataFrame:
    """(value, entity_id, short_name) for every entity whose aliases contain the value exactly."""
    aliases = entities.where(F.col("entity_type") == entity_type).select(
        "entity_id", "short_name", F.explode(F.array_distinct("aliases")).alias("value")
    )
    return values.join(aliases, "value")


def find_entities(entities: DataFrame, entity_type: str | None = None) -> DataFrame:
    return entities if entity_type is None else entities.where(F.col("entity_type") == entity_type)


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def relationship_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_relationships(read_table(spark, folder, "rms_relationships"), CLASSIFICATION_AND_ANALYST_EDGES)


def analyst_edge_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    return analyst_edge_endpoints(read_table(spark, folder, "rms_relationships"))


def analyst_coverage_list_job(spark: SparkSession, folder: str, run_date="2024-12-31") -> DataFrame:
    return run_analyst_coverage(spark, folder, run_folder(spark, "analyst_coverage"), run_date)


def run_analyst_coverage(spark: SparkSession, folder: str, out_folder: str, run_date) -> DataFrame:
    """Daily coverage job: write the file and its dated archive copy; returns the names."""
    entities, edges = read_table(spark, folder, "rms_entities"), read_table(spark, folder, "rms_relationships")
    coverage = stored(analyst_coverage(entities, edges), "coverage_names")
    write_coverage_file(spark, coverage, f"{out_folder}/file", f"{out_folder}/archive", run_date)
    return coverage


def entity_relationship_nesting_job(spark: SparkSession, folder: str) -> DataFrame:
    return expand_entities(read_table(spark, folder, "rms_entities"), read_table(spark, folder, "rms_relationships"))


def entity_pages_job(spark: SparkSession, folder: str, entity_type: str = "Corporate", size: int = 100,
                     page: int = 3) -> DataFrame:
    """Store the entities in order and return one page."""
    root = run_folder(spark, "entity_pages")
    list_entities(read_table(spark, folder, "rms_entities"), entity_type, root)
    return entity_page(spark, root, size, page)


def entity_alias_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Companies found by alias for every ISIN of the master."""
    isins = read_table(spark, folder, "security_master", ["isin"]).where(
        F.col("isin").isNotNull() & (F.col("isin") != "")
    ).select(F.col("isin").alias("value")).distinct()
    found = find_entities_by_alias(read_table(spark, folder, "rms_entities"), isins)
    return found.select(F.col("value").alias("isin"), "entity_id", "short_name")


# ---------------------------------------------------------------------------
# reference SQL (DuckDB dialect)

RELATIONSHIP_FILTER_SQL = """
SELECT * FROM rms_relationships
WHERE contains(rel_type, 'GICS') OR rel_type = 'Lead Analyst' OR rel_type = 'Secondary Analyst'
"""

ANALYST_EDGE_ENDPOINTS_SQL = """
SELECT DISTINCT name FROM (
  SELECT parent_short_name AS name FROM rms_relationships WHERE rel_type IN ('Lead Analyst', 'Secondary Analyst')
  UNION ALL
  SELECT child_short_name FROM rms_relationships WHERE rel_type IN ('Lead Analyst', 'Secondary Analyst'))
WHERE name IS NOT NULL
"""

ANALYST_COVERAGE_LIST_SQL = (
    "SELECT short_name FROM rms_entities WHERE entity_type = 'Corporate' AND short_name IN ("
    + ANALYST_EDGE_ENDPOINTS_SQL + ")"
)

ENTITY_PAGES_SQL = """
SELECT position, entity_id, short_name, long_name FROM (
  SELECT row_number() OVER (ORDER BY short_name, entity_id) AS position, * FROM rms_entities
  WHERE entity_type = 'Corporate')
WHERE position BETWEEN 201 AND 300
"""

ENTITY_ALIAS_LOOKUP_SQL = """
WITH i AS (SELECT DISTINCT isin FROM security_master WHERE isin IS NOT NULL AND isin <> ''),
a AS (SELECT DISTINCT entity_id, short_name, unnest(aliases) AS alias FROM rms_entities WHERE entity_type = 'Corporate')
SELECT i.isin, a.entity_id, a.short_name FROM i JOIN a ON i.isin = a.alias
"""
