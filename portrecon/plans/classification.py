"""Industry-classification sync between the research system and the security master.

The research system stores a company's three classification levels as edges
to class entities; the master stores them as columns. The nightly job pivots
the latest edges, cleans the master values, compares them, sorts the
differences into changes the research system can take (the class entity
exists) and unknown values, plans edge deletions and insertions, and applies
them only when asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.functions import canonical_ticker, clean_class_value, strip_class_suffix
from portrecon.operators.relational import drop_ambiguous_keys, restrict_to_universe, valid_listings
from portrecon.plans.reconciliation import active_corporate_entities, ticker_exclusion_list
from portrecon.session import run_folder
from portrecon.sinks import stored
from portrecon.sinks.stored_table import StoredTable
from portrecon.sources import read_table

# Compared fields: (edge type and class-entity type, pivot column, master column).
FIELDS = (
    ("GICS Sector", "sector", "sector"),
    ("GICS Industry", "industry", "industry_group"),
    ("GICS Sub-Industry", "sub_industry", "sub_industry"),
)
FIELD_NAMES = tuple(f[0] for f in FIELDS)
# Junk sub-industry value the master sometimes carries.
JUNK_SUB_INDUSTRY = "Q"


def latest_edge_per_type(edges: DataFrame) -> DataFrame:
    """Latest classification edge per (parent, edge type), plus the first-seen type id of each edge type."""
    gics = edges.where(F.col("rel_type").contains("GICS"))
    latest = gics.groupBy("parent_id", "rel_type").agg(
        F.max(F.struct("seq", "rel_id", "child_name", "child_id", "rel_type_id")).alias("_e")
    )
    type_ids = gics.groupBy("rel_type").agg(F.min(F.struct("seq", "rel_type_id")).alias("_t")).select(
        "rel_type", F.col("_t.rel_type_id").alias("type_id")
    )
    return latest.join(type_ids, "rel_type").select(
        "parent_id", "rel_type", F.col("_e.rel_id").alias("rel_id"), F.col("_e.child_name").alias("child_name"),
        strip_class_suffix(F.col("_e.child_name")).alias("class_name"), "type_id",
        F.col("_e.rel_type_id").alias("edge_type_id"), F.col("_e.child_id").alias("child_id"),
    )


def tracked_companies(entities: DataFrame, rules: DataFrame) -> DataFrame:
    """(ticker, entity_id): upper-cased short names of active companies, each mapped to its latest entity."""
    active = active_corporate_entities(entities, ticker_exclusion_list(rules), fold_case=True)
    with_seq = active.join(entities.select("entity_id", "seq"), "entity_id")
    return with_seq.groupBy(F.upper("short_name").alias("ticker")).agg(
        F.max(F.struct("seq", "entity_id")).alias("_e")
    ).select("ticker", F.col("_e.entity_id").alias("entity_id"))


def classification_pivot(entities: DataFrame, edges: DataFrame, rules: DataFrame,
                         latest: DataFrame | None = None) -> DataFrame:
    """Per tracked company: the class name of its latest edge of each level, '' when missing."""
    latest = latest_edge_per_type(edges) if latest is None else latest
    pivot = (
        latest.where(F.col("rel_type").isin(*FIELD_NAMES))
        .groupBy("parent_id").pivot("rel_type", list(FIELD_NAMES)).agg(F.first("class_name"))
    )
    tracked = tracked_companies(entities, rules)
    out = tracked.join(pivot, tracked["entity_id"] == pivot["parent_id"], "left")
    return out.select("ticker", "entity_id", *[
        F.coalesce(F.col(f"`{name}`"), F.lit("")).alias(col) for name, col, _ in FIELDS
    ])


def unambiguous_master(master: DataFrame, tickers: DataFrame) -> DataFrame:
    """Cleaned master classification per tracked ticker; tickers with conflicting rows are dropped whole."""
    rows = valid_listings(master, "vendor_code").select(
        canonical_ticker("ticker", "exch_code").alias("ticker"),
        "gics_sector_name", "gics_industry_group_name", "gics_sub_industry_name",
    ).distinct()
    rows = restrict_to_universe(rows, tickers, "ticker")
    cleaned = rows.select(
        "ticker",
        clean_class_value("gics_sector_name").alias("sector"),
        clean_class_value("gics_industry_group_name").alias("industry_group"),
        clean_class_value("gics_sub_industry_name", JUNK_SUB_INDUSTRY).alias("sub_industry"),
    )
    return drop_ambiguous_keys(cleaned, ["ticker"])


def diff_fields(left: DataFrame, right: DataFrame, key: str, comparisons) -> DataFrame:
    """(key, field, left value, right value) for every compared field whose values differ.

    ``comparisons`` is a list of (field name, left column, right column);
    values compare upper-cased with null read as ''. One inner join, then the
    fields are unpivoted in place.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"l.{lc}").alias("rms_value"), F.col(f"r.{rc}").alias("master_value"))
        for name, lc, rc in comparisons
    ])
    unpivoted = (
        left.alias("l").join(right.alias("r"), F.col(f"l.{key}") == F.col(f"r.{key}"))
        .select(F.col(f"l.{key}").alias(key), F.inline(pairs))
    )
    same = F.upper(F.coalesce("rms_value", F.lit(""))) == F.upper(F.coalesce("master_value", F.lit("")))
    return unpivoted.where(~same)


def classification_differences(pivot: DataFrame, master_rows: DataFrame) -> DataFrame:
    return diff_fields(pivot, master_rows, "ticker", FIELDS)


def class_dictionary(entities: DataFrame) -> DataFrame:
    """(field, name, class_id): class entities by cleaned name; the latest entity wins a shared name."""
    classes = entities.where(F.col("entity_type").isin(*FIELD_NAMES))
    return classes.groupBy(F.col("entity_type").alias("field"), strip_class_suffix("short_name").alias("name")).agg(
        F.max(F.struct("seq", "entity_id")).alias("_e")
    ).select("field", "name", F.col("_e.entity_id").alias("class_id"))


def triage(diffs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Differences with a non-empty master value, marked 'applicable' (class entity exists) or 'unknown'."""
    wanted = diffs.where(F.col("master_value").isNotNull() & (F.col("master_value") != ""))
    d = dictionary.select("field", F.col("name").alias("master_value"), "class_id")
    out = wanted.join(d, ["field", "master_value"], "left")
    return out.select(
        "ticker", "field", "rms_value", "master_value",
        F.when(F.col("class_id").isNotNull(), F.lit("applicable")).otherwise(F.lit("unknown")).alias("status"),
        "class_id",
    )


def unknown_values(triaged: DataFrame) -> DataFrame:
    """Per field: distinct unknown master values, sorted and joined with '|' (a classification vocabulary)."""
    unknown = triaged.where(F.col("status") == "unknown").select("field", "master_value").distinct()
    return unknown.groupBy("field").agg(
        F.array_join(F.sort_array(F.collect_list("master_value")), "|").alias("values"),
        F.count(F.lit(1)).alias("value_count"),
    )


def change_plan(triaged: DataFrame, pivot: DataFrame, latest: DataFrame) -> DataFrame:
    """Edge deletions (current value exists) and insertions for every applicable difference."""
    app = triaged.where(F.col("status") == "applicable").join(pivot.select("ticker", "entity_id"), "ticker")
    cur = latest.select(
        F.col("parent_id").alias("entity_id"), F.col("rel_type").alias("field"), "rel_id", "edge_type_id"
    )
    deletes = app.where(F.col("rms_value") != "").join(cur, ["entity_id", "field"]).select(
        "ticker", "field", F.lit("delete").alias("action"), "rel_id", F.col("entity_id").alias("parent_id"),
        F.lit(None).cast("bigint").alias("child_id"), F.col("edge_type_id").alias("rel_type_id"),
        F.lit("planned").alias("status"),
    )
    type_ids = latest.select(F.col("rel_type").alias("field"), "type_id").distinct()
    inserts = app.join(type_ids, "field", "left").select(
        "ticker", "field", F.lit("insert").alias("action"), F.lit(None).cast("bigint").alias("rel_id"),
        F.col("entity_id").alias("parent_id"), F.col("class_id").alias("child_id"),
        F.col("type_id").alias("rel_type_id"),
        F.when(F.col("type_id").isNull(), F.lit("rejected")).otherwise(F.lit("planned")).alias("status"),
    )
    return deletes.unionByName(inserts)


def apply_changes(spark: SparkSession, edges: DataFrame, plan: DataFrame, entities: DataFrame,
                  dry_run: bool = True) -> tuple[DataFrame, dict]:
    """The edge table after the plan (unchanged on a dry run) and counts of changes and errors.

    New edges get rel_id and seq above the current maxima (one scalar read),
    plus a per-row unique offset, so ids never collide.
    """
    planned = F.col("status") == "planned"
    row = plan.agg(
        F.count_if((F.col("action") == "delete") & planned).alias("deletes"),
        F.count_if((F.col("action") == "insert") & planned).alias("inserts"),
        F.count_if(F.col("status") == "rejected").alias("errors"),
    ).first()
    counts = row.asDict()
    if dry_run:
        return edges, counts
    deleted = plan.where(F.col("action") == "delete").select("rel_id")
    kept = edges.join(deleted, "rel_id", "left_anti")
    top = edges.agg(F.max("rel_id").alias("r"), F.max("seq").alias("s")).first()
    names = entities.groupBy("entity_id").agg(F.min("short_name").alias("name"))
    inserts = plan.where((F.col("action") == "insert") & (F.col("status") == "planned")).join(
        names.select(F.col("entity_id").alias("child_id"), F.col("name").alias("_child_name")), "child_id", "left").join(
        names.select(F.col("entity_id").alias("parent_id"), F.col("name").alias("_parent_name")), "parent_id", "left")
    offset = F.monotonically_increasing_id() + F.lit(1)
    new_edges = inserts.select(
        (F.lit(top["r"] or 0) + offset).alias("rel_id"), F.col("field").alias("rel_type"), "rel_type_id",
        "parent_id", F.col("_parent_name").alias("parent_short_name"), "child_id",
        F.col("_child_name").alias("child_name"), F.col("_child_name").alias("child_short_name"),
        (F.lit(top["s"] or 0) + offset).alias("seq"),
    )
    return kept.unionByName(new_edges.select(*edges.columns)), counts


class Sync:
    """All classification datasets of one run, lazily; with ``keep`` the comparison is stored and runs once for all of them."""

    def __init__(self, master: DataFrame, entities: DataFrame, edges: DataFrame, rules: DataFrame, keep: bool = False):
        self.edges = edges
        self.entities = entities
        self.latest = latest_edge_per_type(edges)
        self.pivot = classification_pivot(entities, edges, rules, self.latest)
        self.master = unambiguous_master(master, self.pivot)
        self.differences = classification_differences(self.pivot, self.master)
        if keep:
            self.differences = stored(self.differences, "classification_differences")
        self.triaged = triage(self.differences, class_dictionary(entities))
        self.unknown = unknown_values(self.triaged)
        self.plan = change_plan(self.triaged, self.pivot, self.latest)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, edges: DataFrame | None = None, keep: bool = False) -> "Sync":
        return cls(
            read_table(spark, folder, "security_master"), read_table(spark, folder, "rms_entities"),
            read_table(spark, folder, "rms_relationships") if edges is None else edges,
            read_table(spark, folder, "symbol_rules"), keep,
        )

    def report(self) -> DataFrame:
        diffs = self.triaged.select(
            F.lit("difference").alias("section"), "ticker", "field", "rms_value", "master_value", "status"
        )
        unknown = self.unknown.select(
            F.lit("unknown_values").alias("section"), F.lit(None).cast("string").alias("ticker"), "field",
            F.lit(None).cast("string").alias("rms_value"), F.col("values").alias("master_value"),
            F.lit(None).cast("string").alias("status"),
        )
        return diffs.unionByName(unknown)


def write_differences(differences: DataFrame, path: str) -> None:
    """The difference file, sorted by the research system's value, last first."""
    differences.repartition(1).sortWithinPartitions(F.col("rms_value").desc()).write.mode("overwrite").option("header", True).csv(path)


def run_classification_sync(spark: SparkSession, folder: str, out_folder: str, dry_run: bool = True,
                            notify=None) -> tuple[DataFrame, dict]:
    """Nightly job: difference file, unknown-values list (sent only when non-empty), and on a real run a new state
    of the edge table. Returns the report and the change and error counts, which are stored as well.

    Edges are those the last real run into ``out_folder`` left, or the landed table before any. When another run
    changes them meanwhile, this one fails and leaves them alone."""
    edges = StoredTable(spark, f"{out_folder}/edges")
    sync = Sync.from_folder(spark, folder, edges.read() if edges.version else None, keep=True)
    write_differences(sync.differences, f"{out_folder}/differences")
    report = stored(sync.report(), "classification_report")
    unknown = report.where("section = 'unknown_values'").select("field", F.col("master_value").alias("values"))
    unknown.write.mode("overwrite").parquet(f"{out_folder}/unknown_values")
    if notify is not None and not unknown.isEmpty():
        notify(unknown)
    new_edges, counts = apply_changes(spark, sync.edges, sync.plan, sync.entities, dry_run)
    if not dry_run:
        edges.replace(new_edges)
    spark.createDataFrame([counts], "deletes long, inserts long, errors long").write.mode("overwrite").parquet(f"{out_folder}/counts")
    return report, counts


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def latest_edge_per_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_edge_per_type(read_table(spark, folder, "rms_relationships")).select(
        "parent_id", "rel_type", "rel_id", "child_name", "class_name", "type_id"
    )


def rms_classification_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return Sync.from_folder(spark, folder).pivot


def unambiguous_master_tickers_job(spark: SparkSession, folder: str) -> DataFrame:
    return Sync.from_folder(spark, folder).master


def classification_differences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the difference file and return its rows."""
    differences = Sync.from_folder(spark, folder, keep=True).differences
    write_differences(differences, run_folder(spark, "difference_file"))
    return differences


def classification_diff_triage_job(spark: SparkSession, folder: str) -> DataFrame:
    return Sync.from_folder(spark, folder).triaged


def unknown_classification_values_job(spark: SparkSession, folder: str, notify=None) -> DataFrame:
    """Store the list of unknown values, and send it (through ``notify``) when it has rows."""
    unknown = stored(Sync.from_folder(spark, folder).unknown, "unknown_values")
    if notify is not None and not unknown.isEmpty():
        notify(unknown)
    return unknown


def classification_change_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return Sync.from_folder(spark, folder).plan


def classification_apply_changes_job(spark: SparkSession, folder: str, dry_run: bool = False) -> DataFrame:
    """Apply the plan, store the edge table as a new version and return its classification edges."""
    sync = Sync.from_folder(spark, folder)
    new_edges, _ = apply_changes(spark, sync.edges, sync.plan, sync.entities, dry_run)
    table = StoredTable(spark, run_folder(spark, "edges"))
    table.replace(new_edges)
    return table.read().where(F.col("rel_type").contains("GICS")).select(
        "rel_id", "rel_type", "rel_type_id", "parent_id", "child_id", "child_name"
    )


def classification_sync_job(spark: SparkSession, folder: str, dry_run: bool = True) -> DataFrame:
    """Run the nightly sync and return its report; edges change only when ``dry_run`` is false."""
    return run_classification_sync(spark, folder, run_folder(spark, "classification_sync"), dry_run)[0]


# ---------------------------------------------------------------------------
# reference SQL (DuckDB dialect)

LATEST_EDGE_PER_TYPE_SQL = """
WITH g AS (SELECT * FROM rms_relationships WHERE contains(rel_type, 'GICS')),
l AS (SELECT parent_id, rel_type, arg_max(rel_id, seq) AS rel_id, arg_max(child_name, seq) AS child_name
      FROM g GROUP BY 1, 2),
t AS (SELECT rel_type, arg_min(rel_type_id, seq) AS type_id FROM g GROUP BY 1)
SELECT l.parent_id, l.rel_type, l.rel_id, l.child_name,
       regexp_replace(l.child_name, ' - (Industry|Sector|Sub-Industry)$', '') AS class_name, t.type_id
FROM l JOIN t USING (rel_type)
"""

_PIVOT_SQL = """
WITH act AS (
  SELECT entity_id, short_name, seq FROM rms_entities
  WHERE entity_type = 'Corporate'
    AND upper(short_name) NOT IN (SELECT upper(pattern) FROM symbol_rules WHERE rule_kind = 'name_exclusion')
    AND NOT (contains(upper(short_name), '_ACQRD') OR contains(upper(short_name), '_PRVT')
             OR contains(upper(short_name), '_DLST'))),
tr AS (SELECT upper(short_name) AS ticker, arg_max(entity_id, seq) AS entity_id FROM act GROUP BY 1),
g AS (SELECT * FROM rms_relationships WHERE contains(rel_type, 'GICS')),
l AS (SELECT parent_id, rel_type,
             regexp_replace(arg_max(child_name, seq), ' - (Industry|Sector|Sub-Industry)$', '') AS class_name
      FROM g GROUP BY 1, 2),
pv AS (
  SELECT tr.ticker, tr.entity_id,
    coalesce((SELECT class_name FROM l WHERE l.parent_id = tr.entity_id AND l.rel_type = 'GICS Sector'), '') AS sector,
    coalesce((SELECT class_name FROM l WHERE l.parent_id = tr.entity_id AND l.rel_type = 'GICS Industry'), '')
      AS industry,
    coalesce((SELECT class_name FROM l WHERE l.parent_id = tr.entity_id AND l.rel_type = 'GICS Sub-Industry'), '')
      AS sub_industry
  FROM tr),
md AS (
  SELECT DISTINCT CASE WHEN upper(rtrim(exch_code)) = 'US' THEN ticker ELSE ticker || ' ' || exch_code END AS ticker,
         gics_sector_name, gics_industry_group_name, gics_sub_industry_name
  FROM security_master WHERE length(rtrim(vendor_code)) > 7),
mc AS (
  SELECT ticker, replace(gics_sector_name, ',', '') AS sector, replace(gics_industry_group_name, ',', '')
         AS industry_group,
         replace(CASE WHEN gics_sub_industry_name = 'Q' THEN NULL ELSE gics_sub_industry_name END, ',', '')
         AS sub_industry
  FROM md WHERE ticker IN (SELECT ticker FROM pv)),
mu AS (SELECT * FROM mc WHERE ticker IN (SELECT ticker FROM mc GROUP BY ticker HAVING count(*) = 1)),
df AS (
  SELECT pv.ticker, f.field, f.rms_value, f.master_value FROM pv JOIN mu USING (ticker),
  LATERAL (VALUES ('GICS Sector', pv.sector, mu.sector), ('GICS Industry', pv.industry, mu.industry_group),
                  ('GICS Sub-Industry', pv.sub_industry, mu.sub_industry)) f(field, rms_value, master_value)
  WHERE upper(coalesce(f.rms_value, '')) <> upper(coalesce(f.master_value, ''))),
dict AS (
  SELECT entity_type AS field, regexp_replace(short_name, ' - (Industry|Sector|Sub-Industry)$', '') AS name,
         arg_max(entity_id, seq) AS class_id
  FROM rms_entities WHERE entity_type IN ('GICS Sector', 'GICS Industry', 'GICS Sub-Industry') GROUP BY 1, 2),
tri AS (
  SELECT df.ticker, df.field, df.rms_value, df.master_value,
         CASE WHEN dict.class_id IS NULL THEN 'unknown' ELSE 'applicable' END AS status, dict.class_id
  FROM df LEFT JOIN dict ON dict.field = df.field AND dict.name = df.master_value
  WHERE df.master_value IS NOT NULL AND df.master_value <> '')
"""

RMS_CLASSIFICATION_PIVOT_SQL = _PIVOT_SQL + "SELECT * FROM pv"
UNAMBIGUOUS_MASTER_TICKERS_SQL = _PIVOT_SQL + "SELECT * FROM mu"
CLASSIFICATION_DIFFERENCES_SQL = _PIVOT_SQL + "SELECT * FROM df"
CLASSIFICATION_DIFF_TRIAGE_SQL = _PIVOT_SQL + "SELECT * FROM tri"
UNKNOWN_CLASSIFICATION_VALUES_SQL = _PIVOT_SQL + """
SELECT field, array_to_string(list_sort(list(DISTINCT master_value)), '|') AS values,
       count(DISTINCT master_value) AS value_count
FROM tri WHERE status = 'unknown' GROUP BY field
"""

CLASSIFICATION_CHANGE_PLAN_SQL = _PIVOT_SQL + """,
le AS (SELECT parent_id, rel_type, arg_max(rel_id, seq) AS rel_id, arg_max(rel_type_id, seq) AS edge_type_id
       FROM g GROUP BY 1, 2),
ti AS (SELECT rel_type, arg_min(rel_type_id, seq) AS type_id FROM g GROUP BY 1),
app AS (SELECT tri.*, pv.entity_id FROM tri JOIN pv USING (ticker) WHERE status = 'applicable')
SELECT app.ticker, app.field, 'delete' AS action, le.rel_id, app.entity_id AS parent_id, NULL::BIGINT AS child_id,
       le.edge_type_id AS rel_type_id, 'planned' AS status
FROM app JOIN le ON le.parent_id = app.entity_id AND le.rel_type = app.field WHERE app.rms_value <> ''
UNION ALL
SELECT app.ticker, app.field, 'insert', NULL, app.entity_id, app.class_id, ti.type_id,
       CASE WHEN ti.type_id IS NULL THEN 'rejected' ELSE 'planned' END
FROM app LEFT JOIN ti ON ti.rel_type = app.field
"""
