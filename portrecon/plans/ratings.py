"""ESG rating sync: choose the vendor identifier, parse issuer responses, detect changes, upsert the state.

The stored state keeps every row as each batch left it, so any batch's state can
be read. All batches of a run are compared and applied at once, in their order
for every symbol; the commit of the new state also says which batches are in it.
A restarted run skips those, and a batch that arrives late is put in its place:
the batches behind it are applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from portrecon.functions import best_identifier, norm
from portrecon.plans import holdings
from portrecon.session import run_folder
from portrecon.sinks import stored
from portrecon.sinks.stored_table import StoredTable
from portrecon.sources import read_table

# Rating fields of one issuer in the vendor response, in the order they map
# onto (rating_date, current_rating, previous_rating, rating_trend, rating_analysis).
ISSUER_FIELDS = (
    "IVA_RATING_DATE", "IVA_COMPANY_RATING", "IVA_PREVIOUS_RATING", "IVA_RATING_TREND", "IVA_RATING_ANALYSIS",
)
RATING_COLUMNS = ("rating_date", "current_rating", "previous_rating", "rating_trend", "rating_analysis")

RESPONSE_SCHEMA = StructType([
    StructField("result", StructType([
        StructField("issuers", ArrayType(StructType([StructField(f, StringType()) for f in ISSUER_FIELDS]))),
    ])),
])

STATE_COLUMNS = [
    "state_id", "rms_ticker", "symbol", "security_name", "isin", "cusip", "sedol", "ticker", "figi",
    "rating_date", "current_rating", "previous_rating", "rating_trend", "rating_analysis", "inserted_on", "updated_on",
]
# What is kept of each compared request.
CHANGE_COLUMNS = ("batch_id", "symbol", "response_id", "rms_ticker", "isin", "security_name", "rating_date", "current_rating",
                  "previous_rating", "rating_trend", "report_file", "action", "applied", "run_date")


def request_identifiers(responses: DataFrame) -> DataFrame:
    """(response_id, symbol, id_type, id_value): ISIN, else CUSIP, else SEDOL, else crosswalk ticker."""
    ident = best_identifier("isin", "cusip", "sedol", "crosswalk_symbol")
    return responses.select("response_id", "symbol", ident.alias("_id")).where(F.col("_id").isNotNull()).select(
        "response_id", "symbol", F.col("_id.id_type").alias("id_type"), F.col("_id.id_value").alias("id_value")
    )


def with_ratings(responses: DataFrame) -> DataFrame:
    """``responses`` with the rating fields of each body in its place, and ``reject_reason``.

    Only a response with exactly one issuer is accepted. The reason is 'no_response', 'malformed', 'no_issuer' or
    'multiple_issuers'; rejected rows keep null rating fields.
    """
    # Alone in an array, a body followed by other text is no valid JSON or a second element.
    whole = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    df = responses.withColumn("_issuers", F.when(whole, F.from_json("body", RESPONSE_SCHEMA, {"mode": "PERMISSIVE"})["result"]["issuers"]))
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_response"))
        .when(F.col("_issuers").isNull(), F.lit("malformed"))
        .when(F.size("_issuers") == 0, F.lit("no_issuer"))
        .when(F.size("_issuers") > 1, F.lit("multiple_issuers"))
    )
    one = F.when(F.size("_issuers") == 1, F.get("_issuers", F.lit(0)))
    values = dict(zip(RATING_COLUMNS, (one[f] for f in ISSUER_FIELDS), strict=True))
    values["rating_date"] = F.try_to_date(values["rating_date"], "yyyy-MM-dd")
    return df.withColumns({"reject_reason": reason, **values}).drop("_issuers", "body")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Rating fields of each response, whether it is ``accepted``, and why not."""
    return with_ratings(responses).select(
        "response_id", F.col("reject_reason").isNull().alias("accepted"), "reject_reason", *RATING_COLUMNS)


def first_per_symbol(state: DataFrame) -> DataFrame:
    """The stored row with the smallest state_id per symbol."""
    best = state.groupBy("symbol").agg(F.min(F.struct("state_id", "rms_ticker", "rating_date", "current_rating"))
                                       .alias("_s"))
    return best.select("symbol", *[F.col(f"_s.{c}").alias(c) for c in ("state_id", "rms_ticker", "rating_date",
                                                                        "current_rating")])


def judged_requests(responses: DataFrame) -> DataFrame:
    """Every request with its parsed rating and ``reason``, why it can't be compared; null when it can."""
    no_id = best_identifier("isin", "cusip", "sedol", "crosswalk_symbol").isNull()
    return with_ratings(responses).withColumn(
        "reason", F.when(no_id, "no_identifier").otherwise(F.concat(F.lit("rejected:"), "reject_reason"))).drop("reject_reason")


def compared_requests(judged: DataFrame) -> DataFrame:
    """The one request of each batch and symbol that counts, with its batch's ``run_date``."""
    sound = judged.where(F.col("reason").isNull())
    least = sound.groupBy("batch_id", "symbol").agg(F.min("response_id").alias("response_id"))
    return sound.join(least, ["batch_id", "symbol", "response_id"], "left_semi").join(run_dates(judged), "batch_id")


def detect_changes(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Action per candidate request against the stored state; only the rating date decides.

    'insert' when the symbol is not stored; 'none' when the new date is null;
    'update' when the stored date is null or earlier; else 'none'.
    ``applied`` needs a change and an obtained report file.
    """
    stored = first_per_symbol(state).select("symbol", F.col("rating_date").alias("_stored_date"),
                                            F.lit(True).alias("_known"))
    out = candidates.join(stored, "symbol", "left")
    action = (
        F.when(F.col("_known").isNull(), F.lit("insert"))
        .when(F.col("rating_date").isNull(), F.lit("none"))
        .when(F.col("_stored_date").isNull() | (F.col("_stored_date") < F.col("rating_date")), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    out = out.withColumn("action", action)
    return out.withColumn("applied", (F.col("action") != "none") & F.col("report_file").isNotNull()).drop(
        "_stored_date", "_known"
    )


def run_dates(responses: DataFrame) -> DataFrame:
    """(batch_id, run_date): the date of each batch's earliest request."""
    return responses.groupBy("batch_id").agg(F.to_date(F.min("requested_at")).alias("run_date"))


def upsert(state: DataFrame, changes: DataFrame, run_date_col: str = "run_date", id_base: int = 0) -> DataFrame:
    """Apply applied changes of one batch: insert new symbols, update five fields on known ones.

    An update touches every stored row of the symbol whose rms_ticker equals
    the request's (any rms_ticker when the request has none). New rows get
    state_id = ``id_base`` + response_id, unique because response ids are.
    """
    applied = changes.where(F.col("applied"))
    inserts = applied.where(F.col("action") == "insert").select(
        (F.lit(id_base) + F.col("response_id")).alias("state_id"), "rms_ticker", "symbol", "security_name",
        "isin", "cusip", "sedol", F.col("crosswalk_symbol").alias("ticker"), "figi", *RATING_COLUMNS,
        F.col(run_date_col).alias("inserted_on"), F.lit(None).cast("date").alias("updated_on"),
    )
    updates = applied.where(F.col("action") == "update").select(
        F.col("symbol").alias("_u_symbol"), F.col("rms_ticker").alias("_u_rms"),
        *[F.col(c).alias(f"_u_{c}") for c in RATING_COLUMNS], F.col(run_date_col).alias("_u_date"),
    )
    joined = state.join(updates, state["symbol"] == updates["_u_symbol"], "left")
    hit = F.col("_u_symbol").isNotNull() & (F.col("_u_rms").isNull() | (F.col("rms_ticker") == F.col("_u_rms")))
    hit = F.coalesce(hit, F.lit(False))
    updated = joined.withColumns({
        **{c: F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)) for c in RATING_COLUMNS},
        "updated_on": F.when(hit, F.col("_u_date")).otherwise(F.col("updated_on")),
    }).select(*state.columns)
    return updated.unionByName(inserts, allowMissingColumns=True)


def state_columns(state: DataFrame) -> DataFrame:
    """The stored state reduced to the columns the sync maintains."""
    have = set(state.columns)
    return state.select(*[F.col(c) for c in STATE_COLUMNS if c in have])


def apply_batch(state: DataFrame, responses: DataFrame, batch_id: int, id_base: int) -> tuple[DataFrame, DataFrame]:
    """(new state, detected changes) for one batch against ``state``."""
    batch = responses.where(F.col("batch_id") == batch_id)
    changes = detect_changes(compared_requests(judged_requests(batch)), state)
    return upsert(state_columns(state), changes, "run_date", id_base), changes


def changes_in_order(requests: DataFrame, state: DataFrame) -> DataFrame:
    """``requests`` of several batches with ``action`` and ``applied`` against the state that earlier batches leave.

    Only the date of a symbol's first stored row decides. An applied update moves it when the row's ticker fits the
    request, and never backwards, so before each batch it is the latest of those dates. A symbol without a row gets
    it from its first request that comes with a report.
    """
    first = first_per_symbol(state).select("symbol", F.col("rms_ticker").alias("_ticker"), F.col("rating_date").alias("_date"),
                                           F.lit(True).alias("_stored"))
    symbol = Window.partitionBy("symbol")
    earlier = symbol.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    reported, stored = F.col("report_file").isNotNull(), F.col("_stored").isNotNull()
    rows = requests.join(first, "symbol", "left").withColumn(
        "_insert", F.min(F.when(reported, F.struct("batch_id", "rms_ticker", "rating_date"))).over(symbol))
    since = F.col("batch_id") > F.col("_insert.batch_id")
    known = stored | F.coalesce(since, F.lit(False))
    ticker = F.when(stored, F.col("_ticker")).otherwise(F.col("_insert.rms_ticker"))
    moves = reported & known & (F.col("rms_ticker").isNull() | (F.col("rms_ticker") == ticker))
    rows = rows.withColumn("_moved", F.when(moves, F.col("rating_date"))).withColumn(
        "_before", F.greatest(F.when(stored, F.col("_date")).when(since, F.col("_insert.rating_date")), F.max("_moved").over(earlier)))
    action = (
        F.when(~known, F.lit("insert"))
        .when(F.col("rating_date").isNull(), F.lit("none"))
        .when(F.col("_before").isNull() | (F.col("_before") < F.col("rating_date")), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    return rows.withColumn("action", action).withColumn("applied", (F.col("action") != "none") & reported).select(
        *requests.columns, "action", "applied")


def state_history(before: DataFrame, changes: DataFrame, id_base: int) -> DataFrame:
    """Every row of the state as each batch left it, from ``from_batch`` on and until ``to_batch``, null for rows in force.

    ``before`` are the rows in force when the first of the batches comes, with their ``from_batch``, null for those
    that no batch changed. An update touches every stored row of the symbol with the request's ticker, or all of
    them when it has none. New rows get ``id_base`` plus the id of their response.
    """
    applied = changes.where("applied")
    inserts = applied.where("action = 'insert'").select(
        (F.lit(id_base) + F.col("response_id")).alias("state_id"), "rms_ticker", "symbol", "security_name", "isin", "cusip", "sedol",
        F.col("crosswalk_symbol").alias("ticker"), "figi", *RATING_COLUMNS, F.col("run_date").alias("inserted_on"),
        F.lit(None).cast("date").alias("updated_on"), F.col("batch_id").alias("from_batch"))
    rows = before.select(*STATE_COLUMNS, "from_batch").unionByName(inserts)
    renewed = [*RATING_COLUMNS, "updated_on", "from_batch"]
    updates = applied.where("action = 'update'").select(
        F.col("symbol").alias("_symbol"), F.col("rms_ticker").alias("_ticker"), *RATING_COLUMNS,
        F.col("run_date").alias("updated_on"), F.col("batch_id").alias("from_batch"))
    fits = (F.col("symbol") == F.col("_symbol")) & (F.col("_ticker").isNull() | (F.col("rms_ticker") == F.col("_ticker")))
    updated = rows.drop(*renewed).join(updates, fits).select(*rows.columns)
    following = Window.partitionBy("state_id").orderBy(F.col("from_batch").asc_nulls_first())
    return rows.unionByName(updated).withColumn("to_batch", F.lead("from_batch").over(following))


def state_after(history: DataFrame, batch: int | None = None) -> DataFrame:
    """The state that ``batch`` left, or the current one."""
    if batch is None:
        return history.where(F.col("to_batch").isNull()).select(*STATE_COLUMNS)
    started = F.col("from_batch").isNull() | (F.col("from_batch") <= batch)
    return history.where(started & (F.col("to_batch").isNull() | (F.col("to_batch") > batch))).select(*STATE_COLUMNS)


def sync_ratings(spark: SparkSession, responses: DataFrame, initial_state: DataFrame, root: str,
                 until_batch: int | None = None) -> DataFrame:
    """Apply every batch of ``responses`` that is not in the state yet, and return the current state.

    Under ``root``: ``requests`` (parsed, with the reason where one was skipped), ``changes`` (what each batch
    changed), ``state`` (every row as each batch left it), ``exceptions`` (skipped requests) and ``applied`` (report
    files to keep). The number of jobs doesn't depend on the number of batches.
    """
    given = [r.batch_id for r in responses.select("batch_id").distinct().collect()]
    pending = [b for b in given if b not in applied_batches(spark, root) and (until_batch is None or b <= until_batch)]
    if pending:
        requests = StoredTable(spark, f"{root}/requests")
        have = requests.note.get("batches", [])
        new = [b for b in pending if b not in have]  # a run that was stopped may have kept some already
        if new:
            requests.append(judged_requests(responses.where(F.col("batch_id").isin(new))), {"batches": have + new})
        apply_from(spark, initial_state, root, pending)
    state = StoredTable(spark, f"{root}/state")
    return state_after(state.read()) if state.version else initial_state.select(*STATE_COLUMNS)


def applied_batches(spark: SparkSession, root: str) -> list[int]:
    """The batches that are in the state under ``root``."""
    return StoredTable(spark, f"{root}/state").note.get("batches", [])


def apply_from(spark: SparkSession, initial_state: DataFrame, root: str, pending: list[int]) -> None:
    """Put the stored requests of ``pending`` batches into the state, and those of later batches once more after them."""
    batch, batches = min(pending), sorted({*pending, *applied_batches(spark, root)})
    requests = StoredTable(spark, f"{root}/requests").read().where(F.col("batch_id").isin(batches))
    state, changes = StoredTable(spark, f"{root}/state"), StoredTable(spark, f"{root}/changes")
    id_base = initial_state.agg(F.max("state_id")).first()[0] or 0
    before, closed = state_columns(initial_state).withColumn("from_batch", F.lit(None).cast("long")), None
    if state.version:
        history, started = state.read(), F.col("from_batch").isNull() | (F.col("from_batch") < batch)
        closed = history.where(F.col("to_batch") < batch)
        before = history.where(started & (F.col("to_batch").isNull() | (F.col("to_batch") >= batch)))
    found = stored(changes_in_order(compared_requests(requests.where(F.col("batch_id") >= batch)), before), "rating_changes")

    kept = [c for c in CHANGE_COLUMNS if c in found.columns]
    changed = found.select(*kept)
    changes.replace(changed.unionByName(changes.read().where(F.col("batch_id") < batch)) if changes.version else changed)
    rows = state_history(before, found, id_base)
    state.replace(rows if closed is None else rows.unionByName(closed), {"batches": batches})

    made = changes.read()
    no_report = made.where((F.col("action") != "none") & F.col("report_file").isNull())
    skipped = requests.where(F.col("reason").isNotNull()).select("batch_id", "response_id", "symbol", "reason").unionByName(
        no_report.select("batch_id", "response_id", "symbol", F.lit("no_report_file").alias("reason")))
    StoredTable(spark, f"{root}/exceptions").replace(skipped)
    StoredTable(spark, f"{root}/applied").replace(made.where("applied").select("batch_id", "symbol", "response_id", "report_file"))


def request_list(held: DataFrame, master: DataFrame) -> DataFrame:
    """The held securities (security-list rows) to request ratings for; ``status`` tells why others are not.

    One row per symbol and figi, options left out. Identifiers come from the
    figi's first master row.
    """
    rows = held.where(~norm("asset_type").isin(*holdings.OPTION_TYPES)).groupBy(
        F.lower(F.rtrim("symbol")).alias("symbol"), "figi",
    ).agg(F.min("ticker").alias("rms_ticker"), F.min("crosswalk_symbol").alias("_crosswalk"))
    first = F.struct(F.col("client_security_id").isNull(), "client_security_id")
    details = master.groupBy("figi").agg(
        F.min_by(F.struct("market_status", "isin", "cusip", "sedol"), first).alias("_m"))
    status = F.when(F.col("figi").isNull(), F.lit("no_master")).when(
        F.col("_m.market_status").eqNullSafe("ACTV"), F.lit("request")).otherwise(F.lit("not_active"))
    ident = F.when(F.col("status") == "request", best_identifier("_m.isin", "_m.cusip", "_m.sedol", "_crosswalk"))
    return rows.join(details, "figi", "left").withColumn("status", status).withColumn("_id", ident).select(
        "symbol", "figi", "rms_ticker", F.col("_m.market_status").alias("market_status"), "status",
        F.col("_id.id_type").alias("id_type"), F.col("_id.id_value").alias("id_value"))


def write_request_list(requests: DataFrame, out: str) -> DataFrame:
    """Store the request list, and the exception report when it has rows; returns all rows as stored."""
    spark = requests.sparkSession
    requests.write.mode("overwrite").parquet(f"{out}/judged")
    stored = spark.read.parquet(f"{out}/judged")
    stored.where("status = 'request'").repartition(1).write.mode("overwrite").option("header", True).csv(f"{out}/requests")
    exceptions = stored.where("status <> 'request'")
    if not exceptions.isEmpty():
        exceptions.repartition(1).write.mode("overwrite").option("header", True).csv(f"{out}/exceptions")
    return stored


def rating_profile(positions: DataFrame, responses: DataFrame, state: DataFrame) -> DataFrame:
    """Weight of each rating in every portfolio on every date, by the rating in force on that date.

    In force is the latest by rating date, responses before stored rows.
    Positions are summed per portfolio, date and symbol before they meet the
    ratings; a position delivered twice counts once.
    """
    accepted = parse_responses(responses).where("accepted").join(responses.select("response_id", "symbol"), "response_id")
    known = accepted.select("symbol", "rating_date", "current_rating", F.lit(1).alias("_source"), F.col("response_id").alias("_id")).unionByName(
        state.select("symbol", "rating_date", "current_rating", F.lit(0).alias("_source"), F.col("state_id").alias("_id")))
    periods = known.where(F.col("rating_date").isNotNull()).groupBy(norm("symbol").alias("_sym"), "rating_date").agg(
        F.max_by("current_rating", F.struct("_source", "_id")).alias("_rating")
    ).withColumn("_until", F.lead("rating_date").over(Window.partitionBy("_sym").orderBy("rating_date")))
    held = positions.select("seq", "portfolio", "symbol", "asof_date", "percent_assets").dropDuplicates(["seq"]).groupBy(
        norm("portfolio").alias("portfolio"), "asof_date", norm("symbol").alias("_held"),
    ).agg(F.sum(F.col("percent_assets").cast("decimal(38,6)")).alias("_weight"), F.count(F.lit(1)).alias("_positions"))
    in_force = (F.col("_held") == F.col("_sym")) & (F.col("rating_date") <= F.col("asof_date")) & (
        F.col("_until").isNull() | (F.col("asof_date") < F.col("_until")))
    rating = F.when(F.rtrim("_rating") != "", F.col("_rating")).otherwise(F.lit("unrated"))
    return held.join(periods, in_force, "left").groupBy("portfolio", "asof_date", rating.alias("rating")).agg(
        F.sum("_weight").cast("decimal(38,6)").alias("weight"), F.sum("_positions").alias("positions"))


# ---------------------------------------------------------------------------
# jobs over a folder of landed tables


def request_list_job(spark: SparkSession, folder: str, asof="2024-12-31") -> DataFrame:
    held = holdings.security_list_job(spark, folder, asof=asof)
    return write_request_list(request_list(held, read_table(spark, folder, "security_master")), run_folder(spark, "requests"))


def rating_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_profile(*(read_table(spark, folder, t) for t in ("positions", "rating_responses", "rating_state")))


def rating_request_identifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_identifiers(read_table(spark, folder, "rating_responses"))


def rating_response_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_responses(read_table(spark, folder, "rating_responses", ["response_id", "body"]))


def rating_state_first_per_symbol_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_per_symbol(read_table(spark, folder, "rating_state"))


def rating_change_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    responses = read_table(spark, folder, "rating_responses")
    changes = detect_changes(compared_requests(judged_requests(responses)), read_table(spark, folder, "rating_state"))
    return changes.select("batch_id", "symbol", "response_id", "action", "applied")


def rating_state_upsert_job(spark: SparkSession, folder: str, batch_id: int = 1005) -> DataFrame:
    """One batch applied to the stored state, written as a new version; returns that version."""
    responses = read_table(spark, folder, "rating_responses")
    state = read_table(spark, folder, "rating_state")
    id_base = state.agg(F.max("state_id")).first()[0] or 0
    new_state, _ = apply_batch(state, responses, batch_id, id_base)
    table = StoredTable(spark, run_folder(spark, "rating_state"))
    table.replace(new_state)
    return table.read().select(*STATE_COLUMNS)


def esg_rating_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    return sync_ratings(spark, read_table(spark, folder, "rating_responses"), read_table(spark, folder, "rating_state"),
                        run_folder(spark, "esg_sync"))


# ---------------------------------------------------------------------------
# reference SQL (DuckDB dialect)

RATING_REQUEST_IDENTIFIER_SQL = """
SELECT response_id, symbol,
  CASE WHEN isin IS NOT NULL THEN 'isin' WHEN cusip IS NOT NULL THEN 'cusip' WHEN sedol IS NOT NULL THEN 'sedol'
       ELSE 'ticker' END AS id_type,
  coalesce(isin, cusip, sedol, crosswalk_symbol) AS id_value
FROM rating_responses WHERE coalesce(isin, cusip, sedol, crosswalk_symbol) IS NOT NULL
"""

RATING_STATE_FIRST_PER_SYMBOL_SQL = """
SELECT symbol, min(state_id) AS state_id, arg_min_null(rms_ticker, state_id) AS rms_ticker,
       arg_min_null(rating_date, state_id) AS rating_date, arg_min_null(current_rating, state_id) AS current_rating
FROM rating_state GROUP BY symbol
"""

RATING_RESPONSE_PARSE_SQL = """
WITH p AS (
  SELECT response_id, body,
    CASE WHEN body IS NULL THEN 'no_response'
         WHEN NOT json_valid(body) OR json_type(body, '$.result.issuers') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
         WHEN json_array_length(body, '$.result.issuers') = 0 THEN 'no_issuer'
         WHEN json_array_length(body, '$.result.issuers') > 1 THEN 'multiple_issuers' END AS reject_reason
  FROM rating_responses)
SELECT response_id, reject_reason IS NULL AS accepted, reject_reason,
  CASE WHEN reject_reason IS NULL THEN
    try_strptime(json_extract_string(body, '$.result.issuers[0].IVA_RATING_DATE'), '%Y-%m-%d')::DATE END
    AS rating_date,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(body, '$.result.issuers[0].IVA_COMPANY_RATING') END
    AS current_rating,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(body, '$.result.issuers[0].IVA_PREVIOUS_RATING') END
    AS previous_rating,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(body, '$.result.issuers[0].IVA_RATING_TREND') END
    AS rating_trend,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(body, '$.result.issuers[0].IVA_RATING_ANALYSIS') END
    AS rating_analysis
FROM p
"""

RATING_CHANGE_DETECTION_SQL = (
    "WITH p AS (" + RATING_RESPONSE_PARSE_SQL + "),"
    " c AS (SELECT r.batch_id, r.symbol, min(r.response_id) AS response_id"
    " FROM rating_responses r JOIN p USING (response_id)"
    " WHERE p.accepted AND coalesce(r.isin, r.cusip, r.sedol, r.crosswalk_symbol) IS NOT NULL GROUP BY 1, 2),"
    " s AS (SELECT symbol, arg_min_null(rating_date, state_id) AS stored_date, true AS known"
    " FROM rating_state GROUP BY symbol),"
    " d AS (SELECT c.batch_id, c.symbol, c.response_id, p.rating_date, rr.report_file, s.stored_date, s.known"
    " FROM c JOIN p ON p.response_id = c.response_id JOIN rating_responses rr ON rr.response_id = c.response_id"
    " LEFT JOIN s ON s.symbol = c.symbol)"
    " SELECT batch_id, symbol, response_id, action, action <> 'none' AND report_file IS NOT NULL AS applied FROM ("
    " SELECT *, CASE WHEN known IS NULL THEN 'insert' WHEN rating_date IS NULL THEN 'none'"
    " WHEN stored_date IS NULL OR stored_date < rating_date THEN 'update' ELSE 'none' END AS action FROM d)"
)
