"""Insulated overhead cable test records: typed ingest, limit checks, pick lists and reports.

Records arrive as 105 text cells in worksheet order. Ingest types them and
quarantines rows that fail; checks attach the specification limits of each
record's cable and customer; reports go out once per project and task.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import compose_key, decimal_number
from tessera.operators.quality import BIGINT, DATE, DOUBLE, TEXT, split_typed
from tessera.operators.relational import (
    assign_ids, dependent_values, distinct_values, lookup_join,
)
from tessera.sources import append_rows, read_table
from tessera.sources.schemas import CABLE_LIMITS, CABLE_TEST_FIELDS
from tessera.sources.workspace import shared_root

BIGINT_FIELDS = {"entry", "samples", "total_reels"}
DATE_FIELDS = {"date_received", "testing_completed", "date_of_manufacture"}
# Text fields among the measurement block (positions 26 to 100).
MEASUREMENT_TEXT_FIELDS = {"shield_cylindrical"}


def _kind(pos: int, name: str) -> str:
    if name in BIGINT_FIELDS:
        return BIGINT
    if name in DATE_FIELDS:
        return DATE
    if name in ("footage", "sampling_rate"):
        return DOUBLE
    if 26 <= pos <= 100 and name not in MEASUREMENT_TEXT_FIELDS:
        return DOUBLE
    return TEXT


FIELD_TYPES = [(name, _kind(i + 1, name)) for i, name in enumerate(CABLE_TEST_FIELDS)]

# Allowed project codes for reports.
ALLOWED_CODES = ["24-117", "24-131", "25-002", "25-019"]

# Worksheet positions (1-based) left out of exported reports.
HIDDEN_POSITIONS = [1, 3, 48, 49, 50, 51, 52, 57, 58, 59, 63, 64, 65, 66, 67, 68, 69, 70, 71,
                    74, 75, 76, 79, 80, 81, 82, 83, 84, 85, 86, 87, 90, 91, 92]
VISIBLE_FIELDS = [f for i, f in enumerate(CABLE_TEST_FIELDS) if i + 1 not in HIDDEN_POSITIONS]


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cable_tests")


def specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cable_specs")


def report_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_log")


def cable_test_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Records whose typed cells all parse, with bigint, double and date columns typed."""
    return split_typed(records(spark, root), FIELD_TYPES)[0]


def cable_test_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records with a typed cell that fails to parse, naming the first failing field."""
    bad = split_typed(records(spark, root), FIELD_TYPES)[1]
    return bad.select("entry", "sample_id", "reject_column", "raw_value")


def _match_key(c: str):
    return F.lower(F.rtrim(F.col(c)))


def attach_limits(recs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach the specification of each record's cable description and customer.

    Adds ``_spec_id`` and ``_spec_<limit>`` columns (NULL when unmatched).

    Keys match ignoring case and trailing spaces. The catalogue is broadcast
    only after its size is checked; a large one is joined with a shuffle.
    """
    lookup = catalogue.select(
        _match_key("cable_description").alias("_desc"), _match_key("customer").alias("_cust"),
        F.col("spec_id").alias("_spec_id"), *[F.col(c).alias(f"_spec_{c}") for c in CABLE_LIMITS])
    keyed = recs.withColumn("_desc", _match_key("cable_description")) \
        .withColumn("_cust", _match_key("customer"))
    return lookup_join(keyed, lookup, ["_desc", "_cust"], "left").drop("_desc", "_cust")


def cable_limit_check(spark: SparkSession, root: str) -> DataFrame:
    """Limits per record and the check of the measured XLPE-plus-tracking minimum."""
    joined = attach_limits(records(spark, root), specs(spark, root))
    measured = decimal_number("xlpe_tracking_min")
    return joined.select(
        "entry", "sample_id", "cable_description", "customer",
        F.col("_spec_id").isNotNull().alias("spec_found"), F.col("_spec_id").alias("spec_id"),
        *[F.col(f"_spec_{c}").alias(f"{c}_limit") for c in CABLE_LIMITS],
        measured.alias("xlpe_tracking_measured"),
        F.coalesce(measured > F.col("_spec_xlpe_tracking_min"), F.lit(False)).alias("xlpe_tracking_pass"))


def report_status(recs: DataFrame, written_ids: DataFrame,
                  allowed: list[str] = ALLOWED_CODES) -> DataFrame:
    """Add report_id and status: missing task, unknown project, exists or written (checked in that order)."""
    ids = written_ids.select(F.col("report_id").alias("_logged")).distinct()
    keyed = recs.withColumn("report_id", compose_key(["project", "overall_task"], "-"))
    flagged = keyed.join(ids, keyed["report_id"] == ids["_logged"], "left")
    task = F.col("overall_task")
    status = (F.when(task.isNull() | (task == ""), F.lit("missing task"))
              .when(~F.col("project").isin(*allowed) | F.col("project").isNull(), F.lit("unknown project"))
              .when(F.col("_logged").isNotNull(), F.lit("exists"))
              .otherwise(F.lit("written")))
    return flagged.withColumn("status", status).drop("_logged")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows while nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def export_reports(spark: SparkSession, recs: DataFrame, log: DataFrame, out_dir: str) -> DataFrame:
    """Write one report folder per new report id and record it in the report log kept under ``out_dir``.

    Returns each record's status, which depends on ``log`` alone. Reports that
    have a folder under ``out_dir`` are never written again, so a second run
    writes nothing new. Folders missing in the log there are added to it, also
    those of a run that was stopped in between. Assumes a single writer.
    """
    reports, own_log = f"{out_dir}/reports", f"{out_dir}/report_log"
    statuses = report_status(recs, log)
    written = _stored(spark, reports, "report_id string").distinct()
    new = statuses.where(F.col("status") == "written").join(written, "report_id", "left_anti")
    # Each report goes to few tasks, so that it has few files.
    new.select("report_id", *VISIBLE_FIELDS).hint("rebalance", "report_id") \
        .write.mode("append").partitionBy("report_id").parquet(reports)
    folders = spark.read.schema("report_id string").parquet(reports).select(
        "report_id", F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("file_name")).distinct()
    logged = _stored(spark, own_log, "report_id string")
    entries = folders.join(logged, "report_id", "left_anti").select(
        "report_id", F.current_timestamp().alias("written_at"), F.lit(None).cast("string").alias("written_by"), "file_name")
    if not entries.isEmpty():
        append_rows(entries, own_log)
    return statuses.select("report_id", "entry", "sample_id", "status")


def export_folder(spark: SparkSession, root: str) -> str:
    """Where the reports on the tables under ``root`` are kept from run to run."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tessera/cable_report_export/{source}"


def cable_report_export(spark: SparkSession, root: str) -> DataFrame:
    """Validate and export reports into the shared workspace, in one folder per folder of tables."""
    return export_reports(spark, records(spark, root), report_log(spark, root), export_folder(spark, root))


def cable_entry_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every record with a record number: staged records (no entry yet) are numbered
    from the next free entry, in sample_id order (then the other cells in sheet order)."""
    recs = records(spark, root)
    staged = recs.where(F.col("entry").isNull())
    order = ["sample_id"] + [f for f in CABLE_TEST_FIELDS if f not in ("entry", "sample_id")]
    numbered = assign_ids(staged, recs, "entry", order)
    kept = recs.where(F.col("entry").isNotNull())
    return kept.select("entry", "sample_id", F.lit(False).alias("staged")).unionByName(
        numbered.select("entry", "sample_id", F.lit(True).alias("staged")))


def pending_reports(spark: SparkSession, root: str) -> DataFrame:
    """Valid report ids not written yet, with their record counts."""
    # Records are counted first, so that only the few different ids meet the log.
    counts = records(spark, root).groupBy("project", "overall_task").agg(F.count(F.lit(1)).alias("n"))
    s = report_status(counts, report_log(spark, root))
    return s.where(F.col("status") == "written").groupBy("report_id").agg(F.sum("n").alias("n_rows"))


def project_pick_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct project codes, as written."""
    return distinct_values(records(spark, root), "project")


def task_pick_list(spark: SparkSession, root: str, project: str = "24-117") -> DataFrame:
    """Distinct overall tasks of one project (exact match)."""
    return dependent_values(records(spark, root), "project", project, "overall_task")


# Records of one project and overall task, as the report form pulls them after both picks.
TASK_RECORDS_QUERY = """
SELECT * FROM {records}
WHERE project = :project AND overall_task = :task
"""


def cable_task_records(spark: SparkSession, root: str, project: str = "24-117",
                       task: str = "T1") -> DataFrame:
    """All records of one project and overall task (exact match), by a parameterised query.

    The values are bound as query parameters, never pasted into the text.
    """
    return spark.sql(TASK_RECORDS_QUERY, args={"project": project, "task": task},
                     records=records(spark, root))


def next_entry_id(spark: SparkSession, root: str) -> DataFrame:
    """Largest record number plus one; NULL when no record is numbered."""
    return records(spark, root).agg((F.max("entry") + 1).alias("next_entry"))


def cable_record_count(spark: SparkSession, root: str) -> DataFrame:
    """Records, staged (unnumbered) records and whether the table is empty."""
    n = F.count(F.lit(1))
    return records(spark, root).agg(
        n.alias("n_rows"), F.count(F.when(F.col("entry").isNull(), 1)).alias("n_staged"),
        (n == 0).alias("is_empty"))


_ALLOWED_SQL = ", ".join(f"'{p}'" for p in ALLOWED_CODES)

PENDING_REPORTS_SQL = f"""
SELECT COALESCE(project, '') || '-' || COALESCE(overall_task, '') AS report_id, count(*) AS n_rows
FROM cable_tests
WHERE overall_task IS NOT NULL AND overall_task <> '' AND project IN ({_ALLOWED_SQL})
  AND COALESCE(project, '') || '-' || COALESCE(overall_task, '') NOT IN (SELECT report_id FROM report_log)
GROUP BY 1
"""

PROJECT_PICK_LIST_SQL = "SELECT DISTINCT project FROM cable_tests"
TASK_PICK_LIST_SQL = "SELECT DISTINCT overall_task FROM cable_tests WHERE project = '24-117'"
NEXT_ENTRY_ID_SQL = "SELECT max(entry) + 1 AS next_entry FROM cable_tests"
CABLE_RECORD_COUNT_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE entry IS NULL) AS n_staged, count(*) = 0 AS is_empty
FROM cable_tests
"""

CABLE_LIMIT_CHECK_SQL = f"""
SELECT t.entry, t.sample_id, t.cable_description, t.customer, s.spec_id IS NOT NULL AS spec_found, s.spec_id,
       {", ".join(f"s.{c} AS {c}_limit" for c in CABLE_LIMITS)},
       CASE WHEN regexp_full_match(trim(t.xlpe_tracking_min), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN CAST(trim(t.xlpe_tracking_min) AS DOUBLE) END AS xlpe_tracking_measured,
       COALESCE(CASE WHEN regexp_full_match(trim(t.xlpe_tracking_min), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN CAST(trim(t.xlpe_tracking_min) AS DOUBLE) END > s.xlpe_tracking_min, false) AS xlpe_tracking_pass
FROM cable_tests t LEFT JOIN cable_specs s
  ON lower(rtrim(t.cable_description)) = lower(rtrim(s.cable_description))
 AND lower(rtrim(t.customer)) = lower(rtrim(s.customer))
"""



def _fails_sql(name: str, kind: str) -> str:
    t = f"trim(CAST({name} AS VARCHAR))"
    if kind == BIGINT:
        ok = f"regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL"
    elif kind == DOUBLE:
        ok = f"regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    else:
        ok = (f"regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
              f"AND try_strptime({t}, '%m/%d/%Y') IS NOT NULL")
    return f"{name} IS NOT NULL AND {t} <> '' AND NOT ({ok})"


CABLE_TEST_REJECTS_SQL = (
    "SELECT * FROM (SELECT entry, sample_id, CASE "
    + " ".join(f"WHEN {_fails_sql(n, k)} THEN '{n}'" for n, k in FIELD_TYPES if k != TEXT)
    + " END AS reject_column, CASE "
    + " ".join(f"WHEN {_fails_sql(n, k)} THEN CAST({n} AS VARCHAR)" for n, k in FIELD_TYPES if k != TEXT)
    + " END AS raw_value FROM cable_tests) WHERE reject_column IS NOT NULL")



def _typed_sql(name: str, kind: str) -> str:
    t = f"NULLIF(trim(CAST({name} AS VARCHAR)), '')"
    if kind == BIGINT:
        return f"TRY_CAST({t} AS BIGINT) AS {name}"
    if kind == DOUBLE:
        return f"TRY_CAST({t} AS DOUBLE) AS {name}"
    if kind == DATE:
        return f"CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) AS {name}"
    return name


CABLE_TEST_INGEST_SQL = (
    "SELECT " + ", ".join(_typed_sql(n, k) for n, k in FIELD_TYPES) + " FROM cable_tests WHERE NOT ("
    + " OR ".join(f"COALESCE({_fails_sql(n, k)}, false)" for n, k in FIELD_TYPES if k != TEXT) + ")")


CABLE_ENTRY_NUMBERS_SQL = (
    "SELECT entry, sample_id, false AS staged FROM cable_tests WHERE entry IS NOT NULL\nUNION ALL\n"
    "SELECT (SELECT COALESCE(max(entry), 0) FROM cable_tests) + row_number() OVER (ORDER BY "
    + ", ".join(f"{f} NULLS FIRST" for f in ["sample_id"] + [f for f in CABLE_TEST_FIELDS
                                                          if f not in ("entry", "sample_id")])
    + ") AS entry, sample_id, true AS staged FROM cable_tests WHERE entry IS NULL")


CABLE_REPORT_EXPORT_SQL = f"""
SELECT report_id, entry, sample_id,
       CASE WHEN overall_task IS NULL OR overall_task = '' THEN 'missing task'
            WHEN project IS NULL OR project NOT IN ({_ALLOWED_SQL}) THEN 'unknown project'
            WHEN report_id IN (SELECT report_id FROM report_log) THEN 'exists'
            ELSE 'written' END AS status
FROM (SELECT *, COALESCE(project, '') || '-' || COALESCE(overall_task, '') AS report_id FROM cable_tests)
"""


CABLE_TASK_RECORDS_SQL = "SELECT * FROM cable_tests WHERE project = '24-117' AND overall_task = 'T1'"


# Cells that hold a limit under another name than ``<limit>_limit``.
LIMIT_CELLS = {
    "shield_min": "conductor_shield_thickness_min_limit",
    "covering_min": "covering_thickness_min_limit",
    "xlpe_min": "xlpe_thickness_min_limit",
    "tracking_min": "tracking_thickness_min_limit",
    "tracking_elong_ums": "tracking_layer_elongation_ums_limit",
    "tracking_elong_dnms": "tracking_layer_elongation_dnms_limit",
    "xlpe_elong_ums": "xlpe_layer_elongation_ums_limit",
    "xlpe_elong_dnms": "xlpe_layer_elongation_dnms_limit",
}


def cable_limit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Limits typed into test records that are missing, unreadable or differ from the catalogue.

    If the catalogue has several specifications for a cable and customer, the first one counts.
    """
    catalogue = specs(spark, root)
    first = catalogue.groupBy(_match_key("cable_description"), _match_key("customer")) \
        .agg(F.min_by(F.struct(*catalogue.columns), "spec_id").alias("spec")).select("spec.*")
    cells = F.array(*[F.struct(F.lit(cell).alias("limit_column"), F.col(cell).alias("typed_value"),
                               F.col(f"_spec_{limit}").alias("spec_value"))
                      for limit in CABLE_LIMITS for cell in [LIMIT_CELLS.get(limit, f"{limit}_limit")]])
    typed = decimal_number("typed_value")
    problem = (F.when(F.coalesce(F.trim("typed_value"), F.lit("")) == "", "missing")
               .when(typed.isNull(), "unreadable").when(typed != F.col("spec_value"), "differs"))
    return attach_limits(records(spark, root), first) \
        .select("entry", "sample_id", F.col("_spec_id").alias("spec_id"), F.inline(cells)) \
        .where(F.col("spec_value").isNotNull()).withColumn("problem", problem).where(F.col("problem").isNotNull())


CABLE_LIMIT_AUDIT_SQL = """
WITH first AS (SELECT * FROM cable_specs QUALIFY row_number() OVER (
  PARTITION BY lower(rtrim(cable_description)), lower(rtrim(customer)) ORDER BY spec_id) = 1),
held AS (""" + "\nUNION ALL\n".join(
    f"SELECT t.entry, t.sample_id, s.spec_id, '{cell}' AS limit_column, t.{cell} AS typed_value, s.{limit} AS spec_value "
    "FROM cable_tests t JOIN first s ON lower(rtrim(t.cable_description)) = lower(rtrim(s.cable_description)) "
    f"AND lower(rtrim(t.customer)) = lower(rtrim(s.customer)) WHERE s.{limit} IS NOT NULL"
    for limit in CABLE_LIMITS for cell in [LIMIT_CELLS.get(limit, f"{limit}_limit")]) + """),
judged AS (SELECT *, CASE
  WHEN COALESCE(trim(typed_value), '') = '' THEN 'missing'
  WHEN NOT regexp_full_match(trim(typed_value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'unreadable'
  WHEN TRY_CAST(trim(typed_value) AS DOUBLE) <> spec_value THEN 'differs' END AS problem FROM held)
SELECT * FROM judged WHERE problem IS NOT NULL
"""


# Measured columns that must stay above a limit of the catalogue, and those that may not exceed one.
ABOVE_LIMIT = [
    ("conductor_od_min", "conductor_od_min"), ("overall_od_min", "overall_od_min"),
    ("xlpe_tracking_min", "xlpe_tracking_min"), ("conductor_shield_thickness_min", "shield_min"),
    ("xlpe_min_thickness", "xlpe_min"), ("tracking_cover_min_thickness", "tracking_min"),
    ("check_with_layers_min", "covering_min"),
]
UP_TO_LIMIT = [("conductor_od_max", "conductor_od_max"), ("overall_od_max", "overall_od_max")] + [
    (f"{layer}_layer_elongation_pct_{sample}", f"{layer}_elong_{kind}")
    for layer in ("tracking", "xlpe") for sample in "abc" for kind in ("ums", "dnms")]


def cable_out_of_spec(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement that breaks its cable's specification, with the limit it breaks.

    A value at a minimum breaks it, a value at a maximum doesn't. Cells that are
    no number and limits that aren't set break nothing. Of several specifications
    for a cable and customer the lowest spec_id holds.
    """
    catalogue = specs(spark, root)
    holding = catalogue.groupBy(_match_key("cable_description"), _match_key("customer")) \
        .agg(F.min_by(F.struct(*catalogue.columns), "spec_id").alias("spec")).select("spec.*")
    checks = F.array(*[
        F.struct(F.lit(measured).alias("measurement"), F.col(measured).alias("cell"), F.lit(limit).alias("limit_name"),
                 F.col(f"_spec_{limit}").alias("limit_value"), F.lit(rules is ABOVE_LIMIT).alias("is_minimum"))
        for rules in (ABOVE_LIMIT, UP_TO_LIMIT) for measured, limit in rules])
    checked = attach_limits(records(spark, root), holding).where("_spec_id is not null") \
        .select("entry", "sample_id", "manufacturer", F.col("_spec_id").alias("spec_id"), F.inline(checks)) \
        .withColumn("value", decimal_number("cell"))
    return checked.where("if(is_minimum, value <= limit_value, value > limit_value)").select(
        "entry", "sample_id", "manufacturer", "spec_id", "measurement", "value", "limit_name", "limit_value")


CABLE_OUT_OF_SPEC_SQL = """
WITH spec AS (SELECT *, lower(rtrim(cable_description, ' ')) AS d, lower(rtrim(customer, ' ')) AS c FROM cable_specs
              QUALIFY row_number() OVER (PARTITION BY d, c ORDER BY spec_id) = 1)
""" + "\nUNION ALL\n".join(f"""
SELECT entry, sample_id, manufacturer, spec_id, '{measured}' AS measurement, TRY_CAST(trim(t.{measured}) AS DOUBLE) AS value,
       '{limit}' AS limit_name, s.{limit} AS limit_value
FROM cable_tests t JOIN spec s ON lower(rtrim(t.cable_description, ' ')) = d AND lower(rtrim(t.customer, ' ')) = c
WHERE regexp_full_match(trim(t.{measured}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND value {'<=' if rules is ABOVE_LIMIT else '>'} limit_value
""" for rules in (ABOVE_LIMIT, UP_TO_LIMIT) for measured, limit in rules)
