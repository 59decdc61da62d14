"""Loading raw feeds: declared schemas, typed dates, NOT NULL checks, quarantine and archives."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from radlens.functions.dates import is_blank, parse_iso_date
from radlens.functions.modality import normalize_modality
from radlens.operators.typed import type_patients, type_studies, with_study_month
from radlens.plans.sql_fragments import iso_date as _d, modality_group as _group
from radlens.session import job_folder, run_folder, source_name
from radlens.sinks.slices import current_rows, current_slices, replace_slices
from radlens.sources.readers import read_table, read_tables
from radlens.sources.schemas import NOT_NULL, SCHEMAS

INGEST_BATCH = "ingest_batch"


class SchemaViolationError(ValueError):
    """Raised by a strict load when declared NOT NULL columns hold NULLs or dates are invalid."""


def _violation_measures(table: str, date_column: str | None = None) -> list[Column]:
    measures = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NOT_NULL[table]]
    if date_column:
        measures.append(F.count_if(F.col(date_column).isNotNull()
                                   & parse_iso_date(date_column).isNull()).alias(f"invalid_{date_column}"))
    return measures


def _check(df: DataFrame, table: str, date_column: str | None, strict: bool) -> tuple[DataFrame, Observation]:
    """Attach violation counts to ``df`` as an Observation; a strict load computes them now."""
    observation = Observation(f"{table}_violations")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"),
                          *_violation_measures(table, date_column))
    if strict:
        counts = df.agg(*_violation_measures(table, date_column)).first().asDict()
        bad = {k: v for k, v in counts.items() if v}
        if bad:
            raise SchemaViolationError(f"{table}: {bad}")
    return observed, observation


def load_studies_checked(spark: SparkSession, source_dir: str, strict: bool = False):
    """(typed studies, Observation of NULL and invalid-date counts)."""
    raw = read_table(spark, source_dir, "studies")
    checked, observation = _check(raw, "studies", "study_date", strict)
    return type_studies(checked), observation


def write_violations(raw: DataFrame, table: str, date_column: str, path: str) -> None:
    """Write one row per check of ``raw``: table_name, violation (such as null_dob), rows_violating, row_count."""
    measures = _violation_measures(table, date_column)
    counts = raw.agg(F.count(F.lit(1)).alias("row_count"), *measures)
    names = [c for c in counts.columns if c != "row_count"]
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    counts.selectExpr(f"'{table}' as table_name", f"stack({len(names)}, {pairs}) as (violation, rows_violating)", "row_count") \
        .write.parquet(path)


def load_studies(spark: SparkSession, source_dir: str, strict: bool = False, violations_path: str | None = None) -> DataFrame:
    """Typed studies; nothing dropped.

    Counts of NULLs and invalid dates go to a small table of the run at ``violations_path``.
    """
    write_violations(read_table(spark, source_dir, "studies"), "studies", "study_date",
                     violations_path or f"{run_folder(spark, 'load_studies', source_dir)}/violations")
    return load_studies_checked(spark, source_dir, strict)[0].select(
        "study_id", "patient_id", "modality", "study_date", "quality_score", "report_xml")


def load_patients_checked(spark: SparkSession, source_dir: str, strict: bool = False):
    """(typed patients, Observation of NULL and invalid birth-date counts)."""
    raw = read_table(spark, source_dir, "patients")
    checked, observation = _check(raw, "patients", "dob", strict)
    return type_patients(checked), observation


def load_patients(spark: SparkSession, source_dir: str, strict: bool = False, violations_path: str | None = None) -> DataFrame:
    """Typed patient register; nothing dropped, repeated ids kept.

    Counts of NULLs and invalid birth dates go to a small table of the run at ``violations_path``.
    """
    write_violations(read_table(spark, source_dir, "patients"), "patients", "dob",
                     violations_path or f"{run_folder(spark, 'load_patients', source_dir)}/violations")
    return load_patients_checked(spark, source_dir, strict)[0]


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_count, row_count (one scan)."""
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr("row_count", f"stack({len(columns)}, {pairs}) as (column_name, null_count)") \
        .select(F.lit(table).alias("table_name"), "column_name",
                F.col("null_count").cast("long"), F.col("row_count").cast("long"))


def load_typed_tables(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """NULL counts of every declared NOT NULL column of reports, orders, physicians, locations."""
    parts = [_null_counts(read_table(spark, source_dir, t), t, NOT_NULL[t])
             for t in ("reports", "exam_orders", "physicians", "locations")]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    if strict:
        bad = report.where(F.col("null_count") > 0).collect()
        if bad:
            raise SchemaViolationError(", ".join(f"{r.table_name}.{r.column_name}={r.null_count}" for r in bad))
    return report


def null_violation_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and share for every column of the seven tables that declare NOT NULL columns."""
    parts = [_null_counts(read_table(spark, source_dir, t), t, SCHEMAS[t].fieldNames()) for t in NOT_NULL]
    card = parts[0]
    for p in parts[1:]:
        card = card.unionByName(p)
    return card.withColumn("null_fraction", F.try_divide("null_count", "row_count")) \
        .select("table_name", "column_name", "row_count", "null_count", "null_fraction")


def cast_study_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each study's date string, its parsed date and whether it is valid, missing or invalid."""
    studies = read_table(spark, source_dir, "studies").select("study_id", "study_date")
    parsed = parse_iso_date("study_date")
    status = (F.when(is_blank("study_date"), "missing")
              .when(parsed.isNotNull(), "valid").otherwise("invalid"))
    return studies.select("study_id", "study_date", parsed.alias("parsed_date"), status.alias("status"))


# ---------------------------------------------------------------- referential checks

_RELATIONS = [
    ("studies.patient_id", "studies", "patient_id", "patients", "patient_id"),
    ("exam_orders.patient_id", "exam_orders", "patient_id", "patients", "patient_id"),
    ("exam_orders.location_id", "exam_orders", "location_id", "locations", "location_id"),
    ("exam_orders.attending_physician_id", "exam_orders", "attending_physician_id",
     "physicians", "physician_id"),
    ("reports.order_id", "reports", "order_id", "exam_orders", "order_id"),
]


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct keys of each reference that point at nothing.

    Each table is scanned once: a child table emits one (relation, key) row per
    reference it holds, all relations are counted per key in one aggregate
    (map-side combined, so a hot key is one row per partition), and one left
    join against the targets' distinct keys marks the orphans.
    """
    children = {}
    for relation, child, col, _, _ in _RELATIONS:
        children.setdefault(child, []).append((relation, col))
    refs = None
    for child, pairs in children.items():
        table = read_table(spark, source_dir, child)
        tagged = F.explode(F.array(*[F.struct(F.lit(rel).alias("relation"), F.col(col).alias("key"))
                                     for rel, col in pairs])).alias("r")
        rows = table.select(tagged).select("r.relation", "r.key")
        refs = rows if refs is None else refs.unionByName(rows)
    per_key = refs.groupBy("relation", "key").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for relation, _, _, target, target_col in _RELATIONS:
        keys = read_table(spark, source_dir, target).select(
            F.lit(relation).alias("relation"), F.col(target_col).alias("key"))
        targets = keys if targets is None else targets.unionByName(keys)
    hits = targets.where(F.col("key").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    # a relation whose citing table is empty still gives its row
    relations = spark.createDataFrame([(r[0],) for r in _RELATIONS], "relation string")
    none = relations.select("relation", F.lit(None).cast("long").alias("key"), F.lit(0).cast("long").alias("n"))
    marked = per_key.unionByName(none).join(hits, ["relation", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("_hit").isNull()
    report = marked.groupBy("relation").agg(
        F.sum("n").cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"))
    return report.select("relation", "child_rows", "orphan_rows", "orphan_keys", "null_rows")


def orphan_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports whose order number matches no exam order (an anti join on order_id)."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    return reports.join(orders.select("order_id").distinct(), "order_id", "left_anti") \
        .select(*SCHEMAS["reports"].fieldNames())


def modality_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw modality code per source table with its group and row count."""
    studies, orders = read_tables(spark, source_dir, "studies", "exam_orders")
    codes = (studies.select(F.lit("studies").alias("source_table"), F.col("modality").alias("raw_modality"))
             .unionByName(orders.select(F.lit("exam_orders").alias("source_table"),
                                        F.col("modality").alias("raw_modality"))))
    return codes.groupBy("source_table", "raw_modality").agg(F.count(F.lit(1)).alias("row_count")) \
        .select("source_table", "raw_modality", normalize_modality("raw_modality").alias("normalized_modality"),
                "row_count")


# ---------------------------------------------------------------- duplicates

def _arrival_order() -> Column:
    """Position of a row in the feed: file time, file, row within the file."""
    return F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"),
                    F.col("_metadata.row_index"))


def latest_delivery(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the copy delivered last, taken whole.

    ``max_by`` over the arrival position is an ordinary aggregate, combined
    map-side, so re-sent keys never gather in one task.
    """
    cols = df.columns
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), _arrival_order()).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def dedup_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per report_id: its latest delivery (a correction supersedes the original)."""
    return latest_delivery(read_table(spark, source_dir, "reports"), "report_id")


def dedup_studies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per study UID: its latest delivery (a QC re-score supersedes the original)."""
    return latest_delivery(read_table(spark, source_dir, "studies"), "study_id")


def duplicate_patient_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient ids registered more than once, with row, distinct-row and distinct-name counts."""
    patients = read_table(spark, source_dir, "patients")
    per_id = patients.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.struct("patient_id", "name", "dob", "gender")).alias("distinct_rows"),
        F.countDistinct("name").alias("distinct_names"))
    return per_id.where(F.col("row_count") > 1)


# ---------------------------------------------------------------- landing with quarantine

def _batch_name(source_dir: str) -> str:
    return hashlib.sha1(source_name(source_dir).encode()).hexdigest()[:16]


def first_null_reason(columns: list[str]) -> Column:
    """'null <column>' for the first NULL column in declaration order, else NULL."""
    expr = None
    for c in columns:
        cond = F.col(c).isNull()
        label = F.lit(f"null {c}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def land_with_quarantine(df: DataFrame, required: list[str], table_dir: str, quarantine_dir: str,
                         batch: str) -> None:
    """Write clean rows to ``table_dir`` and violating rows with a reason to ``quarantine_dir``.

    Both are tables of replaceable batches (:mod:`radlens.sinks.slices`): landing
    a batch again replaces its rows on both sides, also when none are left on
    one. The clean side's filter is a conjunction of IS NOT NULL tests, pushed
    into the scan.
    """
    clean = df
    for c in required:
        clean = clean.where(F.col(c).isNotNull())
    bad = df.where(F.greatest(*[F.col(c).isNull() for c in required]))
    replace_slices(clean.withColumn(INGEST_BATCH, F.lit(batch)), table_dir, INGEST_BATCH, {batch: None})
    replace_slices(bad.withColumn("reason", first_null_reason(required)).withColumn(INGEST_BATCH, F.lit(batch)),
                   quarantine_dir, INGEST_BATCH, {batch: None})


def _ingest(spark: SparkSession, source_dir: str, table: str, output_dir: str | None,
            batch: str | None) -> DataFrame:
    out = output_dir or job_folder(spark, f"{table}_ingest", source_dir)
    batch = batch or _batch_name(source_dir)
    df = read_table(spark, source_dir, table)
    land_with_quarantine(df, NOT_NULL[table], f"{out}/{table}", f"{out}/quarantine", batch)
    quarantined = StructType([*df.schema.fields, StructField("reason", StringType())])
    return (current_rows(spark, f"{out}/quarantine", quarantined, INGEST_BATCH)
            .where(F.col(INGEST_BATCH) == F.lit(batch)).drop(INGEST_BATCH))


def reports_ingest_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              batch: str | None = None) -> DataFrame:
    """Land reports into a typed table; returns the rows quarantined for NULLs, with a reason."""
    return _ingest(spark, source_dir, "reports", output_dir, batch)


def orders_ingest_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                             batch: str | None = None) -> DataFrame:
    """Land exam orders into a typed table; returns the rows quarantined for NULLs, with a reason."""
    return _ingest(spark, source_dir, "exam_orders", output_dir, batch)


def partitioned_study_archive(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed studies as a table partitioned by ``study_month``; returns the table.

    A run replaces the months of the feed and empties those that left it, so the
    table always holds the feed's rows once.
    """
    out = output_dir or job_folder(spark, "partitioned_study_archive", source_dir)
    typed = with_study_month(type_studies(read_table(spark, source_dir, "studies")))
    months = [r.study_month for r in typed.select("study_month").distinct().collect()]
    # No repartition by month: a month of a large feed would land in one task.
    # Each task writes its own files per month, capped in size.
    replace_slices(typed, out, "study_month", dict.fromkeys([*months, *current_slices(spark, out)]))
    return current_rows(spark, out, _TYPED_STUDIES, "study_month")


_TYPED_STUDIES = StructType([StructField(f.name, DateType() if f.name == "study_date" else f.dataType)
                             for f in SCHEMAS["studies"].fields])


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_STUDIES_SQL = f"""
SELECT study_id, patient_id, modality, {_d('study_date')} AS study_date, quality_score, report_xml FROM studies
"""

LOAD_PATIENTS_SQL = f"SELECT patient_id, name, {_d('dob')} AS dob, gender FROM patients"


def _null_count_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {table}" for c in columns)


LOAD_TYPED_TABLES_SQL = " UNION ALL ".join(
    _null_count_sql(t, NOT_NULL[t]) for t in ("reports", "exam_orders", "physicians", "locations"))

NULL_VIOLATION_SCORECARD_SQL = (
    "SELECT table_name, column_name, row_count, null_count, null_count / row_count AS null_fraction FROM ("
    + " UNION ALL ".join(_null_count_sql(t, SCHEMAS[t].fieldNames()) for t in NOT_NULL) + ")")

CAST_STUDY_DATES_SQL = f"""
SELECT study_id, study_date, {_d('study_date')} AS parsed_date,
       CASE WHEN study_date IS NULL OR regexp_full_match(study_date, '\\s*') THEN 'missing'
            WHEN {_d('study_date')} IS NOT NULL THEN 'valid' ELSE 'invalid' END AS status
FROM studies
"""


def _integrity_sql(relation: str, child: str, col: str, target: str, target_col: str) -> str:
    return f"""
SELECT '{relation}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {target_col} FROM {target}
                                        WHERE {target_col} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (
            SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_rows
FROM {child} c"""


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_integrity_sql(*r) for r in _RELATIONS)

ORPHAN_REPORTS_SQL = """
SELECT * FROM reports r WHERE NOT EXISTS (SELECT 1 FROM exam_orders o WHERE o.order_id = r.order_id)
"""

MODALITY_CODE_AUDIT_SQL = f"""
SELECT source_table, raw_modality, {_group('raw_modality')} AS normalized_modality,
       CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT 'studies' AS source_table, modality AS raw_modality FROM studies
      UNION ALL SELECT 'exam_orders', modality FROM exam_orders)
GROUP BY ALL
"""

DUPLICATE_PATIENT_IDS_SQL = """
SELECT patient_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (patient_id, name, dob, gender)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_names
FROM patients GROUP BY patient_id HAVING count(*) > 1
"""

REPORTS_INGEST_QUARANTINE_SQL = """
SELECT *, CASE WHEN report_id IS NULL THEN 'null report_id' WHEN order_id IS NULL THEN 'null order_id'
               WHEN report_datetime IS NULL THEN 'null report_datetime'
               WHEN critical_finding_flag IS NULL THEN 'null critical_finding_flag'
               WHEN report_text IS NULL THEN 'null report_text' END AS reason
FROM reports
WHERE report_id IS NULL OR order_id IS NULL OR report_datetime IS NULL
   OR critical_finding_flag IS NULL OR report_text IS NULL
"""

ORDERS_INGEST_QUARANTINE_SQL = """
SELECT *, CASE WHEN order_id IS NULL THEN 'null order_id' WHEN patient_id IS NULL THEN 'null patient_id'
               WHEN modality IS NULL THEN 'null modality' WHEN location_id IS NULL THEN 'null location_id'
               WHEN attending_physician_id IS NULL THEN 'null attending_physician_id' END AS reason
FROM exam_orders
WHERE order_id IS NULL OR patient_id IS NULL OR modality IS NULL OR location_id IS NULL
   OR attending_physician_id IS NULL
"""

PARTITIONED_STUDY_ARCHIVE_SQL = f"""
SELECT study_id, patient_id, modality, {_d('study_date')} AS study_date, quality_score, report_xml,
       strftime({_d('study_date')}, '%Y-%m') AS study_month
FROM studies
"""
