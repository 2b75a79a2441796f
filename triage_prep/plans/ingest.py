"""Ingest raw exports: load CSV uploads, report schema drift and conform export schemas."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.plans import sql_fragments as sql
from triage_prep.schemas import EVENT_COLUMNS
from triage_prep.sinks.files import write_table
from triage_prep.sources.events import describe_columns, read_event_files, union_exports
from triage_prep.sources.tables import read_table
from triage_prep.sources.uploads import parse_csv_files, parse_uploads, with_headers
from triage_prep.workspace import make_unique_path

EXPORT_TABLES = ("security_events", "legacy_events")

_QUARANTINE_COLUMNS = ("file_id", "file_name", "record_no", "reason", "rejected")


def ingest_records(
    parsed: DataFrame, raw_dir: str, quarantine_dir: str, key: Column
) -> DataFrame:
    """Write valid CSV records and their ``key`` as raw events; quarantine the rest with a reason.

    Both directories are overwritten, so re-ingesting the same records is idempotent.
    """
    records = parsed.persist()
    try:
        is_valid = F.col("reason").isNull()
        ingested = write_table(
            records.where(is_valid).select(key, *EVENT_COLUMNS), raw_dir
        )
        write_table(
            records.where(~is_valid).select(*_QUARANTINE_COLUMNS), quarantine_dir
        )
        return ingested
    finally:
        records.unpersist()


def ingest_upload_folder(
    spark: SparkSession, root: str, raw_dir: str, quarantine_dir: str
) -> DataFrame:
    """Ingest the ``*.csv`` files under ``root`` into ``raw_dir``, parsing each by its own header.

    Use a separate raw subdirectory for each delivery; the main job reads them recursively.
    """
    return ingest_records(
        parse_csv_files(spark, root), raw_dir, quarantine_dir, F.col("file_id")
    )


def land_export(spark: SparkSession, csv_file: str, raw_root: str) -> DataFrame:
    """Ingest one CSV export of any size into ``raw_root``, which may also contain typed exports.

    ``dataset.csv`` is written to the directory ``landed/dataset.csv``, and its rejected records to
    ``_quarantine/dataset.csv``, which readers of ``raw_root`` skip. Non-numeric IDs become null.
    """
    file_name = csv_file.rpartition("/")[2]
    parsed = parse_csv_files(spark, csv_file, ("event_id", *EVENT_COLUMNS), pattern="*")
    output_dirs = (
        f"{raw_root}/landed/{file_name}",
        f"{raw_root}/_quarantine/{file_name}",
    )
    return ingest_records(parsed, *output_dirs, F.col("event_id").try_cast("bigint"))


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the uploaded CSV exports to raw Parquet events, quarantining invalid input."""
    output = output or make_unique_path(spark, "landed-uploads")
    records = parse_uploads(read_table(spark, data_dir, "upload_files"))
    return ingest_records(
        records, f"{output}/raw", f"{output}/quarantine", F.col("file_id")
    )


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in each CSV upload's header against the event schema."""
    required_columns = F.lit(list(EVENT_COLUMNS))
    return with_headers(read_table(spark, data_dir, "upload_files")).select(
        "file_id",
        F.size("header").alias("column_count"),
        F.sort_array(F.array_except(required_columns, "header")).alias(
            "missing_columns"
        ),
        F.sort_array(F.array_except("header", required_columns)).alias("extra_columns"),
        "loadable",
    )


def event_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the present, missing and extra columns of each raw export, and their completeness."""
    reports = [
        describe_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in EXPORT_TABLES
    ]
    return reduce(DataFrame.unionByName, reports)


def conform_and_union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy exports, conformed to the sixteen event columns as strings."""
    exports = {name: read_table(spark, data_dir, name) for name in EXPORT_TABLES}
    return union_exports(exports, keep=["event_id"])


def daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Count raw events and their non-null stage and confidence values per day received.

    A count of zero indicates that the files for that day are missing the column.
    """
    events = read_event_files(spark, root)

    def count_non_null(name: str) -> Column:
        return F.count(name if name in map(str.lower, events.columns) else F.lit(None))

    return events.groupBy(F.col("received_at").cast("date").alias("received_day")).agg(
        F.count("*").alias("events"),
        count_non_null("lifecycle_stage").alias("with_stage"),
        count_non_null("label_confidence").alias("with_confidence"),
    )


_LEGACY_MISSING_COLUMNS = ("product_name", "label_confidence", "lifecycle_stage")

CONFORMED_EXPORTS_SQL = """
SELECT 'security_events' AS source, event_id, {} FROM security_events
UNION ALL
SELECT 'legacy_events', event_id, {} FROM legacy_events
""".format(
    ", ".join(f'{sql.event_value(name)} AS "{name}"' for name in EVENT_COLUMNS),
    ", ".join(
        "'unknown'" if c in _LEGACY_MISSING_COLUMNS else sql.legacy_value(c)
        for c in EVENT_COLUMNS
    ),
)
