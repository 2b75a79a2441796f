"""Parse CSV event exports uploaded by sites, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions import csv_text
from triage_prep.functions.columns import with_column_evaluated_once
from triage_prep.operators.joins import join_lookup, compute_size_bytes
from triage_prep.schemas import ESSENTIAL_COLUMNS, EVENT_COLUMNS, UNKNOWN
from triage_prep.sources.csv_files import read_records
from triage_prep.workspace import checkpoint


def with_headers(uploads: DataFrame) -> DataFrame:
    """Filter to ``*.csv`` uploads and add ``header`` (lowercase column names) and ``loadable``."""
    return _with_parsed_header(uploads.where(F.col("file_name").endswith(".csv")))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per record of a loadable file, and one row per rejected file.

    Accepted records have the sixteen event columns and a null ``reason``. Rejected rows have a
    ``reason`` and their raw text in ``rejected``; ``record_no`` is null for a rejected file.
    """
    files = _resolve_file_layouts(with_headers(uploads), EVENT_COLUMNS)
    raw_records = F.when(
        F.col("file_problem").isNull(), csv_text.split_records(F.col("content"))
    )
    exploded_records = F.posexplode(F.coalesce(raw_records, F.array("content"))).alias(
        "record_no", "record"
    )
    records = (
        files.select("*", exploded_records)
        .where(F.col("file_problem").isNotNull() | (F.col("record_no") > 0))
        .drop("content")
        # One upload can hold most of the records; repartition to avoid skew when parsing fields.
        .repartition("file_id", "record_no")
    )
    return _parse_records(records, EVENT_COLUMNS)


def parse_csv_files(
    spark: SparkSession,
    root: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    pattern: str = "*.csv",
) -> DataFrame:
    """Parse files of any size like ``parse_uploads``, without loading a whole file into memory.

    ``file_id`` is a hash of the file path. For a rejected file, ``rejected`` holds only the header.
    """
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    path = F.col("_metadata.file_path")
    # Without the content column, this reader only lists the files.
    file_listing = spark.read.format("binaryFile").load(root, **options)
    file_names = file_listing.select(
        F.xxhash64(path).alias("file_id"), path.alias("file_name")
    )
    records = read_records(spark, root, **options)
    file_headers = file_names.join(
        records.headers.withColumnRenamed("record", "content"), "file_id", "left"
    )
    files = checkpoint(
        _resolve_file_layouts(_with_parsed_header(file_headers), columns)
    )

    loadable_files = files.where(F.col("file_problem").isNull()).drop("content")
    rejected_files = files.where(F.col("file_problem").isNotNull()).withColumnRenamed(
        "content", "record"
    )
    body = join_lookup(
        records.body,
        loadable_files,
        ["file_id"],
        lookup_bytes=compute_size_bytes(loadable_files),
    )
    return _parse_records(
        body.unionByName(rejected_files, allowMissingColumns=True), columns
    )


def _with_parsed_header(files: DataFrame) -> DataFrame:
    fields = csv_text.split_raw_fields(csv_text.extract_first_record(F.col("content")))
    names = F.transform(fields, lambda field: F.lower(csv_text.unquote(field)))
    files = with_column_evaluated_once(
        files, "header", F.coalesce(names, F.array().cast("array<string>"))
    )
    missing_columns = F.array_except(F.lit(list(ESSENTIAL_COLUMNS)), "header")
    return files.withColumn("loadable", F.size(missing_columns) == 0)


def _resolve_file_layouts(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive ``width``, the ``positions`` of ``columns`` and any ``file_problem`` from each header."""
    file_problem = F.when(F.size("header") == 0, "empty_file").when(
        ~F.col("loadable"), "missing_essential_column"
    )
    positions = [F.array_position("header", name).cast("int") for name in columns]
    return files.select(
        "file_id",
        "file_name",
        "content",
        F.size("header").alias("width"),
        F.array(*positions).alias("positions"),
        file_problem.alias("file_problem"),
    )


def _parse_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_valid_file = F.col("file_problem").isNull()
    fields = F.when(is_valid_file, csv_text.split_raw_fields(F.col("record")))
    field_count_error = F.when(F.size("fields") != F.col("width"), "wrong_field_count")
    validated = with_column_evaluated_once(records, "fields", fields).withColumn(
        "reason", F.coalesce("file_problem", field_count_error)
    )
    # One expression per column would look up each field repeatedly, and together they would make
    # the generated method too large for the JVM to compile.
    values = F.transform(F.transform("positions", _get_field), _parse_field_value)
    return validated.withColumn("values", values).select(
        "file_id",
        "file_name",
        F.when(is_valid_file, F.col("record_no").cast("bigint")).alias("record_no"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("record")).alias("rejected"),
        *[F.get("values", index).alias(name) for index, name in enumerate(columns)],
    )


def _get_field(position: Column) -> Column:
    return F.when(position == 0, UNKNOWN).otherwise(F.get("fields", position - 1))


def _parse_field_value(field: Column) -> Column:
    return F.when(~field.isin("", '""'), csv_text.unquote(field))
