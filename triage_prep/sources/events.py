"""Read raw event exports and conform them to the event schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from triage_prep import filesystem
from triage_prep.functions.columns import explode_rows, format_as_string
from triage_prep.functions.times import to_utc_ntz
from triage_prep.schemas import ESSENTIAL_COLUMNS, EVENT_COLUMNS, UNKNOWN
from triage_prep.sources.tables import read_table

_RECURSIVE_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}


class UnusableExport(ValueError):
    """Raised when an export can't produce a valid dataset, for example because it has no labels."""


def read_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all ``*.parquet`` files under ``root``, merging their schemas."""
    return spark.read.parquet(root, mergeSchema=True, **_RECURSIVE_READ_OPTIONS)


def read_exports(spark: SparkSession, root: str) -> list[DataFrame]:
    """Read the ``*.parquet`` files under ``root``, as one DataFrame if their schemas can be merged.

    If column types conflict, as with raw string data next to a typed export, each directory entry
    is read separately and recursively.
    """
    try:
        return [read_event_files(spark, root)]
    except Py4JJavaError as error:
        entries = [
            p
            for p in filesystem.list_visible_entries(spark, root)
            if _has_data(spark, p)
        ]
        if "CANNOT_MERGE_" not in str(error) or not entries:
            raise
    return [export for entry in entries for export in read_exports(spark, entry)]


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and conform the current export, keeping each event's id and arrival time."""
    return conform_schema(
        read_table(spark, data_dir, "security_events"), ("event_id", "received_at")
    )


def require_columns(
    export: DataFrame, names: Sequence[str] = ESSENTIAL_COLUMNS
) -> None:
    """Raise ``UnusableExport`` if any column in ``names`` is missing (case-insensitive)."""
    missing = [name for name in names if name.lower() not in _fields_by_name(export)]
    if missing:
        raise UnusableExport(
            f"the export lacks {', '.join(missing)}; it has {export.columns}"
        )


def conform_schema(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the sixteen event columns, matching names case-insensitively.

    Missing event columns are filled with ``unknown``, while null values stay null. Types are
    preserved, except that timezone-aware timestamps become ``timestamp_ntz`` in UTC.
    """
    require_columns(export, keep)
    fields = _fields_by_name(export)

    def conform_column(name: str):
        field = fields.get(name.lower())
        if field is None:
            return F.lit(UNKNOWN)
        is_tz_aware = isinstance(field.dataType, TimestampType)
        return (
            to_utc_ntz(_quoted_column(field)) if is_tz_aware else _quoted_column(field)
        )

    return export.select(
        *[conform_column(name).alias(name) for name in (*keep, *EVENT_COLUMNS)]
    )


def cast_events_to_text(events: DataFrame) -> DataFrame:
    """Cast every conformed event column to the string representation used in prompts."""
    double_cols = [name for name, dtype in events.dtypes if dtype == "double"]
    casts = {
        c: format_as_string(c) if c in double_cols else F.col(c).cast("string")
        for c in EVENT_COLUMNS
    }
    return events.withColumns(casts)


def union_exports(
    exports: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union exports with different schemas as strings; ``source`` identifies each row's export."""
    dfs = [
        cast_events_to_text(conform_schema(export, keep)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, export in exports.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def describe_columns(export: DataFrame) -> DataFrame:
    """Profile the type and null count of each required or present column in a single scan."""
    fields = _fields_by_name(export)
    positions = {name: position for position, name in enumerate(fields)}
    counts = export.agg(
        F.count("*").alias("total_rows"),
        F.array(*[F.count(_quoted_column(field)) for field in fields.values()]).alias(
            "filled"
        ),
    )

    def describe_column(name: str) -> dict:
        is_present = name in fields
        null_count = (
            F.col("total_rows") - F.col("filled")[positions[name]]
            if is_present
            else F.lit(None)
        )
        data_type = fields[name].dataType.simpleString() if is_present else None
        return {
            "column_name": name,
            "required": name in EVENT_COLUMNS,
            "present": is_present,
            "data_type": F.lit(data_type).cast("string"),
            "total_rows": F.col("total_rows"),
            "null_rows": null_count.cast("bigint"),
        }

    return counts.select(
        explode_rows(map(describe_column, dict.fromkeys([*EVENT_COLUMNS, *fields])))
    )


def _has_data(spark: SparkSession, root: str) -> bool:
    return bool(
        spark.read.format("binaryFile")
        .load(root, **_RECURSIVE_READ_OPTIONS)
        .inputFiles()
    )


def _fields_by_name(export: DataFrame) -> dict[str, StructField]:
    return {field.name.lower(): field for field in export.schema}


def _quoted_column(field: StructField):
    return F.col("`" + field.name.replace("`", "``") + "`")
