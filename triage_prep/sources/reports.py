"""Read the CSV reports of dataset builds from directories or from a table of downloaded files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep import filesystem
from triage_prep.functions.columns import map_lookup, with_column_evaluated_once
from triage_prep.schemas import LABEL, REPORT_SCHEMAS

SHARD_PATTERN = "part-*.csv"


def read_report(spark: SparkSession, reports_dir: str, report: str) -> DataFrame:
    """Read all shards of a report with its declared schema, raising if there are none."""
    path = f"{reports_dir}/{report}"
    if not filesystem.glob_exists(spark, f"{path}/{SHARD_PATTERN}"):
        raise FileNotFoundError(f"the report {path} has no {SHARD_PATTERN} file")
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in REPORT_SCHEMAS[report].items()
    )
    reader = spark.read.options(
        header=True, mode="FAILFAST", pathGlobFilter=SHARD_PATTERN
    )
    return reader.csv(path, schema)


def read_run_lines(spark: SparkSession, reports_dir: str, run_id: int = 0) -> DataFrame:
    """Read the four reports of one build into the schema returned by ``report_lines``."""
    report_dfs = []
    for report in REPORT_SCHEMAS:
        df = read_report(spark, reports_dir, report)
        report_dfs.append(
            df.withColumnRenamed(df.columns[-1], "value").withColumns(
                {"run_id": F.lit(run_id).cast("bigint"), "report": F.lit(report)}
            )
        )
    lines = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
    return lines.select("run_id", "report", "split", LABEL, "value")


def filter_report_shards(files: DataFrame) -> DataFrame:
    """Filter downloaded files to report shards, excluding markers, checksums and extra copies."""
    is_shard = F.col("file_name").like(SHARD_PATTERN.replace("*", "%"))
    return files.where(is_shard & F.col("report").isin(*REPORT_SCHEMAS))


def report_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after a shard's header into run, report, split, label and value.

    ``value`` is the line's count or length. It is null for a malformed line, whose field count
    doesn't match the report's schema or whose last field isn't 1 to 12 digits.
    """
    body = F.btrim("content", F.lit("\n"))
    lines = (
        filter_report_shards(files)
        .select(
            "run_id",
            "report",
            F.posexplode(F.split(body, "\n")).alias("line_no", "line"),
        )
        .where((F.col("line_no") > 0) & (F.col("line") != ""))
    )
    lines = with_column_evaluated_once(lines, "fields", F.split("line", ","))

    def get_field(name: str):
        positions = {
            r: list(cols).index(name)
            for r, cols in REPORT_SCHEMAS.items()
            if name in cols
        }
        return F.get("fields", map_lookup(F.col("report"), positions)).alias(name)

    expected_field_count = map_lookup(
        F.col("report"), {r: len(columns) for r, columns in REPORT_SCHEMAS.items()}
    )
    raw_value = F.element_at("fields", -1)
    is_valid = (F.size("fields") == expected_field_count) & raw_value.rlike(
        r"\A[0-9]{1,12}\z"
    )
    value = F.when(is_valid, raw_value.try_cast("bigint"))
    return lines.select(
        "run_id", "report", *map(get_field, ("split", LABEL)), value.alias("value")
    )
