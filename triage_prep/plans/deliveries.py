"""Validate, summarise and rewrite the JSON Lines files of a delivered dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.answers import UNCLASSIFIED, parse_answer_class
from triage_prep.functions.prompts import EVENT_FIELD_COLUMNS, HINT_FIELD_NAMES
from triage_prep.functions.text import count_field_lines, remove_field_lines
from triage_prep.operators.distributions import count_by_value
from triage_prep.plans import sql_fragments as sql
from triage_prep.schemas import EXAMPLE_FIELDS, LABELS, SPLITS
from triage_prep.sinks.files import write_partitioned, write_summary, write_table
from triage_prep.sources.examples import VALID, read_example_lines, read_examples
from triage_prep.workspace import make_unique_path

log = logging.getLogger(__name__)


def read_example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into typed example fields and a validation status."""
    lines = read_example_lines(spark, data_dir)
    return lines.select("example_id", "split", "status", *EXAMPLE_FIELDS)


def check_files(parsed_lines: DataFrame, output: str) -> DataFrame:
    """Write and return per-file validation results, and report splits that have no file."""
    newline_count = F.regexp_count("input", F.lit("\n"))
    is_full_input = F.col("input").startswith("Timestamp: ") & (
        newline_count == len(EVENT_FIELD_COLUMNS) - 1
    )
    checks = parsed_lines.groupBy("split", "file_name").agg(
        F.count("*").alias("lines"),
        F.sum(F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("bytes"),
        F.count_if(F.col("status") == VALID).alias("valid_lines"),
        F.count(parse_answer_class(F.col("output"))).alias("classified_lines"),
        F.count_if(is_full_input).alias("full_inputs"),
    )
    is_ok = F.col("classified_lines") == F.col("lines")
    checks = write_table(checks.withColumn("ok", is_ok), f"{output}/files")

    found_splits = checks.where(F.col("split").isin(*SPLITS)).agg(
        F.collect_set("split").alias("found")
    )
    missing_splits = found_splits.select(
        F.explode(F.array_except(F.lit(list(SPLITS)), "found")).alias("split")
    )
    write_summary(missing_splits, f"{output}/missing_splits", ["split"])
    for row in missing_splits.collect():
        log.warning("the data set has no file for the %s split", row["split"])
    return checks


def verify_dataset_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered file before training, reporting its size and valid line count."""
    lines = read_example_lines(spark, data_dir)
    return check_files(lines, output or make_unique_path(spark, "file-checks"))


def count_by_split_and_class(examples: DataFrame) -> DataFrame:
    """Count examples per split, with one column per output class and one for unclassified."""
    labelled = examples.withColumn(
        "label", parse_answer_class(F.col("output"), default=UNCLASSIFIED)
    )
    return labelled.groupBy("split").agg(
        *count_by_value("label", (*LABELS, UNCLASSIFIED))
    )


def split_label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered examples by split and by the class parsed from their output."""
    return count_by_split_and_class(read_examples(spark, data_dir))


def write_without_hints(examples: DataFrame, output: str) -> DataFrame:
    """Remove hint lines, write the examples partitioned by ``split``, and return the new inputs."""
    input_text = F.col("input")
    rewritten = examples.withColumns(
        {
            "input": remove_field_lines(input_text, HINT_FIELD_NAMES),
            "removed_lines": count_field_lines(input_text, HINT_FIELD_NAMES),
        }
    )
    write_partitioned(
        rewritten.select("split", *EXAMPLE_FIELDS), output, "split", "json"
    )
    return rewritten.select("example_id", "split", "input", "removed_lines")


def drop_label_hints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the splits without the three lines of each input that leak the label."""
    examples = read_examples(spark, data_dir)
    return write_without_hints(
        examples, output or make_unique_path(spark, "hintless-dataset")
    )


EXAMPLE_FILES_SQL = f"""
WITH {sql.EXAMPLES}
SELECT example_id, lines.split,
    CASE WHEN coalesce(trim(line, {sql.WHITESPACE}), '') = '' THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN output IS NULL THEN 'incomplete'
        ELSE 'valid' END AS status,
    instruction, input, output
FROM documents_of_lines AS lines LEFT JOIN examples USING (example_id)
"""

FILE_CHECKS_SQL = f"""
WITH {sql.EXAMPLES}
SELECT split, file_name, count(*) AS lines, sum(coalesce(strlen(line), 0) + 1)::BIGINT AS bytes,
    count(output) AS valid_lines, count(actual) AS classified_lines,
    count(*) FILTER (starts_with(input, 'Timestamp: ') AND len(string_split(input, chr(10))) = 15)
        AS full_inputs,
    count(actual) = count(*) AS ok
FROM example_lines LEFT JOIN examples USING (example_id, split, file_name)
GROUP BY split, file_name
"""

SPLIT_LABEL_MATRIX_SQL = f"""
WITH {sql.EXAMPLES}
SELECT split, count(*) FILTER (actual = 'benign') AS benign,
    count(*) FILTER (actual = 'suspicious') AS suspicious,
    count(*) FILTER (actual = 'malicious') AS malicious,
    count(*) FILTER (actual IS NULL) AS unclassified
FROM examples GROUP BY split
"""

HINTLESS_INPUTS_SQL = f"""
WITH {sql.EXAMPLES}, cut AS (
    SELECT example_id, split, string_split(input, chr(10)) AS lines, list_filter(lines,
        lambda l: NOT regexp_matches(l, '^(Label confidence|Suspicion score|Matched rules): ')
    ) AS kept
    FROM examples
)
SELECT example_id, split, coalesce(array_to_string(kept, chr(10)), '') AS input,
    (len(lines) - len(kept))::INT AS removed_lines
FROM cut
"""
