"""Read and parse instruction examples in JSON Lines format."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep import filesystem
from triage_prep.functions import strict_json
from triage_prep.functions.answers import parse_answer_class
from triage_prep.functions.columns import with_column_evaluated_once
from triage_prep.functions.text import strip
from triage_prep.operators.tickets import COPY_NO, count_copies, expand_copies
from triage_prep.schemas import EXAMPLE_FIELDS, SPLITS
from triage_prep.sources.tables import read_table
from triage_prep.workspace import checkpoint

VALID = "valid"


def read_line_files(spark: SparkSession, **paths: str) -> DataFrame:
    """Read a JSON Lines file or directory per split into ``split``, ``file_name`` and ``line``."""
    split_dfs = [
        spark.read.text(path, lineSep="\n").select(
            F.lit(split).alias("split"),
            "_metadata.file_name",
            F.col("value").alias("line"),
        )
        for split, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def split_folder(spark: SparkSession, dataset_dir: str, split: str) -> str:
    """Return a split's directory, such as ``train``, or ``split=train`` after a partitioned write."""
    partition_dir = f"{dataset_dir}/split={split}"
    plain_dir = f"{dataset_dir}/{split}"
    is_partitioned = filesystem.exists(spark, partition_dir) and not filesystem.exists(
        spark, plain_dir
    )
    return partition_dir if is_partitioned else plain_dir


def read_split_folders(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the lines of a dataset's train, validation and test directories, skipping missing ones."""
    split_dirs = {split: split_folder(spark, dataset_dir, split) for split in SPLITS}
    existing_dirs = {
        split: path
        for split, path in split_dirs.items()
        if filesystem.exists(spark, path)
    }
    if not existing_dirs:
        raise FileNotFoundError(
            f"{dataset_dir} has no train, validation or test folder"
        )
    return read_line_files(spark, **existing_dirs)


def with_example_ids(lines: DataFrame) -> DataFrame:
    """Add a deterministic ``example_id`` that doesn't depend on partitioning or read order.

    The id is a 64-bit hash of the line, its file and its index among duplicate lines in that file.
    """
    example_id = F.xxhash64(*lines.columns, COPY_NO)
    numbered = expand_copies(checkpoint(count_copies(lines)))
    return numbered.select(example_id.alias("example_id"), *lines.columns)


def read_lines(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the stored, unparsed lines of the given splits (all by default)."""
    lines = read_table(spark, data_dir, "example_lines")
    return lines.where(F.col("split").isin(*splits)) if splits else lines


def read_example_lines(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the stored lines of the given splits (all by default) and apply ``parse_lines``."""
    return parse_lines(read_lines(spark, data_dir, *splits))


def read_examples(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the valid stored examples of the given splits (all by default)."""
    return examples_in(read_lines(spark, data_dir, *splits))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each ``line``'s ``status`` and, for valid lines, its three decoded fields.

    A line is ``blank``, ``malformed`` (not a single JSON object), ``incomplete`` (a field is
    missing or not a string) or ``valid``.
    """
    record_schema = ", ".join(f"{name} variant" for name in EXAMPLE_FIELDS)
    parsed = strict_json.with_json_object(lines, "record", F.col("line"), record_schema)
    record = F.col("record")
    has_instruction, has_input, has_output = (
        strict_json.is_string(record[name]) for name in EXAMPLE_FIELDS
    )
    status = (
        F.when(has_instruction & has_input & has_output, VALID)
        .when(record.isNotNull(), "incomplete")
        .when(strip(F.col("line")) != "", "malformed")
        .otherwise("blank")
    )
    fields = [
        F.when(F.col("status") == VALID, record[name].cast("string")).alias(name)
        for name in EXAMPLE_FIELDS
    ]
    return with_column_evaluated_once(parsed, "status", status).select(
        *lines.columns, "status", *fields
    )


def examples_in(lines: DataFrame) -> DataFrame:
    """Parse raw lines and return the valid examples, replacing ``line`` with their three fields."""
    return parse_lines(lines).where(F.col("status") == VALID).drop("line", "status")


def filter_labelled_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples whose output contains a class label, and add that label as ``actual``."""
    labelled = with_column_evaluated_once(
        examples, "actual", parse_answer_class(F.col("output"))
    )
    return labelled.where(F.col("actual").isNotNull())
