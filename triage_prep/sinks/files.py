"""Write JSON Lines, CSV reports and Parquet tables. Every write overwrites existing output."""

import hashlib
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from triage_prep import filesystem
from triage_prep.sources.tables import read_json_lines

MAX_CONCURRENT_ACTIONS = 8

# Matching partition values are safe folder names on any filesystem, even after Spark escapes them.
# Other values are replaced by their SHA-256 hash, and a sidecar file maps hashes back to values.
_SAFE_NAME_PATTERN = r"\A[ -~]{1,64}\z"
FOLDER_NAMES_FILE = "_folder_names.json"

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write a folder of JSON Lines files."""
    _overwrite_writer(rows).json(path)


def write_partitioned(
    rows: DataFrame, path: str, column: str, file_format: str
) -> None:
    """Write ``rows`` in ``json`` or ``text`` format, partitioned by ``column``."""
    value, observation = F.col(column), Observation()
    is_safe = value.rlike(_SAFE_NAME_PATTERN)
    # Collects at most one value per partition, and the commit lists all partitions anyway.
    observed_df = rows.observe(
        observation, F.collect_set(F.when(~is_safe, value)).alias("values")
    )
    encoded_df = observed_df.withColumn(
        column, F.when(is_safe, value).otherwise(F.sha2(value, 256))
    )
    _overwrite_writer(encoded_df).partitionBy(column).format(file_format).save(path)
    value_by_hash = {
        hashlib.sha256(text.encode()).hexdigest(): text
        for text in observation.get["values"]
    }
    content = json.dumps(value_by_hash, sort_keys=True).encode()
    filesystem.write_bytes(rows.sparkSession, f"{path}/{FOLDER_NAMES_FILE}", content)


def read_partitioned_json(
    spark: SparkSession, path: str, column: str, schema: str
) -> DataFrame:
    """Read JSON written by ``write_partitioned``, restoring the original values of ``column``."""
    value_by_hash = json.loads(
        filesystem.read_bytes(spark, f"{path}/{FOLDER_NAMES_FILE}")
    )
    return read_json_lines(spark, path, f"{schema}, {column} string").replace(
        value_by_hash, subset=column
    )


def write_json_file(rows: DataFrame, folder: str, name: str, order_by: str) -> None:
    """Sort a small DataFrame by ``order_by``, drop that column and write one file, ``folder/name``."""
    spark = rows.sparkSession
    with filesystem.staging_folder(spark, folder) as staging_dir:
        sorted_df = rows.repartition(1).sortWithinPartitions(order_by).drop(order_by)
        sorted_df.write.json(f"{staging_dir}/lines", compression="none")
        (part_file,) = filesystem.glob(spark, f"{staging_dir}/lines/part-*")
        filesystem.publish_file(spark, part_file, f"{folder}/{name}")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV shards, each with a header."""
    _overwrite_writer(rows).options(**_CSV_OPTIONS).csv(path)


def write_summary(rows: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a small aggregate, such as one row per label, as a single sorted CSV shard."""
    write_csv(rows.coalesce(1).sortWithinPartitions(*order_by), path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back so downstream steps don't recompute them."""
    _overwrite_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Wait for all actions, then return their results in submission order or raise the first
    exception in that order.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
