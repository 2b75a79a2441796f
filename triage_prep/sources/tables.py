"""Helpers for named Parquet tables in a data directory."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triage_prep.functions.strict_json import NO_SIZE_LIMITS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON Lines file or directory with no line length limit, failing on malformed lines."""
    return spark.read.options(**NO_SIZE_LIMITS).json(path, schema, mode="FAILFAST")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_structs = structs.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_structs))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    A larger scan already uses the whole cluster and isn't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_config_rows(table: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a configuration table, such as a vocabulary, raising if it exceeds ``max_rows``."""
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows} rows; is it the right table?"
        )
    return rows
