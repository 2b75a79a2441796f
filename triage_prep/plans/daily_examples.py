"""A table of instruction examples, partitioned by received date and loaded incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.operators.cleaning import clean, is_usable
from triage_prep.operators.examples import with_example_columns
from triage_prep.schemas import EXAMPLE_FIELDS, EXAMPLE_SCHEMA, LABEL, MESSAGE_LENGTH
from triage_prep.sinks.files import write_table
from triage_prep.sources.events import conform_schema, require_columns

DAY = "received_day"
TABLE_SCHEMA = f"""
    event_id bigint, {LABEL} string, {EXAMPLE_SCHEMA}, {MESSAGE_LENGTH} int, {DAY} date
"""


def load_days(batch: DataFrame, table_dir: str) -> None:
    """Overwrite the partition of every day that has an event in ``batch``.

    A batch must contain complete days. Other partitions are untouched, and the load is idempotent.
    Rows aren't repartitioned by day: each task writes its own rows, so a busy day has many writers.
    """
    require_columns(batch)
    events = conform_schema(batch, ["event_id", "received_at"])
    events = events.withColumn(DAY, F.col("received_at").cast("date"))
    examples = with_example_columns(clean(events)).select(
        "event_id", LABEL, *EXAMPLE_FIELDS, MESSAGE_LENGTH, DAY
    )
    writer = examples.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(DAY).parquet(table_dir)

    # Dynamic overwrite skips days with no usable events, so clear their stale examples explicitly.
    daily_counts = events.groupBy(DAY).agg(F.count_if(is_usable()).alias("usable"))
    for row in daily_counts.where(F.col("usable") == 0).collect():
        write_table(examples.drop(DAY).limit(0), f"{table_dir}/{DAY}={row[DAY]}")


def read_daily_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the examples table; filtering on ``received_day`` prunes partitions."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir)


def daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the example count and total message length per day and label."""
    totals = F.count("*").alias("examples"), F.sum(MESSAGE_LENGTH).alias(
        "message_chars"
    )
    return read_daily_examples(spark, table_dir).groupBy(DAY, LABEL).agg(*totals)
