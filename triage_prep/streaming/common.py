"""Sources, deduplication and triggers shared by the streaming jobs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Gzip files aren't splittable, so a large batch is written to files of at most this many lines.
LINES_PER_FILE = 100_000


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ``*.parquet`` files that arrive in ``source_dir`` and its subdirectories."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(
        source_dir, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )


def deduplicate_stream(
    stream: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key``. Rows with the same key must be identical.

    Keys stay in state indefinitely unless ``state_ttl`` (such as ``"30 days"``) bounds how long
    after the first delivery a duplicate can arrive. The TTL uses processing time rather than event
    time, so state eviction never drops a late row.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would be
    shuffled to a single task. Each task therefore pre-deduplicates its own rows, which is stateless.
    Only the keys leave the JVM for that step.
    """

    # A nested function is serialized with the tasks, so executors don't need the package installed.
    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[pc.index_in(pc.unique(keys), keys).to_numpy()] = True
        return pa.array(is_first)

    prefiltered = stream.where(is_first_in_batch.asNondeterministic()(key))
    if not state_ttl:
        return prefiltered.dropDuplicates([key])
    watermarked = prefiltered.withColumn(
        "read_at", F.current_timestamp()
    ).withWatermark("read_at", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark([key]).drop("read_at")


def start_json_sink(
    stream: DataFrame, job_dir: str, name: str, every: str | None
) -> StreamingQuery:
    """Start appending JSON lines to ``job_dir/name``. Spark's readers see each row exactly once.

    The files are gzipped because rendered lines are highly repetitive. Existing uncompressed files
    in the directory remain readable alongside them.
    """
    return _build_stream_writer(stream, job_dir, every).start(
        f"{job_dir}/{name}",
        format="json",
        compression="gzip",
        maxRecordsPerFile=LINES_PER_FILE,
    )


def start_foreach_batch(
    stream: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start calling ``process_batch(batch, batch_id, job_dir)``, which must be idempotent."""
    writer = _build_stream_writer(stream, job_dir, every)
    return writer.foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, job_dir)
    ).start()


def _build_stream_writer(
    stream: DataFrame, job_dir: str, every: str | None
) -> DataStreamWriter:
    """Build a writer that triggers ``every`` interval or, if unset, processes available data and stops."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    ).trigger(**trigger)
