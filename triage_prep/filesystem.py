"""File operations not provided by DataFrame readers and writers.

These use the Hadoop FileSystem API, so they work on any file system that Spark can write to.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_visible_entries(spark: SparkSession, directory: str) -> list[str]:
    """List the entries in ``directory``, excluding hidden ones that Spark's readers skip."""
    return glob(spark, f"{directory}/[^._]*")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, without glob expansion."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved_paths = [_resolve_path(spark, path) for path in (first, second)]
    outer, inner = sorted(f"{fs.makeQualified(path)}/" for fs, path in resolved_paths)
    return inner.startswith(outer)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a marker file, into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique, hidden staging directory under ``parent`` and delete it on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        remove_temp_folder(spark, staging_dir)


def remove_temp_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory, which the caller must have created during this run."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.delete(hadoop_path, True)


def publish_file(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Move a staged file to its final path in a single rename, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, source_path = _resolve_path(spark, staged_path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, source_path, hadoop.Path(target_path), options)
