"""A merge-on-read Parquet table that supports upserts and deletes by key.

To avoid a full table rewrite, each update writes only its changed rows to a versioned folder, and
readers take the latest row per key. Once several folders each cover the same number of updates,
they are compacted into one that is range-partitioned by key. After n updates, a reader therefore
merges about log n folders and each row has been written about log n times.

A folder is committed once Spark writes its ``_SUCCESS`` marker, so interrupted writes are invisible
to readers. A writer deletes its own folders one update after they are superseded. Folders from
earlier runs are left to the storage retention policy; ``superseded`` lists them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from triage_prep import filesystem
from triage_prep.functions.times import epoch_micros
from triage_prep.operators.joins import join_lookup, size_in_bytes
from triage_prep.sources.tables import create_local_df

# A folder holds one update's delta, the compacted changes since a version, or a full snapshot.
_COMMITTED_FOLDER_PATTERN = re.compile(
    r".*/((\d+)-(?:changes|since-(\d+)|(snapshot)))/_SUCCESS"
)

_DELETED = "_deleted"

# Folders created by this process. It never deletes any others.
_own_folders: set[str] = set()


class _Folder(NamedTuple):
    first: int
    last: int
    path: str

    @property
    def updates(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with primary key ``keys``. Supports only one writer at a time.

    Readers can pass ``before`` to read the table as it was before the latest update. An update
    that reads ``before`` a version and then writes that version is idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merge_every: int = 8

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max((folder.last + 1 for folder in self._folders()), default=0)

    def upsert(
        self, df: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, delete the keys in ``deleted``, and return the upserted rows as stored.

        Keys must be unique across both inputs combined.
        """
        changes_df = df.to(self._fields).withColumn(
            _DELETED, F.lit(None).cast("boolean")
        )
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_path = self._write(changes_df, f"{version:010d}-changes")
        self._merge_due(version)
        self._expire(version)
        return self._without_deleted(
            self._history([_Folder(version, version, changes_path)])
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with a full snapshot of ``df``."""
        self._write(df.to(self._fields), f"{version:010d}-snapshot")
        self._expire(version)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        folders = _select_active_folders(self._folders(before))
        if not folders:
            return self._no_rows()
        history_df = self._history(folders)
        return self._without_deleted(
            self._newest(history_df) if len(folders) > 1 else history_df
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a prefix of the key.

        ``keys_df`` is read three times, so it should be materialized. Its first column, a number or
        timestamp, is pushed down as a few narrow range predicates to enable Parquet data skipping.
        """
        folders = _select_active_folders(self._folders(before))
        if not folders:
            return self._no_rows()
        keys_df = keys_df.distinct()
        range_filter, size_bytes = _build_range_filter_and_size(keys_df)
        history_df = self._history(folders).where(range_filter)
        matched_df = join_lookup(
            history_df, keys_df, keys_df.columns, lookup_bytes=size_bytes
        )
        return self._without_deleted(self._newest(matched_df))

    def superseded(self) -> list[str]:
        """List the folders no longer needed to read the table or retry its latest update."""
        return self._superseded_before(self.next_version() - 1)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folders(self, before: int | None = None) -> list[_Folder]:
        markers = filesystem.glob(self.spark, f"{self.path}/*/_SUCCESS")
        parsed_names = [
            match.groups()
            for match in map(_COMMITTED_FOLDER_PATTERN.fullmatch, markers)
            if match
        ]
        return [
            _Folder(
                0 if is_snapshot else int(since or last),
                int(last),
                f"{self.path}/{name}",
            )
            for name, last, since, is_snapshot in parsed_names
            if before is None or int(last) < before
        ]

    def _superseded_before(self, version: int) -> list[str]:
        folders = self._folders(version)
        return sorted(
            folder.path
            for folder in set(folders) - set(_select_active_folders(folders))
        )

    def _merge_due(self, version: int) -> None:
        folders = _select_active_folders(self._folders(version + 1))
        for index, oldest in enumerate(folders):
            if version + 1 - oldest.first >= self.merge_every * oldest.updates:
                partitioned_df = self._history(folders[index:]).repartitionByRange(
                    *self.keys
                )
                latest_df = self._newest(partitioned_df).drop("_version")
                # Tombstones are only needed while an older folder may still contain the key.
                compacted_df = latest_df if index else self._without_deleted(latest_df)
                self._write(compacted_df, f"{version:010d}-since-{oldest.first:010d}")
                return

    def _expire(self, version: int) -> None:
        for folder in _own_folders.intersection(self._superseded_before(version)):
            filesystem.remove_temp_folder(self.spark, folder)
            _own_folders.discard(folder)

    def _write(self, df: DataFrame, name: str) -> str:
        folder = f"{self.path}/{name}"
        sorted_df = df.sortWithinPartitions(*self.keys)
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(folder)
        _own_folders.add(folder)
        return folder

    def _no_rows(self) -> DataFrame:
        # limit(0) lets the optimizer eliminate joins with the empty table.
        return create_local_df(self.spark, [], self.schema).limit(0)

    def _history(self, folders: Sequence[_Folder]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {_DELETED} boolean")
        folder_dfs = [
            reader.parquet(f.path).withColumn("_version", F.lit(f.last))
            for f in folders
        ]
        return reduce(DataFrame.unionByName, folder_dfs)

    def _newest(self, history_df: DataFrame) -> DataFrame:
        # A key has at most one row per active folder, so the window partitions are small.
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return history_df.withColumn("_age", row_number).where("_age = 1").drop("_age")

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.where(F.col(_DELETED).isNull()).select(*self._fields.names)


def _select_active_folders(folders: Sequence[_Folder]) -> list[_Folder]:
    """Return the minimal set of folders covering all updates, oldest first."""
    active: list[_Folder] = []
    for folder in sorted(folders, key=lambda folder: (-folder.last, folder.first)):
        if not active or folder.last < active[-1].first:
            active.append(folder)
    return active[::-1]


def _build_range_filter_and_size(keys_df: DataFrame) -> tuple[Column, int]:
    """Return a range filter covering the first column's values, and the size of all rows in bytes.

    Values are bucketed by the sign and order of magnitude of their distance from the median. This
    yields at most 65 ranges and prevents an outlier from widening the range of the other keys.
    """
    field = keys_df.schema[0]
    key = F.col(field.name)
    numeric_key = (
        epoch_micros(key) if field.dataType == TimestampNTZType() else key
    ).cast("double")
    distance = numeric_key - keys_df.agg(F.percentile_approx(numeric_key, 0.5)).scalar()
    bucketed_df = keys_df.withColumn(
        "_group", F.sign(distance) * F.ceil(F.log(4.0, F.abs(distance) + 1))
    )
    # Collect bounds as strings so they round-trip regardless of data type and local time zone.
    bounds = [agg_fn(key).cast("string") for agg_fn in (F.min, F.max)]
    ranges = (
        bucketed_df.groupBy("_group").agg(size_in_bytes(keys_df), *bounds).collect()
    )
    predicates = [
        key.between(*[F.lit(bound).cast(field.dataType) for bound in row[2:]])
        for row in ranges
    ]
    return reduce(or_, predicates, F.lit(False)), sum(row[1] for row in ranges)
