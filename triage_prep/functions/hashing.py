"""Row hashes and deterministic, hash-based random numbers.

``rand(seed)`` depends on partitioning and row order, so its values can change when the input is
repartitioned or a task is retried. The values here depend only on the row and the seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    StructField,
    VariantType,
)

_FLOATS = (DoubleType, FloatType)

# By default, to_json truncates timestamps to milliseconds and uses the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def random_long(salt: str, seed: int | Column, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent draws for the same seed."""
    return F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), *key_cols)


def random_fraction(salt: str, seed: int | Column, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_long(salt, seed, *key_cols), 11) / float(2**53)


def fingerprint(fields: Sequence[StructField]) -> Column:
    """Return a fast 128-bit hash of a row's values, for distinguishing rows within one job."""
    values = [
        (
            F.col(field.name)
            if isinstance(field.dataType, AtomicType)
            and field.dataType != VariantType()
            else F.col(field.name).cast("string")
        )
        for field in fields
    ]
    # xxhash64 skips nulls, so add null flags to distinguish (a, null) from (null, a).
    values += [F.col(field.name).isNull() for field in fields]
    # It also treats -0.0 as 0.0, although the two render differently in a prompt.
    float_cols = [
        F.col(field.name) for field in fields if isinstance(field.dataType, _FLOATS)
    ]
    values += [F.when(column == 0, column.cast("string")) for column in float_cols]
    return F.struct(
        *[F.xxhash64(F.lit(half), *values).alias(half) for half in ("high", "low")]
    )


def content_digest(fields: Sequence[StructField]) -> Column:
    """Return a SHA-256 digest of a row's values that can be stored and compared across runs.

    The digest is unaffected by column order or by adding a column that is null for the row.
    """
    values = [
        _normalize_negative_zero(field)
        for field in sorted(fields, key=lambda f: f.name)
    ]
    return F.sha2(F.to_json(F.struct(*values), _LOSSLESS_JSON_OPTIONS), 256)


def _normalize_negative_zero(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, _FLOATS):
        return (value + 0.0).alias(field.name)
    return value
