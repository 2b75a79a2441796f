"""Parse JSON objects strictly, as a trainer or model server would.

By default ``from_json`` is lenient: it ignores text after the first value, accepts single quotes
and coerces numbers and objects to strings. Members are therefore declared as ``variant``, which
preserves their JSON type, and read with the typed accessors below.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.columns import with_column_evaluated_once

# By default the parser rejects long strings, long numbers and deep nesting as malformed JSON.
NO_SIZE_LIMITS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

# Spark builds variants recursively, so a few thousand levels overflow the stack and crash the
# executor. Input nested deeper than this is therefore treated as an invalid JSON object.
MAX_NESTING = 2_000

_STRICT_OPTIONS = {
    **NO_SIZE_LIMITS,
    "maxNestingDepth": str(MAX_NESTING + 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_json_object(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add a struct parsed from ``text`` using ``schema``; null unless it is exactly one object."""
    # Wrap the text in an array and append its hash as a sentinel. The sentinel is parsed as the
    # second and last element only if the text is one complete value with no trailing content.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped, f"array<struct<{schema}, _seal bigint>>", _STRICT_OPTIONS
    )
    is_valid = (F.size(name) == 2) & (F.get(name, 1)["_seal"] == sentinel)
    return with_column_evaluated_once(df, name, elements).withColumn(
        name, F.when(is_valid, F.get(name, 0))
    )


def is_string(member: Column) -> Column:
    """Return whether the member is present and is a JSON string. Never returns null."""
    return F.schema_of_variant(member).eqNullSafe("STRING")


def as_int(member: Column) -> Column:
    """Return the member as an int if it is a JSON integer that fits in 32 bits, otherwise null."""
    return F.when(F.schema_of_variant(member) == "BIGINT", member.try_cast("int"))


def as_double(member: Column) -> Column:
    """Return the member as a double if it is a JSON number, otherwise null."""
    is_number = F.schema_of_variant(member).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number, member.try_cast("double"))
