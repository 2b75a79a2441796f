"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Return ``mapping[key]``, or null if the key is missing. Evaluates ``key`` once."""
    lookup_map = F.create_map(
        *[F.lit(item) for pair in mapping.items() for item in pair]
    )
    return F.try_element_at(lookup_map, key)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Expand each input row into one row per mapping of column name to expression or constant."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is used downstream.

    Catalyst inlines a regular column's expression into every filter on it, which would repeat a
    JSON parse or an expensive regex for each use. Wrapping it in a generator prevents inlining.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def format_as_string(name: str) -> Column:
    """Cast a numeric or string column to string, using the shortest round-trip form for doubles.

    Before Java 19, casting emits extra digits for some doubles in scientific notation, such as
    1.9999999999999998E23 for 2.0E23. For other types the optimiser reduces this to a plain cast.
    """
    as_string = f"CAST(`{name}` AS STRING)"
    as_double = f"CAST(`{name}` AS DOUBLE)"
    candidates = [
        f"format_string('%.{decimals}E', {as_double})" for decimals in (14, 15, 16)
    ]
    # A 17th digit of 5 may itself have been rounded up, so also try truncating to 16 digits.
    candidates.insert(2, f"regexp_replace({as_string}, '([.][0-9]{{15}})[0-9]+', '$1')")
    cases = " ".join(
        f"WHEN CAST({expr} AS DOUBLE) = {as_double} THEN {expr}" for expr in candidates
    )
    shortest = f"regexp_replace(CASE {cases} ELSE {as_string} END, '(?<![.])0*E[+]?(-?)0*', 'E$1')"
    is_plain = (
        f"{as_double} = 0 OR (abs({as_double}) >= 1e-3 AND abs({as_double}) < 1e7)"
    )
    needs_shortening = f"typeof(`{name}`) = 'double' AND NOT ({is_plain}) AND instr({as_string}, 'E') > 15"
    return F.expr(f"IF({needs_shortening}, {shortest}, {as_string})")
