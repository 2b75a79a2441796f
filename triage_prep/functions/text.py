"""Column functions for text made up of ``Field: value`` lines.

Only LF terminates a line, and whitespace means the six ASCII whitespace characters.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    # Most log text has only single spaces, which substring checks confirm faster than the regex.
    substrings = [space.replace(" ", "  ") for space in ASCII_WHITESPACE]
    needs_collapsing = reduce(
        or_, [text.contains(substring) for substring in substrings]
    )
    return F.when(
        needs_collapsing, F.regexp_replace(text, r"\s(?:\s++|(?<! ))", " ")
    ).otherwise(text)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(r"\S+"))


def extract_field_value(text: Column, field_name: str) -> Column:
    """Return the raw value of the first line starting with ``<field_name>: ``; empty if absent."""
    return F.regexp_extract(
        _prepend_newline(text),
        _build_field_prefix_pattern([field_name]) + r"([^\n]*)",
        1,
    )


def extract_field_lines(text: Column, field_names: Sequence[str]) -> Column:
    """Return the lines that start with one of ``field_names``, each with a leading newline."""
    return F.regexp_extract_all(
        _prepend_newline(text),
        F.lit(_build_field_prefix_pattern(field_names) + r"[^\n]*"),
        0,
    )


def count_field_lines(text: Column, field_names: Sequence[str]) -> Column:
    """Count the lines that start with one of ``field_names``."""
    return F.regexp_count(
        _prepend_newline(text), F.lit(_build_field_prefix_pattern(field_names))
    )


def remove_field_lines(text: Column, field_names: Sequence[str]) -> Column:
    """Remove the lines that start with one of ``field_names``."""
    filtered = F.regexp_replace(
        _prepend_newline(text), _build_field_prefix_pattern(field_names) + r"[^\n]*", ""
    )
    return F.substr(filtered, F.lit(2))


def _prepend_newline(text: Column) -> Column:
    """Prepend a newline so that the first line matches the same pattern as the others."""
    return F.concat(F.lit("\n"), text)


def _build_field_prefix_pattern(field_names: Sequence[str]) -> str:
    literals = [f"\\Q\n{field_name}: \\E" for field_name in field_names]
    # An ungrouped literal prefix lets the regex engine skip ahead to candidate matches.
    return literals[0] if len(literals) == 1 else f"(?:{'|'.join(literals)})"
