"""Split RFC 4180 CSV text into records and fields.

Spark's CSV reader applies one schema to all files and pads or truncates records to fit it. Each
upload has its own header, and records with the wrong number of fields must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional leading quoted section, followed by anything up to a comma or record terminator.
# Possessive quantifiers keep matching linear and avoid stack overflows on very large fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\ufeff"


def split_records(content: Column) -> Column:
    """Split file content into non-empty raw CSV records, including the header."""
    return F.regexp_extract_all(_strip_byte_order_mark(content), F.lit(_RECORD), 0)


def extract_first_record(content: Column) -> Column:
    """Return the first non-empty record of a file, or null if there is none."""
    return F.regexp_substr(_strip_byte_order_mark(content), F.lit(_RECORD))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _strip_byte_order_mark(content: Column) -> Column:
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)
