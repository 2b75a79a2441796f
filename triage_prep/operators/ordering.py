"""Global row numbers and prefix sums without a single-partition window.

The table is range-partitioned by its sort order, each partition is processed independently, and
only one total per partition is collected to the driver.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.workspace import checkpoint

# monotonically_increasing_id stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in ``order_by`` order. Ties are broken arbitrarily."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed = checkpoint(
        partitioned.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    local_index = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return checkpointed.withColumn(
        output_col,
        _block_offset(checkpointed, partition_id, F.lit(1)) + local_index + 1,
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``value_col`` over all preceding rows."""
    checkpointed = checkpoint(
        df.repartitionByRange(*order_by).withColumn(output_col, F.spark_partition_id())
    )
    preceding_rows = (
        Window.partitionBy(output_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0))
    return checkpointed.withColumn(
        output_col,
        _block_offset(checkpointed, F.col(output_col), F.col(value_col)) + local_sum,
    )


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal. Unlike ``lit``, it isn't sent to the JVM one element at a time."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def _block_offset(df: DataFrame, partition_id: Column, value: Column) -> Column:
    totals = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    ordered_totals = [totals.get(i) or 0 for i in range(max(totals, default=0))]
    return long_array(list(accumulate(ordered_totals, initial=0)))[partition_id]
