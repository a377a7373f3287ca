"""Running aggregates that avoid processing a key's entire history in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.functions.numbers import or_zero
from reqwatch.sources.scratch import materialize

# Columns added by ``in_even_blocks``, from finest to coarsest.
RANGE_BLOCK_COLUMNS = ["block", "sort_range"]

# Number of rows Spark's window operator buffers in an array before switching to its external sorter.
_BLOCK_ROWS = 4096


def in_even_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort by ``order_cols`` and assign numbered blocks of a few thousand rows each, regardless of data skew.

    The input is read twice, first to sample the range boundaries. The result is materialized so that all
    consumers and task retries see the same block assignment.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    block_id = F.floor(F.monotonically_increasing_id() / _BLOCK_ROWS)
    return materialize(
        sorted_df.withColumns(
            dict(zip(RANGE_BLOCK_COLUMNS, [block_id, F.spark_partition_id()]))
        ),
        "blocks",
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_cols: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows with the same ``keys``, excluding the current row.

    ``sums`` and ``maxima`` map output columns to source columns. With no preceding rows, a sum is 0 and a
    maximum is null. ``block_cols`` partition the sort order into increasingly coarse ranges, such as hour
    and day. Block and key columns must not be null.

    Each window partition covers a single block at the finest level. Aggregates for the preceding blocks are
    computed recursively from one summary row per block, using the coarser levels.
    """
    sums, maxima = sums or {}, maxima or {}
    if not block_cols:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: or_zero(F.sum(source).over(preceding_window))
                for name, source in sums.items()
            }
            | {
                name: F.max(source).over(preceding_window)
                for name, source in maxima.items()
            }
        )

    block_col, *coarser_cols = block_cols
    block_summaries = df.groupBy(*keys, *block_cols).agg(
        *(F.sum(source).alias(name) for name, source in sums.items()),
        *(F.max(source).alias(name) for name, source in maxima.items()),
    )
    carry_cols = {name: f"_{name}_before_{block_col}" for name in (*sums, *maxima)}
    prefix_aggregates = with_preceding_aggregates(
        block_summaries,
        keys,
        [block_col],
        coarser_cols,
        sums={carry_cols[name]: name for name in sums},
        maxima={carry_cols[name]: name for name in maxima},
    )
    return (
        with_preceding_aggregates(
            df, [block_col, *keys], order_cols, [], sums=sums, maxima=maxima
        )
        .join(
            prefix_aggregates.select(block_col, *keys, *carry_cols.values()),
            [block_col, *keys],
        )
        .withColumns(
            {name: F.col(name) + F.col(carry_cols[name]) for name in sums}
            | {name: F.greatest(name, carry_cols[name]) for name in maxima}
        )
        .drop(*carry_cols.values())
    )
