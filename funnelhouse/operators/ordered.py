"""Skew-tolerant window functions: row number, lag, lead and forward fill.

A standard window sorts all rows of a key in a single task. This module splits hot keys into
consecutive blocks instead. Each block is sorted independently, and one summary row per block
propagates state across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column, coalesce_zero
from funnelhouse.functions.times import time_bucket
from funnelhouse.operators.skew import HotKeys

TIME_BLOCK = timedelta(hours=1)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed for block-wise evaluation.

    Attributes:
        local: Computes the value within a block, given the window over the block's rows.
        summary: Aggregates a block into a summary value, given its sort key.
        carry: Computes the carry-in from other blocks, given the summary and a window over blocks.
        finish: Combines the local value with the carry-in, which may be null.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def row_number() -> BlockWindowFunction:
    """Number the rows of each key from 1, using 64-bit integers."""
    return BlockWindowFunction(
        local=lambda rows: F.row_number().over(rows).cast("long"),
        summary=lambda sort_key: F.count("*"),
        carry=lambda row_count, blocks: F.sum(row_count).over(_preceding_frame(blocks)),
        finish=lambda local, offset: local + coalesce_zero(offset),
    )


def _offset_function(
    value: ColumnOrName, offset_fn: Callable, boundary_fn: Callable
) -> BlockWindowFunction:
    # The struct distinguishes a null in the adjacent row from that row being in another block.
    wrapped = F.struct(as_column(value).alias("value"))
    return BlockWindowFunction(
        local=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        carry=lambda boundary_row, blocks: offset_fn(boundary_row).over(blocks),
        finish=lambda local, carry_in: F.coalesce(local, carry_in)["value"],
    )


def lag(value: ColumnOrName) -> BlockWindowFunction:
    """Take ``value`` from the key's previous row, or null for its first row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: ColumnOrName) -> BlockWindowFunction:
    """Take ``value`` from the key's next row, or null for its last row."""
    return _offset_function(value, F.lead, F.min_by)


def last_non_null(value: ColumnOrName) -> BlockWindowFunction:
    """Forward-fill with the key's last non-null value, up to and including the current row."""
    value = as_column(value)
    return BlockWindowFunction(
        local=lambda rows: F.last(value, ignorenulls=True).over(
            _cumulative_frame(rows)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda last, blocks: F.last(last, ignorenulls=True).over(
            _preceding_frame(blocks)
        ),
        finish=F.coalesce,
    )


def over_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: BlockWindowFunction,
) -> DataFrame:
    """Add one column per function using a standard window, for keys that fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {
            name: fn.finish(fn.local(window), F.lit(None))
            for name, fn in functions.items()
        }
    )


def over_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **functions: BlockWindowFunction,
) -> DataFrame:
    """Add one column per function, partitioning the sort by key and block.

    Keys and ``block`` must not be null. Each key's rows are ordered by ``block``, then ``order_by``.
    """
    blocked = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    within_block = Window.partitionBy(*block_keys).orderBy(*order_by)

    summaries = blocked.groupBy(*block_keys).agg(
        *(fn.summary(F.struct(*order_by)).alias(name) for name, fn in functions.items())
    )
    carry_in = F.struct(
        *(
            fn.carry(F.col(name), across_blocks).alias(name)
            for name, fn in functions.items()
        )
    )
    result_columns = {
        name: fn.finish(fn.local(within_block), F.col("_inherited")[name])
        for name, fn in functions.items()
    }
    return (
        blocked.join(
            summaries.select(*block_keys, carry_in.alias("_inherited")), block_keys
        )
        .withColumns(result_columns)
        .select(*rows.columns, *functions)
    )


def over_time(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    **functions: BlockWindowFunction,
) -> DataFrame:
    """Add one column per function, partitioned by ``hot_keys.keys`` and ordered by time.

    ``order_by`` is a timestamp column followed by any tie-breakers. Hot keys are sorted in hourly
    blocks, and all other keys use a standard window. Keys and timestamps must not be null.
    """
    if not hot_keys:
        return over_keys(rows, hot_keys.keys, order_by, **functions)
    non_hot = over_keys(
        rows.where(~hot_keys.is_hot()), hot_keys.keys, order_by, **functions
    )
    hour = time_bucket(order_by[0], TIME_BLOCK)
    return non_hot.unionByName(
        over_blocks(
            rows.where(hot_keys.is_hot()), hot_keys.keys, order_by, hour, **functions
        )
    )
