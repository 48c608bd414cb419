"""Distributed prefix sums for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column
from funnelhouse.sources.scratch import stage


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_col: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` within each group.

    Rows are range-partitioned by group and sort keys, so a large group spans many partitions. Each
    partition computes a local running total, offset by the total of the preceding partitions. Null
    is treated as its own group. Tied rows are ordered arbitrarily and may span partitions.
    """
    sort_keys = {f"key_{index}": as_column(key) for index, key in enumerate(order_by)}
    partitioned = stage(
        df.select(
            F.struct("*").alias("row"),
            F.struct(group_col).alias("group"),
            *(key.alias(alias) for alias, key in sort_keys.items()),
            weight.cast("long").alias("weight"),
            F.spark_partition_id().alias("range"),
        )
        .repartitionByRange("group", *sort_keys, "range")
        .withColumn("range", F.spark_partition_id()),
        "ranges",
    )

    def exclusive_sum(partition_cols: list[str], order_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_total = F.sum("weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - F.col("weight")

    offsets = (
        partitioned.groupBy("group", "range")
        .agg(F.sum("weight").alias("weight"))
        .select("group", "range", exclusive_sum(["group"], ["range"]).alias("offset"))
    )
    prefix_sum = F.col("offset") + exclusive_sum(["group", "range"], list(sort_keys))
    return (
        partitioned.join(offsets, ["group", "range"])
        .withColumn("total", prefix_sum)
        .select(F.col("row").withField(output_col, F.col("total")).alias("row"))
        .select("row.*")
    )
