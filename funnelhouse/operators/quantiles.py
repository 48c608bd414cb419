"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
first builds a histogram with narrow, log-scale bins. The cumulative counts identify the bins that
contain the target ranks, and only those bins are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, any_of, as_column
from funnelhouse.functions.statistics import signed_log
from funnelhouse.operators.joins import null_safe_join

# Each bin has a relative width of about 0.4%; amounts up to a billion need about 5,000 bins.
_BANDS_PER_LOG_UNIT = 256


def count_values(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return per-group value counts: the keys, ``value`` and its frequency as ``copies``.

    Values must be finite numbers; nulls are dropped. The result is the input to the other
    functions in this module.
    """
    return (
        df.select(*keys, as_column(value).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
    )


def order_statistics(
    counts: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's size ``n``, its ``mean`` and the value at each named rank.

    ``counts`` has the schema returned by :func:`count_values`. Each function in ``ranks`` maps the
    group size to a zero-based index into the group's sorted values.
    """
    targets = {name: rank_fn(F.col("n")) for name, rank_fn in ranks.items()}
    bin_keys = [*keys, "_band"]
    binned = counts.withColumn(
        "_band", F.floor(signed_log("value") * _BANDS_PER_LOG_UNIT)
    )

    bin_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.col("_below")
    bin_count = F.col("_size")
    target_bins = (
        binned.groupBy(*bin_keys)
        .agg(
            F.sum("copies").alias("_size"),
            F.sum(F.col("value").cast("double") * F.col("copies")).alias("_total"),
        )
        .withColumns(
            {
                "_below": F.sum(bin_count).over(bin_window) - bin_count,
                "n": F.sum(bin_count).over(group_window),
                "_total": F.sum("_total").over(group_window),
            }
        )
        .where(
            any_of(
                (rank >= offset) & (rank < offset + bin_count)
                for rank in targets.values()
            )
        )
    )

    value_window = Window.partitionBy(*bin_keys).orderBy("value")
    return (
        null_safe_join(binned, target_bins, bin_keys, "inner")
        .withColumn("_through", offset + F.sum("copies").over(value_window))
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            (F.max("_total") / F.max("n")).alias("mean"),
            *(
                F.min(F.when(F.col("_through") > rank, F.col("value"))).alias(name)
                for name, rank in targets.items()
            ),
        )
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n``, ``mean`` and the named quantiles for each group.

    The quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    ``counts`` has the schema returned by :func:`count_values`.
    """
    ranks, interpolated = {}, []
    for name, p in quantiles.items():
        if not 0 <= p <= 1:
            raise ValueError(f"quantile {name} must lie between 0 and 1, not {p}")
        ranks[f"_{name}_low"] = lambda n, p=p: F.floor(p * (n - 1))
        ranks[f"_{name}_high"] = lambda n, p=p: F.ceil(p * (n - 1))
        low = F.col(f"_{name}_low")
        high = F.col(f"_{name}_high")
        fraction = (float(p) * (F.col("n") - 1)) % 1
        interpolated.append((low + (high - low) * fraction).alias(name))
    return order_statistics(counts, keys, ranks).select(
        *keys, "n", "mean", *interpolated
    )
