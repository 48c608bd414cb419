"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, coalesce_zero
from funnelhouse.operators.quantiles import count_values
from funnelhouse.sources.scratch import materialize


def histogram(
    df: DataFrame, value: ColumnOrName, bins: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``bin``, ``bin_start``, ``bin_end`` and ``rows`` for equal-width bins from min to max.

    Bins include their start and exclude their end, except the last, which includes both. Empty bins
    are kept. If all values are equal, the range is extended by 0.5 on each side. If there are no
    values, the result is empty. With ``keys``, all groups share the same bins to be comparable.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    counts = materialize(count_values(df, keys, value))
    low, high = (
        float(bound or 0)
        for bound in counts.agg(F.min("value"), F.max("value")).first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins

    # Floating-point division can be off by one bin at a boundary, so check against the bin edges.
    x, last_bin = F.col("value"), F.lit(bins - 1)
    approx_bin = F.least(F.floor((x - low) / width), last_bin)
    exact_bin = (
        F.when(x < low + approx_bin * width, approx_bin - 1)
        .when(
            (approx_bin < last_bin) & (x >= low + (approx_bin + 1) * width),
            approx_bin + 1,
        )
        .otherwise(approx_bin)
    )
    bin_idx = F.col("bin")
    return (
        counts.groupBy(*keys, exact_bin.cast("int").alias("bin"))
        .agg(F.sum("copies").alias("rows"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias(
                "rows_per_bin"
            )
        )
        .where(F.size("rows_per_bin") > 0)
        .withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .select(
            *keys,
            bin_idx,
            (low + bin_idx * width).alias("bin_start"),
            F.when(bin_idx < last_bin, low + (bin_idx + 1) * width)
            .otherwise(high)
            .alias("bin_end"),
            coalesce_zero(F.try_element_at("rows_per_bin", bin_idx)).alias("rows"),
        )
    )
