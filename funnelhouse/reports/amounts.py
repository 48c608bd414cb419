"""Distribution of transaction amounts (ticket sizes)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.domain import CARD_PAYMENT
from funnelhouse.functions.columns import coalesce_zero, present
from funnelhouse.functions.money import to_cents, to_euros
from funnelhouse.operators.quantiles import count_values, exact_quantiles
from funnelhouse.sources.feeds import TRANSACTIONS
from funnelhouse.sources.scratch import materialize

# Distance from the quartiles to the Tukey fences, in interquartile ranges.
_IQR_MULTIPLIER = 1.5


def _top_category_amount_counts(transactions: DataFrame, top: int) -> DataFrame:
    """Count occurrences of each amount, including null, in the ``top`` most frequent categories.

    This is the only transaction scan that the box-plot statistics need. In cents, quartiles and
    fences are multiples of 1/8, so doubles compare exactly and no amount on a fence is misclassified.
    """
    counts = materialize(
        transactions.where(present("category"))
        .groupBy("category", to_cents().alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    top_categories = (
        counts.groupBy("category")
        .agg(F.sum("copies").alias("rows"))
        .orderBy(F.desc("rows"), "category")
        .take(top)
    )
    return counts.where(
        F.col("category").isin([row.category for row in top_categories])
    )


def _box_plot_stats(counts: DataFrame) -> DataFrame:
    """Return quartiles and fences in cents. One row per top category is small enough to broadcast."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    fence_offset = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    stats = exact_quantiles(counts.where(present("value")), ["category"], quartiles)
    return F.broadcast(
        stats.withColumns(
            {
                "fence_low": F.col("q1") - fence_offset,
                "fence_high": F.col("q3") + fence_offset,
            }
        )
    )


def category_boxes(transactions: DataFrame, top: int = 6) -> DataFrame:
    """Return exact box-plot statistics of amounts in the ``top`` most frequent categories.

    Whiskers end at the most extreme amounts within the fences, but never inside the box.
    """
    counts = _top_category_amount_counts(transactions, top)
    cents = F.col("value")
    is_inlier = cents.between(F.col("fence_low"), F.col("fence_high"))
    amount_columns = ("q1", "median", "q3", "whisker_low", "whisker_high")
    return (
        counts.join(_box_plot_stats(counts), "category", "left")
        .groupBy("category", "n", "q1", "median", "q3")
        .agg(
            F.least(F.min(F.when(is_inlier, cents)), "q1").alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, cents)), "q3").alias("whisker_high"),
            F.sum(F.when(~is_inlier, F.col("copies"))).alias("outliers"),
        )
        .select(
            "category",
            coalesce_zero("n").alias("n"),
            *(to_euros(name).alias(name) for name in amount_columns),
            coalesce_zero("outliers").alias("outliers"),
        )
    )


def category_outliers(transactions: DataFrame, top: int = 6) -> DataFrame:
    """Return transactions outside the box-plot fences of the ``top`` most frequent categories."""
    fence_columns = ("fence_low", "fence_high")
    return (
        transactions.join(
            _box_plot_stats(_top_category_amount_counts(transactions, top)), "category"
        )
        .where(~to_cents().between(*map(F.col, fence_columns)))
        .select(
            *TRANSACTIONS.columns,
            *(to_euros(name).alias(name) for name in fence_columns),
        )
    )


def log_card_payments(transactions: DataFrame) -> DataFrame:
    """Return quartiles of the natural log of card payments per merchant country and category."""
    keys = ["merchant_country", "category"]
    payments = transactions.where(
        (F.col("transaction_type") == CARD_PAYMENT)
        & (F.col("amount_eur") > 0)
        & present(*keys)
    )
    quartiles = {"q1_log": 0.25, "median_log": 0.5, "q3_log": 0.75}
    log_amount_counts = count_values(payments, keys, F.ln("amount_eur"))
    return exact_quantiles(log_amount_counts, keys, quartiles).select(
        *keys, "n", *quartiles, F.exp("mean").alias("geometric_mean_eur")
    )
