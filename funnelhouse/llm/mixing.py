"""Weighted source mixing with exact word budgets.

Documents get a hash-based sampling key and are range-sorted within their source. Distributed prefix
sums of their sizes locate the cutoff at which the source's budget is exhausted. A budget larger
than the source is filled with full epochs first. Sampling then only compares each document's key
with its source's cutoff, which avoids shuffling the texts. Uses only native Spark expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.llm.prefix_sums import with_prefix_sum
from funnelhouse.llm.texts import first_words, has_words, coalesce_empty, word_count
from funnelhouse.operators.joins import make_lookup_join, salted_join
from funnelhouse.sources.scratch import stage


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The total budget, ``volume`` times the
    corpus word count, is allocated by weight. Each source is capped at ``max_epochs`` times its own
    word count, and any excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a volume from 0, and at least one epoch"
            )

    def weight(self) -> Column:
        """Return the weight expression for a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            source = F.col("source")
            cases = (
                F.when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return F.lit([float(weight) for weight in self.weights])[
            position % len(self.weights)
        ]


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``source``, ``lot`` (the sampling key), ``size``, ``source_size``,
    ``target`` and ``taken``, with sizes in words. For each source, ``taken`` sums to the rounded
    target, so at most one document is truncated. A null source is treated as its own source, and
    null or blank texts contribute no words. Duplicate rows are counted separately. The plan is
    deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    size = word_count("text").alias("size")
    sizes = stage(
        documents.select("doc_id", "source", _sampling_key(config), size), "sizes"
    )
    ranked = with_prefix_sum(
        sizes, "before", F.col("size"), "source", ["lot", "doc_id"]
    )
    ranked = stage(ranked.withColumn("group", F.struct("source")), "ranks")

    epoch_size = F.greatest("source_size", F.lit(1))
    budget = F.round("target").cast("long")
    remainder = F.least(
        F.col("size"), F.greatest(budget % epoch_size - F.col("before"), F.lit(0))
    )
    sampled_words = F.floor(budget / epoch_size) * F.col("size") + remainder
    return salted_join(ranked, _allocate_targets(sizes, config), ["group"]).select(
        "doc_id",
        "source",
        "lot",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Sample and repeat documents according to :func:`plan_mix`, preserving all columns.

    A partial copy is truncated to its leading words, and ``n_chars`` is updated if present. Rows
    with the same id, source and text are interchangeable. Rows without words are dropped.

    Only texts exactly at a cutoff are shuffled, unless there are too many sources to broadcast.
    """
    plan = plan_mix(documents, config).where("size > 0")
    plan = stage(
        plan.select(_source_digest(), "lot", "doc_id", "size", "taken"), "mix-plan"
    )
    join_cutoffs = make_lookup_join(
        stage(_compute_cutoffs(plan), "cuts"), ["source_digest"]
    )
    keyed = join_cutoffs(
        documents.where(has_words("text")).select(
            _source_digest(),
            _sampling_key(config),
            "doc_id",
            F.struct("*").alias("row"),
        )
    )

    at_cutoff = F.col("lot") == F.col("cut")
    copies = F.col("epochs") + (F.col("lot") < F.col("cut")).cast("int")
    full_df = keyed.where(~at_cutoff).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), copies))
    )
    cutoff_df = _copies_at_cutoffs(
        keyed.where(at_cutoff), join_cutoffs(plan).where(at_cutoff)
    )
    return full_df.select("row.*").union(cutoff_df)


def _compute_cutoffs(plan: DataFrame) -> DataFrame:
    """Return each source's full ``epochs`` and ``cut``, the first key with no extra full copy."""
    epochs = F.call_function("div", "taken", "size").cast("int")
    cutoff = F.min(F.struct(epochs.alias("epochs"), F.col("lot").alias("cut")))
    cutoffs = plan.groupBy("source_digest").agg(cutoff.alias("first"))
    return cutoffs.select("source_digest", "first.*")


def _copies_at_cutoffs(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Generate full and truncated copies of the cutoff rows, using one row per duplicate group."""
    key = F.struct("lot", "doc_id").alias("key")
    budgets = (
        plan.where("taken > 0")
        .groupBy(key)
        .agg(F.sum("taken").alias("taken"), F.max("size").alias("size"))
    )
    remaining = F.col("taken") - F.col("start")
    truncated = F.col("row").withField("text", first_words("row.text", remaining))
    if "n_chars" in (row_schema := df.schema["row"].dataType).names:
        n_chars = F.length(truncated.text).cast(row_schema["n_chars"].dataType)
        truncated = truncated.withField("n_chars", n_chars)
    return (
        df.select(key, "row")
        .withColumn(
            "twin", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .where("twin = 1")
        .join(budgets, "key")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("taken") - 1, "size"))
        )
        .select(
            F.when(remaining < F.col("size"), truncated)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def _source_digest() -> Column:
    """Hash the source to a null-safe, fixed-size join key, so row count bounds broadcast size."""
    return F.unhex(coalesce_empty(F.sha2(F.col("source").cast("string"), 256))).alias(
        "source_digest"
    )


def _sampling_key(config: MixConfig) -> Column:
    source_hash = F.xxhash64("source")
    return F.xxhash64(F.lit(config.seed), "doc_id", source_hash, "text").alias("lot")


def _allocate_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by water-filling. The windows run over one row per source.

    Sources reach their caps in order of cap per unit weight. The remaining budget per unit weight
    rises with each source whose cap is binding and falls afterwards, so its maximum is the final
    allocation level.
    """
    all_sources = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cap = F.col("source_size") * config.max_epochs
    cap_per_weight = F.try_divide(cap, "weight")
    asc_window = Window.orderBy(cap_per_weight.asc_nulls_last(), F.asc("source"))
    # Use a reversed running total: Spark recomputes an unbounded-following frame for every row.
    desc_window = Window.orderBy(cap_per_weight.desc_nulls_first(), F.desc("source"))
    allocated = coalesce_zero(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_budget = F.sum("source_size").over(all_sources) * float(config.volume)
    allocation = F.col("weight") * coalesce_zero(F.max("level").over(all_sources))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", config.weight())
        .withColumn("level", F.try_divide(total_budget - allocated, remaining_weight))
        .withColumn("target", F.least(cap, allocation))
        .select(F.struct("source").alias("group"), "source_size", "target")
    )
