"""Skew-tolerant equi-joins, as-of joins and interval joins."""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import all_of, present
from funnelhouse.functions.times import time_bucket
from funnelhouse.operators.ordered import (
    TIME_BLOCK,
    lead,
    last_non_null,
    over_blocks,
    over_keys,
)
from funnelhouse.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys

# Only applied to tables with a few numeric columns, so a broadcast stays well under 100 MB.
_MAX_BROADCAST_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"],
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of the key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), keys_match, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "right"] = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, salting the hot keys of ``facts``.

    Pass ``hot_keys`` to skip detection. For a right join, every hot key must occur in ``facts``.
    """
    hot_keys = find_hot_keys(facts, keys) if hot_keys is None else hot_keys
    facts, lookup, join_keys = hot_keys.split(facts, lookup)
    if how != "right" or not hot_keys:
        return facts.join(lookup, join_keys, how).drop(SALT_COLUMN)
    # Hot keys always have facts, so an unmatched lookup replica is just an empty salt bucket.
    return (
        facts.withColumn("_matched", F.lit(True))
        .join(lookup, join_keys, "right")
        .where(F.col("_matched") | ~hot_keys.is_copied())
        .drop(SALT_COLUMN, "_matched")
    )


def make_lookup_join(
    lookup: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left-joins a narrow, numeric ``lookup`` table to a large DataFrame.

    Counts the lookup eagerly, then uses a broadcast join if it is small and a salted join if not.
    """
    if lookup.count() <= _MAX_BROADCAST_ROWS:
        return lambda df: df.join(F.broadcast(lookup), list(keys), "left")
    return lambda df: salted_join(df, lookup, keys, "left")


def make_id_filter(
    allowed_ids: DataFrame, id_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large DataFrame to the numeric ids in ``allowed_ids``.

    The id count and range are computed eagerly, and the range predicate is pushed down to the scan.
    A small id set is broadcast directly. A large one is broadcast as a fixed-size Bloom filter, so
    only the rows that pass it are shuffled for the exact semi join.
    """
    ids = allowed_ids.select(id_column).distinct()
    id_count, min_id, max_id = ids.agg(
        F.count("*"), F.min(id_column), F.max(id_column)
    ).first()
    in_range = F.col(id_column).between(min_id, max_id)
    if id_count <= _MAX_BROADCAST_ROWS:
        return lambda df: df.where(in_range).join(
            F.broadcast(ids), id_column, "left_semi"
        )

    long_id = F.col(id_column).cast("long")
    word_index = F.pmod(F.hash(long_id), F.lit(_MAX_BROADCAST_ROWS))
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(F.xxhash64(F.lit(i), long_id)) for i in range(3))
    )
    bloom = F.broadcast(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return lambda df: (
        df.where(in_range)
        .join(bloom, might_contain, "left_semi")
        .join(ids, id_column, "left_semi")
    )


def _bit_mask(hashed: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
    )


def asof_join(
    facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str
) -> DataFrame:
    """Join each fact to the latest version of its key at or before the fact's timestamp.

    Version columns are null for unmatched facts. ``versions`` must be unique by key and timestamp.
    Most keys have few versions, so their facts are joined to validity intervals, with hot keys
    salted. For keys with hundreds of versions, facts and versions are merged into one timeline and
    forward-filled in hourly blocks, which avoids a per-key Cartesian product.
    """
    order_by = ["_time", "_is_fact"]
    latest = last_non_null("_version")
    version_df = versions.where(present(key, version_time)).select(
        key,
        F.col(version_time).alias("_time"),
        F.lit(False).alias("_is_fact"),
        F.struct(*versions.drop(key).columns).alias("_version"),
    )
    fact_df = facts.withColumns({"_time": F.col(fact_time), "_is_fact": F.lit(True)})

    def join_by_interval(fact_df: DataFrame, version_df: DataFrame) -> DataFrame:
        intervals = over_keys(
            version_df, [key], ["_time"], _until=lead("_time")
        ).select(
            key,
            F.col("_time").alias("_since"),
            "_until",
            F.col("_version").alias("_in_force"),
        )
        fact_df, intervals, join_keys = find_hot_keys(fact_df, [key]).split(
            fact_df, intervals
        )
        aliases = {name: f"_period_{name}" for name in join_keys}
        timestamp = F.col("_time")
        valid_to = F.col("_until")
        keys_match = all_of(
            F.col(name) == F.col(alias) for name, alias in aliases.items()
        )
        in_interval = (timestamp >= F.col("_since")) & (
            valid_to.isNull() | (timestamp < valid_to)
        )
        return fact_df.join(
            intervals.withColumnsRenamed(aliases), keys_match & in_interval, "left"
        )

    def join_by_timeline(fact_df: DataFrame, version_df: DataFrame) -> DataFrame:
        # Deduplicate timestamps so that duplicate facts cannot skew an hourly block.
        fact_times = fact_df.where(present("_time")).select(key, *order_by).distinct()
        hour = time_bucket("_time", TIME_BLOCK)
        timelines = over_blocks(
            union_by_name([fact_times, version_df]),
            [key],
            order_by,
            hour,
            _in_force=latest,
        )
        version_lookup = timelines.where("_is_fact").select(key, "_time", "_in_force")
        return salted_join(fact_df, version_lookup, [key, "_time"], "left")

    if hot_keys := find_hot_keys(version_df, [key], many_to_many=True):
        is_hot = hot_keys.is_copied()
        non_hot = join_by_interval(fact_df.where(~is_hot), version_df.where(~is_hot))
        joined = union_by_name(
            [non_hot, join_by_timeline(fact_df.where(is_hot), version_df.where(is_hot))]
        )
    else:
        joined = join_by_interval(fact_df, version_df)
    return joined.select(*facts.columns, "_in_force.*")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    max_gap: timedelta,
) -> DataFrame:
    """Join on ``key`` where ``right_time`` is 0 to ``max_gap`` after ``left_time``, inclusive.

    Timestamps are grouped into buckets of width ``max_gap``. Each left row is compared only with
    its own bucket and the next, rather than the key's full history. Skewed buckets are salted.
    """
    start, end = F.col(left_time), F.col(right_time)
    bucket = time_bucket(start, max_gap)
    left = left.withColumn("_slot", F.explode(F.array(bucket, bucket + 1)))
    right = right.withColumn("_slot", time_bucket(end, max_gap))

    hot_keys = find_hot_keys(left, [key, "_slot"], many_to_many=True)
    left, right, keys = hot_keys.split(left, right)
    if hot_keys:
        # Spark sizes tasks by their input, which here is far smaller than their output.
        partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = left.repartition(partitions, *keys)
        right = right.repartition(partitions, *keys)
    in_interval = end.between(start, start + F.lit(max_gap))
    return left.join(right, keys).where(in_interval).drop("_slot", SALT_COLUMN)
