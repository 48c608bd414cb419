"""Hot key detection and salting for skewed data.

A pooled business account or the null id of anonymous visitors can make up a large share of a fact
table. Aggregations handle this skew through partial aggregation before the shuffle. Row-level joins
and windows do not, and adaptive query execution only splits some types of join and never windows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, isqrt, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from funnelhouse.functions.columns import present

HOT_KEY_ROWS_SETTING = "spark.funnelhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SALT_COLUMN = "_lane"

_MAX_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 65_536
_SALT_BUCKETS_AT_THRESHOLD = 16
_SAMPLE_ROWS_AT_THRESHOLD = 30


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a key and the number of salt buckets for each.

    This only affects partitioning: operators return the same result regardless of which keys are
    listed. An instance is falsy if there are no hot keys.
    """

    fields: tuple[StructField, ...]
    lanes_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.lanes_by_hash)

    @property
    def keys(self) -> list[str]:
        """Names of the key columns."""
        return [field.name for field in self.fields]

    def is_hot(self) -> Column:
        """Return whether the row has a hot key. The result is never null."""
        return self._key_hash().isin(*self.lanes_by_hash)

    def split(
        self, df: DataFrame, lookup: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt both sides of a join and return them with the join keys.

        Each hot row in ``df`` is assigned one salt bucket, and matching ``lookup`` rows are
        replicated to all buckets. The salt is a hash of the row and its input partition id, so
        exact duplicates are also distributed, and a task retried after executor loss computes the
        same salt.
        """
        if not self:
            return df, lookup, self.keys
        salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), self._lanes())
        max_salt = F.when(self.is_copied(), self._lanes() - 1).otherwise(0)
        return (
            df.withColumn(SALT_COLUMN, F.when(self.is_hot(), salt).otherwise(0)),
            lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))),
            [*self.keys, SALT_COLUMN],
        )

    def is_copied(self) -> Column:
        """Return whether :meth:`split` replicates this lookup row.

        Null keys never match, so they are not replicated.
        """
        return self.is_hot() & present(*self.keys)

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in self.fields)
        )

    def _lanes(self) -> Column:
        hashes_by_count: dict[int, list[int]] = {}
        for key_hash, bucket_count in self.lanes_by_hash.items():
            hashes_by_count.setdefault(bucket_count, []).append(key_hash)
        hash_col = self._key_hash()
        return F.coalesce(
            *(F.when(hash_col.isin(hashes), n) for n, hashes in hashes_by_count.items())
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the configured row count above which a key is considered hot."""
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if threshold < 1:
        raise ValueError(f"{HOT_KEY_ROWS_SETTING} must be positive, not {threshold}")
    return threshold


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], many_to_many: bool = False
) -> HotKeys:
    """Find the keys whose row count exceeds ``spark.funnelhouse.hotKeyRows``.

    Runs one job that samples the key columns to estimate frequencies, and keeps the top 1,000 keys.
    Any key beyond those has under 0.1% of the rows and takes the unsalted path, which is equally
    exact. With ``many_to_many`` the cost is quadratic, so the square root of the threshold is used.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if many_to_many:
        threshold = isqrt(threshold)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg((F.count("*") / fraction).alias("rows"))
        .where(F.col("rows") > threshold)
        .orderBy(F.desc("rows"), "key_hash")
        .take(_MAX_HOT_KEYS)
    )

    def get_bucket_count(row_count: float) -> int:
        # Round up to a power of two to limit the CASE WHEN branches evaluated per row.
        return min(
            _MAX_SALT_BUCKETS,
            2 ** ceil(log2(_SALT_BUCKETS_AT_THRESHOLD * row_count / threshold)),
        )

    fields = tuple(df.schema[key] for key in keys)
    return HotKeys(
        fields, {row.key_hash: get_bucket_count(row.rows) for row in top_keys}
    )
