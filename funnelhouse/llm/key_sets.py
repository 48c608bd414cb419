"""Bitmap-based filtering by a set of integer keys, to avoid shuffling wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero, present
from funnelhouse.operators.joins import make_lookup_join
from funnelhouse.sources.scratch import stage


class KeySet:
    """A set of integer keys, stored as one bitmap per 64 consecutive values of the last key column.

    A broadcast can therefore hold up to 64 times as many row numbers or sequential ids as a list.
    The bitmaps are counted, and a shuffle join is used if there are too many to broadcast. Keys
    containing a null never match. DataFrames to be filtered must not have columns named ``_word``
    or ``_bits``.
    """

    def __init__(self, keys: DataFrame):
        *prefix_cols, last_col = keys.columns
        last_key = F.col(last_col).cast("long")
        self._word = F.shiftright(last_key, 6).alias("_word")
        self._place = last_key.bitwiseAND(63).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), self._place)
        grouped_keys = keys.where(present(*keys.columns)).groupBy(
            *prefix_cols, self._word
        )
        bitmaps = stage(grouped_keys.agg(F.bit_or(bit_mask).alias("_bits")), "key-set")
        self._with_bits = make_lookup_join(bitmaps, [*prefix_cols, "_word"])

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._filtered(df, self._holds_key())

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._filtered(df, ~self._holds_key())

    def _holds_key(self) -> Column:
        return coalesce_zero(F.getbit("_bits", self._place)) == 1

    def _filtered(self, df: DataFrame, condition: Column) -> DataFrame:
        return (
            self._with_bits(df.select("*", self._word))
            .where(condition)
            .select(*df.columns)
        )
