"""Sequence packing with the sum-of-squares bin packing algorithm (Csirik et al., 2006).

Open sequences are counted by remaining capacity (gap), and each piece is placed to minimise the sum
of the squared counts. This keeps many different gap sizes available, so most sequences end up
filled exactly.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.sources.scratch import stage

SEQUENCE_TOKENS = 4_096
DOCUMENTS_PER_POOL = 20_000

_PLACEMENT_SCHEMA = "row_id long, sequence_id long, offset long"
_LAST_RESORT_COST = 1 << 40
_INFEASIBLE_COST = 1 << 41


def pool_count(documents: DataFrame) -> int:
    """Return a pool count for :func:`pack_pieces` that keeps padding negligible at any scale."""
    return max(1, ceil(documents.count() / DOCUMENTS_PER_POOL))


def pack_pieces(
    pieces: DataFrame, pools: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Pieces are hashed into pools, which are packed in parallel, longest piece first. Every row is
    placed exactly once, including duplicates and null ids, which are also spread across pools.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. A
    length that is null or outside 1 to ``capacity`` raises an error.

    The pieces are eagerly staged in the shared scratch directory. Only keys and lengths are sorted
    and packed. Token ids are streamed through a join with the resulting placements, so no task
    holds a pool's tokens in memory.
    """
    pool_hash = F.xxhash64("doc_id", "piece", "length", F.spark_partition_id())
    indexed = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.pmod(pool_hash, F.lit(pools)).alias("pool"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    staged = stage(indexed, "pieces")
    placements = (
        staged.select("row_id", "pool", "row.doc_id", "row.piece", "row.length")
        .repartition(pools, "pool")
        .withColumn("pool_tokens", F.sum("length").over(Window.partitionBy("pool")))
        .sortWithinPartitions("pool", F.desc("length"), "doc_id", "piece", "row_id")
        .mapInArrow(partial(_place, capacity=capacity), _PLACEMENT_SCHEMA)
    )
    # A sort-merge join would sort the token ids. A hash join only holds a partition's placements.
    packed = staged.join(placements.hint("shuffle_hash"), "row_id")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows: ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class SumOfSquaresPacker:
    """Online bin packer for a single pool. Ties are broken by tightest fit.

    Opening a new sequence is a regular candidate until the sequence count reaches the lower bound
    for the pool's tokens. After that, one is opened only when a piece fits nowhere else.
    """

    def __init__(self, capacity: int, total_tokens: int):
        self._capacity = capacity
        self._needed = ceil(total_tokens / capacity)
        self._opened = 0
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        # Indexed by gap: change in the sum of squares when a sequence leaves or enters that bucket.
        self._on_leaving = np.r_[np.full(capacity, _INFEASIBLE_COST), 0]
        self._on_arriving = np.r_[0, np.ones(capacity, np.int64)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and offset."""
        costs = (
            self._on_leaving[length:] + self._on_arriving[: self._capacity + 1 - length]
        )
        new_gap = int(costs.argmin())
        gap = new_gap + length
        if gap == self._capacity:
            sequence = self._opened
            self._opened += 1
            if self._opened >= self._needed:
                self._on_leaving[gap] = _LAST_RESORT_COST
        else:
            sequence = self._by_gap[gap].pop()
            self._recount(gap)
        if new_gap:
            self._by_gap[new_gap].append(sequence)
            self._recount(new_gap)
        return sequence, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._by_gap[gap])
        self._on_leaving[gap] = 1 - 2 * count if count else _INFEASIBLE_COST
        self._on_arriving[gap] = 1 + 2 * count


def _place(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    current_pool, packer = None, None
    for batch in batches:
        output = np.empty((2, batch.num_rows), np.int64)
        columns = (
            batch[name].to_pylist() for name in ("pool", "pool_tokens", "length")
        )
        for index, (pool, pool_tokens, length) in enumerate(zip(*columns, strict=True)):
            if length is None or not 0 < length <= capacity:
                raise ValueError(
                    f"a piece of {length} tokens does not fit into {capacity}"
                )
            if pool != current_pool:
                current_pool = pool
                packer = SumOfSquaresPacker(capacity, pool_tokens)
            sequence, offset = packer.place(length)
            output[:, index] = (pool << 32) + sequence, offset
        yield pa.record_batch(
            [batch["row_id"], *output], names=["row_id", "sequence_id", "offset"]
        )
