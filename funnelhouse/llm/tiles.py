"""Pairwise comparison within hash buckets, using tiles of bounded size.

Every entry probes its bucket, and those marked ``stored`` are also indexed in it. A bucket is a
matrix of stored by probing entries, which normally fits in one tile. A skewed bucket is split into
a grid of tiles distributed across tasks, and each pair is still compared exactly once.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.llm.tasks import record_batch
from funnelhouse.operators.joins import make_lookup_join
from funnelhouse.sources.scratch import stage

Tile = dict[str, np.ndarray]

TILE_SIZE = 1_024


def replicate_to_tiles(
    entries: DataFrame, id_col: str, side: int = TILE_SIZE
) -> DataFrame:
    """Replicate each entry (``bucket``, ``stored``, ...) to tiles of about ``side`` by ``side``.

    ``id_col`` must be unique within a bucket. Every entry probes, unless a ``probing`` column says
    otherwise. The result has an added ``tile`` column, with ``stored`` and ``probing`` giving the
    entry's roles in that tile.
    """
    probing = F.col("probing") if "probing" in entries.columns else F.lit(True)
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count_if("stored") / side).alias("grid_rows"),
        F.ceil(F.count_if(probing) / side).alias("grid_columns"),
    )
    skewed_buckets = stage(
        grid_sizes.where("grid_rows > 1 OR grid_columns > 1"), "crowded"
    )
    join_grid_sizes = make_lookup_join(skewed_buckets, ["bucket"])

    n_rows, n_cols = (
        F.greatest(name, F.lit(1)) for name in ("grid_rows", "grid_columns")
    )
    row_index, col_index = (
        F.pmod(F.xxhash64(id_col), count) for count in (n_rows, n_cols)
    )

    def build_tile_range(start: Column, count: Column, step: Column) -> Column:
        return F.sequence(start, start + (count - 1) * step, step)

    col_tiles = build_tile_range(col_index, n_rows, n_cols)
    row_tiles = build_tile_range(row_index * n_cols, n_cols, F.lit(1).cast("long"))
    tiles = (
        F.when(~probing, row_tiles)
        .when(F.col("stored") & (n_cols > 1), F.array_union(col_tiles, row_tiles))
        .otherwise(col_tiles)
    )
    role_flags = {
        "stored": F.col("stored") & (F.floor(F.col("tile") / n_cols) == row_index),
        "probing": probing & (F.col("tile") % n_cols == col_index),
    }
    tiled = (
        join_grid_sizes(entries)
        .withColumn("tile", F.explode(tiles))
        .withColumns(role_flags)
    )
    return tiled.drop("grid_rows", "grid_columns")


def map_tiles(
    tiled: DataFrame,
    compare: Callable[[Tile], Sequence[np.ndarray] | None],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on the columns of every tile that contains a candidate pair.

    ``compare`` must return one array per column of ``schema``, or None to emit no rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            if results := [
                result
                for result in map(compare, _iter_tiles(batch))
                if result is not None
            ]:
                yield record_batch(
                    map(np.concatenate, zip(*results, strict=True)), arrow_schema
                )

    # Pin the partition count: AQE coalesces by byte size, a poor proxy for the number of pairs.
    n_tasks = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = tiled.repartition(n_tasks, "bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    return ordered.mapInArrow(apply, schema)


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        if last_tile_start := _tile_starts(batch)[-1]:
            yield batch.slice(0, last_tile_start)
        remainder = [batch.slice(last_tile_start)]
    yield from remainder


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }
    starts = _tile_starts(batch)
    stops = np.r_[starts[1:], batch.num_rows]
    has_pair = stops - starts > 1
    for role in ("stored", "probing"):
        has_pair &= np.logical_or.reduceat(columns[role], starts)
    for start, stop in zip(
        starts[has_pair].tolist(), stops[has_pair].tolist(), strict=True
    ):
        yield {name: values[start:stop] for name, values in columns.items()}
