"""Connected components over hash buckets, avoiding all-pairs comparison of near-duplicates.

Nodes that are already connected do not need to be compared. An oversized bucket is therefore first
hash-partitioned into disjoint tiles, which connects most near-duplicates at a cost linear in the
bucket size. A second pass compares every pair with an endpoint outside the bucket's largest
component, so the result is the same as for an all-pairs comparison.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import present
from funnelhouse.llm.components import connected_components
from funnelhouse.llm.tiles import TILE_SIZE, Tile, map_tiles, replicate_to_tiles
from funnelhouse.operators.joins import make_lookup_join, salted_join, union_by_name
from funnelhouse.sources.scratch import stage

_EDGE_SCHEMA = "node long, other long"


def bucket_components(
    entries: DataFrame,
    member_col: str,
    find_edges: Callable[[Tile], Sequence[np.ndarray] | None],
    side: int = TILE_SIZE,
) -> DataFrame:
    """Return the :func:`connected_components` of entries (``bucket``, ``stored``, ``node``, ...).

    ``find_edges`` returns both endpoints of the edges within a tile. ``member_col`` names a column
    that is unique within a bucket.
    """
    num_tiles = F.ceil(F.count("*") / side).alias("parts")
    oversized_buckets = stage(
        entries.groupBy("bucket").agg(num_tiles).where("parts > 1"), "crowded"
    )
    with_tile_counts = make_lookup_join(oversized_buckets, ["bucket"])(entries)
    tile_id = F.pmod(F.xxhash64("bucket", member_col), F.coalesce("parts", F.lit(1)))
    partitioned = with_tile_counts.withColumns(
        {"tile": tile_id, "probing": F.lit(True)}
    ).drop("parts")
    components = connected_components(map_tiles(partitioned, find_edges, _EDGE_SCHEMA))
    if oversized_buckets.isEmpty():
        return components

    oversized_entries = salted_join(
        with_tile_counts.where(present("parts")), components, ["node"], "left"
    )
    oversized_entries = oversized_entries.withColumn(
        "node", F.coalesce("component_id", "node")
    ).select(*entries.columns)
    unresolved_tiles = replicate_to_tiles(
        _split_unresolved_buckets(stage(oversized_entries, "crowds")), member_col, side
    )
    known_edges = components.withColumnRenamed("component_id", "other")
    return connected_components(
        union_by_name(
            [known_edges, map_tiles(unresolved_tiles, find_edges, _EDGE_SCHEMA)]
        )
    )


def _split_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Split each bucket in two to skip comparisons within its largest component.

    In one half, all entries probe those outside the largest component. In the other, only the
    entries outside that component probe those inside it.
    """
    component_sizes = entries.groupBy("bucket", "node").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "node"))["node"].alias("largest")
    )
    outside_largest = F.col("node") != F.col("largest")
    stored = F.col("stored")
    sub_buckets = (
        {
            "bucket": 2 * F.col("bucket"),
            "stored": stored & outside_largest,
            "probing": F.lit(True),
        },
        {
            "bucket": 2 * F.col("bucket") + 1,
            "stored": stored & ~outside_largest,
            "probing": outside_largest,
        },
    )
    with_largest = make_lookup_join(stage(largest, "largest"), ["bucket"])(entries)
    return (
        union_by_name(map(with_largest.withColumns, sub_buckets))
        .where("stored OR probing")
        .drop("largest")
    )
