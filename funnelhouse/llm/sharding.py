"""Size-balanced sharding that co-locates similar documents using a k-d tree.

Each node splits at the weighted median of its widest metadata dimension, and all nodes in a level
are split together. Exact medians are found by iterative histogram refinement, so no level sorts or
shuffles rows. Uses only native Spark expressions.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from funnelhouse.functions.columns import all_of, coalesce_zero
from funnelhouse.llm.prefix_sums import with_prefix_sum
from funnelhouse.llm.texts import encode_utf8
from funnelhouse.operators.joins import salted_join
from funnelhouse.sources.scratch import stage

DIMENSIONS = ("lang", "source", "n_chars")

_BINS_PER_PASS = 8_192
_MIN_BINS_PER_NODE = 16
_MAX_UNSPLIT_GROUP_FRACTION = 0.01


def assign_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Build a manifest of ``doc_id``, ``size``, ``text_hash``, ``text_crc32``, ``shard``, ``slot``.

    Specify either the number of shards or the target bytes per shard. A row's size is its text's
    UTF-8 byte length plus one. Slots are numbered from 0 within each shard in a deterministic
    pseudorandom order.

    A dimension's width is its range relative to the corpus-wide range. Numeric and temporal values
    keep their order, with null and NaN mapped to 0. Other values, including null, are hashed.
    Identical texts map to the same point and share a shard, unless their total size exceeds both
    the largest document and 1% of a shard, in which case they may be split by id. Duplicate rows
    share a shard but get separate slots. With fewer points than shards, some shards stay empty.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("name at least one dimension")
    text = encode_utf8("text")
    coords = F.array(
        *(_to_coordinate(name, documents.schema[name].dataType) for name in dimensions)
    )
    sizes = stage(
        documents.select(
            "doc_id",
            (F.length(text).cast("long") + 1).alias("size"),
            F.xxhash64(text).alias("text_hash"),
            F.crc32(text).alias("text_crc32"),
            coords.alias("place"),
        ),
        "sizes",
    )
    total_size, max_size = sizes.agg(
        coalesce_zero(F.sum("size")), coalesce_zero(F.max("size"))
    ).first()
    shards = shards or max(1, ceil(total_size / target_bytes))
    points = _build_points(
        sizes, max(max_size, _MAX_UNSPLIT_GROUP_FRACTION * total_size / shards)
    )
    assigned = _assign_leaves(points, len(dimensions), shards).select(
        *sizes.drop("place").columns, "shard"
    )
    sort_keys = [F.xxhash64("doc_id", "text_hash"), "doc_id"]
    return with_prefix_sum(assigned, "slot", F.lit(1), "shard", sort_keys)


def write_shards(documents: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write documents to a new ``output_dir``, partitioned as ``shard=<n>`` and sorted by slot.

    A large shard spans several files, whose names also sort in slot order. Duplicate rows are
    written together at their lowest slot. An existing ``shard`` column is replaced.
    """
    assignments = manifest.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    join_key = F.struct("doc_id", F.xxhash64(encode_utf8("text")).alias("text_hash"))
    (
        documents.drop("shard")
        .select(join_key.alias("key"), F.struct("*").alias("row"))
        .join(stage(assignments, "places"), "key")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .select("row.*", "shard")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def _to_coordinate(col_name: str, data_type: DataType) -> Column:
    value = F.col(col_name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        return F.xxhash64(value).cast("double")
    number = coalesce_zero(F.nanvl(value.cast("double"), F.lit(0.0)))
    return F.greatest(F.lit(-1e300), F.least(number, F.lit(1e300)))


def _build_points(df: DataFrame, max_unsplit_bytes: float) -> DataFrame:
    """Give identical texts the same coordinates and append two tie-breaker coordinates."""
    duplicate_groups = (
        df.groupBy("text_hash")
        .agg(
            F.count("*").alias("n"),
            F.min("place").alias("shared"),
            F.sum("size").alias("bytes"),
        )
        .where("n > 1")
    )
    salt = F.when(F.col("bytes") > max_unsplit_bytes, F.xxhash64("doc_id")).otherwise(0)
    tie_breakers = F.array("text_hash", salt).cast("array<double>")
    points = salted_join(df, stage(duplicate_groups, "groups"), ["text_hash"], "left")
    points = points.withColumn(
        "place", F.concat(F.coalesce("shared", "place"), tie_breakers)
    )
    return stage(points.select(*df.columns), "points")


@dataclass
class _MedianSearch:
    """Search bounds for a node's median, along its widest dimension and the two tie-breakers."""

    axes: list[int]
    low: list[float]
    high: list[float]
    bytes_inside: int
    bytes_to_left: float

    @property
    def open_side(self) -> int | None:
        """The index of the first search axis whose bounds have not converged, if any."""
        return next((i for i in range(3) if self.low[i] < self.high[i]), None)

    def zoom(self, bins: list[Row]) -> None:
        """Narrow the bounds to the bin in which the left child's byte budget is exhausted."""
        *lower_bins, selected = sorted(bins, key=lambda row: row.bin)
        for row in lower_bins:
            if self.bytes_to_left < row.bytes:
                selected = row
                break
            self.bytes_to_left -= row.bytes
        self.low, self.high, self.bytes_inside = (
            selected.low,
            selected.high,
            selected.bytes,
        )


def _assign_leaves(points: DataFrame, num_dims: int, shards: int) -> DataFrame:
    """Add each point's leaf as ``shard``. Node ``n`` of a level has children ``2n``, ``2n + 1``."""
    points = points.withColumn("node", F.lit(0))
    leaf_counts, root_widths = [shards], None
    while max(leaf_counts) > 1:
        boxes = _collect_bounding_boxes(
            points, [F.col("place")[axis] for axis in range(num_dims + 2)], "node"
        )
        searches = {}
        for box in boxes:
            widths = [box.high[axis] - box.low[axis] for axis in range(num_dims)]
            root_widths = root_widths or [width or 1.0 for width in widths]
            if (num_leaves := leaf_counts[box.node]) > 1:
                split_axis = max(
                    range(num_dims), key=lambda axis: widths[axis] / root_widths[axis]
                )
                axes = [split_axis, num_dims, num_dims + 1]
                low, high = (
                    [bound[axis] for axis in axes] for bound in (box.low, box.high)
                )
                left_bytes = box.bytes * (num_leaves // 2) / num_leaves
                searches[box.node] = _MedianSearch(
                    axes, low, high, box.bytes, left_bytes
                )
        _find_medians(points, searches)
        points = _split_at_medians(points, searches)
        leaf_counts = [count for n in leaf_counts for count in (n // 2, n - n // 2)]

    leaf_nodes = [node for node, num_leaves in enumerate(leaf_counts) if num_leaves]
    shard = _lookup_by_node(
        {node: shard for shard, node in enumerate(leaf_nodes)}, "int"
    )
    return points.withColumn("shard", shard)


def _collect_bounding_boxes(
    points: DataFrame, coords: list[Column], *keys: str
) -> list[Row]:
    """Collect total bytes and the bounding box per key. The row count per shard is bounded."""
    return (
        points.groupBy(*keys)
        .agg(
            F.sum("size").alias("bytes"),
            F.array(*map(F.min, coords)).alias("low"),
            F.array(*map(F.max, coords)).alias("high"),
        )
        .collect()
    )


def _find_medians(points: DataFrame, searches: dict[int, _MedianSearch]) -> None:
    while searches := {
        node: s for node, s in searches.items() if s.open_side is not None
    }:
        bin_count = max(_MIN_BINS_PER_NODE, _BINS_PER_PASS // len(searches))
        boxes = {
            node: vars(search) | {"side": search.open_side, "bins": bin_count}
            for node, search in searches.items()
        }
        schema = "axes: array<int>, low: array<double>, high: array<double>, side: int, bins: int"
        axes, low, high, side = (
            F.col(f"box.{name}") for name in ("axes", "low", "high", "side")
        )
        key = _split_key(axes)
        fraction = (F.col("place")[axes[side]] - low[side]) / (high[side] - low[side])
        binned = (
            points.withColumn("box", _lookup_by_node(boxes, f"struct<{schema}>"))
            .where(
                all_of(value.between(low[i], high[i]) for i, value in enumerate(key))
            )
            .withColumn("bin", F.floor(fraction * F.col("box.bins")))
        )
        histograms = defaultdict(list)
        for row in _collect_bounding_boxes(binned, key, "node", "bin"):
            histograms[row.node].append(row)
        for node, search in searches.items():
            search.zoom(histograms[node])


def _split_at_medians(
    points: DataFrame, medians: dict[int, _MedianSearch]
) -> DataFrame:
    """Assign each row to a child node. Rows at the median go to the side that balances best."""
    splits = {
        node: {
            "axes": s.axes,
            "key": s.low,
            "is_left": 2 * s.bytes_to_left >= s.bytes_inside,
        }
        for node, s in medians.items()
    }
    key = F.array(*_split_key(F.col("cut.axes")))
    median = F.col("cut.key")
    goes_left = (key < median) | ((key == median) & F.col("cut.is_left"))
    split = _lookup_by_node(
        splits, "struct<axes: array<int>, key: array<double>, is_left: boolean>"
    )
    child = 2 * F.col("node") + F.when(goes_left, 0).otherwise(1)
    # explode() stops predicate pushdown from inlining each level's expression into the next.
    assigned = points.withColumn("cut", split).withColumn(
        "node", F.explode(F.array(child))
    )
    return assigned.drop("cut")


def _split_key(axes: Column) -> list[Column]:
    return [F.col("place")[axes[i]] for i in range(3)]


def _lookup_by_node(values: dict[int, object], data_type: str) -> Column:
    """Look up the row's node in a literal array, returning null if it has no entry."""
    lookup = [values.get(node) for node in range(max(values, default=0) + 1)]
    return F.get(F.from_json(F.lit(json.dumps(lookup)), f"array<{data_type}>"), "node")
