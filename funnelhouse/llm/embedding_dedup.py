"""Near-duplicate embedding detection with binary codes, multi-index hashing and exact reranking.

Exact duplicates are collapsed first. Each segment of a vector's learned code is the key of one hash
table, and a pair in the same bucket is linked if its exact cosine similarity meets the threshold.
To reduce shuffle size, the tables carry sketches with one byte per dimension, whose error bounds
rule out most pairs. Full-precision vectors are joined only to the remaining candidates. A pair is
counted only in the first table where it collides, and tasks emit a count and one edge per vector
instead of a list of pairs.
"""

from collections.abc import Callable
from functools import partial
from math import acos, ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.llm.components import connected_components, local_components
from funnelhouse.llm.quantisation import (
    BinaryQuantiser,
    fit_quantiser,
    rescale_rows,
    sketch,
)
from funnelhouse.llm.tiles import TILE_SIZE, Tile, map_tiles, replicate_to_tiles
from funnelhouse.operators.joins import salted_join
from funnelhouse.sources.scratch import stage

_TARGET_BUCKET_ROWS = 64
_MIN_SEGMENT_BITS = 4
_CANDIDATE_COLUMNS = ("node", "bucket", "tile", "stored", "probing")
# Upper bound on the combined floating-point rounding error of three angles, in radians.
_ROUNDING_TOLERANCE = 1e-5


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 4_096,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows into groups of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked only if their double-precision cosine similarity is at least ``threshold``.
    ``recall`` is the approximate fraction of pairs found exactly at the threshold; nearly all more
    similar pairs are found. The quantiser is fitted on at most ``sample_size`` distinct vectors,
    but every vector is indexed.

    A component is identified by its smallest id, and that row is kept. Vectors that are null, empty
    or zero, or contain a null or non-finite value, are never linked; nor are vectors of different
    lengths. Duplicate rows are linked to each other, and rows that share an id merge their
    components. A row with a null id has no links and no component, and is not kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and sample_size > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the sample above 0"
        )
    vec_id = F.col("vec_id")
    is_valid = vec_id.isNotNull() & _is_finite_nonzero(F.col("embedding"))
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    distinct_vectors = stage(
        embeddings.where(is_valid)
        .groupBy("embedding")
        .agg(F.min(vec_id).cast("long").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"digest": digest, "node": F.monotonically_increasing_id()}),
        "vectors",
    )
    clusters = _cluster_distinct_vectors(
        distinct_vectors, threshold, recall, sample_size, tile_side
    )

    members = embeddings.select(vec_id, F.when(is_valid, digest).alias("digest"))
    component_id = F.coalesce("component_id", vec_id.cast("long"))
    return salted_join(stage(members, "members"), clusters, ["digest"], "left").select(
        vec_id,
        coalesce_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(vec_id == component_id, F.lit(False)).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _cluster_distinct_vectors(
    distinct_vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    tile_side: int,
) -> DataFrame:
    """Return the link count and component id of each distinct vector, keyed by digest."""
    num_vectors = distinct_vectors.count()
    if num_vectors == 0:
        return distinct_vectors.select("digest", "copies", "node").toDF(
            "digest", "n_links", "component_id"
        )

    is_sampled = (
        F.pmod(
            F.xxhash64("digest"), F.lit(max(1, num_vectors // (2 * sample_size + 64)))
        )
        == 0
    )
    sample = (
        distinct_vectors.where(is_sampled)
        .orderBy("digest")
        .limit(sample_size)
        .select("embedding")
    )
    segment_bits = max(_MIN_SEGMENT_BITS, ceil(log2(num_vectors / _TARGET_BUCKET_ROWS)))
    quantiser = fit_quantiser(
        sample.toArrow()["embedding"].to_numpy(), segment_bits, threshold, recall
    )

    neighbours = stage(
        _find_neighbours(distinct_vectors, quantiser, threshold, tile_side),
        "neighbours",
    )
    degrees = neighbours.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        neighbours.select(F.col("first_id").alias("node"), "other")
    )
    return (
        distinct_vectors.join(degrees, "node", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + coalesce_zero("links")).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )


def _find_neighbours(
    distinct_vectors: DataFrame,
    quantiser: BinaryQuantiser,
    threshold: float,
    tile_side: int,
) -> DataFrame:
    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = quantiser.encode(vectors.to_numpy(zero_copy_only=False))
        return pa.array([code.tobytes() for code in codes.astype(">u4")], pa.binary())

    @F.arrow_udf("sketch binary, error double")
    def compute_sketches(vectors: pa.Array) -> pa.Array:
        sketches = list(map(sketch, vectors.to_numpy(zero_copy_only=False)))
        return pa.array(
            sketches, pa.struct({"sketch": pa.binary(), "error": pa.float64()})
        )

    encoded = distinct_vectors.withColumns(
        {"code": encode("embedding"), "small": compute_sketches("embedding")}
    )
    codes = stage(encoded.select("node", "code", "small.*"), "codes")
    table_index = F.col("table")
    segment = F.conv(F.hex(F.substring("code", 4 * table_index + 1, 4)), 16, 10).cast(
        "long"
    )
    entries = codes.withColumn(
        "table", F.explode(F.lit(list(range(quantiser.segments))))
    ).select(
        "node",
        "code",
        "sketch",
        "error",
        (F.shiftleft(table_index.cast("long"), 32) + segment).alias("bucket"),
        F.lit(True).alias("stored"),
    )
    candidates = map_tiles(
        replicate_to_tiles(entries, "node", tile_side),
        partial(_select_candidates, threshold=threshold),
        "node long, bucket long, tile long, stored boolean, probing boolean",
    )
    return map_tiles(
        candidates.join(codes.select("node", "code"), "node").join(
            distinct_vectors.drop("digest"), "node"
        ),
        partial(_rerank, threshold=threshold),
        "node long, links long, first_id long, other long",
    )


def _candidates(tile: Tile) -> np.ndarray:
    """Return a stored-by-probing mask that excludes self-pairs and pairs from earlier tables."""
    stored = tile["stored"]
    probing = tile["probing"]
    table_index = tile["bucket"][0] >> 32
    is_new_pair = tile["node"][stored, None] != tile["node"][probing]
    for segments in _unpack_matrix(tile["code"], np.uint32).T[:table_index]:
        is_new_pair &= segments[stored, None] != segments[probing]
    return is_new_pair


def _select_candidates(tile: Tile, threshold: float) -> list[np.ndarray] | None:
    """Select the vectors that may have a link in the tile, based on their sketches.

    There are no false negatives: by the triangle inequality, the angle between two sketches exceeds
    the angle between the original vectors by at most the sum of their errors.
    """
    stored, probing = tile["stored"], tile["probing"]
    similarities = _cosine_similarities(
        tile["sketch"][stored], tile["sketch"][probing], _unpack_matrix
    )
    error_bounds = (
        tile["error"][stored, None] + tile["error"][probing] + _ROUNDING_TOLERANCE
    )
    candidate_pairs = _candidates(tile) & (
        np.arccos(similarities.clip(-1, 1)) <= acos(threshold) + error_bounds
    )
    is_candidate = np.zeros(len(tile["node"]), bool)
    is_candidate[tile["stored"]] = candidate_pairs.any(1)
    is_candidate[tile["probing"]] |= candidate_pairs.any(0)
    return (
        [tile[name][is_candidate] for name in _CANDIDATE_COLUMNS]
        if is_candidate.any()
        else None
    )


def _rerank(tile: Tile, threshold: float) -> list[np.ndarray] | None:
    stored, probing = tile["stored"], tile["probing"]
    similarities = _cosine_similarities(
        tile["embedding"][stored], tile["embedding"][probing]
    )
    adjacency = _candidates(tile) & (similarities >= threshold)
    if not adjacency.any():
        return None
    stored_ids = tile["first_id"][stored]
    nodes, roots = local_components(stored_ids, tile["first_id"][probing], adjacency)
    link_counts = np.zeros(len(stored), np.int64)
    link_counts[stored] = adjacency @ tile["copies"][probing]
    component_ids = roots[np.searchsorted(nodes, tile["first_id"])]
    should_emit = (link_counts > 0) | (component_ids != tile["first_id"])
    return [
        column[should_emit]
        for column in (tile["node"], link_counts, tile["first_id"], component_ids)
    ]


def _unpack_matrix(rows: np.ndarray, kind: type = np.int8) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, to_matrix: Callable = np.stack
) -> np.ndarray:
    similarities = np.zeros((len(left), len(right)))
    left_lengths, right_lengths = (
        np.fromiter(map(len, vectors), int) for vectors in (left, right)
    )
    for length in np.intersect1d(left_lengths, right_lengths):
        left_mask = left_lengths == length
        right_mask = right_lengths == length
        a = rescale_rows(to_matrix(left[left_mask]))
        b = rescale_rows(to_matrix(right[right_mask]))
        norms = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        similarities[np.ix_(left_mask, right_mask)] = a @ b.T / norms
    return similarities
