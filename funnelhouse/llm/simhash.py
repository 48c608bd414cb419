"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance are within an even smaller distance in at least one
segment. Each segment therefore keys a hash table, and a fingerprint probes the Hamming ball around
its segment value in each table. Candidates are verified on all 64 bits, so the search is exact.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.llm.components import local_components
from funnelhouse.llm.crowds import bucket_components
from funnelhouse.llm.key_sets import KeySet
from funnelhouse.llm.shingles import shingles
from funnelhouse.llm.tasks import apply_text_udf
from funnelhouse.llm.tiles import TILE_SIZE, Tile
from funnelhouse.operators.joins import salted_join, union_by_name
from funnelhouse.sources.scratch import stage

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a
    shingle is treated as a single shingle. A null or blank text has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), text, "long"
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Blank texts are matched like any other. Rows that
    share an id are treated as one document with several fingerprints. Rows with a null id are never
    matched and get a null ``component_id``.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = stage(documents.select("doc_id", fingerprint), "fingerprints")
    return fingerprint_groups(fingerprints, max_distance, segments)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each :func:`simhash_groups` component.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept. Only texts that share an id are shuffled, unless there are too many ids to drop to
    broadcast them.
    """
    is_representative = F.bool_and(F.col("doc_id") == F.col("component_id"))
    duplicates = stage(
        simhash_groups(documents, shingle_words, max_distance)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(is_representative.alias("leads"), F.count("*").alias("copies"))
        .where("copies > 1 OR NOT leads"),
        "near-copies",
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = KeySet(duplicates.select("doc_id")).drop(rows)
    if not (shared_ids := duplicates.where("leads").select("doc_id")).isEmpty():
        rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
        first_rows = (
            KeySet(shared_ids).keep(rows).withColumn("rank", rank).where("rank = 1")
        )
        deduplicated = union_by_name([deduplicated, first_rows])
    return deduplicated.select("row.*")


def fingerprint_groups(
    fingerprints: DataFrame,
    max_distance: int = 4,
    segments: int = 3,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialised table of ``doc_id`` and ``fingerprint``.

    ``segments`` affects only performance. Three segments work well up to about ten billion distinct
    fingerprints. Beyond that, use two: the much smaller buckets outweigh the larger Hamming balls.
    """
    if not 2 <= segments <= _BITS or max_distance < 0:
        raise ValueError(f"use 2 to {_BITS} segments and a distance of at least 0")
    has_id = F.col("doc_id").isNotNull()
    min_id = F.min("doc_id").cast("long").alias("node")
    nodes = stage(
        fingerprints.where(has_id).groupBy("fingerprint").agg(min_id), "distinct"
    )

    probes = _generate_probes(nodes, max_distance, segments)
    verify = partial(_verify_candidates, max_distance=max_distance)
    components = bucket_components(probes, "fingerprint", verify, tile_side)
    groups = nodes.join(components, "node", "left")
    return salted_join(fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.when(has_id, F.coalesce("component_id", "node")).alias("component_id"),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(xxh64_intdigest, shingles(text, shingle_words), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while (chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += chunk.size
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def _generate_probes(nodes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Return one row for each fingerprint and each bucket it probes.

    A pair outside every segment's Hamming ball differs in at least ``sum(radius + 1)`` bits, and
    the radii are chosen so that this equals ``max_distance + 1``. Distance is symmetric, so only
    the larger of two segment values needs to probe for the other.
    """
    tables, shift = [], 0
    for segment in range(segments):
        width = (_BITS + segment) // segments
        radius = (max_distance + 1 + segment) // segments - 1
        flip_masks = [
            sum(1 << bit for bit in bits)
            for count in range(radius + 1)
            for bits in combinations(range(width), count)
        ]
        segment_value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(
            (1 << width) - 1
        )
        shift += width
        if not flip_masks:
            continue
        probe_value = segment_value.bitwiseXOR(F.col("flip"))
        tables.append(
            nodes.withColumn("flip", F.explode(F.lit(flip_masks)))
            .where(probe_value <= segment_value)
            .select(
                (probe_value * segments + segment).alias("bucket"),
                (F.col("flip") == 0).alias("stored"),
                "fingerprint",
                "node",
            )
        )
    return union_by_name(tables)


def _verify_candidates(
    tile: Tile, max_distance: int
) -> tuple[np.ndarray, np.ndarray] | None:
    bits = tile["fingerprint"].view(np.uint64)
    stored = tile["stored"]
    probing = tile["probing"]
    left = tile["node"][stored]
    right = tile["node"][probing]
    is_match = np.bitwise_count(bits[stored, None] ^ bits[probing]) <= max_distance
    is_match &= left[:, None] != right
    if not is_match.any():
        return None
    nodes, roots = local_components(left, right, is_match)
    return nodes[nodes != roots], roots[nodes != roots]
