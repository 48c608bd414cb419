from itertools import product

import numpy as np

from funnelhouse.llm.crowds import bucket_components
from tests.llm.graphs import find_connected_components
from tests.support import make_df, rows_of

ENTRIES_SCHEMA = "bucket long, stored boolean, node long, place long"


def find_components_and_count_comparisons(spark, entries, reach):
    comparisons = spark.sparkContext.accumulator(0)

    def find_edges(tile):
        stored, probing = tile["stored"], tile["probing"]
        is_match = abs(tile["place"][stored, None] - tile["place"][probing]) <= reach
        comparisons.add(is_match.size)
        rows, columns = np.nonzero(is_match)
        return tile["node"][stored][rows], tile["node"][probing][columns]

    components = rows_of(
        bucket_components(
            make_df(spark, ENTRIES_SCHEMA, entries), "place", find_edges, side=16
        )
    )
    return components, comparisons.value


def brute_force_components(entries, reach):
    edges = [
        (a, b)
        for (bucket, stored, a, x), (other_bucket, _, b, y) in product(
            entries, repeat=2
        )
        if stored and bucket == other_bucket and abs(x - y) <= reach
    ]
    root_by_node = find_connected_components((node for _, _, node, _ in entries), edges)
    return sorted((node, root) for node, root in root_by_node.items() if node != root)


def test_dense_cluster_avoids_all_pairs_comparison_and_keeps_peripheral_nodes(spark):
    # Two chains each connect to the dense cluster through a single node; the last node is isolated.
    positions = [*range(500), 999, 1_499, -500, -1_000, 5_000]
    entries = [
        (bucket, True, n, pos) for bucket in range(2) for n, pos in enumerate(positions)
    ]
    actual, comparisons = find_components_and_count_comparisons(
        spark, entries, reach=500
    )
    assert actual == [(node, 0) for node in range(1, 504)]
    assert comparisons < 0.1 * 2 * len(positions) ** 2


def test_sparsely_connected_hot_bucket_matches_brute_force(spark):
    entries = [(0, n % 3 > 0, n, n + n // 7) for n in range(150)] + [(1, False, 200, 0)]
    actual, _ = find_components_and_count_comparisons(spark, entries, reach=1)
    assert actual == brute_force_components(entries, reach=1)
