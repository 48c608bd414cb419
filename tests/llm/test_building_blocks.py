"""Check row mapping, prefix sums, tiling and connected components against brute-force results."""

import random
from itertools import accumulate, groupby, pairwise

import numpy as np
from pyspark.sql import functions as F

from funnelhouse.llm.components import connected_components
from funnelhouse.llm.prefix_sums import with_prefix_sum
from funnelhouse.llm.tasks import map_rows
from funnelhouse.llm.tiles import map_tiles, replicate_to_tiles
from tests.support import make_df, rows_of, settings


def test_map_rows_streams_whole_partition_across_arrow_batches(spark):
    def running_totals(rows):
        return ((total,) for total in accumulate(n for (n,) in rows))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1500"}):
        actual = rows_of(
            map_rows(spark.range(4_000, numPartitions=1), running_totals, "total long")
        )
    assert actual == [(total,) for total in accumulate(range(4_000))]


def test_prefix_sum_handles_skew_null_keys_and_duplicate_rows(spark):
    rows = [("hot", n, n % 5) for n in range(200)] + [(None, 1, 2)] * 90 + [("", 0, 7)]
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        totals = accumulate((row[2] for row in group_rows), initial=0)
        expected += [
            (*row, total) for row, total in zip(group_rows, totals, strict=False)
        ]
    df = make_df(spark, "group string, range int, weight int", rows).repartition(4)
    assert rows_of(
        with_prefix_sum(df, "total", F.col("weight"), "group", ["range"])
    ) == (rows_of(expected))


def test_each_pair_in_hot_bucket_appears_in_exactly_one_bounded_tile(spark):
    entries = [(0, n, n % 3 > 0) for n in range(150)] + [
        (1, 200, True),
        (1, 201, False),
    ]

    def generate_pairs(tile):
        left, right = np.meshgrid(
            tile["id"][tile["stored"]], tile["id"][tile["probing"]]
        )
        return left.ravel(), right.ravel(), np.full(left.size, len(tile["id"]))

    df = make_df(spark, "bucket long, id long, stored boolean", entries)
    tiled_df = replicate_to_tiles(df, "id", side=16)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows_of(
            map_tiles(tiled_df, generate_pairs, "a long, b long, size long")
        )
    expected = [
        (a, b) for x, a, stored in entries for y, b, _ in entries if stored and x == y
    ]
    assert [(a, b) for a, b, _ in actual if a != b] == [
        (a, b) for a, b in expected if a != b
    ]
    assert max(size for *_, size in actual) <= 50


def test_connected_components_handles_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(200, 260)] * 2
    degenerate_edges = [(900, 900), (None, 901)]
    edges_df = make_df(
        spark, "node long, other long", [*pairwise(chain), *star, *degenerate_edges]
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 500)
    ]
    assert rows_of(connected_components(edges_df)) == expected
