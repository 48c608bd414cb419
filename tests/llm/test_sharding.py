import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import document, documents, make_edge_case_rows, generate_text
from tests.support import make_df, rows_of, run_sql, get_sample_dir


def sum_bytes_per_shard(manifest):
    sizes = defaultdict(list)
    for shard, slot, size in rows_of(manifest.select(["shard", "slot", "size"])):
        assert slot == len(sizes[shard])
        sizes[shard].append(size)
    return {shard: sum(doc_sizes) for shard, doc_sizes in sizes.items()}


def compute_sizes_and_checksums(rows):
    encoded = ((doc_id, (text or "").encode()) for doc_id, text, *_ in rows)
    return rows_of(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )


def test_shards_match_recursive_weighted_median_splits(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(n, 5 + n % 36), rng.random(), rng.gauss(0, 1e6))
        for n in range(400)
    ]

    def get_range(node_rows, axis):
        return max(row[axis] for row in node_rows) - min(row[axis] for row in node_rows)

    def build_leaves(node_rows, count):
        if count == 1:
            return [node_rows]
        axis = max(
            (2, 3), key=lambda axis: get_range(node_rows, axis) / get_range(rows, axis)
        )
        node_rows = sorted(node_rows, key=lambda row: row[axis])
        prefix_sums = list(
            accumulate((len(row[1].encode()) + 1 for row in node_rows), initial=0)
        )
        target_bytes = prefix_sums[-1] * (count // 2) / count
        split = min(
            range(len(prefix_sums)),
            key=lambda i: (abs(prefix_sums[i] - target_bytes), -i),
        )
        return build_leaves(node_rows[:split], count // 2) + build_leaves(
            node_rows[split:], count - count // 2
        )

    df = make_df(spark, "doc_id long, text string, x double, y double", rows)
    result_df = assign_shards(df, shards=5, dimensions=["x", "y"]).select(
        "doc_id", "shard"
    )
    expected = [
        (row[0], shard)
        for shard, leaf in enumerate(build_leaves(rows, 5))
        for row in leaf
    ]
    assert rows_of(result_df) == rows_of(expected)


def test_sample_data_yields_16_balanced_shards_with_duplicates_colocated(spark):
    rows = rows_of(run_sql("FROM documents", get_sample_dir("sf0.1")))
    manifest = queries.document_shards(spark, get_sample_dir("sf0.1")).toArrow()
    assert rows_of(
        manifest.select(["doc_id", "size", "text_crc32"])
    ) == compute_sizes_and_checksums(rows)
    sizes = sum_bytes_per_shard(manifest)
    assert list(sizes) == list(range(16)) and max(sizes.values()) < 1.08 * min(
        sizes.values()
    )
    groups = (
        manifest.to_pandas()
        .groupby("text_crc32")
        .agg({"size": "sum", "shard": "nunique"})
    )
    assert groups[groups["size"] <= max(manifest["size"].to_pylist())].shard.max() == 1


def test_heavily_duplicated_text_spans_shards_to_meet_target_size(spark):
    rows = [document(n, "x" * 99 if n % 4 else f"{n:099}") for n in range(400)]
    manifest = assign_shards(documents(spark, rows), target_bytes=10_000).toArrow()
    assert sum_bytes_per_shard(manifest) == dict.fromkeys(range(4), 10_000)


def test_edge_case_documents_are_written_exactly_once(spark, odd_documents, tmp_path):
    manifest = assign_shards(odd_documents, shards=3)
    assert rows_of(
        manifest.select("doc_id", "size", "text_crc32")
    ) == compute_sizes_and_checksums(make_edge_case_rows())
    write_shards(odd_documents, manifest, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(written_df.drop("shard")) == rows_of(odd_documents.drop("shard"))
    assert rows_of(written_df.select("doc_id", "shard")) == rows_of(
        manifest.select("doc_id", "shard")
    )
    assert set(sum_bytes_per_shard(manifest)) <= {0, 1, 2}


def test_handles_empty_input_and_rejects_invalid_arguments(no_documents):
    assert rows_of(assign_shards(no_documents, shards=2)) == []
    for kwargs in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(no_documents, **kwargs)
