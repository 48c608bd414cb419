import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from funnelhouse.llm import queries
from funnelhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    simhash_groups,
)
from tests.llm.corpus import (
    document,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.graphs import find_connected_components
from tests.support import get_final_plan, make_df, rows_of, run_sql, get_sample_dir


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(bool(words), len(words) - 3))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def brute_force_clusters(rows, max_distance):
    rows_with_id = [row for row in rows if row[0] is not None]
    pairs = combinations(rows_with_id, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    component_by_id = find_connected_components(
        (doc_id for doc_id, _ in rows_with_id), edges
    )
    return [(doc_id, bits, component_by_id.get(doc_id)) for doc_id, bits in rows]


@pytest.mark.parametrize(("max_distance", "segments"), [(4, 3), (4, 2), (1, 3)])
def test_search_is_exact_at_hamming_threshold_and_in_dense_clusters(
    spark, max_distance, segments
):
    rng = random.Random(segments)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    originals = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        flip_random_bits(bits, max_distance + n % 2) for n, bits in enumerate(originals)
    ]
    dense_cluster = [flip_random_bits(2**64 - 1, rng.randint(2, 4)) for _ in range(150)]
    rows = list(
        enumerate([*originals, *neighbours, *dense_cluster, *[dense_cluster[0]] * 40])
    )
    df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(n, to_signed_int64(bits)) for n, bits in rows],
    )
    result_df = fingerprint_groups(df, max_distance, segments, tile_side=16)
    expected = [
        (doc_id, group) for doc_id, _, group in brute_force_clusters(rows, max_distance)
    ]
    assert rows_of(result_df.drop("fingerprint")) == expected


def test_matches_brute_force_on_sample_data(spark):
    rows = rows_of(
        run_sql("SELECT doc_id, text FROM documents", get_sample_dir("sf0.01"))
    )
    expected = brute_force_clusters(
        [(doc_id, fingerprint(text)) for doc_id, text in rows], 4
    )
    result_df = queries.simhash_duplicates(spark, get_sample_dir("sf0.01"))
    assert rows_of(result_df) == [
        (doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected
    ]


def test_handles_edge_cases_and_empty_input(spark, no_documents):
    rows = make_edge_case_rows(long_words=140_000)
    expected = brute_force_clusters([(row[0], fingerprint(row[1])) for row in rows], 4)
    result_df = simhash_groups(documents(spark, rows))
    assert rows_of(result_df) == rows_of(
        (doc_id, to_signed_int64(bits), group) for doc_id, bits, group in expected
    )
    assert rows_of(simhash_groups(no_documents)) == []


def test_deduplication_keeps_one_row_per_group_and_all_columns(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert [row[0] for row in rows_of(deduped_df)] == [
        None,
        None,
        -(2**63),
        1,
        3,
        6,
        7,
        8,
        9,
    ]


def test_deduplication_does_not_shuffle_text(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [document(n, generate_text(n % 3, 40)) for n in range(9)])
    )
    assert [row[0] for row in rows_of(deduped_df)] == [0, 1, 2]
    assert "hashpartitioning" not in get_final_plan(deduped_df)
