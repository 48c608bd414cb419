from collections import Counter
from itertools import cycle

import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.corpus import (
    document,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_final_plan, rows_of, run_sql, get_sample_dir


def count_words_per_source(rows):
    word_counts = Counter()
    for _, text, _, source, *_ in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def compute_reference_targets(word_counts):
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1]), strict=False))
    targets = {}
    while True:
        remaining = 1.5 * word_counts.total() - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * word_counts[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * word_counts[source]
            del weights[source]


def assert_valid_mixing_plan(plan, rows):
    plan = rows_of(
        plan.select("doc_id", "size", "source", "source_size", "target", "taken")
    )
    assert [row[:2] for row in plan] == rows_of(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    word_counts = count_words_per_source(rows)
    targets = compute_reference_targets(word_counts)
    totals = Counter()
    truncated_counts = Counter()
    for _, size, source, source_size, target, taken in plan:
        assert (source_size, target) == (
            word_counts[source],
            pytest.approx(targets[source]),
        )
        epochs = int(target + 0.5) // max(1, source_size)
        assert epochs * size <= taken <= min(2, epochs + 1) * size
        totals[source] += taken
        truncated_counts[source] += taken % max(1, size) > 0
    assert all(
        abs(totals[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_counts.values()) <= 1


def test_plan_is_valid_on_sample_data(spark):
    rows = rows_of(run_sql("FROM documents", get_sample_dir("sf0.01")))
    assert_valid_mixing_plan(queries.source_mix(spark, get_sample_dir("sf0.01")), rows)


def test_plan_handles_skew_and_edge_cases_regardless_of_row_order(spark):
    rows = [
        *make_edge_case_rows(300),
        *(document(100 + n, generate_text(n, 20)) for n in range(90)),
    ]
    rows += [document(50, "same row")] * 30 + [document(51, None, source="blank")]
    plan = plan_mix(documents(spark, rows), queries.MIX_CONFIG)
    assert_valid_mixing_plan(plan, rows)
    assert rows_of(
        plan_mix(documents(spark, rows[::-1], 1), queries.MIX_CONFIG)
    ) == rows_of(plan)


def test_plan_uses_running_totals_for_high_cardinality_sources(spark):
    rows = [
        document(n, "a " * (n % 9), source=f"host {n}" if n else None)
        for n in range(3_000)
    ]
    plan = plan_mix(documents(spark, rows), queries.MIX_CONFIG)
    assert_valid_mixing_plan(plan, rows)
    assert "currentrow$(), unboundedfollowing$()" not in get_final_plan(plan)


def test_mix_matches_target_word_counts(odd_documents):
    mixed_df = mix(odd_documents, queries.MIX_CONFIG)
    assert mixed_df.dtypes == odd_documents.dtypes
    rows = rows_of(mixed_df)
    assert dict(count_words_per_source(rows)) == pytest.approx(
        compute_reference_targets(count_words_per_source(make_edge_case_rows())),
        abs=0.5,
    )
    for doc_id, text, _, _, n_chars, *_ in rows:
        assert n_chars == len(text)
        assert any(
            row[0] == doc_id and row[1].startswith(text)
            for row in make_edge_case_rows()
        )


@pytest.mark.parametrize("volume", [0, 0.37, 1, 1.61, 3])
def test_mix_matches_plan(spark, volume):
    sources = ["web", None, "", "web"]
    rows = [
        document(n, generate_text(n, n % 9), source=sources[n % 4]) for n in range(120)
    ]
    rows += [document(200, "the same row again", source="copies")] * 30
    df = documents(spark, rows)
    config = MixConfig([1], volume, max_epochs=3)

    expected = []
    totals_df = (
        plan_mix(df, config).where("taken > 0").groupBy("doc_id", "size").sum("taken")
    )
    for doc_id, size, taken in rows_of(totals_df):
        expected += [
            (doc_id, min(size, taken - start)) for start in range(0, taken, size)
        ]
    actual = [(row[0], len(split_words(row[1]))) for row in rows_of(mix(df, config))]
    assert sorted(actual) == sorted(expected)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [document(n, "a b c d", source=["x", None, "z"][n % 3]) for n in range(30)]
    plan = plan_mix(documents(spark, rows), MixConfig({"x": 2, None: 1}, volume=0.25))
    assert rows_of(plan.groupBy("source").sum("taken")) == [
        (None, 10),
        ("x", 20),
        ("z", 0),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert rows_of(mix(no_documents, queries.MIX_CONFIG)) == []
