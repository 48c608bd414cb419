import random
from collections import Counter

import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    document,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, get_final_plan, rows_of, get_sample_dir


def brute_force_dedup(rows, window):
    words_by_doc = [split_words(row[1]) for row in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for row, words, ngrams in zip(rows, words_by_doc, ngrams_by_doc, strict=True):
        removed_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield row[0], len(words), len(removed_indices), deduped_text


@pytest.mark.parametrize(
    ("window", "minimiser_words", "bucket_runs"),
    [(12, 3, 10_000), (12, 3, 4), (9, 20, 1)],
)
def test_handles_overlapping_repeats_from_small_vocabulary(
    spark, window, minimiser_words, bucket_runs
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "ab"], k=rng.randint(5, 60))) for _ in range(40)
    ]
    texts += ["c " * window, "d " * (window + 1)]
    rows = [document(n, text) for n, text in enumerate(texts)]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, minimiser_words, bucket_runs
    )
    assert rows_of(result_df.drop("removed")) == rows_of(
        brute_force_dedup(rows, window)
    )


def test_removes_only_full_window_repeats_and_reports_spans(spark):
    long_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    rows = [
        document(n, f"x{n} {long_passage} y{n} {short_passage} z{n}") for n in range(30)
    ]
    rows.append(document(30, f"{generate_text(3, 40)} and\n{generate_text(3, 40)}"))
    result_df = remove_repeated_passages(
        documents(spark, rows), bucket_runs=20
    ).orderBy("doc_id")
    *cross_doc_rows, within_doc_row = result_df.collect()
    assert [row.text for row in cross_doc_rows] == [
        f"x{n} y{n} {short_passage} z{n}" for n in range(30)
    ]
    assert all(row.removed == [(1, 36)] for row in cross_doc_rows)
    assert (within_doc_row.text, within_doc_row.removed) == ("and", [(0, 40), (41, 81)])


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    result_df = remove_repeated_passages(odd_documents).drop("removed")
    assert rows_of(result_df) == rows_of(brute_force_dedup(make_edge_case_rows(), 35))
    assert rows_of(remove_repeated_passages(no_documents)) == []


def test_matches_sql_on_sample_data_and_scans_documents_once(spark):
    result_df = queries.repeated_passages(spark, get_sample_dir("sf0.01"))
    assert_matches_sql(
        result_df, queries.sql_definition("repeated_passages"), get_sample_dir("sf0.01")
    )
    assert get_final_plan(result_df).count("documents.parquet") == 1
