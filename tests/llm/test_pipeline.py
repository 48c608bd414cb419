from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from funnelhouse.llm.packing import assemble_sequences
from funnelhouse.llm.queries import EOS_TOKEN_ID, TOKENIZER, read_corpus
from funnelhouse.llm.tokens import resolve_tokenizer_path
from funnelhouse.sources.scratch import stage
from tests.llm.corpus import document, documents, generate_text, split_words
from tests.support import rows_of, run_sql, get_sample_dir


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = get_sample_dir("sf0.01")
    stage_dfs = [read_corpus(spark, data_dir)]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = map(rows_of, stage_dfs)

    assert set(raw) > set(non_toxic) > set(exact_deduped) > set(near_deduped)
    labels = dict(rows_of(run_sql("SELECT doc_id, toxic FROM labels", data_dir)))
    dropped_by_label = Counter(labels.get(row[0]) for row in set(raw) - set(non_toxic))
    assert (
        dropped_by_label[1] >= 0.8 * sum(labels.values()) and dropped_by_label[0] <= 2
    )

    def normalise_texts(rows):
        return sorted("".join(split_words(row[1])) for row in rows)

    assert normalise_texts(exact_deduped) == sorted(set(normalise_texts(non_toxic)))
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows) for rows in (near_deduped, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before)
        <= len({row[3] for row in near_deduped}) / 2
    )
    assert [row[0] for row in packed if row[1] == 0] == [row[0] for row in mixed]


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, odd_documents):
    stage_dfs = [odd_documents]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(
            stage(transform(spark, stage_dfs[-1], get_sample_dir("sf0.01")), name)
        )
    assert all(df.dtypes == odd_documents.dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = map(rows_of, stage_dfs)

    assert non_toxic == raw
    assert [row[0] for row in exact_deduped] == [
        None,
        -(2**63),
        2,
        5,
        6,
        7,
        8,
        9,
        9,
        2**63 - 1,
    ]
    assert set(near_deduped) < set(exact_deduped) and len(
        {row[0] for row in near_deduped}
    ) == len(near_deduped)
    assert mixed and all(split_words(row[1]) for row in mixed)
    assert [row[0] for row in packed if row[1] == 0] == [row[0] for row in mixed]


def test_training_sequences_can_be_assembled_from_packing_output_alone(spark):
    texts = [
        generate_text(n, word_count)
        for n, word_count in enumerate([0, 7, 300, 900, 5_000])
    ]
    df = documents(spark, [document(n, text) for n, text in enumerate(texts)])
    packed_df = stage(
        corpus_pipeline.best_fit_packing(spark, df, get_sample_dir("sf0.001")), "packed"
    )
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )

    recovered = [[] for _ in texts]
    placements_df = packed_df.select(
        "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in rows_of(placements_df):
        recovered[doc_id] += np.frombuffer(
            sequences[sequence_id], "<u4", length, 4 * offset
        ).tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    encoded = (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
    assert recovered == [[*ids, EOS_TOKEN_ID] for ids in encoded]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, no_documents, name):
    transform = dict(corpus_pipeline.STAGES)[name]
    assert rows_of(transform(spark, no_documents, get_sample_dir("sf0.001"))) == []


def test_toxicity_stage_classifies_unlabelled_documents(spark):
    # Synthetic documents whose IDs are not in the labels table.
    rows = [
        document(-1, "You pathetic idiot, you are trash."),
        document(-2, "A fine morning."),
    ]
    non_toxic_df = corpus_pipeline.toxicity(
        spark, documents(spark, rows), get_sample_dir("sf0.01")
    )
    assert [row[0] for row in rows_of(non_toxic_df)] == [-2]
