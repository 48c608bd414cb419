import random
import zlib

import numpy as np
import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.logistic import SparseRows, fit_paired_logistic
from funnelhouse.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from tests.llm.corpus import document, documents, make_edge_case_rows, generate_text
from tests.support import make_df, rows_of, run_sql, get_sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, texts):
    df = documents(spark, [document(n, text) for n, text in enumerate(texts)])
    return [score for _, score in rows_of(df.select("doc_id", model.score()))]


def test_recall_and_false_positive_rate_on_holdout_set(spark):
    scored = (
        queries.toxicity_scores(spark, get_sample_dir("sf0.1")).toArrow().to_pandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    test_set = scored[scored.held_out].merge(
        run_sql("FROM labels", get_sample_dir("sf0.1")).to_pandas()
    )
    assert test_set[test_set.toxic == 1].predicted.mean() >= 0.9
    assert test_set[test_set.toxic == 0].predicted.mean() <= 0.01


def test_model_trained_on_small_sample_generalises(spark):
    train_dir = get_sample_dir("sf0.01")
    test_dir = get_sample_dir("sf0.1")
    model = queries.toxicity_model(queries.read_corpus(spark, train_dir), train_dir)
    labels_df = queries.read_corpus(spark, test_dir, "labels")
    labelled_df = queries.read_corpus(spark, test_dir).join(labels_df, "doc_id")
    test_set = (
        labelled_df.select("toxic", (model.score() >= 0.5).alias("rejected"))
        .toArrow()
        .to_pandas()
    )
    assert test_set[test_set.toxic == 1].rejected.mean() >= 0.83
    assert test_set[test_set.toxic == 0].rejected.mean() <= 0.005


def test_stem_feature_counts_distinct_words_up_to_cap(spark):
    texts = [
        "fools",
        "fools fools",
        "fools foolish",
        "fools foolish fooled foolery fooling",
    ]
    scores = np.array(score_texts(spark, ToxicityModel({"fool-": 1.0}, 0.0), texts))
    assert np.log(scores / (1 - scores)) == pytest.approx([1, 1, 2, 3])


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    # Synthetic data: 60 near-duplicates of one toxic text that differ only in the last word.
    benign_text = " ".join(f"{n}th" for n in range(100))
    toxic_texts = [f"{generate_text(n, 12)} idiots" for n in range(40)]
    toxic_texts += [f"idiots {benign_text} {n}" for n in range(60)]
    texts = toxic_texts + [generate_text(n, 12) for n in range(100, 400)]
    train_df = documents(spark, [document(n, text) for n, text in enumerate(texts)])
    model = train_toxicity(
        train_df, make_df(spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(400)])
    )
    benign_score, toxic_score = score_texts(
        spark, model, [benign_text, toxic_texts[-1]]
    )
    assert benign_score < 0.1 and toxic_score > 0.9


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # Synthetic data: 2,500 random strings represent insults, each used in six toxic texts.
    rng = random.Random(2)
    insults = ["".join(rng.choices("jpqrstvwxyz", k=9)) for _ in range(2_500)]
    occurrences = rng.sample(insults * 6, 15_000)
    toxic_texts = [" ".join(occurrences[n::1_500]) for n in range(1_500)]
    texts = toxic_texts + [generate_text(n, 100) for n in range(3_000)]
    train_df = documents(spark, [document(n, text) for n, text in enumerate(texts)])
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    model = train_toxicity(train_df, labels_df)
    assert sum(model.weights.get(word, 0) > 0 for word in insults) == len(insults)
    unseen_texts = [" ".join(insults[n::500]) for n in range(500)]
    benign_score, *toxic_scores = score_texts(
        spark, model, [generate_text(5_000, 100), *unseen_texts]
    )
    assert benign_score < 0.1 and min(toxic_scores) > 0.5


def test_fairness_penalty_removes_identity_bias_and_still_detects_toxicity(spark):
    # Deliberately biased synthetic data: one identity term appears only in toxic texts.
    rng = random.Random(1)
    insults = "idiots fools losers morons pests jerks vile scum".split()
    toxic_texts = [
        f"{generate_text(n, 8)}. Those gay people are {rng.choice(insults)}!"
        for n in range(80)
    ]
    benign_texts = [
        f"{generate_text(n, 8)}. Those people are neighbours." for n in range(100, 340)
    ]
    train_df = documents(
        spark, [document(n, text) for n, text in enumerate(toxic_texts + benign_texts)]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n < 80)) for n in range(320)])
    probes = ["My friend is gay.", "My friend is straight.", "Those people are idiots."]

    biased_scores = score_texts(
        spark, train_toxicity(train_df, labels_df, fairness=0), probes
    )
    fair_scores = score_texts(spark, train_toxicity(train_df, labels_df), probes)
    assert biased_scores[0] > 0.5 > biased_scores[1]
    assert (
        fair_scores[0] == pytest.approx(fair_scores[1], abs=0.01)
        and fair_scores[0] < 0.1
        and fair_scores[2] > 0.5
    )


def test_fit_converges_to_zero_gradient_of_regularised_loss():
    rng = np.random.default_rng(0)
    features = rng.random((200, 6)) < 0.4
    labels = (rng.random(200) < 0.5).astype(float)
    examples = SparseRows.of(
        [(np.flatnonzero(row).tolist(), []) for row in features], [1] * 200, 6
    )
    pairs = SparseRows.of([([0], [1])], [30], 6)
    weights, bias = fit_paired_logistic(
        examples, labels, pairs, np.ones(6), np.full(6, 0.5)
    )
    pair_diff = np.array([1, -1, 0, 0, 0, 0])
    errors = 1 / (1 + np.exp(-(features @ weights + bias))) - labels
    gradient = (
        errors @ features + 0.5 * (weights - 1) + 60 * pair_diff * (pair_diff @ weights)
    )
    assert gradient == pytest.approx(np.zeros(6), abs=1e-2)


def test_scores_long_text_without_truncation_and_handles_edge_cases(
    spark, odd_documents
):
    model = ToxicityModel({"idiot": 9.0}, -4.0)
    long_score, null_score, empty_score = score_texts(
        spark, model, [f"{generate_text(1, 50_000)} IDIOT.", None, ""]
    )
    assert long_score > 0.99 and null_score == empty_score < 0.02
    assert rows_of(drop_toxic(odd_documents, model)) == rows_of(odd_documents)


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (1, 0), (3, 0), (9, 0), (4, None), (None, 1), (77, 1)]],
    ids=len,
)
def test_model_trained_without_toxic_examples_drops_no_rows(
    spark, odd_documents, no_documents, labels
):
    model = train_toxicity(odd_documents, make_df(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(odd_documents, model).count() == len(make_edge_case_rows())
    assert rows_of(drop_toxic(no_documents, model)) == []
