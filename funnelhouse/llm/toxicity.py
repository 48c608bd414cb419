"""Toxicity classifier with a counterfactual fairness penalty.

Abusive text often names its targets, so an unconstrained classifier learns that identity terms are
toxic. To reduce this bias, each identity term in a labelled sentence is swapped with the other terms
in its category, and the squared logit differences are added to the loss (counterfactual logit
pairing; Garg et al., 2019).

The model is a logistic regression on a text's distinct words and their prefixes. Spark counts these
features, selects the significant ones and aggregates examples and counterfactuals by feature vector.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, fsum, tanh

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from funnelhouse.functions.columns import ColumnOrName, present
from funnelhouse.llm.key_sets import KeySet
from funnelhouse.llm.logistic import SparseRows, fit_paired_logistic
from funnelhouse.llm.shingles import shingles
from funnelhouse.llm.tasks import map_rows, apply_text_udf
from funnelhouse.llm.texts import encode_utf8
from funnelhouse.operators.joins import make_lookup_join
from funnelhouse.sources.scratch import stage

# Neutral identity terms, grouped by category. Terms in one tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("she", "he"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "spanish",
        "turkish",
    ),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "sighted"),
    ("elderly", "old", "young", "teenage"),
)

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
_PREFIX_LENGTHS = (4, 5, 6, 7)
# A few words sharing a prefix are a stronger signal than one. Higher counts mostly reflect length.
_SATURATION_COUNT = 3
_SHINGLE_WORDS = 5
_COUNT_BATCH_SIZE = 400_000
# G-test critical value at p = 0.001 for a feature's association with toxic texts.
_MIN_EVIDENCE = 10.8
_L2_PENALTY = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with word and prefix weights and a bias term."""

    weights: Mapping[str, float]
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the whole text is toxic, treating null as empty."""
        return apply_text_udf(
            partial(self._chance, _Vocabulary(self.weights)), text, "double"
        )

    def _chance(self, vocabulary: "_Vocabulary", text: bytes) -> float:
        features = vocabulary.found_in(
            set(_WORD_PATTERN.findall(_decode_lowercase(text)))
        )
        return (
            1 + tanh((self.bias + fsum(self.weights[name] for name in features)) / 2)
        ) / 2


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    fairness: float = 4.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents that appear in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` labelled ids by hash and keeps every feature significantly
    associated with toxic texts. ``fairness`` weights each sentence's mean squared logit difference
    relative to one example's log loss; 0 disables the penalty.

    Label rows containing a null are ignored. An id with several labels is toxic if any of them is.
    An id with several rows becomes one example, using the text that sorts last. If either class is
    missing, all texts get the same score, which is below 0.5 unless the examples are toxic.
    """
    examples = _sample_examples(documents, labels, max_examples)
    features = _select_significant_features(_deduplicate_examples(examples))
    index = {row.feature: feature_id for feature_id, row in enumerate(features)}
    swaps = {
        term: [t for t in group if t != term]
        for group in identity_terms
        for term in group
    }
    vector_counts = (
        map_rows(
            examples.select("toxic", encode_utf8("text")),
            partial(_featurise_examples, index=index, swaps=swaps),
            "toxic boolean, added array<int>, removed array<int>, weight double",
        )
        .groupBy("toxic", "added", "removed", "weight")
        .count()
        .collect()
    )
    labelled = sorted(row for row in vector_counts if row.toxic is not None)
    pairs = sorted(
        (row for row in vector_counts if row.toxic is None), key=lambda row: row[1:]
    )

    def to_sparse(rows: list, scale: float) -> SparseRows:
        weights = [scale * row.weight * row["count"] for row in rows]
        return SparseRows.of(
            [(row.added, row.removed) for row in rows], weights, len(index)
        )

    # Regularise high-confidence features towards their log odds ratio, so they get weight even if
    # they always co-occur with others. Shrink weak ones to near 0 to limit noise in long texts.
    log_odds, confidence = (
        np.array([row[name] for row in features], float) for name in ("lean", "belief")
    )
    is_toxic = np.array([row.toxic for row in labelled], float)
    weights, bias = fit_paired_logistic(
        to_sparse(labelled, 1),
        is_toxic,
        to_sparse(pairs, fairness),
        log_odds * confidence,
        _L2_PENALTY / log_odds**4,
    )
    return ToxicityModel(dict(zip(index, weights.tolist(), strict=True)), bias)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.where(model.score() < threshold)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    doc_labels = (
        labels.where(present("doc_id", "toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    id_hash = F.xxhash64("doc_id")
    candidates = doc_labels.where(
        F.pmod(id_hash, F.lit(ceil((doc_labels.count() + 1) / (4 * limit)))) == 0
    )
    sampled_labels = stage(candidates.orderBy(id_hash, "doc_id").limit(limit), "labels")
    labelled = make_lookup_join(sampled_labels, ["doc_id"])(
        documents.select("doc_id", "text")
    )
    examples = labelled.where(present("toxic")).groupBy("doc_id", "toxic")
    return stage(examples.agg(F.max("text").alias("text")), "examples")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the label and UTF-8 text of one example per label and MinHash.

    Near-duplicates usually share a MinHash and are not independent evidence. Counting each one
    would make every rare word in a toxic text look significant, and long non-toxic texts contain
    many rare words.
    """
    hashed = examples.select(
        "doc_id", "toxic", apply_text_udf(_min_hash, "text", "long").alias("min_hash")
    )
    min_ids = hashed.groupBy("toxic", "min_hash").agg(F.min("doc_id").alias("doc_id"))
    return (
        KeySet(min_ids.select("doc_id"))
        .keep(examples)
        .select("toxic", encode_utf8("text"))
    )


def _min_hash(text: bytes) -> int:
    return min(map(xxh3_64_intdigest, shingles(text, _SHINGLE_WORDS)), default=0) >> 1


def _decode_lowercase(text: bytes) -> str:
    return text.decode(errors="replace").lower()


def _features(words: Iterable[str]) -> list[str]:
    """Return the distinct words, plus each prefix once per word, up to ``_SATURATION_COUNT``."""
    words = set(words)
    prefixes = Counter(
        [word[:n] + "-" for n in _PREFIX_LENGTHS for word in words if len(word) > n]
    )
    features = [*words, *prefixes]
    for n_emitted in range(1, _SATURATION_COUNT):
        features += [name for name, count in prefixes.items() if count > n_emitted]
    return features


class _Vocabulary:
    """Looks up selected features, using a prefix filter to skip words that cannot match."""

    def __init__(self, features: Iterable[str]):
        self._features = frozenset(features)
        self._starts = {name[: _PREFIX_LENGTHS[0]] for name in self._features}

    def candidates(self, words: Iterable[str]) -> list[str]:
        prefix_length = _PREFIX_LENGTHS[0]
        prefixes = self._starts
        return [word for word in words if word[:prefix_length] in prefixes]

    def found_in(self, words: Iterable[str]) -> Iterator[str]:
        return filter(self._features.__contains__, _features(self.candidates(words)))


def _count_features(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Yield partial counts per feature: document frequency, total and toxic occurrences."""
    counters = doc_freq, total_freq, toxic_freq = Counter(), Counter(), Counter()

    def flush() -> Iterator[tuple]:
        yield from (
            (name, n, total_freq[name], toxic_freq[name])
            for name, n in doc_freq.items()
        )
        for counter in counters:
            counter.clear()

    for toxic, text in examples:
        features = _features(_WORD_PATTERN.findall(_decode_lowercase(text)))
        doc_freq.update(set(features))
        total_freq.update(features)
        if toxic:
            toxic_freq.update(features)
        if len(doc_freq) >= _COUNT_BATCH_SIZE:
            yield from flush()
    yield from flush()


def _select_significant_features(examples: DataFrame) -> list[Row]:
    """Select all features significantly associated with toxic texts, using a G-test.

    ``lean`` is the smoothed log odds ratio. ``belief`` is the probability that the association is
    real, adjusted for the number of features tested.
    """
    counts = stage(
        map_rows(
            examples,
            _count_features,
            "feature string, texts long, found long, toxic long",
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "found", "toxic")))
        .where("texts > 1"),
        "features",
    )
    n_tests, base_rate = counts.agg(
        F.count("*"), F.try_divide(F.sum("toxic"), F.sum("found"))
    ).first()
    if not n_tests:
        return []
    base_rate = min(max(base_rate, 1e-6), 1 - 1e-6)
    n_toxic = F.col("toxic")
    n_clean = F.col("found") - F.col("toxic")

    def g_test_term(count: Column, expected: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / F.col("found") / expected)
        ).otherwise(0)

    scored = counts.select(
        "feature",
        F.log((n_toxic / base_rate + 2) / (n_clean / (1 - base_rate) + 2)).alias(
            "lean"
        ),
        (g_test_term(n_toxic, base_rate) + g_test_term(n_clean, 1 - base_rate)).alias(
            "evidence"
        ),
    )
    significant = scored.where(
        (F.col("lean") > 0) & (F.col("evidence") >= _MIN_EVIDENCE)
    )
    confidence = 1 / (1 + n_tests * F.exp(-F.col("evidence") / 2))
    return (
        significant.withColumn("belief", confidence)
        .orderBy(F.desc("evidence"), "feature")
        .collect()
    )


def _featurise_examples(
    examples: Iterator[tuple], index: Mapping[str, int], swaps: Mapping[str, list[str]]
) -> Iterator[tuple]:
    """Yield each example's features, plus unlabelled rows of those each swap adds and removes."""
    vocabulary = _Vocabulary(index)

    def vectorise(words: Iterable[str]) -> Counter:
        return Counter(index[name] for name in vocabulary.found_in(words))

    def to_indices(counts: Counter) -> list[int]:
        return sorted(counts.elements())

    for toxic, text in examples:
        sentences = [
            set(_WORD_PATTERN.findall(part))
            for part in _SENTENCE_END_PATTERN.split(_decode_lowercase(text))
        ]
        yield toxic, to_indices(vectorise(set().union(*sentences))), [], 1.0
        for words in sentences:
            for term in swaps.keys() & words:
                context = vocabulary.candidates(words - {term})
                before = vectorise([*context, term])
                for replacement in swaps[term]:
                    if (after := vectorise([*context, replacement])) != before:
                        weight = 1 / len(swaps[term])
                        yield None, to_indices(after - before), to_indices(
                            before - after
                        ), weight
