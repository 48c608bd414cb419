import random
import re
from itertools import pairwise

import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.license_templates import TEMPLATES
from funnelhouse.llm.licenses import block_stride, scan_licenses
from tests.llm.corpus import document, documents, make_edge_case_rows, generate_text
from tests.support import rows_of, run_sql, get_sample_dir


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filters_retain_all_blocks_meeting_threshold(spark, threshold):
    rng = random.Random(1)

    def make_random_text(max_words):
        return " ".join(
            rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(2, max_words))
        )

    templates = [(f"t{n}", make_random_text(14)) for n in range(25)]
    rows = [document(n, make_random_text(90)) for n in range(40)]
    expected = []
    for doc_id, content, *_ in rows:
        bigrams = list(pairwise(content.split()))
        for template_id, (_, template) in enumerate(templates):
            template_bigrams = set(pairwise(template.split()))
            stride = block_stride(len(template.split()))
            for start in range(0, len(bigrams), stride):
                containment = len(
                    template_bigrams & set(bigrams[start : start + 2 * stride])
                ) / len(template_bigrams)
                if containment >= threshold:
                    expected.append((doc_id, start, template_id, containment))

    scanned_df = scan_licenses(documents(spark, rows), threshold, templates)
    actual_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    assert rows_of(
        actual_df.select("doc_id", "start", "template", "containment")
    ) == rows_of(expected)
    assert expected


def test_distinguishes_similar_licenses_regardless_of_formatting(spark):
    wrapped = (text.upper().replace(" ", "\n * ") for _, text in TEMPLATES)
    rows = [
        document(n, f"{generate_text(n, n)} {text} {generate_text(n, 9)}")
        for n, text in enumerate(wrapped)
    ]
    actual_df = scan_licenses(documents(spark, rows), phrases=()).select(
        "doc_id", "labels", "score"
    )
    assert rows_of(actual_df) == [
        (n, [label], 1.0) for n, (label, _) in enumerate(TEMPLATES)
    ]


def test_edited_notice_still_matches(spark):
    # Deliberately change one word of the license notice.
    edited = dict(TEMPLATES)["bsd"].replace("permitted", "allowed")
    [row] = scan_licenses(documents(spark, [document(1, edited)])).collect()
    assert row.labels == ["bsd"] and 0.8 <= row.score < 1


def test_edge_case_documents_have_no_findings(odd_documents, no_documents):
    expected = [
        (row[0], len(split_words(row[1])), [], [], [], 0.0)
        for row in make_edge_case_rows()
    ]
    assert rows_of(scan_licenses(odd_documents)) == rows_of(expected)
    assert rows_of(scan_licenses(no_documents)) == []


def test_detects_license_phrases_in_sample_data(spark):
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc_id, text, *_ in rows_of(
        run_sql("FROM documents", get_sample_dir("sf0.01"))
    ):
        words = split_words(text)
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for n in (2, 3)
            for pos in range(len(words))
        )
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        phrase_labels = set(matches.values())
        notices = {
            "All rights reserved.": "all-rights-reserved",
            "under CC BY-NC 4": "cc-by-nc",
        }
        labels = phrase_labels | {
            label for notice, label in notices.items() if notice in text
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        joined_labels = (
            ",".join(sorted(label_set)) for label_set in (phrase_labels, labels)
        )
        expected.append(
            (doc_id, len(words), len(matches), *match_bounds, *joined_labels)
        )
    assert (
        rows_of(queries.license_findings(spark, get_sample_dir("sf0.01")).drop("score"))
        == expected
    )
