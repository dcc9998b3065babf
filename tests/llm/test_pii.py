"""Tests for PII detection. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsloom.llm import queries
from opsloom.llm.pii import estimate_reliabilities, detect_pii
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_docs_df,
    write_documents,
    generate_text,
    read_docs,
    collect_tuples,
)

FRAGMENTS = [
    *"..--  @@+()_%\n😀éa0019",
    *(
        "a@b.c",
        "x.y@mail.example.com",
        "255",
        "256",
        "0007",
        "10.0.0.1",
        "1.2.3",
        "4111",
    ),
    *(
        "4111 1111 1111 1111",
        "378282246310005",
        "+1 (202) 555-0143",
        "+49 30 1234",
        "555-0100",
    ),
]


def test_personal_data_query_matches_brute_force(spark, corpus):
    report_df = queries.personal_data(spark, corpus).drop("spans")
    assert_rows_equal(report_df, brute_force.personal_data(read_docs(corpus)))


def test_rule_based_spans_are_exact_and_preserved_in_random_text(spark, tmp_path):
    rng = random.Random(5)
    docs = [(n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(1500)]
    docs += [
        (-1, "a@b.c_d@e.f"),
        (-2, "1.2.3.4.5.6.7.8"),
        (-3, "+4111111111111111@a.b"),
    ]
    report_df = queries.personal_data(spark, write_documents(tmp_path, docs))
    assert_rows_equal(report_df.drop("spans"), brute_force.personal_data(docs))
    spans_by_doc_id = dict(collect_tuples(report_df, "doc_id", "spans"))
    for doc_id, text in docs:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_pii_spans(text)
        ]
        assert [
            span
            for span in spans_by_doc_id[doc_id].split(",")
            if span in expected_spans
        ] == expected_spans


def test_classifier_redacts_likely_pii_and_ignores_false_positives(spark):
    redactions = {
        "met Maria Okafor there": "met [NAME] there",
        "Dear John Tanaka,": "Dear [NAME],",
        "call (202) 555-0143 now": "call [TEL] now",
        "ssn: 219-09-9999.": "ssn: [SSN].",
        "lives at 12 Larch Street, upstairs": "lives at [ADDRESS], upstairs",
        "my visa card 4111 1111 1111 1112 is": "my visa card [CARD] is",
        "paid 4111111111111111 or 0000-1111-1111-1113": "paid [CARD] or [CARD]",
        "é😀 +1 202 555 0143@x.org, 8.8.4.4": "é😀 [PHONE], [IP]",
    }
    non_pii_texts = [
        "the General Public License",
        "version 300.1.2.3",
        "order 9000000000000002",
        "1-2",
    ]
    non_pii_texts.append("and 4111111111111112 more")
    cases = [*redactions.items(), *zip(non_pii_texts, non_pii_texts)] * 20
    docs = [(n, f"{generate_text(n, 5)} {text}") for n, (text, _) in enumerate(cases)]
    expected = [
        (n, f"{generate_text(n, 5)} {text}") for n, (_, text) in enumerate(cases)
    ]
    result_df = detect_pii(create_docs_df(spark, [*docs, (None, None)]))
    assert_rows_equal(result_df, [*expected, (None, None)], "doc_id", "redacted")


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = ["7" * 300_000, "1 " * 150_000, "a" * 300_000, "a@b" + ".c" * 100_000]
    texts.append("é a@b.c " * 20_000)
    result_df = detect_pii(create_docs_df(spark, enumerate(texts)))
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]
    digests_df = result_df.select("doc_id", F.sha2("redacted", 256))
    assert_rows_equal(digests_df, enumerate(map(brute_force.digest, expected)))


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((len(labels), 4)) < true_reliabilities, labels, -labels)
    vote_patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(vote_patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )
