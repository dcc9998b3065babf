"""Tests for secret scanning. All credentials are synthetic random strings."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from opsloom.llm.corpus import read_documents
from opsloom.llm.secret_scan import features, scan_secrets, train_forest
from tests.llm.corpora import assert_rows_equal, generate_text, collect_tuples
from tests.support import create_df, get_query_plan

FILES_SCHEMA = "doc_id long, file string, text string"
FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def generate_finding(rng: random.Random) -> tuple:
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    random_token = "7" + "".join(rng.choices(alphabet, k=rng.randint(16, 40)))
    placeholder = "_".join(
        rng.choices(["your", "key", "here", "user", "name", "2"], k=5)
    )
    path, prefix, value, is_secret = rng.choice(
        [
            ("app/main.py", 'token = "', random_token, True),
            ("deploy/.env", "DB_PASSWORD=", random_token, True),
            ("tests/login.py", 'token = "', random_token, False),
            ("app/main.py", "checksum: ", random_token, False),
            ("deploy/.env", "DB_PASSWORD=", placeholder, False),
        ]
    )
    return (
        path,
        f"{generate_text(rng.random(), 3)} {prefix}",
        value,
        f" {generate_text(random_token, 3)}",
        is_secret,
    )


@pytest.fixture(scope="module")
def forest(spark):
    rng = random.Random(1)
    findings = [generate_finding(rng) for _ in range(1500)]
    noisy_findings = [(*row[:4], row[4] ^ (rng.random() < 0.05)) for row in findings]
    return train_forest(
        create_df(spark, FINDING_SCHEMA, [*noisy_findings, (None,) * 5]), max_rows=1000
    )


def test_filters_false_positives_in_held_out_documents(spark, forest):
    rng = random.Random(2)
    findings = [generate_finding(rng) for _ in range(400)]
    rows = [
        (doc_id, finding[0], "".join(finding[1:4]))
        for doc_id, finding in enumerate(findings)
    ]
    scan_df = scan_secrets(create_df(spark, FILES_SCHEMA, rows), F.col("file"), forest)
    assert not any(keyword in get_query_plan(scan_df) for keyword in ("Python", "UDF"))
    actual = collect_tuples(scan_df, "doc_id", "start", "end", "is_secret")
    assert sorted(doc_id for doc_id, *_ in actual) == list(range(len(findings)))
    assert all(
        rows[doc_id][2][start:end] == findings[doc_id][2]
        for doc_id, start, end, _ in actual
    )
    assert sum(
        prediction == findings[doc_id][4] for doc_id, _, _, prediction in actual
    ) > 0.97 * len(actual)


def test_scan_handles_nulls_duplicate_rows_and_long_texts(spark, forest):
    text = "😀" + "z" * 400_000 + ' token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'
    rows = [(None, None, text), (None, None, text), (1, "a", None), (2, "a", "")]
    scan_df = scan_secrets(create_df(spark, FILES_SCHEMA, rows), F.col("file"), forest)
    assert_rows_equal(
        scan_df, [(None, 400_011, 400_043, True)], "doc_id", "start", "end", "is_secret"
    )


def test_corpus_scan_finds_exactly_the_token_assignments(spark, forest, corpus):
    docs_df = read_documents(spark, corpus)
    expected_secrets = F.regexp_extract_all("text", F.lit('(?i)token = "(\\w+)"'))
    secrets_df = scan_secrets(docs_df, F.col("source"), forest).filter("is_secret")
    assert_rows_equal(
        secrets_df,
        collect_tuples(docs_df.select("doc_id", F.explode(expected_secrets))),
        "doc_id",
        "value",
    )


@pytest.mark.parametrize("labels", [[], [False, False]])
def test_findings_score_as_secrets_when_training_data_lacks_a_class(spark, labels):
    forest = train_forest(
        create_df(
            spark, FINDING_SCHEMA, [("", "", "a1", "", label) for label in labels]
        )
    )
    assert_rows_equal(
        forest.score(create_df(spark, FINDING_SCHEMA, [(None,) * 5])), [(1.0,)], "score"
    )


def test_features_match_hand_computed_values(spark):
    finding_df = create_df(
        spark,
        FINDING_SCHEMA,
        [("Tests/a.yml", "apiKey: ", "user_AB007", " fake", None)],
    )
    feature_row = finding_df.withColumns(features()).select(*features()).first()
    assert tuple(feature_row) == (10, 0.3, 0.1, 0.3, 0.1, 0.4, 1, 0, 1, 1, 1, 0, 1, 1)
