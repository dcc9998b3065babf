"""Tests for match context extraction. All credentials and names are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from opsloom.llm.matches import CONTEXT_CHARS, find_matches
from opsloom.llm.pii_kinds import PII_KINDS, build_labeler_votes
from opsloom.llm.secret_scan import Forest, scan_secrets
from tests.llm.corpora import assert_rows_equal
from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"


def test_context_is_surrounding_text_even_for_adjacent_matches(spark):
    rng = random.Random(1)
    patterns = {"digit": "[0-9]", "word": "[a-zé]+"}
    texts = ["".join(rng.choices("0123456789aé😀 \n", k=150)) for _ in range(5)]
    texts += ["0123456789" * 12, f"a {'b' * 60} c{' ' * 60}d", "7", ""]
    expected = [
        (doc_id, kind, start, text[:start][-CONTEXT_CHARS:], text[end:][:CONTEXT_CHARS])
        for doc_id, text in enumerate(texts)
        for kind, pattern in patterns.items()
        for start, end in map(re.Match.span, re.finditer(pattern, text))
    ]
    matches = find_matches(
        create_df(spark, DOCS_SCHEMA, [*enumerate(texts)] * 2), patterns
    )
    assert_rows_equal(matches, expected, "doc_id", "kind", "start", "before", "after")


def test_secret_context_includes_variable_name_that_is_also_a_candidate(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(1, "env: DB_PASSWORD=9f8e7d6c5b4a3928")])
    forest = Forest(["int(assigned * named_credential * near_credential)"])
    secrets = scan_secrets(docs, F.lit(".env"), forest).filter("is_secret")
    assert_rows_equal(
        secrets, [("env: DB_PASSWORD=", "9f8e7d6c5b4a3928")], "before", "value"
    )


def test_person_name_context_includes_cue_that_is_also_a_candidate(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(1, "Dear Mr. Tom Baker")])
    matches = find_matches(docs, {kind.name: kind.pattern for kind in PII_KINDS})
    votes = matches.select("value", build_labeler_votes(PII_KINDS)["cue"].alias("cue"))
    assert_rows_equal(votes, [("Dear Mr", 0), ("Tom Baker", 1)])
