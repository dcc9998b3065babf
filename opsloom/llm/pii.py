"""Finding and redacting personal data by weak supervision, with built-in functions alone.

Labelers vote on candidate spans. Expectation-maximisation estimates from their agreement how often
each is right, without any labels, and the resulting probabilities train a logistic span classifier
(Ratner et al., "Data Programming", 2016). Both are fitted on the counts of all candidates by their
few discrete features, a table whose size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.llm.corpus import KEY, join_on_document_key, document_key, materialize
from opsloom.llm.matches import find_matches
from opsloom.llm.pii_kinds import (
    PII_KINDS,
    PiiKind,
    is_confirmed_pii,
    build_labeler_votes,
)

# Before any evidence, a labeler counts as having been right in 16 of 20 votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = 0.55, 0.98
_L2_PENALTY = 0.05
_TOLERANCE, _MAX_STEPS = 1e-9, 1000


def detect_pii(
    docs: DataFrame,
    kinds: Sequence[PiiKind] = PII_KINDS,
    *,
    min_probability: float = 0.6,
) -> DataFrame:
    """Add the `spans` of personal data in each text, and the text `redacted`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, a `probability`, and is
    `certain` if it passes a conclusive check. Certain spans always count; the classifier adds those
    that reach `min_probability`. Spans are ordered by start, then as `kinds` are, and those of
    different kinds may overlap. Redaction puts `[KIND]` for each stretch that they cover.

    A text without findings, null included, has no spans and stays as it is. Rows that agree in id
    and text count once in training.
    """
    texts = docs.select(*document_key(), F.col("text").cast("string"))
    votes = build_labeler_votes(kinds)
    candidates = materialize(
        find_matches(texts, {kind.name: kind.pattern for kind in kinds}).select(
            *(*KEY, "kind", "start", "end", "byte_start"),
            (F.col("byte_start") + F.octet_length("value")).alias("byte_end"),
            is_confirmed_pii(kinds).alias("certain"),
            F.array(*votes.values(), *_build_span_features(kinds)).alias("features"),
        )
    )
    scored = candidates.withColumn(
        "probability", _train_classifier(candidates, len(votes))
    )
    accepted = scored.filter(
        F.col("certain") | (F.col("probability") >= min_probability)
    )
    found = join_on_document_key(
        docs, materialize(_collect_spans(accepted, [kind.name for kind in kinds]))
    )
    shown = ("kind", "start", "end", "certain", "probability")
    spans = F.transform(
        "spans", lambda span: F.struct(*[span[name].alias(name) for name in shown])
    )
    redacted = F.when(F.isnull("spans"), F.col("text")).otherwise(_redact_text())
    return found.withColumn("redacted", redacted).withColumn(
        "spans", F.coalesce(spans, F.array())
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes, given `counts` of each row of `votes`.

    Labelers are taken to err independently and to do better than chance. A vote that stands alone
    says nothing about that, so only spans with several are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        is_personal = compute_soft_labels(votes, reliability)[:, None]
        right = counts @ ((votes > 0) * is_personal + (votes < 0) * (1 - is_personal))
        estimate = (right + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        previous = reliability
        reliability = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.abs(reliability - previous).max() < _TOLERANCE:
            break
    return reliability


def compute_soft_labels(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """The probability that a span with each row of `votes` is personal data."""
    return _sigmoid(votes @ np.log(reliability / (1 - reliability)))


def _build_span_features(kinds: Sequence[PiiKind]) -> list[Column]:
    """What the classifier sees of a span besides the votes, as zeros and ones."""
    traits = [
        *[F.col("kind") == kind.name for kind in kinds],
        F.col("before").rlike(r":\s*\z"),
        F.col("before").rlike(r"(?:\A|\n)\z"),
        F.col("after").rlike(r"^(?:[\s.,;]|\z)"),
    ]
    return [trait.cast("int") for trait in traits]


def _train_classifier(candidates: DataFrame, n_labelers: int) -> Column:
    """The classifier's probability as an expression of `features`, whose first are the votes."""
    # At most 3 ** labelers * kinds * 8 rows.
    histogram = sorted(candidates.groupBy("features").count().collect())
    if not histogram:
        return F.lit(0.0)
    features, counts = (np.array(column, float) for column in zip(*histogram))
    votes = features[:, :n_labelers]
    labels = compute_soft_labels(votes, estimate_reliabilities(votes, counts))
    weights = _fit_logistic(features, labels, counts * votes.any(axis=1))
    logit = sum(
        F.col("features")[place] * weight
        for place, weight in enumerate(weights.tolist())
    )
    return 1 / (1 + F.exp(-logit))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Ridge-penalised logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + ridge @ weights
        curvature = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + ridge
        weights -= (step := np.linalg.solve(curvature, gradient))
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _collect_spans(spans: DataFrame, kind_order: list[str]) -> DataFrame:
    """The ordered `spans` of each document, each with the byte that those before it reach."""
    spans = spans.withColumn(
        "order", F.array_position(F.lit(kind_order), F.col("kind"))
    )
    earlier = Window.partitionBy(*KEY).orderBy("start", "order")
    reached = F.max("byte_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    fields = (
        "start order kind end certain probability byte_start byte_end reached".split()
    )
    return (
        spans.withColumn("reached", F.coalesce(reached, F.lit(0)))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("spans"))
    )


def _redact_text() -> Column:
    """`text` with tags for its `spans`. Cutting bytes needs no scan for each span's place."""

    def redact(content: Column) -> Column:
        def kept(start: Column, end: Column) -> Column:
            return content.substr(
                (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def through(span: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = kept(span["reached"], span["byte_start"])
            return F.when(span["byte_start"] >= span["reached"], F.concat(gap, tag))

        rest = kept(F.array_max("spans.byte_end"), F.length(content))
        return F.concat(F.array_join(F.transform("spans", through), ""), rest)

    # As a lambda's argument, the bytes are made once for all spans.
    return F.transform(F.array(F.col("text").cast("binary")), redact)[0]
