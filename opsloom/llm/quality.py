"""Rule-based quality filtering for documents and their source hosts.

Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to the
between-host variance. This avoids rejecting a host based on only a few low-quality pages.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.llm.batches import apply_scalar_udf
from opsloom.llm.corpus import (
    KEY,
    join_on_document_key,
    document_key,
    materialize,
    text_bytes,
)
from opsloom.operators.joins import SizeAwareJoinSide

QUALITY_METRICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals"),
)
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_WINDOW_WORDS = 5
# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 4.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A host is rejected if its pass rate is below `min_host_standing` times the corpus-wide
    pass rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_capital_percent: int = 40
    min_host_standing: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the `QUALITY_METRICS` columns."""

        def exceeds(
            numerator_col: str, max_percent: int, denominator_col: str
        ) -> Column:
            return 100 * F.col(numerator_col) > max_percent * F.col(denominator_col)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeated_words": exceeds(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbols": exceeds("n_symbols", self.max_symbols_per_100_words, "n_words"),
            "repeated_lines": exceeds(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
            "capitals": exceeds("n_capitals", self.max_capital_percent, "word_chars"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior parameterised by `mean` and `strength` (effective sample size in documents)."""

    mean: float
    strength: float

    def shrink(self, failed: Column, total: Column) -> Column:
        """Return the posterior mean failure rate."""
        return (failed + self.mean * self.strength) / (total + self.strength)


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without a `www.` or `m.` prefix; null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def evaluate_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `QUALITY_METRICS`, `failed_rules`, `host_failure_rate`, `host_rejected` and `kept`.

    A document is kept if it passes every rule and its host is not rejected. Null and empty texts
    fail as too short. Documents with a null host get a null host rate and are evaluated on the
    rules alone. Duplicate rows each count towards their host's rate.
    """
    host = host.cast("string")
    metrics = apply_scalar_udf(
        measure, ", ".join(f"{name} long" for name in QUALITY_METRICS), text_bytes()
    )
    failed_rules = [
        F.when(condition, name) for name, condition in rules.failures().items()
    ]
    checked_docs = materialize(
        docs.select(*document_key(host), host.alias("host"), metrics.alias("measures"))
        .select(*KEY, "host", "measures.*")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
    )
    passes_rules = F.size("failed_rules") == 0
    host_counts = materialize(
        checked_docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count_if(~passes_rules).alias("failed"), F.count("*").alias("total"))
    )
    prior = fit_prior(host_counts)
    failure_rate = prior.shrink(F.col("failed"), F.col("total")).alias(
        "host_failure_rate"
    )
    max_failure_rate = 1 - rules.min_host_standing * (1 - prior.mean)
    results = (
        SizeAwareJoinSide(host_counts.select("host", failure_rate), "host")
        .join_to(checked_docs.distinct(), "left")
        .withColumn(
            "host_rejected",
            (F.col("host_failure_rate") > max_failure_rate).eqNullSafe(True),
        )
        .withColumn("kept", passes_rules & ~F.col("host_rejected"))
    )
    return join_on_document_key(docs, results.drop("host"), host)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a prior to per-host `failed` and `total` using Kleinman's weighted method of moments."""
    failed = F.col("failed").cast("double")
    total = F.col("total").cast("double")
    n_hosts, n_failed, n_docs, squared_sizes, weighted_squares = host_counts.agg(
        F.count("*"),
        F.sum(failed),
        F.sum(total),
        F.sum(total**2),
        F.sum(failed**2 / total),
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    if mean in (0, 1):
        return BetaPrior(mean, _STRONGEST_PRIOR)
    # Excess between-host dispersion, and its maximum (when every host's failure rate is 0 or 1).
    excess = (weighted_squares - n_failed * mean) / (mean * (1 - mean)) - (n_hosts - 1)
    max_excess = n_docs - squared_sizes / n_docs - (n_hosts - 1)
    strength = (
        max_excess / excess - 1 if min(excess, max_excess) > 1e-6 else _STRONGEST_PRIOR
    )
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def measure(text: bytes) -> tuple[int, ...]:
    """Compute the `QUALITY_METRICS` for a UTF-8 text, ignoring blank lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    shifted = [words[shift:] for shift in range(_WINDOW_WORDS)]
    ngram_counts = Counter(zip(*shifted))
    n_covered = covered_end = 0
    if len(ngram_counts) < len(shifted[-1]):
        for end, ngram in enumerate(zip(*shifted), _WINDOW_WORDS):
            if ngram_counts[ngram] > 1:
                n_covered += min(_WINDOW_WORDS, end - covered_end)
                covered_end = end
    return n_covered
