from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsloom.llm import queries
from opsloom.llm.quality import fit_prior, extract_host, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    generate_text,
    read_docs,
    collect_tuples,
)
from tests.support import create_df


def test_quality_metrics_match_brute_force(spark, corpus):
    quality_df = queries.quality_verdicts(spark, corpus)
    assert_rows_equal(
        quality_df,
        brute_force.compute_quality_metrics(read_docs(corpus)),
        *quality_df.columns[:7],
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_quality_predictions_match_labels(spark, sample_tables):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    labeled_df = queries.quality_verdicts(spark, sample_tables).join(
        labels_df, "doc_id"
    )
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert labeled_df.filter("NOT base_failed").agg(F.avg(is_correct)).first()[0] > 0.98


def test_valid_pages_are_dropped_only_for_hosts_with_enough_failures(spark):
    page_counts_by_host = {
        "spam.example": (3, 200),
        "tiny.example": (1, 2),
        None: (1, 30),
    }
    page_counts_by_host |= {f"site{n}.example": (40, n % 5) for n in range(30)}
    pages = [
        (
            host and f"https://WWW.{host}/{n}",
            generate_text((host, n), 20) if n < n_valid else "buy now",
        )
        for host, (n_valid, n_invalid) in page_counts_by_host.items()
        for n in range(n_valid + n_invalid)
    ]
    docs_df = create_df(
        spark, "doc_id long, url string, text string", [(1, *page) for page in pages]
    )
    host = extract_host(F.col("url"))
    quality_df = evaluate_quality(docs_df, host)
    assert quality_df.count() == len(pages)
    kept_counts = dict(collect_tuples(quality_df.groupBy(host).agg(F.count_if("kept"))))
    assert kept_counts == {
        name: n_valid for name, (n_valid, _) in page_counts_by_host.items()
    } | {"spam.example": 0}


def test_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    total_counts = rng.integers(1, 200, 3000)
    failure_counts = rng.binomial(total_counts, rng.beta(3, 12, len(total_counts)))
    prior = fit_prior(
        create_df(spark, "failed long, total long", zip(failure_counts, total_counts))
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[(3, 10)], [(0, 1), (1, 1)], [(0, 5), (0, 7)], [(2, 2), (9, 9)]]
)
def test_prior_falls_back_to_corpus_rate_without_evidence_of_host_variance(
    spark, hosts
):
    assert fit_prior(create_df(spark, "failed long, total long", hosts)).strength >= 1e6
