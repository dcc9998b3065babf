from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opsloom.llm.batches import BATCH_BYTES, map_batches, apply_arrow_udf
from opsloom.llm.bpe import encode_texts
from opsloom.llm.corpus import DOCUMENT_SCHEMA, materialize
from opsloom.llm.minhash import group_near_duplicates
from opsloom.llm.pii import detect_pii
from opsloom.llm.quality import evaluate_quality
from opsloom.llm.secret_scan import Forest, scan_secrets
from opsloom.llm.suffix_array import remove_repeated_bytes
from opsloom.llm.suffix_tree import remove_repeated_passages
from opsloom.llm.token_store import TokenStore
from opsloom.llm.tokenizing import BYTE_VOCABULARY, resolve_tokenizer_path
from opsloom.llm.top_k import find_top_k_inner_products
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_docs_df,
    apply_random_edits,
    generate_text,
    read_docs,
    collect_tuples,
)
from tests.support import SimulatedJobFailure, create_df

CONFLICTING_COLUMNS = """
    _id _digest _0 row document kept Removed spans n_words host node start end kind value length
    ids score block query place component_id a.b
""".split()
VOCABULARY = resolve_tokenizer_path(BYTE_VOCABULARY)


def with_conflicting_columns(df):
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def test_each_stage_transforms_documents_and_preserves_other_columns(spark):
    clean_text = generate_text("clean", 200)
    passage = generate_text("passage", 60)
    unique_text = generate_text("own", 80)
    texts = {
        1: f"{clean_text}\n{passage}",
        2: "too short",
        3: None,
        4: f"{apply_random_edits(clean_text, 4, 2)}\n{passage}",
        5: f"{passage} {unique_text}",
        6: passage,
        # The email address is synthetic.
        7: f"{generate_text(7, 20)} someone@mail.example.com",
    }
    changes_by_stage = {
        "quality_rules": {2: None, 3: None},
        "minhash_near_dedup": {4: None},
        "substring_dedup": {5: unique_text, 6: None},
        "pii": {7: f"{generate_text(7, 20)} [EMAIL]"},
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows)
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_name, transform in cleaning_stages:
        docs_df = materialize(transform(spark, docs_df, ""))
        texts = {
            doc_id: text
            for doc_id, text in (texts | changes_by_stage[stage_name]).items()
            if text
        }
        passthrough_values = ["mine"] * len(CONFLICTING_COLUMNS)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df,
            [
                (n, text, None, "web", len(text), *passthrough_values)
                for n, text in texts.items()
            ],
        )
    doc_lengths = [
        row[:2]
        for row in brute_force.compute_stored_tokens(list(texts.items()), VOCABULARY)
    ]
    assert_rows_equal(pack(spark, docs_df, ""), doc_lengths, "doc_id", "n_tokens")


def test_failed_run_resumes_and_packs_only_valid_documents(
    spark, corpus, tmp_path, stop_before
):
    stop_before("/pii")
    with pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    checkpoint_files = set(tmp_path.glob("substring_dedup/*"))
    plan_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert checkpoint_files and checkpoint_files == set(
        tmp_path.glob("substring_dedup/*")
    )
    packed_ids = {doc_id for (doc_id,) in collect_tuples(plan_df, "doc_id")}
    valid_ids = {
        row[0]
        for row in brute_force.compute_quality_metrics(read_docs(corpus))
        if not row[-1]
    }
    assert packed_ids <= valid_ids and len(packed_ids) >= 0.6 * len(valid_ids)


def test_operators_ignore_columns_with_conflicting_names(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))])
    )
    for result_df in (
        remove_repeated_bytes(docs_df),
        remove_repeated_passages(docs_df),
        group_near_duplicates(docs_df),
        evaluate_quality(docs_df, F.col("host")),
        detect_pii(docs_df),
        encode_texts(docs_df, VOCABULARY),
    ):
        assert len({name.lower() for name in result_df.columns}) == len(
            result_df.columns
        )
        assert_rows_equal(
            result_df,
            [(n, *["mine"] * 3) for n in (1, 2)],
            "doc_id",
            "_id",
            "_0",
            "`a.b`",
        )
    assert scan_secrets(docs_df, F.col("host"), Forest(["1"])).isEmpty()
    store = TokenStore(spark, str(tmp_path))
    store.write(docs_df, VOCABULARY, end_id=0)
    assert store.documents().count() == 2
    vectors_df = docs_df.withColumns(
        {"vec_id": F.col("doc_id"), "vector": F.array("doc_id")}
    )
    assert_rows_equal(
        find_top_k_inner_products(vectors_df, vectors_df, 1),
        [(1, 1, 2, 2), (2, 1, 1, 2)],
    )


def test_worker_batch_size_is_bounded(spark):
    def get_batch_bytes(texts):
        return pa.repeat(texts.nbytes, len(texts))

    def measure_batches(batches):
        return ([[batch.nbytes]] for batch in batches)

    texts_df = spark.range(0, 300, 1, 1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    udf_sizes_df = texts_df.select(
        apply_arrow_udf(get_batch_bytes, "long", F.col("text"))
    )
    for sizes_df in (udf_sizes_df, map_batches(texts_df, measure_batches, "size long")):
        assert max(collect_tuples(sizes_df)) < (BATCH_BYTES + 200_000,)
