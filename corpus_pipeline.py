"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the remaining documents with
their input columns; `n_chars` is recomputed wherever the text changes.

    spark-submit corpus_pipeline.py <folder of documents.parquet> <output folder>
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.functions.columns import named
from opsloom.llm.corpus import read_documents
from opsloom.llm.minhash import drop_near_duplicates
from opsloom.llm.packing import plan_sequences
from opsloom.llm.pii import detect_pii
from opsloom.llm.quality import evaluate_quality
from opsloom.llm.suffix_tree import remove_repeated_passages
from opsloom.llm.tokenizing import BYTE_VOCABULARY, token_count, resolve_tokenizer_path
from opsloom.session import build_session, new_shared_path, releasing_stages
from opsloom.sinks.folder import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, or fail a document- or source-level quality rule."""
    evaluated = evaluate_quality(_pack_passthrough_columns(docs), F.col("rest.source"))
    return _unpack_passthrough_columns(
        evaluated.filter("kept"), docs.columns, F.col("text")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and drop documents this leaves blank."""
    deduped = remove_repeated_passages(_pack_passthrough_columns(docs))
    has_words_left = (F.size("removed") == 0) | F.col("kept_text").rlike(r"\S")
    return _unpack_passthrough_columns(
        deduped.filter(has_words_left), docs.columns, F.col("kept_text")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No documents are dropped."""
    return _unpack_passthrough_columns(
        detect_pii(_pack_passthrough_columns(docs)), docs.columns, F.col("redacted")
    )


def plan_training_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack each document's tokens, plus an EOS token, into sequences of the allowed lengths."""
    return plan_sequences(
        docs, token_count(resolve_tokenizer_path(BYTE_VOCABULARY)) + 1
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", plan_training_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the `STAGES` to `<sf_dir>/documents.parquet`, and return the last result.

    Each result is written to `<output>/<stage>` and read back, by default in the shared folder.
    A restart with the same `output` goes on after the stages that were finished.
    """
    docs = read_documents(spark, sf_dir)
    folder = Folder(spark, output or new_shared_path(spark, "pipeline"))
    for name, stage_fn in STAGES:
        if not folder.exists(name):
            temp_path = f"_drafts/{name}-{uuid.uuid4().hex}"
            with releasing_stages(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(folder.path(temp_path))
            folder.move(temp_path, name)
        docs = spark.read.parquet(folder.literal_path(name))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a `rest` struct to avoid collisions with operator output."""
    passthrough = F.struct(*[named(name) for name in docs.columns if name != "text"])
    return docs.select("doc_id", "text", passthrough.alias("rest"))


def _unpack_passthrough_columns(
    packed: DataFrame, columns: list[str], text: Column
) -> DataFrame:
    n_chars = F.when(text != F.col("text"), F.length(text)).otherwise(
        F.col("rest.n_chars")
    )
    overrides = {"text": text, "n_chars": n_chars}
    return packed.select(
        *[overrides.get(name, F.col("rest")[name]).alias(name) for name in columns]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare documents for training.")
    parser.add_argument("sf_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    run(build_session("corpus pipeline"), **vars(parser.parse_args()))
