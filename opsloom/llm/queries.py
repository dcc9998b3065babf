"""Ready-to-run queries that apply each operator to the corpus tables in a directory.

Queries return digests instead of texts and token ids so that runs or corpora can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.llm.bpe import encode_texts
from opsloom.llm.corpus import read_documents, read_embeddings, text_bytes
from opsloom.llm.minhash import group_near_duplicates
from opsloom.llm.packing import plan_sequences
from opsloom.llm.pii import detect_pii
from opsloom.llm.pii_kinds import PII_KINDS
from opsloom.llm.quality import evaluate_quality
from opsloom.llm.suffix_array import remove_repeated_bytes
from opsloom.llm.suffix_tree import remove_repeated_passages
from opsloom.llm.token_store import TokenStore
from opsloom.llm.tokenizing import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    token_count,
    resolve_tokenizer_path,
)
from opsloom.llm.top_k import find_top_k_inner_products
from opsloom.session import new_shared_path


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how each document's tokens, plus an end token, are packed into training sequences."""
    length = token_count(resolve_tokenizer_path(BYTE_VOCABULARY)) + 1
    return plan_sequences(read_documents(spark, data_dir), length)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of repeated 200-byte substrings, including first occurrences."""
    deduplicated = remove_repeated_bytes(
        read_documents(spark, data_dir), keep_first=False
    )
    n_bytes = F.length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every 50th embedding, in 8-bit fixed point."""

    def to_fixed_point(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")))

    vector = F.transform("embedding", to_fixed_point).alias("vector")
    items = read_embeddings(spark, data_dir).select("vec_id", vector)
    return find_top_k_inner_products(items.filter("vec_id % 50 = 0"), items, k=5)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_texts(
        docs, resolve_tokenizer_path(WORD_VOCABULARY), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus per-kind counts and a digest of the confirmed ones."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_confirmed(kind: str) -> Column:
        return F.size(
            F.filter(confirmed_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    confirmed_spans = F.filter("spans", lambda span: span["certain"])
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_confirmed(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.conclusive
        ],
        F.sha2(format_spans(confirmed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using `source` as the host.

    `base_failed` flags documents that are too short or too repetitive.
    """
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return evaluate_quality(read_documents(spark, data_dir), F.col("source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host_failure_rate", "host_rejected"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the corpus to a token store at `output`, then read back offsets and checksums."""
    store = TokenStore(spark, output or new_shared_path(spark, "tokens"))
    store.write(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether deduplication keeps it."""
    grouped = group_near_duplicates(read_documents(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when each 50-word passage is kept only in its first document."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    n_removed = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    normalized = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2(normalized, 256).alias("kept_sha256"),
    )
