"""Helpers for reading corpus tables and joining operator results back to documents.

Operators work on narrow rows identified by a document key. Document text is shuffled only when the
results are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.functions.columns import named
from opsloom.session import stage_with_metrics

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
KEY = ["_id", "_digest"]
_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table `<data_dir>/documents.parquet`, with whatever columns it has."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table `<data_dir>/embeddings.parquet`, of a `vec_id` and an `embedding` each."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def document_key(*context_columns: Column) -> list[Column]:
    """Build the non-null `KEY` columns, which sort documents by id.

    Duplicate ids are distinguished by a hash of the text and any `context_columns` that the
    operator's result also depends on.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("_id"),
        F.xxhash64(F.isnull("text"), "text", *context_columns).alias("_digest"),
    ]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def join_on_document_key(
    docs: DataFrame, results: DataFrame, *context_columns: Column
) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per document key."""
    result_columns = [name for name in results.columns if name not in KEY]
    doc_columns = [name for name in docs.columns if name.lower() not in result_columns]
    aliases = [f"_{index}" for index in range(len(doc_columns))]
    keyed_docs = docs.select(
        *map(named, doc_columns), *document_key(*context_columns)
    ).toDF(*aliases, *KEY)
    return (
        keyed_docs.join(results, KEY, "left")
        .select(*aliases, *result_columns)
        .toDF(*doc_columns, *result_columns)
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write `df` to the shared directory and return the staged DataFrame and its row count.

    Upstream shuffle files are cleaned up and later steps read the staged table, so a job only needs
    enough disk space for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        staged_df, metrics = stage_with_metrics(df, rows=F.count("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return staged_df, metrics["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Stage `df` with `materialize_and_count` and return only the DataFrame."""
    return materialize_and_count(df)[0]
