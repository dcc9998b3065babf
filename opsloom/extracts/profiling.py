"""Profile unfamiliar entities to help choose keys, lookup columns and string length limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.numbers import distinct_sketch
from opsloom.operators.flatten import SEPARATOR, summarize_leaves


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each entity's flattened string fields: count, max length and approx. cardinality."""

    def profile_leaves(leaves: DataFrame) -> DataFrame:
        text = F.when(F.col("kind") == "STRING", F.col("value").cast("string"))
        return (
            leaves.withColumns(
                {"field_name": F.array_join("path", SEPARATOR), "text": text}
            )
            .groupBy("entity", "field_name", "kind")
            .agg(
                F.count("*").alias("filled"),
                F.max(F.length("text")).alias("max_length"),
                F.theta_sketch_estimate(distinct_sketch(F.col("text"))).alias(
                    "distinct_values"
                ),
            )
        )

    return (
        summarize_leaves(records, ["entity"], profile_leaves)
        .filter("kind = 'STRING'")
        .drop("kind")
    )
