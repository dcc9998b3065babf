"""Models for SLA breach prediction and task routing.

Each model is trained on completed timers or tasks that started before a cutoff, then saved,
reloaded and applied to the holdout set from the cutoff onwards. Its holdout metrics are stored
alongside those of a constant baseline.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.times import seconds_between, time_literal, utc_to_local
from opsloom.operators.joins import lookup
from opsloom.operators.projection import alias_columns
from opsloom.servicedesk.records import (
    CLOSED_STATE,
    KEY,
    get_current_records,
    get_earliest_records,
    group_name,
    parse_pair_timestamp,
    value,
)
from opsloom.servicedesk.slas import final_breach_flag
from opsloom.session import stage
from opsloom.sinks.table import Warehouse

BREACH_FEATURES = ["sla", "allowance", "shift", "first_group", "first_priority"]
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def build_breach_examples(sla_records: DataFrame, task_records: DataFrame) -> DataFrame:
    """Return current SLA timers with the `breached` label and features known at their start."""
    started_at = F.col("started_at")
    due_at = F.col("due")
    timers = get_current_records(
        sla_records,
        task=value("task"),
        sla=value("sla"),
        started_at=parse_pair_timestamp("start_time"),
        due=parse_pair_timestamp("planned_end_time"),
        breached=final_breach_flag(),
    )
    tasks = get_earliest_records(
        task_records, first_group=group_name(), first_priority=value("priority")
    )
    return lookup(timers, tasks.withColumnRenamed(KEY, "task"), ["task"]).withColumns(
        {
            "allowance": F.floor(F.log2(seconds_between(started_at, due_at))).cast(
                "string"
            ),
            "shift": F.floor(F.hour(utc_to_local(started_at)) / 8).cast("string"),
        }
    )


def predict_breaches(
    examples: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Predict `breach_probability` for each SLA timer started at or after `cutoff`.

    Writes the model path and mean squared error to `sla_breach_model_scores`.
    """
    examples = stage(examples)
    is_before_cutoff = F.col("started_at") < time_literal(cutoff)
    label = F.col("breached").cast("double")
    training = examples.filter(is_before_cutoff & label.isNotNull()).withColumn(
        "label", label
    )
    holdout = examples.filter(~is_before_cutoff)
    base_rate = training.agg(F.avg("label")).first()[0]
    if base_rate is None:
        path, probability = None, F.lit(0.5)
    else:
        stages = [
            FeatureHasher(
                inputCols=BREACH_FEATURES, outputCol="features", numFeatures=2**12
            ),
            _build_logistic_regression("binomial"),
        ]
        path, model = _fit_and_save(
            Pipeline(stages=stages), training, warehouse, "sla_breach"
        )
        holdout = model.transform(holdout)
        probability = vector_to_array("probability")[1]
    predictions = holdout.select(
        KEY, "breached", probability.alias("breach_probability")
    )
    metrics = {
        "labelled": F.count(label),
        "model_error": F.avg((F.col("breach_probability") - label) ** 2),
        "constant_error": F.avg((F.lit(base_rate) - label) ** 2),
    }
    _save_scores(predictions, metrics, path, warehouse, "sla_breach")
    return predictions


def build_routing_examples(task_records: DataFrame) -> DataFrame:
    """Return each current task's short description, labelled with its group if it is closed."""
    return get_current_records(
        task_records,
        opened_at=parse_pair_timestamp("opened_at"),
        text=F.coalesce(value("short_description"), F.lit("")),
        actual_group=F.when(value("state") == CLOSED_STATE, group_name()),
    )


def predict_groups(
    examples: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Return the `predicted_group` for each task opened at or after `cutoff`.

    Writes the model path and accuracy to `task_routing_model_scores`.
    """
    examples = stage(examples)
    is_before_cutoff = F.col("opened_at") < time_literal(cutoff)
    actual = F.col("actual_group")
    training = examples.filter(is_before_cutoff & actual.isNotNull()).select(
        "text", actual.alias("group")
    )
    holdout = examples.filter(~is_before_cutoff)
    majority_class = (
        training.groupBy("group").count().orderBy(F.desc("count"), "group").first()
    )
    if majority_class is None:
        path, predicted = None, F.lit(None).cast("string")
    else:
        stages = [
            StringIndexer(inputCol="group", outputCol="label"),
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=2**13, binary=True
            ),
            _build_logistic_regression("multinomial"),
        ]
        path, model = _fit_and_save(
            Pipeline(stages=stages), training, warehouse, "task_routing"
        )
        holdout = model.transform(holdout)
        predicted = F.get(
            F.lit(model.stages[0].labels), F.col("prediction").cast("int")
        )
    predictions = holdout.select(KEY, actual, predicted.alias("predicted_group"))
    metrics = {
        "labelled": F.count(actual),
        "model_accuracy": F.avg((actual == F.col("predicted_group")).cast("int")),
        "constant_accuracy": F.avg(
            (actual == F.lit(majority_class and majority_class.group)).cast("int")
        ),
    }
    _save_scores(predictions, metrics, path, warehouse, "task_routing")
    return predictions


def _build_logistic_regression(family: str) -> LogisticRegression:
    """Build a logistic regression without feature standardization.

    Leaving features unscaled lets regularization suppress rare ones, such as site names.
    """
    return LogisticRegression(
        family=family, regParam=1e-3, standardization=False, tol=1e-3
    )


def _fit_and_save(
    pipeline: Pipeline, training: DataFrame, warehouse: Warehouse, model_name: str
) -> tuple[str, PipelineModel]:
    """Fit the pipeline, save the model to a unique path, and return the path and reloaded model."""
    path = warehouse.path(f"models/{model_name}/{uuid.uuid4().hex}")
    pipeline.fit(training).save(path)
    return path, PipelineModel.load(path)


def _save_scores(
    predictions: DataFrame,
    metrics: dict[str, Column],
    path: str | None,
    warehouse: Warehouse,
    model_name: str,
) -> None:
    report = predictions.agg(
        F.lit(path).cast("string").alias("model_path"), *alias_columns(metrics)
    )
    warehouse.save(f"{model_name}_model_scores", report)
