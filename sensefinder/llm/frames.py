"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.operators.distribution import (
    broadcast_if_few_rows,
    repartition_if_few_files,
)
from sensefinder.sources.workspace import materialize_as_table, work_area

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def phases(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a work area for an operator that materializes each phase as a table in shared storage.

    Losing an executor then only requires recomputing part of one phase. Spark deletes a phase's shuffle files
    once its table is written, so the disk holds shuffle data for one phase at a time. Yields a function that
    stores the operator's result.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with work_area(spark) as save_result:
            yield save_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle, including its class definition, and unpickles to that value."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object from this package to executors that may not have the package installed.

    The object's size must be bounded by its configuration.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_with_outputs(
    joined_df: DataFrame, input_df: DataFrame, **outputs: Column
) -> DataFrame:
    """Select the columns of ``input_df`` plus ``outputs`` from a join. An output replaces a column of the same name."""
    input_columns = {
        name.lower(): input_df["`" + name.replace("`", "``") + "`"]
        for name in input_df.columns
    }
    return joined_df.select(
        *(
            input_columns
            | {name: column.alias(name) for name, column in outputs.items()}
        ).values()
    )


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text, label`` for the documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    Conflicting labels for a document are resolved by majority vote, with ties going to 1.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    majority_labels = materialize_as_table(
        valid_labels.groupBy("doc_id").agg(F.expr("int(avg(label) >= 0.5) AS label"))
    )
    texts = repartition_if_few_files(documents.select("doc_id", "text"), "doc_id")
    return texts.join(
        broadcast_if_few_rows(majority_labels, majority_labels.count()), "doc_id"
    ).select(sanitize_text().alias("text"), "label")
