"""Helpers for reading Spark metrics from a DataFrame's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def _walk_plan(plan) -> Iterator:
    class_name = plan.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _walk_plan(plan.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _walk_plan(plan.plan())
    else:
        yield plan
        children = plan.children()
        for i in range(children.size()):
            yield from _walk_plan(children.apply(i))


def _collect_metric(
    df: DataFrame, node_prefix: str, metric: str, predicate
) -> list[int]:
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node
        for node in nodes
        if node.nodeName().startswith(node_prefix) and predicate(node)
    )
    return [node.metrics().apply(metric).value() for node in matching_nodes]


def files_read(df: DataFrame, table: str) -> list[int]:
    """Return the number of files read by each scan of the ``table`` directory or its partition directories."""

    def scans_table(scan) -> bool:
        root = scan.relation().location().rootPaths().head()
        return table in (root.getName(), root.getParent().getName())

    return _collect_metric(df, "Scan parquet", "numFiles", scans_table)


def rows_shuffled(df: DataFrame, column: str) -> list[int]:
    """Return the number of rows written by each shuffle whose schema includes ``column``."""
    return _collect_metric(
        df,
        "Exchange",
        "shuffleRecordsWritten",
        lambda shuffle: column in shuffle.schema().names(),
    )


def bytes_shuffled(df: DataFrame) -> int:
    """Return the total shuffle bytes written when executing ``df``."""
    return sum(
        _collect_metric(df, "Exchange", "shuffleBytesWritten", lambda shuffle: True)
    )


def files_listed(spark: SparkSession) -> int:
    """Return the cumulative number of files discovered during scan planning."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )
