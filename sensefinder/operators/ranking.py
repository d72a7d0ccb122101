"""Top-k per group and row numbering, without shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensefinder.operators.distribution import lookup_join
from sensefinder.sources.workspace import materialize

# Up to this limit, Spark applies the per-group limit map-side, before the shuffle.
MAP_SIDE_LIMIT = 1000
_NUM_SALTS = 256

# Maximum number of rows collected into a single task for numbering.
LONGEST_HEAD = 1_000_000

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in column ``rank``."""

    def rank_and_limit(
        df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return df.withColumn(rank, row_number).filter(f"`{rank}` <= {limit}")

    if limit > MAP_SIDE_LIMIT:
        rows = rank_and_limit(
            rows, [*group_cols, F.pmod(F.xxhash64(*rows.columns), F.lit(_NUM_SALTS))]
        )
    return rank_and_limit(rows, group_cols)


def top_n_with_row_number(rows: DataFrame, limit: int, number: str) -> DataFrame:
    """Return the first ``limit`` rows sorted ascending by all columns, numbered from 1 in column ``number``."""
    if limit > LONGEST_HEAD:
        return with_consecutive_ids(rows, rows.columns, number).filter(
            f"`{number}` <= {limit}"
        )
    top_rows = (
        rows.orderBy(*rows.columns)
        .limit(limit)
        .selectExpr("sort_array(collect_list(struct(*))) AS head")
    )
    return top_rows.selectExpr("posexplode(head)").selectExpr(
        f"pos + 1 AS `{number}`", "col.*"
    )


def with_ordered_ids(
    rows: DataFrame, order_cols: Sequence[Column | str], name: str
) -> DataFrame:
    """Add stable, unique IDs that increase in ``order_cols`` order but are not consecutive.

    A temporary row ID breaks ties, so that even a heavily skewed sort key is split across tasks.
    """
    sorted_rows = rows.withColumn(name, F.monotonically_increasing_id()).orderBy(
        *order_cols, name
    )
    return materialize(sorted_rows.withColumn(name, F.monotonically_increasing_id()))


def with_consecutive_ids(
    rows: DataFrame, order_cols: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows from 1 by ``order_cols``, offsetting each sorted partition by the row count of those before it."""
    with_ids = with_ordered_ids(rows, order_cols, name).withColumn(
        "_range", F.shiftright(name, _ROW_BITS)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_counts = with_ids.groupBy("_range").count()
    offsets = partition_counts.select(
        "_range", F.sum("count").over(preceding_window).alias("_offset")
    )
    row_number = F.expr(
        f"coalesce(_offset, 0) + `{name}` - shiftleft(_range, {_ROW_BITS}) + 1"
    )
    return (
        lookup_join(with_ids, materialize(offsets), ["_range"])
        .withColumn(name, row_number)
        .drop("_range", "_offset")
    )


def with_prefix_sum(
    rows: DataFrame, order_cols: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` ordered by ``order_cols``, which must have no ties.

    Rows are range-partitioned. Each partition computes a local prefix sum and adds the totals of those before it.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(window: WindowSpec, column: str) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partition_totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = partition_totals.select(
        "_range", sum_preceding(Window.orderBy("_range"), "_total").alias("_offset")
    )
    local_sum = sum_preceding(Window.partitionBy("_range").orderBy(*order_cols), value)
    with_offsets = lookup_join(partitioned, materialize(offsets), ["_range"])
    return with_offsets.withColumn(name, F.col("_offset") + local_sum).drop(
        "_range", "_offset"
    )
