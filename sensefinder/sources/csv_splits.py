"""Read a large CSV file in parallel, even when its fields contain line breaks.

Spark divides a text file into byte ranges (*splits*) at arbitrary lines. A split alone cannot tell whether its first
line starts a record or continues a quoted field, so the file is read twice:

1. Each split reports its final quote state for both possible start states. If all quotes are paired, this is just
   the parity of the quote count. A quote in the middle of an unquoted field, as in ``5" nail``, is a literal.
2. A prefix sum over these summaries, one row per split, identifies the splits that start inside quotes. Their
   leading *continuation lines* are sent to the split where the record started.
3. Each split assembles its own records. Only the continuation lines are shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.operators.distribution import lookup_join
from sensefinder.sources import csv_lines, files
from sensefinder.sources.workspace import materialize

_QUOTED_START = '"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED_START}"|(?!"))[^,]*+,)*+{_QUOTED_START}\z'

_PRECEDING_SPLITS_WINDOW = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def split_records(text_df: DataFrame) -> DataFrame:
    """Return ``path, record`` for each CSV record in the line-based scan ``text_df``, excluding file headers."""
    lines_df = _annotate_lines(text_df)
    summaries_df = lines_df.drop("line").mapInArrow(
        csv_lines.summarize_splits, csv_lines.SPLIT_SUMMARY_SCHEMA
    )
    splits_df = materialize(_with_split_start_state(summaries_df))

    # Safe to collect: at most one row per split, and the driver already holds metadata for every split.
    flagged_splits = (
        splits_df.filter("continued OR headed")
        .select("split", "task", "continued", "headed")
        .collect()
    )
    continued_split_tasks = {
        row.split: row.task for row in flagged_splits if row.continued
    }
    contents_df = lines_df.select("split", "line", "opens", "stays")
    read_records = partial(
        csv_lines.read_split_records,
        continued_split_tasks,
        {row.split for row in flagged_splits if row.headed},
    )
    records_df = lookup_join(
        contents_df.mapInArrow(read_records, csv_lines.RECORD_SCHEMA),
        splits_df.select("split", "path"),
        ["split"],
    )
    if continued_split_tasks:
        read_continuations = partial(
            csv_lines.read_continuation_lines,
            continued_split_tasks,
            set(continued_split_tasks.values()),
        )
        endings_df = materialize(
            _merge_continuation_lines(
                splits_df,
                contents_df.mapInArrow(read_continuations, csv_lines.RECORD_SCHEMA),
            )
        )
        full_record = F.expr(
            r"concat_ws('\n', string(record), IF(finished, NULL, ending))"
        )
        records_df = lookup_join(records_df, endings_df, ["split"], "left").withColumn(
            "record", full_record
        )
    return records_df.selectExpr("path", "string(record) AS record")


def _annotate_lines(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS path", "_metadata.file_block_start AS start", "value"
    )

    def ends_inside_quotes(line: Column, default_if_no_quotes: bool) -> Column:
        return F.when(
            F.col("value").contains('"'), line.rlike(_ENDS_INSIDE_QUOTES)
        ).otherwise(default_if_no_quotes)

    return files.with_fixed_splits(lines_df).select(
        F.xxhash64("path", "start").alias("split"),
        "path",
        "start",
        F.col("value").cast("binary").alias("line"),
        (F.col("value") != "").alias("written"),
        ends_inside_quotes(F.col("value"), False).alias("opens"),
        ends_inside_quotes(F.concat(F.lit('"'), "value"), True).alias("stays"),
    )


def _with_split_start_state(splits_df: DataFrame) -> DataFrame:
    """Flag splits that start inside quotes (``continued``) or contain their file's header (``headed``).

    A split either toggles the quote state, preserves it, or resets it to a fixed value. The start state follows
    from the parity of the toggles since the last reset.
    """
    toggle_counts_df = splits_df.selectExpr(
        "*", f"count_if(opens AND NOT stays) {_PRECEDING_SPLITS_WINDOW} AS flips"
    )
    last_reset_expr = f"coalesce(last(IF(opens = stays, int(opens) - flips, NULL), true) {_PRECEDING_SPLITS_WINDOW}, 0)"
    has_header_expr = f"written AND count_if(written) {_PRECEDING_SPLITS_WINDOW} = 0"
    return toggle_counts_df.selectExpr(
        "*",
        f"({last_reset_expr} + flips) % 2 = 1 AS continued",
        f"{has_header_expr} AS headed",
    )


def _merge_continuation_lines(
    splits_df: DataFrame, continuations_df: DataFrame
) -> DataFrame:
    """Return ``split, ending``: the rest of each split's last record, which may span several later splits."""
    owner_expr = f"last(IF(finished IS FALSE, NULL, split), true) {_PRECEDING_SPLITS_WINDOW} AS owner"
    with_owner_df = splits_df.join(continuations_df, "split", "left").selectExpr(
        owner_expr, "continued", "start", "string(record) AS lines"
    )
    merged_lines = F.expr(
        r"array_join(sort_array(collect_list(struct(start, lines))).lines, '\n') AS ending"
    )
    return (
        with_owner_df.filter("continued")
        .groupBy(F.col("owner").alias("split"))
        .agg(merged_lines)
    )
