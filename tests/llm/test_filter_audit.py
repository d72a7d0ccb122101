"""Test the filter-order audit against applying every filter permutation to every document."""

import random
from collections import Counter
from itertools import compress, permutations

import pytest
from pyspark.sql import functions as F

from sensefinder.llm import queries, queries_sql
from sensefinder.llm.filter_audit import audit_filters, flag_quality_issues
from sensefinder.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    documents,
    with_conflicting_columns,
    write_edge_case_corpus,
)


def numbered(num_words: int, num_distinct: int | None = None) -> str:
    return " ".join(f"w{i % (num_distinct or num_words)}" for i in range(num_words))


def test_quality_flags_trigger_at_exact_thresholds(spark):
    cases = [
        (1, numbered(100), ""),
        (2, numbered(99), "short"),
        (3, numbered(100).replace(" ", "\x0b"), ""),
        (4, numbered(100).replace(" ", " "), "short"),
        (5, numbered(100, 80), ""),
        (6, numbered(100, 79), "repetitive"),
        (7, "Aé" + "\U0001f33f" * 8, "short"),
        (8, "AÉ" + "\U0001f33f" * 7, "short shouting"),
        (9, "a|b", "short symbols"),
        (10, "<a>", "short"),
        (11, None, "short"),
        (12, "", "short copy"),
        (1, numbered(100), ""),
        (13, numbered(100), "copy"),
        (None, numbered(100), ""),
        (14, f"{numbered(300_000)} #", "symbols"),
    ]
    flagged_rows = flag_quality_issues(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases])),
        "words",
    ).collect()
    actual = [
        (
            row.doc_id,
            " ".join(name for name, failed in row.faults.asDict().items() if failed),
        )
        for row in flagged_rows
    ]
    assert Counter(actual) == Counter((doc_id, issues) for doc_id, _, issues in cases)
    assert {row.words for row in flagged_rows} == {"extra"}


def test_audit_matches_brute_force_for_every_filter_order(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["x", "", None]), *rng.choices([True, False, False, None], k=4))
        for _ in range(300)
    ]
    rows += [("spotless", False, False, False, True)]
    df = spark.createDataFrame(
        rows,
        "part string, mask boolean, weights boolean, steps boolean, removed boolean",
    )
    filters = {"q": F.col("mask"), "Z": F.col("weights"), "a": F.col("steps")}
    audit = audit_filters(
        df, filters, F.col("part"), {"dear": F.col("removed")}
    ).collect()

    expected = {}
    for group in ("x", "", "spotless"):
        group_rows = [
            (set(compress(filters, row[1:])), row[4])
            for row in rows
            if (row[0] or "") == group
        ]
        for order in map("".join, permutations(filters)):
            remaining = group_rows
            for step, filter_name in enumerate(order, 1):
                removed, remaining = [
                    row for row in remaining if filter_name in row[0]
                ], [row for row in remaining if filter_name not in row[0]]
                failures = [
                    failed_filters
                    for failed_filters, _ in group_rows
                    if filter_name in failed_filters
                ]
                num_exclusive = failures.count({filter_name})
                num_tracked_removed = sum(bool(is_tracked) for _, is_tracked in removed)
                expected[group, order, step] = (
                    len(remaining),
                    len(removed),
                    len(failures) - len(removed),
                    num_exclusive,
                    num_tracked_removed,
                )
    assert {row[:3]: row[3:8] for row in audit} == expected and len(audit) == len(
        expected
    )
    for row in audit:
        assert row.shapley == sum(
            other.removed
            for other in audit
            if (other.part, other[-1]) == (row.part, row[-1])
        )


@pytest.mark.parametrize("awkward", [False, True])
def test_corpus_audit_matches_reference_sql(
    spark, configure, small_dir, tmp_path, awkward
):
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", ROWS_PER_SALT_SETTING: "5"} if awkward else {}
    )
    data_dir = write_edge_case_corpus(tmp_path) if awkward else small_dir
    audit = queries.filter_interactions(spark, data_dir).toArrow()
    assert_same_rows(audit, run_sql(data_dir, queries_sql.FILTER_INTERACTIONS))
    assert set(Counter(audit["part"].to_pylist()).values()) == {600}


def test_empty_input_returns_no_rows(spark):
    flagged_df = flag_quality_issues(documents(spark, []))
    assert (
        audit_filters(flagged_df, {"A": F.col("faults.short")}, F.lit("all")).collect()
        == []
    )


@pytest.mark.parametrize("names", [[], ["long"], ["1"], list("ABCDEFG")])
def test_rejects_invalid_filter_names_or_count(spark, names):
    with pytest.raises(ValueError, match="one letter each"):
        audit_filters(spark.range(1), dict.fromkeys(names, F.lit(True)), F.lit(""))
