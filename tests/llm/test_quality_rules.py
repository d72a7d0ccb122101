"""Test text statistics against SQL, robust covariance against exhaustive search, and the resulting quality verdicts."""

import math
import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from sensefinder.llm import queries, queries_sql, robust_covariance
from sensefinder.llm.quality_rules import apply_quality_rules
from sensefinder.llm.robust_covariance import (
    MinCovDetSearch,
    chi_square_quantile,
    chi_square_cdf,
    fit_group_covariances,
)
from sensefinder.llm.words import encode_row_keys
from sensefinder.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
)
from tests.comparison import assert_same_rows, run_sql, fetch_sql_rows
from tests.llm.samples import (
    WORDS,
    sentences,
    with_conflicting_columns,
    write_edge_case_corpus,
)


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id bigint, text string, lang string, source string"
        )
    )


def covariance_determinant(points: np.ndarray, ridge: float) -> float:
    return np.linalg.det(np.cov(points.T, bias=True) + ridge * np.eye(points.shape[1]))


def test_chi_square_matches_reference_values():
    for probability, dof, expected in [
        (0.975, 1, 5.024),
        (0.5, 2, 1.386),
        (0.975, 7, 16.013),
        (0.999, 10, 29.588),
    ]:
        assert chi_square_quantile(probability, dof) == pytest.approx(
            expected, abs=1e-3
        )
    assert 1 - chi_square_cdf(40, 2) == pytest.approx(math.exp(-20), rel=1e-4)


def test_row_keys_preserve_order_when_rows_overflow_one_integer():
    rows = np.random.default_rng(0).choice([0, 5, 2**40], size=(200, 4))
    ranks = np.unique(encode_row_keys(*rows.T), return_inverse=True)[1]
    assert (
        ranks.tolist()
        == np.unique(rows, axis=0, return_inverse=True)[1].ravel().tolist()
    )


@pytest.mark.parametrize("seed", range(5))
def test_concentrate_finds_minimum_determinant_subset(seed):
    points = np.random.default_rng(seed).standard_cauchy(size=(13, 2))
    selected = MinCovDetSearch(2, support=0.6, ridge=0.01).concentrate(points)
    min_det = min(
        covariance_determinant(points[list(subset)], 0.01)
        for subset in combinations(range(13), 8)
    )
    assert covariance_determinant(points[selected], 0.01) == pytest.approx(min_det)


def test_feature_contributions_equal_shapley_values_of_squared_distance(spark):
    rng = np.random.default_rng(3)
    search = MinCovDetSearch(4)
    point = rng.normal(size=4)
    centre = rng.normal(size=4)
    whitening = rng.normal(size=(4, 4))
    row = {
        "point": point.tolist(),
        "centre": centre.tolist(),
        "whitening": whitening.ravel().tolist(),
    }
    contributions, squared_distance = (
        spark.createDataFrame([row])
        .selectExpr(search.contributions(), search.squared_distance())
        .first()
    )

    def partial_distance(axes: tuple[int, ...]) -> float:
        return ((np.isin(range(4), axes) * (point - centre) @ whitening) ** 2).sum()

    def marginal_contribution(order: tuple[int, ...], axis: int) -> float:
        return partial_distance(order[: order.index(axis) + 1]) - partial_distance(
            order[: order.index(axis)]
        )

    expected = [
        np.mean(
            [marginal_contribution(order, axis) for order in permutations(range(4))]
        )
        for axis in range(4)
    ]
    assert contributions == pytest.approx(expected) and sum(
        contributions
    ) == pytest.approx(squared_distance)


def test_sharded_group_estimate_matches_unsharded_estimate(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "POINTS_PER_SHARD", 100)
    rng = np.random.default_rng(1)
    search = MinCovDetSearch(3, ridge=1e-6)
    mixing = np.array([[3, 0, 0], [2, 1, 0], [0, -1, 0.5]])
    groups = {
        "clean": rng.normal(size=(3000, 3)) @ mixing + 10,
        "soiled": rng.normal(size=(2000, 3)) @ mixing,
    }
    groups["soiled"][:500] = rng.normal(size=(500, 3)) + [0, 0, 15]
    groups["tiny"] = rng.normal(size=(9, 3))
    rows = [
        (name, key, point.tolist())
        for name, points in groups.items()
        for key, point in enumerate(points)
    ]
    points_df = spark.createDataFrame(
        rows, "group string, key bigint, point array<double>"
    )
    estimates_df = fit_group_covariances(points_df, search, least_points=10)

    distances = {name: [] for name in groups}
    for name, _, squared_distance in sorted(
        points_df.join(estimates_df, "group")
        .selectExpr("group", "key", search.squared_distance())
        .collect()
    ):
        distances[name].append(squared_distance)
    assert distances["tiny"] == [] and min(distances["soiled"][:500]) > max(
        distances["soiled"][500:]
    )
    assert np.mean(
        np.array(distances["clean"]) > chi_square_quantile(0.9, 3)
    ) == pytest.approx(0.1, abs=0.02)
    for name in ("clean", "soiled"):
        unsharded_subset = search.concentrate(groups[name])
        nearest = np.argsort(distances[name])[: len(unsharded_subset)]
        assert covariance_determinant(groups[name][nearest], 0) == pytest.approx(
            covariance_determinant(groups[name][unsharded_subset], 0), rel=0.005
        )


@pytest.mark.parametrize("awkward", [False, True])
def test_base_rules_match_reference_sql(
    spark, configure, medium_dir, tmp_path, awkward
):
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", ROWS_PER_SALT_SETTING: "20"} if awkward else {}
    )
    data_dir = write_edge_case_corpus(tmp_path) if awkward else medium_dir
    verdicts = queries.quality_verdicts(spark, data_dir).toArrow()
    base_results = verdicts.drop_columns(["kept", "distance", "cause"])
    assert_same_rows(base_results, run_sql(data_dir, queries_sql.BASE_QUALITY_RULES))
    assert all(row["kept"] == (row["cause"] is None) for row in verdicts.to_pylist())
    assert not any(
        row["kept"] is None or row["kept"] and row["base_failed"]
        for row in verdicts.to_pylist()
    )
    if not awkward:
        agreement_sql = "SELECT kept = (quality = 1) FROM judged JOIN labels USING (doc_id) WHERE NOT base_failed"
        assert np.mean(fetch_sql_rows(data_dir, agreement_sql, judged=verdicts)) >= 0.99


def test_document_is_scored_against_most_specific_peer_group(spark):
    # The pipe-delimited and all-caps texts are synthetic low-quality documents.
    rng = random.Random(2)

    def make_prose() -> str:
        return " ".join(sentences(rng, rng.randint(10, 60)))

    def make_tabular_text() -> str:
        return " | ".join(rng.choices(WORDS, k=rng.randint(60, 200)))

    peers = [(make_prose(), "en", "news") for _ in range(200)] + [
        (make_tabular_text(), "en", None) for _ in range(60)
    ]
    peers += [(make_tabular_text(), "en", "news")] * 300
    cases = [
        (make_prose(), "en", "news", True, '["en","news"]'),
        (make_tabular_text(), "en", "news", False, '["en","news"]'),
        (make_prose().upper(), "en", "news", False, '["en","news"]'),
        (make_tabular_text(), "en", None, True, '["en",null]'),
        (make_prose(), "en", "small", True, '["en"]'),
        (make_tabular_text(), "en", "small", False, '["en"]'),
        (make_prose(), None, "en", True, "[]"),
        (None, "en", "news", False, '["en","news"]'),
    ]
    rows = [(doc_id, *row[:3]) for doc_id, row in enumerate(cases + peers)]
    verdicts = apply_quality_rules(
        make_corpus_df(spark, [*rows, rows[1], (None, *cases[0][:3])])
    ).collect()

    expected = [
        (doc_id, *case[3:])
        for doc_id, case in [*enumerate(cases), (1, cases[1]), (None, cases[0])]
    ]
    actual = [
        (row.doc_id, row.kept, row.peers)
        for row in verdicts
        if (row.doc_id or 0) < len(cases)
    ]
    assert Counter(actual) == Counter(expected)
    causes = {row.doc_id: row.cause for row in verdicts}
    assert [causes[doc_id] for doc_id in (0, 1, 2, 7)] == [
        None,
        "symbols",
        "capitals",
        "too_short",
    ]
    kept_ids = {row.doc_id for row in verdicts if row.kept}
    assert [doc_id in kept_ids for doc_id, *_ in rows[len(cases) :]] == [True] * 260 + [
        False
    ] * 300


def test_only_base_rules_apply_without_peer_group(spark):
    unique_words = [f"w{i}" for i in range(400_000)]
    cases = {
        " ".join(unique_words[:49]): (49, 0, False),
        " ".join(unique_words[:50]): (50, 0, True),
        " ".join(unique_words[:75] + unique_words[:25]): (100, 50, True),
        " ".join(unique_words[:74] + unique_words[:26]): (100, 52, False),
        " ".join(unique_words + unique_words[:3]): (400_003, 6, True),
        "": (0, 0, False),
    }
    verdicts = sorted(
        apply_quality_rules(
            make_corpus_df(spark, [(*row, None, None) for row in enumerate(cases)])
        ).collect()
    )
    assert [(row.n_words, row.n_repeat_words, row.kept) for row in verdicts] == list(
        cases.values()
    )
    assert {(row.distance, row.peers) for row in verdicts} == {(None, None)}
    assert [row.cause for row in verdicts] == [
        "too_short",
        None,
        None,
        "repetitive",
        None,
        "too_short",
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert apply_quality_rules(make_corpus_df(spark, [])).collect() == []
