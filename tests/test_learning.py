"""Test trained models against dense linear algebra references and on held-out data."""

import numpy as np
import pandas as pd
import pytest
from sensefinder.learning.relevance import auc_report
from sensefinder.plans import indexing_sql
from tests.comparison import run_sql


def load_dense_matrix(
    data_dir, sql=indexing_sql.TERM_WEIGHTS, key_col="entry_id"
) -> pd.DataFrame:
    return (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index=key_col, columns="term", values="weight")
        .fillna(0)
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def auc(pairs: pd.DataFrame, score_col: str) -> float:
    diffs = np.subtract.outer(
        pairs[score_col][pairs.relevant].to_numpy(),
        pairs[score_col][~pairs.relevant].to_numpy(),
    )
    return (np.sign(diffs).mean() + 1) / 2


def test_auc_gives_half_credit_for_ties(spark):
    pairs = spark.createDataFrame(
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
        "relevant boolean, guess double",
    )
    assert auc_report(pairs, "guess").collect() == [("guess", 0.875)]
    near_tie_pairs = pairs.selectExpr(
        "relevant", "guess", "0.5 + guess / 1e12 AS timid"
    )
    assert dict(auc_report(near_tie_pairs, "guess", "timid").collect()) == {
        "guess": 0.875,
        "timid": 0.875,
    }
