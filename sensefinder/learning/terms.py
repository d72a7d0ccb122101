"""Map the columns of a small dense model matrix to their vocabulary terms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.learning.kernels import to_lists
from sensefinder.operators.model import Model


def term_coordinates(model: Model, components: np.ndarray) -> DataFrame:
    """Return ``feature, coordinates, term`` with each term's weight in every row of ``components``."""
    table = pa.table(
        {
            "feature": np.arange(components.shape[1], dtype=np.int32),
            "coordinates": to_lists(components.T),
        }
    )
    return model.describe(model.features.sparkSession.createDataFrame(table), "term")


def leading_terms(
    model: Model, components: np.ndarray, id_column: str, top_k: int = 10
) -> DataFrame:
    """Return each component's top terms by descending weight, with its zero-based row index in ``id_column``."""
    top_features = np.argsort(-components, axis=1, kind="stable")[:, :top_k]
    rows, ranks = np.nonzero(np.take_along_axis(components, top_features, axis=1) > 0)
    table = pa.table(
        {
            id_column: rows.astype(np.int32),
            "place": ranks,
            "feature": top_features[rows, ranks],
        }
    )
    terms_df = model.describe(
        model.features.sparkSession.createDataFrame(table), "term"
    )
    return terms_df.groupBy(id_column).agg(
        F.expr("sort_array(collect_list(struct(place, term))).term AS leading_terms")
    )
