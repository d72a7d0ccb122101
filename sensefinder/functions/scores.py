"""Score comparison and formatting.

Scores are compared at nine decimal places. The low-order bits of a floating-point sum depend on summation
order, and therefore on partitioning; rounding to nine decimal places keeps ties stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_SCALE = 10**9

# Subtracting this from a threshold retains every score that equals the threshold at nine decimal places.
TOLERANCE = 2e-9


def quantize_score(score: str) -> Column:
    """Quantize a non-negative score to an integer in units of 1e-9. This is cheaper than ``round``."""
    return F.expr(f"floor(`{score}` * {SCORE_SCALE}D + 0.5D)")


def ranking_order(
    score: str = "similarity", tie_break: str = "entry_id"
) -> list[Column]:
    """Return the sort keys for ranking results: score descending, then ``tie_break`` ascending."""
    return [quantize_score(score).desc(), F.asc(tie_break)]


def meets_threshold(score: str, threshold: float) -> Column:
    """Return true if the score is at least ``threshold``, compared at nine decimal places."""
    return quantize_score(score) >= round(threshold * SCORE_SCALE)


def format_score(score: Column | str) -> Column:
    """Format a score for display with four decimal places, using half-even rounding."""
    return F.format_number(score, 4)
