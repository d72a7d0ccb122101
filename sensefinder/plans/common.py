"""Setup steps shared by most jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from sensefinder.operators.distribution import run_concurrently
from sensefinder.operators.index import Index
from sensefinder.operators.model import Model
from sensefinder.operators.profiles import PROFILES, Profile, make_profile
from sensefinder.sources.tables import Tables

T = TypeVar("T")


def load_profile(tables: Tables, name: str) -> Profile:
    """Create the named profile with its stop list from the ``stop_words`` table."""
    return make_profile(name, tables.stop_words(name))


def fit_model(tables: Tables, profile: str) -> Model:
    """Fit a model on the dictionary entries using the named profile."""
    return Model.fit(tables.entries, load_profile(tables, profile))


def build_index(tables: Tables, profile: str) -> Index:
    """Index the dictionary entries using the named profile."""
    return Index.build(tables.entries, load_profile(tables, profile))


def run_per_profile(tables: Tables, step: Callable[[str], T]) -> dict[str, T]:
    """Call ``step`` concurrently with each profile name and return the results keyed by name."""
    return dict(
        zip(
            PROFILES,
            run_concurrently(tables.spark, *(partial(step, name) for name in PROFILES)),
        )
    )


def build_indexes(tables: Tables) -> dict[str, Index]:
    """Build one index of the dictionary entries per profile."""
    return run_per_profile(tables, partial(build_index, tables))
