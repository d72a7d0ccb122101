"""A reverse dictionary on Spark: find the words whose definitions best match a description."""

from sensefinder.operators.index import Index, as_entries, open_or_build, with_entry_ids
from sensefinder.operators.model import Model
from sensefinder.operators.profiles import make_profile
from sensefinder.operators.search import find_similar, search
from sensefinder.operators.word_patterns import search_words
from sensefinder.session import build_session
from sensefinder.sources.csv import export_results, read_by_line, read_lenient

__all__ = [
    "Index",
    "Model",
    "as_entries",
    "build_session",
    "export_results",
    "find_similar",
    "make_profile",
    "open_or_build",
    "read_by_line",
    "read_lenient",
    "search",
    "search_words",
    "with_entry_ids",
]
