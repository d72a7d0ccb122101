"""Input tables for the built-in jobs, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sensefinder.sources import files

SCHEMAS = {
    "dictionary_entries": "entry_id bigint, word string, pos string, definition string, subject string, source string",
    "dictionary_files": "file_id bigint, file_name string, content string",
    "dictionary_edits": (
        "edit_id bigint, entry_id bigint, action string, word string, pos string, definition string,"
        " subject string, source string, edited_at timestamp, received_at timestamp"
    ),
    "search_queries": "query_id bigint, query string, top_n int, pos string, word_pattern string",
    "search_log": (
        "request_id bigint, session_id bigint, query string, top_n int, profile string,"
        " submitted_at timestamp, received_at timestamp"
    ),
    "relevance_labels": "label_id bigint, query_id bigint, entry_id bigint, grade int",
    "word_patterns": "pattern_id bigint, pattern string",
    "stop_words": "word string, profile string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

MAX_STOP_WORDS = 100_000
MAX_BYTES_PER_BATCH = 8 * 2**30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and never skips a file because of its age."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of input tables with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_undeclared(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(name))

    @property
    def entries(self) -> DataFrame:
        """The dictionary entries, one row per word sense."""
        return self.read("dictionary_entries")

    @property
    def edits(self) -> DataFrame:
        """The change feed of upserts and deletes, including duplicate deliveries."""
        return self.read("dictionary_edits")

    @property
    def queries(self) -> DataFrame:
        """The saved search queries."""
        return self.read("search_queries")

    @property
    def request_log(self) -> DataFrame:
        """The search request log, including duplicate deliveries."""
        return self.read("search_log")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        path = self.path(name)
        if not files.is_folder(self.spark, path):
            # A streaming source must be a directory or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return create_file_stream_reader(self.spark).schema(SCHEMAS[name]).parquet(path)

    def stop_words(self, profile: str) -> tuple[str, ...]:
        """Return the sorted, distinct stop words of a profile."""
        return tuple(
            sorted({row.word for row in self._stop_rows if row.profile == profile})
        )

    @cached_property
    def _stop_rows(self) -> list[Row]:
        rows = self.read("stop_words").coalesce(1).take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"stop lists are settings and may hold at most {MAX_STOP_WORDS} words"
            )
        return rows
