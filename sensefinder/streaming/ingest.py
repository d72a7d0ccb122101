"""Streaming ingestion of CSV files from a landing directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensefinder.operators.dictionary import with_clean_definitions
from sensefinder.sources.csv import DEFAULT_COLUMNS, parse_records, filter_well_formed
from sensefinder.sources.tables import create_file_stream_reader
from sensefinder.streaming import runner


@dataclass(frozen=True)
class CsvIngest:
    """Appends the cleaned rows of each CSV file in ``inbox`` to a dictionary table exactly once."""

    spark: SparkSession
    location: str
    inbox: str
    columns: Sequence[str] = DEFAULT_COLUMNS

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that ingests new files from ``inbox``."""
        return runner.start(
            self._rows().writeStream.format("parquet").option("path", self._table),
            self.location,
            every,
        )

    def dictionary(self) -> DataFrame:
        """Return the rows ingested so far, each with the ``path`` of its source file."""
        return self.spark.read.schema(self._rows().schema).parquet(self._table)

    def _rows(self) -> DataFrame:
        records = parse_records(
            create_file_stream_reader(self.spark),
            self.inbox,
            self.columns,
            path_column="path",
        )
        return with_clean_definitions(filter_well_formed(records, self.columns))

    @property
    def _table(self) -> str:
        return f"{self.location}/dictionary"
