"""A searchable index: the entries, the model fitted on them, and their vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensefinder.operators.distribution import (
    run_concurrently,
    repartition_if_few_files,
)
from sensefinder.operators.model import Model
from sensefinder.operators.posting_lists import PostingLists, should_segment
from sensefinder.operators.profiles import Profile, make_profile
from sensefinder.operators.ranking import (
    MAP_SIDE_LIMIT,
    top_n_with_row_number,
    with_ordered_ids,
)
from sensefinder.operators.saved_words import SavedWordIndex
from sensefinder.operators.word_patterns import search_words
from sensefinder.sources import files
from sensefinder.sources.shelves import ShardedEntries
from sensefinder.sources.store import VersionedFolder
from sensefinder.sources.workspace import materialize_as_table, new_scratch_path


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the given columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


def as_entries(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Map a table's ID and text columns to ``entry_id`` and ``definition``. The ID column must be unique."""
    require_columns(df, id_column, text_column)
    return df.withColumns(
        {"entry_id": df[id_column], "definition": df[text_column].cast("string")}
    )


def with_entry_ids(records: DataFrame) -> DataFrame:
    """Add a surrogate key ``entry_id``, ordered by word and definition. It is later used to break score ties."""
    require_columns(records, "word", "definition")
    return with_ordered_ids(
        records, [F.asc_nulls_last("word"), F.asc_nulls_last("definition")], "entry_id"
    )


@dataclass(frozen=True)
class Index:
    """A ``model`` with the ``rows`` that it was fitted on and their ``vectors``.

    A saved index is laid out to minimize reads during search: vectors are stored as posting lists, rows are
    sharded by ID, and ``first_ids`` pads short result lists without scanning the entries. It may also include a
    word index (``spellings``). A newly built index has ``count_terms``, which counts terms in the source text.
    """

    model: Model
    rows: DataFrame | ShardedEntries
    vectors: DataFrame | PostingLists
    first_ids: DataFrame | None = None
    spellings: SavedWordIndex | None = None
    count_terms: Callable[[], DataFrame] | None = None

    @property
    def shelved(self) -> ShardedEntries | None:
        """The sharded entries, or None if the index is not saved."""
        return self.rows if isinstance(self.rows, ShardedEntries) else None

    @property
    def lists(self) -> PostingLists | None:
        """The posting lists, or None if the index has none."""
        return self.vectors if isinstance(self.vectors, PostingLists) else None

    @cached_property
    def entries(self) -> DataFrame:
        """All indexed rows, with all their columns."""
        return self.shelved.read() if self.shelved else self.rows

    @cached_property
    def postings(self) -> DataFrame:
        """All vectors, as one row per entry and feature."""
        return self.lists.postings() if self.lists else self.vectors

    @classmethod
    def build(cls, entries: DataFrame, profile: Profile) -> Index:
        """Build an index by fitting the profile on rows with a unique ``entry_id`` and a ``definition``.

        The postings are evaluated lazily, which suits a single batch of searches. For multiple batches,
        call :meth:`materialized` or :meth:`save`.
        """
        require_columns(entries, "entry_id", "definition")
        model = Model.fit(entries, profile)
        valid_entries = entries.filter(profile.accepts("definition"))

        def count_terms() -> DataFrame:
            texts = repartition_if_few_files(
                valid_entries.select("entry_id", "definition"), "entry_id"
            )
            return model.packed_vectors(texts, "entry_id", "definition").drop("norm")

        vectors = model.vectors(valid_entries, "entry_id", "definition", by_key=True)
        return cls(model, valid_entries, vectors, count_terms=count_terms)

    def materialized(self) -> Index:
        """Return this index with its postings materialized for the lifetime of the Spark application."""
        return (
            self
            if self.lists
            else replace(
                self, vectors=materialize_as_table(self.postings), count_terms=None
            )
        )

    def inverted(self) -> Index:
        """Return this index with its postings stored as posting lists for the lifetime of the Spark application."""
        if self.lists:
            return self
        scratch_path = new_scratch_path(self.entries.sparkSession)
        return replace(
            self,
            vectors=PostingLists.write(self.postings, self.model, scratch_path),
            count_terms=None,
        )

    def counts(self) -> DataFrame:
        """Return ``entry_id, features, counts``: the unweighted term counts, one row per entry."""
        if self.lists:
            return self.lists.counts()
        if self.count_terms:
            return self.count_terms()
        items = F.expr(
            "sort_array(collect_list(struct(int(feature) AS feature, int(tf) AS tf))) AS items"
        )
        vectors = self.postings.groupBy("entry_id").agg(items)
        return vectors.selectExpr(
            "entry_id", "items.feature AS features", "items.tf AS counts"
        )

    def postings_for(self, vectors: DataFrame) -> DataFrame:
        """Return a superset of the postings for the features in the materialized ``vectors``."""
        return self.lists.postings(vectors) if self.lists else self.postings

    def lowest_ids(self, count: int) -> DataFrame:
        """Return ``slot, entry_id`` for the ``count`` lowest IDs, numbered from 1."""
        if self.first_ids is not None and count <= MAP_SIDE_LIMIT:
            return self.first_ids.filter(f"slot <= {count}")
        return top_n_with_row_number(self.entries.select("entry_id"), count, "slot")

    def words_like(self, pattern: str) -> DataFrame:
        """Return the entries whose ``word`` contains a match for ``pattern``. Without a word index, scans all rows."""
        if self.spellings is None:
            return search_words(self.entries, pattern)
        pattern_df = self.model.features.sparkSession.range(1, numPartitions=1).select(
            F.lit(pattern).alias("pattern")
        )
        return self.spellings.search(pattern_df).drop("pattern")

    def sizes(self) -> DataFrame:
        """Return one row with the ``profile`` name and counts of ``entries``, used ``features`` and ``postings``."""
        return self.postings.select(
            F.lit(self.model.profile.name).alias("profile"),
            F.lit(self.model.size).cast("long").alias("entries"),
            F.count_distinct("feature").alias("features"),
            F.count("*").alias("postings"),
        )

    def save(
        self, location: str, with_word_index: bool = False, **extra_tables: DataFrame
    ) -> Index:
        """Atomically replace the index at ``location`` and return the reloaded index.

        If ``with_word_index`` is set, also write a second copy of the entries, optimized for :meth:`words_like`.
        """
        if with_word_index:
            require_columns(self.entries, "word")
        spark = self.entries.sparkSession
        tables = {"first_ids": self.lowest_ids(MAP_SIDE_LIMIT), **extra_tables}
        write_postings = partial(PostingLists.write, self.postings)
        write_entries = ShardedEntries.store
        if should_segment(self.model):
            write_postings = partial(PostingLists.write_segments, self.counts())
            write_entries = ShardedEntries.store_in_place
        with VersionedFolder(spark, location).publish() as version_dir:
            run_concurrently(
                spark,
                partial(write_postings, self.model, version_dir),
                partial(
                    write_entries,
                    self.entries,
                    self.model.size,
                    f"{version_dir}/entries",
                ),
                partial(self.model.save, version_dir),
                *(
                    [
                        partial(
                            SavedWordIndex.write,
                            self.entries,
                            f"{version_dir}/spellings",
                        )
                    ]
                    if with_word_index
                    else []
                ),
                *(
                    partial(df.write.parquet, f"{version_dir}/{name}")
                    for name, df in tables.items()
                ),
            )
        return Index.open(spark, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Index:
        """Open the latest committed index at ``location``. Only its metadata is read eagerly."""
        version_dir = VersionedFolder(spark, location).require()
        model = Model.load(spark, version_dir)
        shards = ShardedEntries.open(spark, f"{version_dir}/entries")
        ids_reader = spark.read.schema(
            StructType().add("slot", "integer").add(shards.schema["entry_id"])
        )
        posting_lists = PostingLists.open(spark, model, version_dir)
        word_index_path = f"{version_dir}/spellings"
        word_index = (
            SavedWordIndex.open(spark, word_index_path)
            if files.exists(spark, word_index_path)
            else None
        )
        return cls(
            model,
            shards,
            posting_lists,
            ids_reader.parquet(f"{version_dir}/first_ids"),
            word_index,
        )


def open_or_build(
    spark: SparkSession,
    location: str,
    load_entries: Callable[[], DataFrame],
    profile: Profile | None = None,
    reinitialize: bool = False,
    with_word_index: bool = False,
) -> tuple[Index, bool]:
    """Return the index at ``location`` and whether this call built it.

    Unless ``reinitialize`` is set, an existing index is reused without loading the entries, regardless of
    ``profile`` and ``with_word_index``. An interrupted build does not count as an existing index.
    """
    if not reinitialize and VersionedFolder(spark, location).current() is not None:
        return Index.open(spark, location), False
    return (
        Index.build(load_entries(), profile or make_profile()).save(
            location, with_word_index
        ),
        True,
    )
