"""Read dictionary CSV files and export search results as CSV.

Both readers expect UTF-8, the same header in every file, and quotes escaped by doubling inside
quoted fields. Backslashes are literal and whitespace is not trimmed. Subfolders are read recursively,
and ``path_column`` optionally adds a column with each record's source file path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StringType, StructField, StructType

from sensefinder.sources import files
from sensefinder.sources.csv_splits import split_records
from sensefinder.sources.store import VersionedFolder

DIALECT = {"header": True, "escape": '"'}

# An explicit lineSep stops the parser from normalizing line breaks inside quoted fields.
MULTILINE_DIALECT = {**DIALECT, "multiLine": True, "lineSep": "\n"}

# Field values that the lenient reader treats as null.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DEFAULT_COLUMNS = ("word", "pos", "definition")
TEXT_COLUMNS = ("word", "definition")

# Maps result columns to their headers in exported files.
RESULT_HEADERS = {
    "rank": "Rank",
    "word": "Word",
    "similarity": "Similarity",
    "definition": "Definition",
}
HIT_SCHEMA = "rank int, word string, similarity double, definition string"
RESULT_SCHEMA = f"query_id bigint, {HIT_SCHEMA}"
_PRESERVE_TEXT_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Up to this size, parsing a file in one task is faster than resolving record boundaries across splits.
_SMALL_FILE_BYTES = 16 * 2**20

_QUOTED_FIELD_PATTERN = '(?<![^,])(?:"[^"]*+"?)++'


def read_header(spark: SparkSession, path: str) -> Sequence[str]:
    """Return the column names of the CSV files under ``path``, or the defaults for a folder with no data files."""
    sample_file = files.find_data_file(spark, path)
    if sample_file is None and files.is_folder(spark, path):
        return DEFAULT_COLUMNS
    columns = spark.read.options(**DIALECT).csv(sample_file or path).columns
    missing = [name for name in TEXT_COLUMNS if name not in columns]
    if missing:
        raise ValueError(f"the CSV header at {path} lacks {missing}; it has {columns}")
    return columns


def _scan(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    types: Mapping[str, DataType],
    path_column: str | None,
) -> DataFrame:
    schema = StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
    df = reader.schema(schema).option("recursiveFileLookup", True).csv(path)
    return (
        df.withColumn(path_column, F.col("_metadata.file_path")) if path_column else df
    )


def parse_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    columns: Sequence[str],
    null_markers: Sequence[str] = NULL_MARKERS,
    path_column: str | None = None,
) -> DataFrame:
    """Parse all records, truncated or padded to ``columns``, adding ``field_count`` and the raw ``record`` text.

    Quoted fields may contain line breaks, lines may end in LF or CRLF, and empty lines are skipped.
    For records with extra fields, ``field_count`` exceeds the column count but may not be exact. Each file is
    parsed sequentially by one task, which also works for streaming sources; :func:`scan_records` splits large files.
    """
    return _normalize_fields(
        _parse_files(reader, path, columns, path_column), columns, null_markers
    )


def scan_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    null_markers: Sequence[str] = NULL_MARKERS,
    path_column: str | None = None,
) -> DataFrame:
    """Return the same rows as :func:`parse_records`, splitting large files across multiple tasks."""
    parsed_df = _parse_files(spark.read, path, columns, path_column)
    total_bytes = files.get_scan_size_bytes(parsed_df)
    bytes_per_task = min(
        files.get_max_partition_bytes(spark),
        max(total_bytes // spark.sparkContext.defaultParallelism, _SMALL_FILE_BYTES),
    )
    is_large = F.col("_metadata.file_size") > bytes_per_task
    if total_bytes > bytes_per_task:
        large_files_df = spark.read.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).filter(is_large)
        if not large_files_df.isEmpty():
            parsed_df = parsed_df.filter(~is_large).unionByName(
                _parse_record_strings(
                    split_records(large_files_df), columns, path_column
                )
            )
    return _normalize_fields(parsed_df, columns, null_markers)


def _parse_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    columns: Sequence[str],
    path_column: str | None,
) -> DataFrame:
    # Spark only populates the corrupt record column when a record's field count differs from the schema's.
    # An extra column forces that mismatch for all records except those with exactly one field too many.
    reader = reader.options(**MULTILINE_DIALECT, columnNameOfCorruptRecord="_raw")
    parsed_df = _scan(
        reader,
        path,
        dict.fromkeys([*columns, "_spare", "_raw"], StringType()),
        path_column,
    )
    can_count_fields = F.expr("_spare IS NULL AND _raw IS NOT NULL")
    metadata_columns = {
        "field_count": F.when(can_count_fields, _count_fields("_raw")).otherwise(
            len(columns) + 1
        ),
        "record": F.coalesce(
            "_raw",
            F.to_csv(F.struct(*map(_quoted_col, columns), "_spare"), {"escape": '"'}),
        ),
    }
    non_empty_df = parsed_df.filter(
        F.col("_raw").isNull() | ~F.col("_raw").isin("", "\r")
    )
    return non_empty_df.withColumns(metadata_columns).drop("_spare", "_raw")


def _parse_record_strings(
    records_df: DataFrame, columns: Sequence[str], path_column: str | None
) -> DataFrame:
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, "_raw"]]
    )
    fields = F.from_csv(
        "record", schema.toDDL(), {"escape": '"', "columnNameOfCorruptRecord": "_raw"}
    )
    path_columns = [F.col("path").alias(path_column)] if path_column else []
    # Expand the fields with a generator so that downstream filters do not re-parse each record.
    parsed_df = records_df.filter(F.col("record") != "\r").select(
        F.inline(F.array(fields)), *path_columns, "record"
    )
    field_count = F.when(F.isnull("_raw"), len(columns)).otherwise(
        _count_fields("_raw")
    )
    return parsed_df.withColumns(
        {"field_count": field_count, "record": _strip_trailing_cr(F.col("record"))}
    ).drop("_raw")


def _count_fields(record_column: str) -> Column:
    unquoted_text = F.when(
        F.col(record_column).contains('"'),
        F.regexp_replace(record_column, _QUOTED_FIELD_PATTERN, ""),
    ).otherwise(F.col(record_column))
    return F.regexp_count(unquoted_text, F.lit(",")) + 1


def _normalize_fields(
    parsed_df: DataFrame, columns: Sequence[str], null_markers: Sequence[str]
) -> DataFrame:
    return parsed_df.withColumns(
        {
            name: _normalize_field(name, position, null_markers)
            for position, name in enumerate(columns, 1)
        }
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _normalize_field(name: str, position: int, null_markers: Sequence[str]) -> Column:
    """Strip the CR that a CRLF leaves on an unquoted last field, and convert null markers to null."""
    should_strip_cr = (F.col("field_count") == position) & ~F.col("record").endswith(
        '\r"'
    )
    value = F.when(should_strip_cr, _strip_trailing_cr(_quoted_col(name))).otherwise(
        _quoted_col(name)
    )
    return F.when(~value.isin(*null_markers), value)


def filter_well_formed(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter out records with more fields than the header, and drop the parsing metadata columns."""
    return records_df.filter(F.col("field_count") <= len(columns)).drop(
        "field_count", "record"
    )


def read_lenient(
    spark: SparkSession,
    path: str,
    null_markers: Sequence[str] = NULL_MARKERS,
    path_column: str | None = None,
) -> DataFrame:
    """Read multiline CSV as string columns, skipping records with extra fields and padding short ones."""
    columns = read_header(spark, path)
    return filter_well_formed(
        scan_records(spark, path, columns, null_markers, path_column), columns
    )


def read_by_line(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    path_column: str | None = None,
) -> DataFrame:
    """Read one record per line, truncating extra fields and dropping records without a definition.

    Files can be split across tasks at any line. ``word`` and ``definition`` are always strings; other
    column types are inferred in an extra pass over the data unless ``infer_types`` is false.
    """
    types = dict.fromkeys(read_header(spark, path), StringType())
    if infer_types and files.find_data_file(spark, path):
        inferred_schema = (
            spark.read.options(**DIALECT, inferSchema=True, recursiveFileLookup=True)
            .csv(path)
            .schema
        )
        types |= {
            field.name: field.dataType
            for field in inferred_schema
            if field.name not in TEXT_COLUMNS
        }
    return _scan(spark.read.options(**DIALECT), path, types, path_column).filter(
        "definition IS NOT NULL"
    )


def export_results(results_df: DataFrame, location: str) -> str:
    """Publish results as CSV files, replacing any previous export, and return the output folder.

    Each query's results are contiguous within one file and sorted by rank.
    """
    sorted_df = results_df.repartition("query_id").sortWithinPartitions(
        "query_id", "rank"
    )
    export_df = sorted_df.select("query_id", *RESULT_HEADERS).withColumnsRenamed(
        RESULT_HEADERS
    )
    with VersionedFolder(results_df.sparkSession, location).publish() as folder:
        export_df.write.options(**MULTILINE_DIALECT, **_PRESERVE_TEXT_OPTIONS).csv(
            folder
        )
    return folder


def read_results(spark: SparkSession, location: str) -> DataFrame:
    """Read the current export at ``location``. Empty fields are read as null."""
    folder = VersionedFolder(spark, location).require()
    return spark.read.schema(RESULT_SCHEMA).options(**MULTILINE_DIALECT).csv(folder)


def export_hits(hits_df: DataFrame, location: str) -> str:
    """Publish the hits of one search as a single CSV file sorted by rank, and return its path."""
    export_df = (
        hits_df.coalesce(1)
        .sortWithinPartitions("rank")
        .select(*RESULT_HEADERS)
        .withColumnsRenamed(RESULT_HEADERS)
    )
    with VersionedFolder(hits_df.sparkSession, location).publish() as folder:
        export_df.write.options(
            **MULTILINE_DIALECT, **_PRESERVE_TEXT_OPTIONS, maxRecordsPerFile=0
        ).csv(folder)
    return files.find_data_file(hits_df.sparkSession, folder)


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by :func:`export_hits`. Empty fields are read as null."""
    return spark.read.schema(HIT_SCHEMA).options(**MULTILINE_DIALECT).csv(path)
