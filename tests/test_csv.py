"""Test reading dictionary CSV files and exporting results. The malformed files are synthetic."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from sensefinder import export_results, read_by_line, read_lenient
from sensefinder.plans.loading import csv_load_report
from sensefinder.sources import files
from sensefinder.sources.csv import read_results
from sensefinder.sources.delivery import extract_file_id, unpack
from sensefinder.sources.store import StoredTable

MALFORMED_CSV = (
    'word,pos,definition\nok,n,"a, ""b"""\nlong,n,x,extra\nshort,n\n'
    'multi,n,"l1\nl2"\nnull,a,void\nna,n,NA\nempty,n,""\n'
)


def random_field(rng: random.Random) -> str:
    return "".join(rng.choices('ab ,"\n\r\\#\t\u00e9\U0001f33f', k=rng.randint(0, 5)))


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_lenient_reader_skips_long_records_and_pads_short_ones(spark, tmp_path):
    (tmp_path / "words.csv").write_text(MALFORMED_CSV)
    assert dict(read_lenient(spark, str(tmp_path)).drop("pos").collect()) == {
        "ok": 'a, "b"',
        "short": None,
        "multi": "l1\nl2",
        None: "void",
        "na": None,
        "empty": None,
    }


def test_null_markers_can_be_kept_as_text(spark, tmp_path):
    (tmp_path / "words.csv").write_text(MALFORMED_CSV)
    definitions = dict(
        read_lenient(spark, str(tmp_path / "words.csv"), null_markers=[""])
        .drop("pos")
        .collect()
    )
    assert (definitions["null"], definitions["na"]) == ("void", "NA")


def test_lenient_reader_row_count_is_unaffected_by_column_pruning(spark, tmp_path):
    (tmp_path / "words.csv").write_text(MALFORMED_CSV)
    records_df = read_lenient(spark, str(tmp_path))
    assert (
        records_df.count()
        == len(records_df.select("pos").collect())
        == len(records_df.collect())
        == 6
    )


def test_line_reader_truncates_long_records_and_multiline_fields(spark, tmp_path):
    (tmp_path / "words.csv").write_text(MALFORMED_CSV)
    assert dict(read_by_line(spark, str(tmp_path)).drop("pos").collect()) == {
        "ok": 'a, "b"',
        "long": "x",
        "multi": "l1",
        "null": "void",
        "na": "NA",
    }


def test_line_reader_infers_types_for_extra_columns_only(spark, tmp_path):
    (tmp_path / "words.csv").write_text("definition,uses,word\n1.50,3,007\n")
    assert read_by_line(spark, str(tmp_path)).first().asDict() == {
        "definition": "1.50",
        "uses": 3,
        "word": "007",
    }


@pytest.mark.parametrize("read", [read_lenient, read_by_line])
def test_missing_definition_column_raises(spark, tmp_path, read):
    (tmp_path / "words.csv").write_text("word,meaning\ndog,animal\n")
    with pytest.raises(ValueError, match="definition"):
        read(spark, str(tmp_path))


@pytest.mark.parametrize("split_bytes", ["128m", "500"])
def test_lenient_reader_parses_stdlib_csv_output(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng, expected = random.Random(1), Counter()
    for file_index in range(6):
        content = io.StringIO()
        content.write("word,pos,definition" + rng.choice(["\n", "\r\n"]))
        for _ in range(400):
            fields = [
                random_field(rng) for _ in range(rng.choice([0, 1, 2, 3, 3, 3, 4, 5]))
            ]
            line = io.StringIO()
            csv.writer(
                line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            content.write(
                line.getvalue().removesuffix("\r\n") + rng.choice(["\n", "\r\n"])
            )
            if 1 <= len(fields) <= 3:
                expected[tuple(field or None for field in (fields + ["", ""])[:3])] += 1
        (tmp_path / f"{file_index}.csv").write_bytes(content.getvalue().encode())
    assert collect_row_counts(read_lenient(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("split_bytes", [9, 40, 150])
def test_splitting_large_file_across_partitions_preserves_rows(
    spark, configure, tmp_path, split_bytes
):
    embedded_records = 'inner,n,"x\n' + "a,b,c\n" * 15 + '\n""q"",""\n"\r\n'
    stray_quotes = (
        'nail,n,5" long\n \n\n"\n",n,"a"b\ncrlf,n,plain\r\n\u00e9"\n#hash,n,back\\\n'
    )
    (tmp_path / "large.csv").write_bytes(
        f'{MALFORMED_CSV}{embedded_records}{stray_quotes}last,n,"x\ny"'.encode()
    )
    (tmp_path / "small.csv").write_text('word,pos,definition\nsmall,n,"a\nb"\n')
    expected = collect_row_counts(
        read_lenient(spark, str(tmp_path), path_column="path")
    )
    assert len(expected) == 15

    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    split_df = read_lenient(spark, str(tmp_path), path_column="path")
    # The cluster configuration may change between defining the DataFrame and executing it.
    configure({"spark.sql.files.maxPartitionBytes": "77"})
    rows = split_df.selectExpr("*", "spark_partition_id()").collect()
    assert Counter(row[:-1] for row in rows) == expected
    assert len({row[-1] for row in rows if row.path.endswith("large.csv")}) > 1


def test_export_round_trips_through_spark_and_stdlib_csv(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (
            n,
            1,
            rng.choice([None, random_field(rng)]),
            rng.random() ** 9,
            random_field(rng),
        )
        for n in range(1000)
    ]
    results_df = spark.createDataFrame(
        rows,
        "query_id bigint, rank int, word string, similarity double, definition string",
    )
    export_results(results_df.limit(3), str(tmp_path))
    export_dir = export_results(results_df, str(tmp_path))

    assert collect_row_counts(read_results(spark, str(tmp_path))) == Counter(
        (n, r, w or None, s, d or None) for n, r, w, s, d in rows
    )
    parsed = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["query_id", "Rank", "Word", "Similarity", "Definition"]
        parsed += [(int(n), int(r), w, float(s), d) for n, r, w, s, d in records]
    assert sorted(parsed) == [(n, r, w or "", s, d) for n, r, w, s, d in rows]


@pytest.mark.parametrize("mounted", [True, False])
def test_unpack_is_idempotent_on_any_file_system(spark, monkeypatch, tmp_path, mounted):
    if not mounted:
        monkeypatch.setattr(files, "mounted_path", lambda spark, path: None)
    delivery_df = spark.createDataFrame(
        [(-1, MALFORMED_CSV), (2**40, MALFORMED_CSV.strip())],
        "file_id bigint, content string",
    )
    for batch_df in (delivery_df.filter("file_id < 0"), delivery_df, delivery_df):
        unpack(batch_df, f"{tmp_path}/in box")
    records_df = read_lenient(spark, f"{tmp_path}/in box", path_column="path")
    assert collect_row_counts(records_df.select(extract_file_id("path"))) == {
        (-1,): 6,
        (2**40,): 6,
    }


def test_unpack_to_executor_local_disks_raises(spark, monkeypatch, tmp_path):
    delivery_df = spark.createDataFrame(
        [(1, MALFORMED_CSV), (2, MALFORMED_CSV)], "file_id bigint, content string"
    )
    # Writes to executor-local disks are invisible to the driver, so simulate them with a no-op.
    monkeypatch.setattr(type(delivery_df), "foreach", lambda df, write_fn: None)
    with pytest.raises(OSError, match="only 0 of 2 files"):
        unpack(delivery_df, str(tmp_path))


def test_rejected_records_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    report = csv_load_report(spark, awkward_dir, str(tmp_path)).collect()
    quarantined = StoredTable(spark, f"{tmp_path}/quarantine").read().collect()
    assert len(quarantined) == sum(row.records - row.kept for row in report)
    assert {
        ("too_long", "long,n,x,extra"),
        ("no_definition", "short,n"),
        ("no_letters", "digits,n,123"),
    } <= {(row.reason, row.record) for row in quarantined}
