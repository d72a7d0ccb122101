"""End-to-end CLI tests, from CSV input to printed and exported results."""

import csv

import pytest

from sensefinder.cli import main
from sensefinder.sources.csv import read_results
from sensefinder.sources.store import StoredTable
from tests import sample_tables


@pytest.fixture
def words_csv(spark, tmp_path):
    path = tmp_path / "words.csv"
    path.write_text(
        "word,definition\npuppy,A small dog\nkitten,A small cat\nsaw,A tool for cutting wood\nnought,0\n"
    )
    return str(path)


def test_index_search_and_words_commands(words_csv, tmp_path, capsys):
    index_dir = f"{tmp_path}/index"
    main(["index", words_csv, index_dir])
    main(["index", words_csv, index_dir, "--profile", "vocab"])
    assert capsys.readouterr().out.splitlines() == [
        "built a hashed index of 4 entries",
        "kept a hashed index of 4 entries",
    ]
    main(["search", index_dir, "small dog", "wood", "--top-n", "1"])
    stdout = capsys.readouterr().out
    assert "|puppy|1.0000" in stdout and "|saw" in stdout and "kitten" not in stdout
    main(["words", index_dir, "K_T"])
    assert "kitten" in capsys.readouterr().out


def test_vocab_index_uses_own_stop_words_and_outputs_table_summary_and_export(
    spark, words_csv, tmp_path, capsys, caplog
):
    index_dir = f"{tmp_path}/index"
    export_dir = f"{tmp_path}/export"
    stop_words_dir = sample_tables.write(
        tmp_path / "lists", {"stop_words": [("small", "vocab"), ("dog", "hashed")]}
    )
    main(
        [
            "index",
            words_csv,
            index_dir,
            "--profile",
            "vocab",
            "--stop-tables",
            stop_words_dir,
        ]
    )
    assert "loaded 4 rows" in caplog.text
    dictionary_df = StoredTable(spark, f"{index_dir}/dictionary").read()
    clean_definitions = {row.definition_clean for row in dictionary_df.collect()}
    assert clean_definitions == {
        "a small dog",
        "a small cat",
        "a tool for cutting wood",
    }

    main(["search", index_dir, "small dog", "--top-n", "2", "--export", export_dir])
    summary = "2 results, led by puppy; similarity at most 1.0000, on average 0.5000, at least 0.0000"
    assert summary in capsys.readouterr().out
    (csv_path,) = tmp_path.glob("export/**/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["Rank", "Word", "Similarity", "Definition"],
            ["1", "puppy", "1.0", "A small dog"],
            ["2", "kitten", "0.0", "A small cat"],
        ]


def test_parquet_dictionary_is_indexed_registered_and_exported_losslessly(
    spark, tmp_path, capsys
):
    definition = ' a "thin",\r\nblade \\ é '
    rows = [
        (5, None, None, definition, None, None),
        (3, "blank", None, None, None, None),
    ]
    data_dir = sample_tables.write(tmp_path / "data", {"dictionary_entries": rows})
    options = ["--profile", "vocab", "--table", "blades"]
    main(
        [
            "index",
            f"{data_dir}/dictionary_entries.parquet",
            f"{tmp_path}/index",
            *options,
        ]
    )
    assert spark.sql("SELECT entry_id, definition_clean FROM blades").collect() == [
        (5, "a thin blade")
    ]

    main(["search", f"{tmp_path}/index", "blade", "--export", f"{tmp_path}/export"])
    (csv_path,) = tmp_path.glob("export/**/*.csv")
    assert capsys.readouterr().out.rstrip().endswith(str(csv_path))
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        _, (rank, word, similarity, exported_definition) = csv.reader(csv_file)
    assert (rank, word, float(similarity), exported_definition) == (
        "1",
        "",
        pytest.approx(3**-0.5, abs=1e-15),
        definition,
    )
    with pytest.raises(SystemExit):
        main(["search", f"{tmp_path}/index", " \t"])


def test_run_command_writes_results_summaries_and_rejected_queries(
    spark, words_csv, tmp_path, caplog
):
    queries_dir = f"{tmp_path}/queries"
    output_dir = f"{tmp_path}/output"
    spark.createDataFrame(
        [(1, "small cat"), (2, " ")], "query_id bigint, query string"
    ).write.parquet(queries_dir)
    main(["run", words_csv, queries_dir, output_dir, "--profile", "vocab"])

    assert [
        row.word
        for row in read_results(spark, f"{output_dir}/results")
        .orderBy("rank")
        .collect()
    ] == ["kitten", "puppy", "saw"]
    assert StoredTable(spark, f"{output_dir}/summaries").read().select(
        "query_id", "results", "top_word"
    ).collect() == [(1, 3, "kitten")]
    assert StoredTable(spark, f"{output_dir}/rejected").read().select(
        "query_id", "status"
    ).collect() == [(2, "blank_query")]
    assert StoredTable(spark, f"{output_dir}/dictionary").read().count() == 3
    assert "loaded 4 rows" in caplog.text and "rejected 1 queries" in caplog.text


def test_builtin_job_stores_its_result(spark, small_dir, tmp_path):
    main(["job", "loading.entry_total", small_dir, str(tmp_path)])
    assert StoredTable(spark, f"{tmp_path}/result").read().first().loaded > 0
    with pytest.raises(SystemExit):
        main(["job", "loading.nonsense", small_dir, str(tmp_path)])
