"""Test the corpus pipeline stages in sequence on injected, edge-case and empty documents."""

import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sensefinder.llm import queries
from sensefinder.llm.packing import TOKEN_ID_DTYPE
from sensefinder.sources.workspace import materialize_as_table
from tests.llm.samples import documents, sentences, with_conflicting_columns

JUNK, COPY, NEAR_COPY, QUOTING, LEAKING = range(10_001, 10_006)


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    """Return the pipeline input and each stage's output. Injected documents are synthesized from clean ones."""
    documents_df = queries.read_table(spark, small_dir, "documents")
    high_quality_df = documents_df.join(
        queries.read_table(spark, small_dir, "labels"), "doc_id"
    ).filter("quality = 1 AND n_chars > 2000")
    original = high_quality_df.orderBy("doc_id").first()
    rng = random.Random(1)
    benchmark_text = queries.read_table(spark, small_dir, "benchmark").first().text

    def sample_text() -> str:
        return " ".join(rng.sample(original.text.split(" "), 250))

    injected_rows = [
        (JUNK, sample_text().upper().replace(" ", "!! ")),
        (COPY, original.text),
        (NEAR_COPY, f"{original.text} And more."),
        (QUOTING, f"{sample_text()}\n{original.text[-600:]}"),
        (LEAKING, f"{sample_text()}\n{benchmark_text}"),
        (original.doc_id, original.text),
        (None, sample_text()),
        (20_001, None),
        (20_002, ""),
    ]
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in injected_rows], documents_df.schema
    )
    results = [
        materialize_as_table(with_conflicting_columns(documents_df.union(injected_df)))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], small_dir)))
    return results


def texts(frame) -> dict:
    return dict(frame.select("doc_id", "text").collect())


def test_stages_before_packing_preserve_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])


def test_injected_documents_are_handled_by_expected_stage(stages):
    _, filtered, deduplicated, trimmed, decontaminated = map(texts, stages[:-1])
    assert JUNK not in filtered and {COPY, NEAR_COPY, None} <= filtered.keys()
    assert not {COPY, NEAR_COPY} & deduplicated.keys() and stages[2].count() == len(
        deduplicated
    )
    assert (
        trimmed.keys() == deduplicated.keys()
        and len(trimmed[QUOTING]) <= len(deduplicated[QUOTING]) - 600
    )
    assert stages[3].filter("n_chars <> length(text)").isEmpty()
    assert LEAKING not in decontaminated and {QUOTING, None} <= decontaminated.keys()


def test_packed_pieces_decode_to_cleaned_documents(stages):
    tokenizer = Tokenizer.from_str(queries.load_default_tokenizer().definition)
    token_ids_by_doc = {}
    for piece in stages[-1].orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        )
    expected = {doc_id: text or "" for doc_id, text in texts(stages[-2]).items()}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_dir, name, stage):
    rng = random.Random(2)
    short_text = " ".join(sentences(rng, 20))
    long_text = " ".join(sentences(rng, 15_000))
    blank_rows = [(1, None), (2, ""), (3, " \n")]
    duplicate_rows = [(4, short_text), (4, short_text), (None, short_text)]
    rows = [*blank_rows, *duplicate_rows, (5, long_text)]
    result = stage(
        spark, with_conflicting_columns(documents(spark, rows)), small_dir
    ).collect()
    if name == "packing":
        assert Counter(piece.doc_id for piece in result if piece.start == 0) == Counter(
            doc_id for doc_id, _ in rows
        )
        assert [piece.length for piece in result if piece.doc_id in (1, 2)] == [1, 1]
        return
    remaining = Counter(row[:2] for row in result)
    if name == "quality_classifier":
        assert all(
            remaining & Counter(group) in (Counter(), Counter(group))
            for group in (blank_rows, duplicate_rows)
        )
    else:
        assert remaining == Counter(set(rows) if name == "ngram_jaccard_join" else rows)


def test_script_runs_end_to_end_in_subprocess(small_dir, tmp_path):
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        small_dir,
        f"{tmp_path}/sequences",
    ]
    subprocess.run(command, cwd=tmp_path, check=True, capture_output=True, timeout=600)
    assert pq.read_table(tmp_path / "sequences").num_rows > 10


def test_empty_tables_produce_no_pieces(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
