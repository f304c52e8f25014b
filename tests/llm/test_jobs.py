"""Tests for the corpus jobs on generated tables and for the pipeline on handcrafted cases."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm import jobs, specifications
from rollbook.llm.common.tables import materialize_and_cleanup
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    preserves_extra_columns,
    generate_text,
)
from tests.support.plans import get_physical_plan, get_scanned_columns


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.benchmark_overlap, specifications.BENCHMARK_OVERLAP),
        (jobs.archived_pages, specifications.ARCHIVED_PAGES),
    ],
    ids=["benchmark_overlap", "archived_pages"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    input_dir = data_dir / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(str(input_dir / f"{table}.parquet")).create_view(table)
    actual = job(spark, input_dir)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns
    assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())


def test_quality_job_scans_two_columns_once_without_shuffle(spark, data_dir):
    verdicts = jobs.quality_verdicts(spark, data_dir / "sf0.01")
    assert get_scanned_columns(verdicts) == [
        {"doc_id", "text"}
    ] and "Exchange" not in get_physical_plan(verdicts)

    labeled = verdicts.join(
        spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet")), "doc_id"
    ).collect()
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in labeled
    )
    assert sum(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labeled
    ) >= 0.99 * len(labeled)


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    question = generate_text(25, seed=100)
    original = generate_text(300, seed=101)
    create_literal_df(
        spark, "item_id bigint, text string", [(1, question)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (doc_id, f"{generate_text(60, doc_id)}\nShared {doc_id} times by the readers")
        for doc_id in range(6)
    ]
    rows += [(doc_id, generate_text(40, seed=102)) for doc_id in range(10, 16)]
    rows += [
        (20, original),
        (20, original),
        (21, replace_words(original, [7])),
        (30, f"{generate_text(80, seed=103)} {question}"),
    ]
    rows += [
        (40, generate_text(30_000, seed=104)),
        (None, generate_text(50, seed=105)),
        *EDGE_CASE_ROWS,
    ]
    docs = source = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = docs.select("doc_id").collect(), materialize_and_cleanup(
            stage(spark, docs, str(tmp_path))
        )
        output_rows = docs.collect()
        removed_ids[name] = Counter(row.doc_id for row in input_rows) - Counter(
            row.doc_id for row in output_rows
        )
        assert docs.dtypes == source.dtypes and preserves_extra_columns(output_rows)
    assert removed_ids == {
        "quality_rules": Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS),
        "line_dedup": Counter(range(11, 16)),
        "near_dedup": Counter([20, 21]),
        "decontamination": Counter([30]),
    }
    assert [row.doc_id for row in output_rows if "Shared" in row.text] == [0] and all(
        row.n_chars == len(row.text) for row in output_rows
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in output_rows}


@pytest.mark.parametrize("holders", [2, 4])
def test_keeps_shared_passage_only_in_first_document(spark, tmp_path, holders):
    passage = generate_text(60, seed=100)
    unique_texts = [generate_text(200, seed) for seed in range(holders)]
    rows = [(doc_id, f"{text}\n{passage}") for doc_id, text in enumerate(unique_texts)]
    cleaned = corpus_pipeline.remove_boilerplate(
        spark, make_documents_df(spark, rows), str(tmp_path)
    ).collect()
    assert sorted((row.doc_id, row.text) for row in cleaned) == [
        rows[0],
        *enumerate(unique_texts[1:], start=1),
    ]


def test_pipeline_output_is_empty_when_first_stage_drops_all_rows(spark, tmp_path):
    create_literal_df(spark, "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    make_documents_df(spark, EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
