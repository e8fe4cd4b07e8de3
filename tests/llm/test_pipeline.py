"""Tests for the corpus pipeline with per-stage target rows, edge cases and task failures. The insults are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from riskspark.workspace import create_local_dataframe, materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    inject_task_failure,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id < 1012)) for doc_id in range(1000, 1100)]
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_content_despite_task_failures(spark, data_dir):
    original = generate_text("original", 200)
    passage = generate_text("quoted", 55)
    target_rows = [
        (100, f"{original} {passage}"),
        (101, f"{generate_text(101, 50)} you snarfle"),
        (102, f"{original}\n\n{passage}"),
        (103, f"{replace_random_words(original, 0, 2)} {passage}"),
        (104, f"{generate_text(104, 90)} {passage} the end"),
    ]
    labelled_rows = [
        (doc_id, generate_text(doc_id, 30) + " snarfle" * (doc_id < 1012))
        for doc_id in range(1000, 1100)
    ]
    docs = documents(
        spark, make_edge_case_rows() + target_rows + labelled_rows
    ).withColumn("n_chars", length("text").cast("long"))

    ids_by_stage = [{row.doc_id for row in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(
            stage(spark, inject_task_failure(docs.repartition(2)), data_dir)
        )
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {101, *range(1000, 1012)},
        {1, 3, 4, 11, 32, 102},
        {6, 8, 12, 14, 24, 103},
        set(),
    ]

    rows = docs.collect()
    assert {row.doc_id: row.text for row in rows}[
        104
    ] == f"{generate_text(104, 90)} the end"
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    pieces_df = corpus_pipeline.STAGES[-1][1](
        spark, inject_task_failure(docs.repartition(2)), data_dir
    )
    assert pieces_df.filter("start = 0").count() == len(rows)


def test_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
