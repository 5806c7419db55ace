"""Tests for the corpus pipeline: each stage's effect on the previous stage's output, and resuming a run."""

import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from lauter.llm.tables import read_table
from tests.helpers import (
    list_data_files,
    make_df,
    measure_max_join_rows,
    rows,
    count_tasks,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_sentence,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_removes_low_quality_and_duplicate_content_and_keeps_clean_docs(
    spark, sample_dir, tmp_path, monkeypatch
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_texts = dict(
        rows(
            docs.join(labels, "doc_id").where("quality = 1 AND n_chars > 1500"),
            "doc_id",
            "text",
        )
    )
    rng = random.Random(1)
    original = next(iter(clean_texts.values()))
    shared_passage, *unique_passages = (
        " ".join(rng.sample(original.split(), 80)) for _ in range(4)
    )
    added_texts = {
        5001: original,
        5002: f"{unique_passages[0]}\n{shared_passage}",
        5003: f"{shared_passage}\n{unique_passages[1]}",
        5004: unique_passages[2],
    }
    added_texts |= {
        5005: unique_passages[2].replace(" ", "  "),
        5006: generate_sentence(rng, 80).replace(" ", "### "),
    }
    added_df = make_df(spark, "doc_id bigint, text string", added_texts.items())
    docs.unionByName(added_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    output_dir, stage_outputs = f"{tmp_path}/out", {}
    for num_stages, name in enumerate(STAGE_NAMES, start=1):
        files_before = list_data_files(output_dir)
        with monkeypatch.context() as patch:
            patch.setattr(
                corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:num_stages]
            )
            stage_outputs[name] = corpus_pipeline.run(spark, str(tmp_path), output_dir)
        assert all(
            path.startswith(name) for path in list_data_files(output_dir) ^ files_before
        )

    ids = [
        {doc_id for (doc_id,) in rows(stage_outputs[name], "doc_id")}
        for name in STAGE_NAMES
    ]
    assert all(stage_outputs[name].dtypes == docs.dtypes for name in STAGE_NAMES[:-1])
    assert ids[0] > ids[1] == ids[2] > ids[3] == ids[4]
    assert set(clean_texts) <= ids[1] and not ids[0] & {
        5006,
        *(row[0] for row in rows(labels.where("quality = 0"))),
    }
    deduped_texts = dict(rows(stage_outputs["line_dedup"], "doc_id", "text"))
    assert [deduped_texts[doc_id] for doc_id in range(5001, 5006)] == [
        "",
        added_texts[5002],
        unique_passages[1],
        added_texts[5004],
        added_texts[5005],
    ]
    assert stage_outputs["line_dedup"].where(length("text") != col("n_chars")).isEmpty()
    assert ids[3] & set(added_texts) == {5002, 5003, 5004}


def test_line_dedup_avoids_join_explosion_on_shared_header_and_footer(
    spark, sample_dir
):
    # The pages are synthetic test data.
    sections = [f"Section {i}" for i in range(40)]
    pages = [
        f"Welcome to a made-up web site\n{section}\nThank you for reading this page"
        for section in sections
    ] * 25
    docs, actual = documents(spark, pages), []
    max_join_rows = measure_max_join_rows(
        spark,
        lambda: actual.extend(
            rows(corpus_pipeline.line_dedup(spark, docs, sample_dir))
        ),
    )
    assert [text for _, text, _ in actual] == [
        pages[0],
        *sections[1:],
        *[""] * (len(pages) - len(sections)),
    ]
    assert 0 < max_join_rows <= 10 * len(pages)


def test_line_dedup_task_count_is_bounded_with_nearly_empty_partitions(
    spark, sample_dir, configure
):
    num_partitions = 12 * spark.sparkContext.defaultParallelism
    configure(
        {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # The pages are synthetic test data.
    sections = [f"Section {i}" for i in range(40)]
    pages = [
        f"Welcome to a made-up web site\n{section}\nThank you for reading this page"
        for section in sections
    ] * 2
    docs, actual = documents(spark, pages), []
    num_tasks = count_tasks(
        spark,
        lambda: actual.extend(
            rows(corpus_pipeline.line_dedup(spark, docs, sample_dir))
        ),
    )
    assert [text for _, text, _ in actual] == [
        pages[0],
        *sections[1:],
        *[""] * len(sections),
    ]
    assert num_partitions < num_tasks <= 25 * num_partitions


@pytest.mark.parametrize("odd_rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage, odd_rows
):
    null_columns = [
        "string(null) AS lang",
        "string(null) AS source",
        "bigint(null) AS n_chars",
    ]
    docs = make_edge_case_documents(spark, odd_rows).selectExpr("*", *null_columns)
    result_df = stage(spark, docs, sample_dir)
    assert name == STAGE_NAMES[-1] or result_df.dtypes == docs.dtypes
    assert {row["doc_id"] for row in result_df.collect()} <= {
        doc_id for doc_id, _ in odd_rows
    }
