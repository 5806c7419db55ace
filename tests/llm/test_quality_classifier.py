"""Tests for the attention network's gradient and the quality classifier's accuracy on held-out documents."""

import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lauter.llm import attention, queries
from lauter.llm.passages import NUM_FEATURES, passage_features
from lauter.llm.quality_classifier import PASSAGE_WORDS, fit_quality_model
from lauter.llm.tables import read_table
from tests.helpers import make_df, sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_sentence,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = attention.init_weights(5)._replace(
        output=rng.normal(size=attention.ENCODING_SIZE)
    )
    instances = rng.normal(size=(8, 5))
    bag_offsets = np.array([0, 1, 5, 8])
    labels = np.array([1, 0, 1])

    def compute_loss(name, perturbation):
        score = attention.forward(
            weights._replace(**{name: getattr(weights, name) + perturbation}),
            instances,
            bag_offsets,
        ).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, grad in (
        attention.gradient(weights, instances, bag_offsets, labels)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4), name


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "", "a a a b a a a", generate_text(random.Random(1), 12), "a"]
    batch_features, bag_offsets = passage_features(pa.array(texts), PASSAGE_WORDS)
    per_text_features = [
        passage_features(pa.array([text]), PASSAGE_WORDS)[0] for text in texts
    ]
    assert np.array_equal(batch_features, np.vstack(per_text_features))
    assert list(np.diff(bag_offsets)) == [
        max(1, -(-len(text.split()) // PASSAGE_WORDS)) for text in texts
    ]


def test_attention_identifies_single_spam_passage(spark):
    rng = random.Random(2)
    texts = []
    spam_positions = []
    for doc_id in range(400):
        passages = [
            generate_sentence(rng, PASSAGE_WORDS) for _ in range(rng.randint(3, 20))
        ]
        spam_positions.append(rng.randrange(len(passages)) if doc_id % 2 else None)
        if doc_id % 2:  # Inject synthetic ad text.
            words = passages[spam_positions[-1]].split()
            words[::4] = rng.choices(
                ["buy", "cheap", "offer", "now", "click", "here"], k=PASSAGE_WORDS // 4
            )
            passages[spam_positions[-1]] = " ".join(words)
        texts.append("\n".join(passages))
    docs = documents(spark, texts)
    model = fit_quality_model(
        docs,
        make_df(
            spark, LABEL_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
        ),
    )
    held_out = rows(model.score(docs))[300:]
    assert (
        np.mean([(score < 0.5) == doc_id % 2 for doc_id, score, _ in held_out]) >= 0.95
    )
    assert (
        np.mean(
            [
                np.argmax(weights) == spam_positions[doc_id]
                for doc_id, _, weights in held_out[1::2]
            ]
        )
        >= 0.95
    )


def test_quality_scores_are_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_rows = rows(queries.quality_scores(spark, sample_dir))
    assert [row[1] for row in scored_rows] == [
        zlib.crc32(str(row[0]).encode()) % 3 == 1 for row in scored_rows
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored_rows
    )
    true_labels = dict(
        rows(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in true_labels
    }
    assert (
        np.mean(
            [true_labels[doc_id] == predicted for doc_id, predicted in held_out.items()]
        )
        >= 0.97
    )

    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in true_labels.items()
    ]
    make_df(spark, LABEL_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rescored_rows = rows(queries.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows], abs=1e-9
    )


@pytest.mark.parametrize(
    "bounds, examples",
    [
        ({}, 20),
        ({"max_documents": 7}, 7),
        ({"max_passages": 9}, 4),
        ({"max_passages": 1}, 0),
    ],
)
def test_single_class_score_is_smoothed_prior_of_capped_sample(spark, bounds, examples):
    docs = documents(spark, ["word " * (PASSAGE_WORDS + 1)] * 20)
    model = fit_quality_model(
        docs, docs.select("doc_id", lit(1).alias("quality")), **bounds
    )
    assert model.score(docs).first()["score"] == pytest.approx(
        (examples + 1) / (examples + 2)
    )


def test_fit_releases_training_sample_memory(spark):
    def measure_rss_after_fit(num_docs):
        docs = spark.range(num_docs).selectExpr(
            "id AS doc_id", "repeat('word ', 20) AS text", "id % 2 AS quality"
        )
        fit_quality_model(docs, docs, passage_words=1, steps=1)
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    small_fit_rss = measure_rss_after_fit(100)
    large_fit_rss = measure_rss_after_fit(2_500)
    sample_bytes = 2_500 * 20 * NUM_FEATURES * 4
    assert large_fit_rss - small_fit_rss < sample_bytes / 2


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(None, 1), (1, 0), (2, None), (4, 1), (4, 1), (5, 1), (6, 7), (9, 0), (99, 0)],
    )
    model = fit_quality_model(docs, labels, steps=100)
    scores = rows(model.score(docs), "doc_id", "score")
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[blank_doc_id] for blank_doc_id in (1, 2, 3)] == [0, 0, 0]
    assert dict(scores)[6] == pytest.approx(dict(scores)[7])
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.5
    ]


def test_handles_empty_input(spark):
    docs = make_edge_case_documents(spark, [])
    assert (
        rows(fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, [])).score(docs))
        == []
    )
