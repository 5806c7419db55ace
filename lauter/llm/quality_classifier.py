"""An attention-based multiple-instance quality classifier, trained on document-level labels.

A document is a bag of passages. Passages are encoded and pooled with gated attention, and the pooled encoding is
scored, so one bad passage can determine the score of a long document. Encoding and scoring run on the executors that
read the texts; only the features of a bounded sample of labelled documents are collected to the driver for training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from lauter.functions.columns import quoted_col
from lauter.llm import attention
from lauter.llm.batches import as_list_array, map_texts, release_freed_memory
from lauter.llm.passages import NUM_FEATURES, NUM_SHAPE_FEATURES, passage_features
from lauter.sources.files import materialize

THRESHOLD = 0.5
PASSAGE_WORDS = 64

# Lower bound on the standard deviation used to scale shape features, which may be nearly constant in the sample.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights and the passage length used in training."""

    weights: attention.Weights
    passage_words: int = PASSAGE_WORDS

    def assess(self, text: Column) -> Column:
        """Return a struct of the text's ``score`` from 0 to 1 and the ``attention`` weight of each passage."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features, bag_offsets = passage_features(texts, self.passage_words)
            result = attention.forward(self.weights, features, bag_offsets)
            score = pc.if_else(
                pc.equal(pc.ascii_trim_whitespace(texts), ""), 0.0, result.score
            )
            return pa.StructArray.from_arrays(
                [score, as_list_array(result.attention, bag_offsets)],
                ["score", "attention"],
            )

        return map_texts(text, score_batch, "score double, attention array<double>")

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``score`` (higher if label 1 is more likely) and per-passage ``attention``.

        The score depends only on the text, which is never truncated. Null or blank text scores 0. Rows are scored
        independently, including those with null or duplicate ids. Other columns are ignored, and empty input gives
        an empty result.
        """
        scored_df = docs.select(
            quoted_col(id_col).alias("id"),
            self.assess(quoted_col(text_col)).alias("assessment"),
        )
        return scored_df.select(col("id").alias(id_col), "assessment.*")

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, keeping all columns."""
        return docs.where(self.assess(quoted_col(text_col))["score"] >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 5_000,
    max_passages: int = 50_000,
    passage_words: int = PASSAGE_WORDS,
    steps: int = 600,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a quality model on the documents labelled 0 or 1 in ``labels``.

    Training uses a deterministic sample of whole documents, limited to ``max_documents`` documents and
    ``max_passages`` passages in total, at about a kilobyte per passage. Null ids and labels are ignored. Rows are
    deduplicated by id, keeping the minimum label and the maximum text. Unless both classes are present, the model
    scores every non-blank text with the smoothed prior of label 1, which is 0.5 if there are no examples at all.
    """
    texts = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    doc_labels = labels.select(
        quoted_col(id_col).alias("id"), quoted_col(label_col).cast("int").alias("label")
    )
    sample = _training_sample(
        texts, doc_labels, max_documents, max_passages, passage_words
    )
    weights = _fit_weights(sample.toArrow().sort_by("draw"), steps)
    pa.default_memory_pool().release_unused()
    release_freed_memory()
    return QualityModel(weights, passage_words)


def _fit_weights(sample: pa.Table, steps: int) -> attention.Weights:
    """Fit weights to a sample's ``label`` and ``features``. The result holds no references to the sample's memory."""
    targets = sample["label"].to_numpy()
    weights = attention.init_weights(
        NUM_FEATURES, prior=(targets.sum() + 1) / (len(targets) + 2)
    )
    if len(set(targets)) < 2:
        return weights

    bags = [
        row.values.to_numpy().reshape(-1, NUM_FEATURES) for row in sample["features"]
    ]
    shape_features = np.vstack([bag[:, :NUM_SHAPE_FEATURES] for bag in bags])
    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    mean[:NUM_SHAPE_FEATURES], scale[:NUM_SHAPE_FEATURES] = shape_features.mean(
        axis=0
    ), shape_features.std(axis=0).clip(_MIN_FEATURE_SCALE)
    weights = attention.fit(
        weights, [(bag - mean) / scale for bag in bags], targets, steps
    )

    # Fold the standardization into the encoder so that the model accepts unscaled features.
    encoder = weights.encoder / scale[:, None]
    return weights._replace(
        encoder=encoder, encoder_bias=weights.encoder_bias - mean @ encoder
    )


def _training_sample(
    texts: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_passages: int,
    passage_words: int,
) -> DataFrame:
    """Return each sampled document's id hash (``draw``), ``label`` and passage ``features``. Sampling reads no text."""

    def extract_flat_features(batch: pa.Array) -> pa.Array:
        features, bag_offsets = passage_features(batch, passage_words)
        return as_list_array(features.ravel(), bag_offsets * NUM_FEATURES)

    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    candidates = valid_labels.join(texts, "id", "left_semi").withColumn(
        "draw", xxhash64("id")
    )
    sampled_df = texts.join(
        broadcast(candidates.orderBy("draw").limit(max_documents)), "id"
    )
    sampled_df = sampled_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
    features = map_texts(col("text"), extract_flat_features, "array<float>")
    features_df = materialize(
        sampled_df.select("draw", "label", features.alias("features"))
    )

    passage_counts = features_df.select(
        "draw", (size("features") / NUM_FEATURES).alias("passages")
    )
    running_total = F.sum("passages").over(Window.orderBy("draw"))
    passage_counts = passage_counts.where(col("passages") <= max_passages).withColumn(
        "so_far", running_total
    )
    return features_df.join(
        broadcast(passage_counts.where(col("so_far") <= max_passages)),
        "draw",
        "left_semi",
    )
