"""Naive Bayes classifier that predicts a brewery's type from the words in its name."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)

from lauter.functions.columns import weighted_mode
from lauter.functions.text import trim_to_null
from lauter.learning.roles import role
from lauter.operators.joins import broadcast_if_small, join_null_safe
from lauter.sources.files import materialize

# Smoothing weight of a word's per-type frequency relative to its overall frequency.
_OWN_RATE_WEIGHT = 20

# Pseudocount added to each word's overall count to down-weight rare words.
_SHRINKAGE = 50

# Maximum number of label weights pivoted into one row per word. Additional labels go into further blocks.
_LABELS_PER_BLOCK = 16


def _explode_name_words() -> Column:
    """Explode ``name`` into its distinct words, plus an empty token shared by every name."""
    return explode(
        array_union(
            split(lower(coalesce("name", lit(""))), r"[^\p{L}\p{N}]+"), lit([""])
        )
    )


def _to_fixed_point(value: Column) -> Column:
    """Convert to a fixed-point integer so that sums are order-independent and ties break deterministically."""
    return (value.cast("decimal(12,6)") * 1_000_000).cast("bigint")


@dataclass(frozen=True)
class TypeModel:
    """Naive Bayes model holding the label priors and a weight for each observed (word, label) pair.

    Each label is assigned a slot in a block. ``weights`` has one row per ``word`` and ``block`` and one column per
    entry in ``slots``. ``blocks`` lists the ``slot``, ``label`` and ``prior`` of each block's ``labels``.

    Smoothing towards a word's overall frequency gives unobserved pairs zero weight. The only candidates for a name are
    therefore the labels it shares a word with and the most frequent label, so the model scales to any number of
    labels and words.
    """

    weights: DataFrame
    blocks: DataFrame
    slots: tuple[str, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TypeModel":
        """Fit the model on rows with a ``name`` and a non-null ``label``."""
        counts = materialize(
            train_df.withColumn("word", _explode_name_words())
            .groupBy("word", "label")
            .count()
        )
        labels = counts.where(col("word") == "").select(
            "label", col("count").alias("names")
        )
        labels = materialize(
            labels.hint("rebalance", "label").withColumn(
                "number", monotonically_increasing_id()
            )
        )
        num_names, fallback_label, num_labels = labels.agg(
            F.sum("names"), weighted_mode("label", "names"), count("*")
        ).first()
        block_size = min(max(num_labels, 1), _LABELS_PER_BLOCK)
        slot = col("number") % block_size
        labels = labels.withColumns({"block": col("number") - slot, "slot": slot})
        word_counts = counts.groupBy("word").agg(F.sum("count").alias("uses"))
        label_rate = col("count") / col("names")
        overall_rate = (col("uses") + _SHRINKAGE) / lit(num_names)
        weight = when(col("word") == "", 0.0).otherwise(
            log1p(_OWN_RATE_WEIGHT * label_rate / overall_rate)
        )
        word_stats = join_null_safe(
            join_null_safe(counts, labels, ["label"]), word_counts, ["word"]
        )
        word_stats = word_stats.where(
            (col("word") != "") | (col("label") == fallback_label)
        )
        slots = tuple(f"weight_{i}" for i in range(block_size))
        word_stats = word_stats.withColumn("weight", _to_fixed_point(weight))
        weights = word_stats.groupBy("word", "block").agg(
            *(
                F.max(when(col("slot") == i, col("weight"))).alias(name)
                for i, name in enumerate(slots)
            )
        )
        label_struct = struct(
            "slot", "label", _to_fixed_point(log("names")).alias("prior")
        )
        blocks = labels.groupBy("block").agg(collect_list(label_struct).alias("labels"))
        weights = broadcast_if_small(materialize(weights), items=lit(2))
        return cls(weights, broadcast_if_small(blocks, items=size("labels")), slots)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_type`` based on ``name``. Each distinct name is scored once, using one row per block."""
        word_weights = join_null_safe(
            df.select("name").distinct().withColumn("word", _explode_name_words()),
            self.weights,
            ["word"],
        )
        weight_sums = word_weights.groupBy("name", "block").agg(
            array(*map(F.sum, self.slots)).alias("sums")
        )

        def to_sort_key(label: Column) -> Column:
            score = label["prior"] + col("sums")[label["slot"]]
            return when(
                score.isNotNull(),
                struct((-score).alias("rank"), label["label"].alias("label")),
            )

        best_label = array_min(transform("labels", to_sort_key)).alias("leader")
        best_per_block = join_null_safe(weight_sums, self.blocks, ["block"]).select(
            "name", best_label
        )
        predictions = best_per_block.groupBy("name").agg(
            F.min("leader")["label"].alias("predicted_type")
        )
        return join_null_safe(df, predictions, ["name"], "left")


def suggest_types(records: DataFrame) -> DataFrame:
    """Return each record's role, its normalised type as ``label``, and the type predicted from its name."""
    labelled = records.select(
        "record_no", "name", lower(trim_to_null("brewery_type")).alias("label")
    )
    labelled = labelled.withColumn("role", role("label"))
    model = TypeModel.fit(labelled.where(col("role") == "train"))
    return model.predict(labelled).select(
        "record_no", "role", "label", "predicted_type"
    )
