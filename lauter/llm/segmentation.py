"""Segment names written without spaces, such as "cheapcasino", into their most probable words.

The unigram model stays in a DataFrame: a join looks up only the probabilities of each name's own substrings.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    struct,
    unhex,
)

from lauter.functions.columns import ColumnOrName
from lauter.llm.batches import as_list, map_texts
from lauter.operators.joins import join_null_safe
from lauter.sources.files import materialize

MAX_WORD_CHARS = 24

# Probability floor for the model's known words, roughly that of an everyday noun.
KNOWN_WORD_PROBABILITY = 1e-5

# Minimum corpus size assumed when scoring out-of-vocabulary words, so that a tiny corpus still segments names.
_MIN_TOTAL_COUNT = 1_000_000

# Each additional letter of an out-of-vocabulary word divides its probability by this value.
ALPHABET_SIZE = 26


def letter_runs(text: ColumnOrName) -> Column:
    """Extract the runs of consecutive letters from a text, lowercased."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def digest(*texts: ColumnOrName) -> Column:
    """Hash texts into a compact join key, so that exploded rows do not each carry a copy of the full text."""
    return unhex(md5(concat(*texts))).alias("digest")


@dataclass(frozen=True)
class WordModel:
    """A unigram model: the ``count`` per ``word``, their ``total``, and ``known_words`` that the corpus may lack."""

    counts: DataFrame
    total: int
    known_words: Sequence[str] = ()

    @classmethod
    def fit(
        cls, corpus: DataFrame, text: Column, known_words: Sequence[str] = ()
    ) -> "WordModel":
        """Fit the model by counting the words in the corpus."""
        words = corpus.select(explode(letter_runs(text)).alias("word")).where(
            F.length("word") <= MAX_WORD_CHARS
        )
        counts = materialize(words.groupBy("word").count())
        return cls(counts, counts.agg(F.sum("count")).first()[0] or 1, known_words)

    def segment(self, names: DataFrame) -> DataFrame:
        """Segment each distinct non-null, non-empty ``name`` into ``words``."""
        min_scores = dict.fromkeys(self.known_words, math.log(KNOWN_WORD_PROBABILITY))
        oov_score = -math.log(max(self.total, _MIN_TOTAL_COUNT))

        def segment_name(name: str, matches: list[dict] | None) -> list[str]:
            scores = {
                entry["word"]: max(
                    entry["score"], min_scores.get(entry["word"], -math.inf)
                )
                for entry in matches or ()
            }
            return viterbi_segment(name, min_scores | scores, oov_score)

        @arrow_udf("array<string>")
        def segment_batch(batch: pa.Array, matches: pa.Array) -> pa.Array:
            return pa.array(
                map(segment_name, batch.to_pylist(), matches.to_pylist()),
                pa.list_(pa.string()),
            )

        names = (
            names.select("name")
            .distinct()
            .where(F.length("name") > 0)
            .withColumn("digest", digest("name"))
        )
        substrings = names.select(
            "digest", explode(_substrings(col("name"))).alias("word")
        )
        word_scores = collect_list(
            struct("word", log(col("count") / self.total).alias("score"))
        )
        lattices = (
            join_null_safe(substrings, self.counts, ["word"])
            .groupBy("digest")
            .agg(word_scores.alias("found"))
        )
        return names.join(lattices, "digest", "left").select(
            "name", segment_batch("name", "found").alias("words")
        )


def viterbi_segment(
    name: str, scores: Mapping[str, float], oov_score: float
) -> list[str]:
    """Split ``name`` into the words with the highest total log probability, using the Viterbi algorithm.

    A word missing from ``scores`` gets ``oov_score``, minus a penalty for each letter after the first.
    """

    def score_word(word: str) -> float:
        return scores.get(word, oov_score - (len(word) - 1) * math.log(ALPHABET_SIZE))

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - MAX_WORD_CHARS), end)
        best.append(
            max(
                (best[start][0] + score_word(name[start:end]), start)
                for start in starts
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _substrings(name: Column) -> Column:
    def extract_substrings(text: str) -> set[str]:
        return {
            text[start : start + length]
            for start in range(len(text))
            for length in range(1, MAX_WORD_CHARS + 1)
        }

    return map_texts(
        name,
        lambda names: pa.array(
            map(extract_substrings, as_list(names)), pa.list_(pa.string())
        ),
        "array<string>",
    )
