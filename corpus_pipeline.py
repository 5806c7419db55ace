"""Build packed training sequences from raw documents: filter by quality, deduplicate, pack.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All stages
except the last preserve their input columns, including extra columns of any name. Texts are never truncated, and
every stage supports an empty DataFrame.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lauter.llm.cascade import filter_documents
from lauter.llm.line_dedup import remove_duplicate_lines
from lauter.llm.packing import pack_sequences
from lauter.llm.queries import (
    SEQUENCE_TOKENS,
    train_quality_model,
    build_sequence_pieces,
)
from lauter.llm.simhash import drop_near_duplicates
from lauter.llm.tables import read_texts
from lauter.session import build_session
from lauter.sources.files import read_json_file, new_work_folder, write_json_file


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and keep rows that score at least 0.5.

    Rows whose text is null or has no words are dropped, and duplicate rows are kept or dropped together. If there are
    no labels, all remaining rows are kept.
    """
    return train_quality_model(spark, sf_dir).keep_good(docs)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass every quality rule.

    Rows with null or empty text are dropped, and duplicate rows are kept or dropped together.
    """
    return filter_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text stays null, and duplicate rows get the same edits.
    """
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null and empty texts form a single group. Exact duplicate rows are also grouped together. Null ids sort first.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. Null or empty text yields a single end token.

    Returns each piece with its token ids, sequence and offset. Use ``assemble_sequences`` to concatenate the pieces.
    """
    return pack_sequences(build_sequence_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes Parquet to a new directory under ``output`` (in shared storage by default), which the next stage
    reads. When a stage completes, a ``STAGE.json`` checkpoint records that directory. Passing the ``output`` of an
    interrupted run resumes it: completed stages are skipped and nothing is overwritten.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        checkpoint = read_json_file(spark, f"{output}/{name}.json")
        if not checkpoint:
            checkpoint = {"folder": f"{name}-{uuid.uuid4().hex}"}
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{checkpoint['folder']}")
            write_json_file(spark, f"{output}/{name}.json", checkpoint)
        docs = spark.read.parquet(f"{output}/{checkpoint['folder']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
