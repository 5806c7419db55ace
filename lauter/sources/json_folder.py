"""Folders of raw JSON documents. Writes use JSON Lines for scalability; reads also support one file per record."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    explode,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    right,
    split,
    struct,
    when,
)

from lauter.functions.json import is_object, to_single_line
from lauter.sources.tables import check_not_reading_from

# By default, a file above this size is read whole only if it may be a single multiline document.
MAX_DOCUMENT_BYTES = 16 << 20


@dataclass(frozen=True)
class JsonFolder:
    """A JSON Lines folder that preserves malformed documents. Also reads one single-line file per record."""

    spark: SparkSession
    path: str

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the folder with the ``payload`` column of ``documents``."""
        check_not_reading_from(documents, self.path)
        documents.select(to_single_line("payload").alias("payload")).write.mode(
            "overwrite"
        ).text(self.path)

    def read(self) -> DataFrame:
        """Read all documents, unparsed, into a ``payload`` column."""
        return self.spark.read.text(self.path).toDF("payload")


def read_documents(
    spark: SparkSession, folder: str, max_document_bytes: int = MAX_DOCUMENT_BYTES
) -> DataFrame:
    """Recursively read all documents in an externally produced folder, unparsed, into a ``payload`` column.

    A file containing a single multiline JSON object is one document, regardless of size, and must fit in a task's
    memory. All other files are read as JSON Lines. Files larger than ``max_document_bytes`` are scanned eagerly to
    detect their format, so that JSON Lines files can be split across tasks. File names are ignored, except that Spark
    skips those that start with a dot or an underscore.
    """
    text = col("value")
    is_small = col("_metadata.file_size") <= max_document_bytes
    lines = spark.read.text(folder, recursiveFileLookup=True)
    use_wholetext = is_small | col("_metadata.file_path").isin(
        _find_multiline_candidates(lines.where(~is_small))
    )
    whole_files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).where(use_wholetext & (text != ""))
    whole_files = whole_files.withColumn(
        "value", regexp_replace(text, r"\A\uFEFF|\r?\n\z", "")
    )
    is_multiline_object = btrim(text, lit(" \t\r\n")).contains("\n") & is_object(text)
    documents = explode(
        when(is_multiline_object, array(text)).otherwise(split(text, r"\r?\n"))
    )
    return (
        whole_files.select(documents)
        .union(lines.where(~use_wholetext).select(text))
        .toDF("payload")
    )


def _find_multiline_candidates(lines: DataFrame) -> list[str]:
    """Return the paths of files that may hold one multiline object, as their first line is an incomplete object.

    JSON Lines files with a malformed first record also match, so they are ruled out by a second check: within a single
    object, a line starting with ``{`` can only follow a colon, a comma or an opening bracket.
    """
    line = col("line")
    lines = lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        btrim("value", lit(" \t")).alias("line"),
    ).where(line != "")
    first_lines = lines.groupBy("path").agg(
        min_by(line, struct("block", "number")).alias("line")
    )
    candidates = {
        row.path
        for row in first_lines.where(line.startswith("{") & ~is_object(line))
        .select("path")
        .collect()
    }
    if not candidates:
        return []
    line_boundaries = lines.where(col("path").isin(candidates)).select(
        "path",
        "block",
        "number",
        line.startswith("{").alias("opens"),
        right(line, lit(1)).alias("end"),
    )
    prev_line_end = lag("end").over(
        Window.partitionBy("path", "block").orderBy("number")
    )
    records = line_boundaries.withColumn(
        "is_record", col("opens") & ~prev_line_end.isin(":", ",", "[")
    ).where("is_record")
    return sorted(
        candidates - {row.path for row in records.select("path").distinct().collect()}
    )
