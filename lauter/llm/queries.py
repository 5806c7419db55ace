"""Queries that run each operator on its full table with production parameters, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    size,
    struct,
    xxhash64,
)

from lauter.llm import (
    cascade,
    licences,
    line_dedup,
    neighbours,
    packing,
    sentence_pieces,
    simhash,
)
from lauter.llm.quality_classifier import THRESHOLD, QualityModel, fit_quality_model
from lauter.llm.quality_rules import MAX_REPEAT_PERCENT, MIN_WORDS
from lauter.llm.segmentation import WordModel
from lauter.llm.tables import read_table, read_texts, resolve_tokenizer_path
from lauter.llm.token_counts import PieceAutomaton, count_tokens
from lauter.llm.tokenizing import tokenize_to_pieces
from lauter.llm.url_filter import SEED_WORDS, UrlRule, classify_urls, strip_html

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, if any, its match score, and all licences the document mentions."""
    return licences.scan_licences(read_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles, and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, segmenting host names with a word model fitted on all pages."""
    pages = read_texts(spark, data_dir, "pages")
    return classify_urls(
        pages, WordModel.fit(pages, strip_html(col("html")), SEED_WORDS), URL_RULES
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether decoding reproduces the original text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    original = struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("hash"))
    docs = read_texts(spark, data_dir).select(original.alias("original"), "text")
    round_trip = xxhash64(sentence_pieces.decode(col("ids"), model_path)) == col(
        "original.hash"
    )
    return sentence_pieces.encode(docs, model_path, id_col="original").select(
        "original.doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched word pieces, and words that cannot be tokenized."""
    automaton = PieceAutomaton.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return count_tokens(read_texts(spark, data_dir), automaton)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that each document shares with an earlier one, and report the removed line numbers."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    deduplicated_df = line_dedup.remove_duplicate_lines(
        docs, removed_col="removed_lines"
    )
    return deduplicated_df.withColumn("n_removed_lines", size("removed_lines"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = cascade.evaluate_documents(
        read_texts(spark, data_dir), measures=metric_cols
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = build_sequence_pieces(read_texts(spark, data_dir), tokenizer_dir)
    return packing.pack_sequences(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_sequence_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces for packing using the byte-level tokenizer, with ``ids`` and ``ids_crc32``."""
    pieces = tokenize_to_pieces(
        docs,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A third of the documents are held out of training."""
    scored_df = train_quality_model(spark, data_dir).score(read_texts(spark, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


QUERIES = (
    licence_scan,
    near_duplicates,
    url_verdicts,
    sentencepiece_round_trip,
    word_piece_counts,
    deduplicated_lines,
    quality_verdicts,
    nearest_embeddings,
    packed_documents,
    quality_scores,
)
