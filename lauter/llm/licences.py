"""Detect licences in documents using the Dice coefficient over word bigrams. Uses only built-in Spark functions.

A licence can be a line, a sentence or any window of consecutive sentences, up to a whole document, so each of these
*spans* is compared with the templates. Sets of sizes n <= m have a Dice coefficient of at most 2n / (n + m), so a span
can only match templates of a similar size, and the size band serves as the join key. Only documents that share enough
bigrams with a template are split into spans. Texts are shuffled only if there are too many candidates to broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lauter.functions.columns import let, quoted_col
from lauter.llm.licence_templates import TEMPLATES
from lauter.llm.tables import document_key
from lauter.operators.joins import broadcast_if_small
from lauter.sources.files import new_work_folder

MIN_DICE = 0.8

# Copyright statements are stripped because the holder and year vary between copies of the same licence.
_COPYRIGHT_PATTERN = r"(?m)^[^\p{L}\p{N}\n©]*+(?:copyright|©) *+(?:\(c\)|©|\d{4}).*?(?=all rights reserved|licen[cs]ed |$)"

# In normalised text, a sentence ends at terminal punctuation or a paragraph break.
_SENTENCE_END_PATTERN = r"(?:[.!?]|\n *\n)[.!?\n ]*"

# Ratio between the lower bounds of consecutive size bands.
_BAND_RATIO = 1.1


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``licence`` and ``text`` columns."""
    licences, texts = (lit(list(values)) for values in zip(*TEMPLATES))
    return spark.range(0, 1, 1, 1).select(
        inline(arrays_zip(licences.alias("licence"), texts.alias("text")))
    )


def scan_licences(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_dice: float = MIN_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, best-matching ``licence``, its ``dice`` score, and all detected ``licences``.

    ``templates`` needs ``licence`` and ``text`` columns. Each span is assigned the licence of its most similar template
    if the score is at least ``min_dice``; ties are broken alphabetically. Rows with no match, including null or empty
    texts, get a null ``licence`` and ``dice`` and an empty ``licences`` array. Long texts are not truncated. Each input
    row yields one output row, even with a null or duplicate id. Other columns are ignored, and an empty input gives an
    empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if templates is None:
        templates = default_templates(docs.sparkSession)
    templates = _with_bigrams(
        templates.select("licence", normalise_text(col("text")).alias("text")).dropna()
    )
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"), quoted_col(text_col).alias("text")
    )
    candidate_docs = texts.join(
        _find_candidate_documents(texts, templates, min_dice), "doc"
    )
    all_spans = let(
        normalise_text(col("text")),
        lambda text: _span_bigrams(text, col("known"), col("largest"), min_dice),
    )
    spans = candidate_docs.select("doc", posexplode(all_spans).alias("span", "bigrams"))

    size = F.size("bigrams")
    template_size = F.size("template")
    within_bounds = 2 * least(size, template_size) / (size + template_size) >= min_dice
    dice = 2 * F.size(array_intersect("bigrams", "template")) / (size + template_size)
    candidate_pairs = (
        spans.withColumn("band", _band(size))
        .join(_explode_size_bands(templates, min_dice), "band")
        .where(within_bounds)
    )
    matches = candidate_pairs.withColumn("dice", dice).where(col("dice") >= min_dice)

    sort_key = struct((-col("dice")).alias("rank"), "licence", "dice")
    best_per_span = matches.groupBy("doc", "span").agg(F.min(sort_key).alias("best"))
    licences = sort_array(collect_set("best.licence")).alias("licences")
    doc_matches = best_per_span.groupBy("doc").agg(
        F.min("best").alias("best"), licences
    )
    return texts.join(doc_matches, "doc", "left").select(
        col("doc.id").alias(id_col),
        "best.licence",
        "best.dice",
        coalesce("licences", array().cast("array<string>")).alias("licences"),
    )


def normalise_text(text: Column) -> Column:
    """Lowercase the text, strip copyright statements and standardise "licence" to "license".

    Only words, spaces, line feeds and sentence-ending punctuation are kept.
    """
    cleaned = replace(
        regexp_replace(lower(text), _COPYRIGHT_PATTERN, ""),
        lit("licence"),
        lit("license"),
    )
    return regexp_replace(
        cleaned, r"[^\p{L}\p{N}\n ](?:(?<![.!?])|(?=[\p{L}\p{N}]))", " "
    )


def _find_candidate_documents(
    texts: DataFrame, templates: DataFrame, min_dice: float
) -> DataFrame:
    """Return each ``doc`` that shares enough bigrams with one or more templates to be a possible match.

    ``known`` holds the bigrams shared with those templates, and ``largest`` is the size of the largest one.
    """
    distinct_templates = templates.select("bigrams").distinct()
    inverted_index = distinct_templates.select(
        struct(
            xxhash64("bigrams").alias("hash"), F.size("bigrams").alias("size")
        ).alias("template"),
        explode("bigrams").alias("bigram"),
    )
    doc_bigrams = texts.select(
        "doc", explode(_bigrams(normalise_text(col("text")))).alias("bigram")
    )
    overlaps = (
        doc_bigrams.join(broadcast_if_small(inverted_index), "bigram")
        .repartition("doc")
        .groupBy("doc", "template")
    )
    overlaps = overlaps.agg(collect_set("bigram").alias("known"))
    candidate_pairs = overlaps.where(
        _can_reach_min_dice(F.size("known"), col("template.size"), min_dice)
    )
    shared_bigrams = array_distinct(flatten(collect_list("known"))).alias("known")
    candidate_docs = candidate_pairs.groupBy("doc").agg(
        shared_bigrams, F.max("template.size").alias("largest")
    )
    folder = new_work_folder(texts.sparkSession, "licences")
    candidate_docs.write.parquet(folder)
    return broadcast_if_small(
        texts.sparkSession.read.parquet(folder), items=1 + F.size("known") / 12
    )


def _can_reach_min_dice(max_overlap: Column, size: Column, min_dice: float) -> Column:
    """Check whether a set of ``size`` bigrams can reach ``min_dice`` when at most ``max_overlap`` are shared."""
    return try_divide(2 * max_overlap, max_overlap + size) >= min_dice


def _span_bigrams(
    text: Column, shared_bigrams: Column, max_template_size: Column, min_dice: float
) -> Column:
    """Return the bigram sets of a normalised text's lines, sentences within each line, and sentence windows."""
    segments = array_distinct(concat(split(text, "\n"), split(text, r"[.!?\n]")))
    spans = concat(
        transform(segments, _bigrams),
        _sentence_window_bigrams(text, shared_bigrams, max_template_size, min_dice),
    )
    return F.filter(spans, lambda bigrams: F.size(bigrams) > 0)


def _sentence_window_bigrams(
    text: Column, shared_bigrams: Column, max_template_size: Column, min_dice: float
) -> Column:
    """Return the bigram set of each sentence window with enough ``shared_bigrams`` to match a template.

    A single pass extends the windows ending at the previous sentence until they are too large to match a template of
    ``max_template_size``. Each window is a superset of the next, so windows of the same size are equal. Deduplicating
    them bounds the work on repetitive texts.
    """

    def prune_windows(windows: Column) -> Column:
        distinct = F.filter(
            windows,
            lambda window, i: (i == 0)
            | (F.size(window) != F.size(get(windows, i - 1))),
        )
        return F.filter(
            distinct,
            lambda window: _can_reach_min_dice(
                max_template_size, F.size(window), min_dice
            ),
        )

    def add_sentence(state: Column, words: Column) -> Column:
        def is_new_candidate(window: Column) -> Column:
            can_match = _can_reach_min_dice(
                F.size(array_intersect(window, shared_bigrams)),
                F.size(window),
                min_dice,
            )
            return when(can_match, ~array_contains(state["found"], window))

        def build_next_state(windows: Column) -> Column:
            candidates = concat(state["found"], F.filter(windows, is_new_candidate))
            return struct(
                F.slice(words, -1, 1).alias("last_word"),
                windows.alias("growing"),
                candidates.alias("found"),
            )

        new_bigrams = let(concat(state["last_word"], words), _hash_bigrams)
        extended = let(
            new_bigrams,
            lambda bigrams: transform(
                state["growing"], lambda window: array_union(window, bigrams)
            ),
        )
        return let(
            let(concat(extended, array(_hash_bigrams(words))), prune_windows),
            build_next_state,
        )

    sentences = F.filter(
        transform(split(text, _SENTENCE_END_PATTERN), _split_words),
        lambda words: F.size(words) > 0,
    )
    empty = array().cast("array<array<bigint>>")
    initial_state = struct(
        array().cast("array<string>").alias("last_word"),
        empty.alias("growing"),
        empty.alias("found"),
    )
    return aggregate(
        sentences, initial_state, add_sentence, lambda state: state["found"]
    )


def _split_words(text: Column) -> Column:
    for delimiter in "\n.!?":
        text = replace(text, lit(delimiter), lit(" "))
    return array_remove(split(text, " "), "")


def _hash_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return array_distinct(
        transform(next_words, lambda word, i: xxhash64(words[i], word))
    )


def _bigrams(text: Column) -> Column:
    """Return the distinct word bigram hashes of a normalised text."""
    return let(_split_words(text), _hash_bigrams)


def _with_bigrams(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``bigrams`` and drop rows that have no bigrams."""
    # Filtering inside a generator blocks pushdown of later predicates, which would recompute the hashes.
    non_empty_bigrams = explode(
        F.filter(array(_bigrams(col("text"))), lambda bigrams: F.size(bigrams) > 0)
    )
    return texts.withColumn("bigrams", non_empty_bigrams).drop("text")


def _explode_size_bands(templates: DataFrame, min_dice: float) -> DataFrame:
    """Explode each ``template`` into one row per size ``band`` that could match it."""
    size = F.size("bigrams")
    ratio = min_dice / (2 - min_dice)
    bands = sequence(
        _band(greatest(floor(size * ratio), lit(1))), _band(ceil(size / ratio))
    )
    banded = templates.select(
        "licence", col("bigrams").alias("template"), explode(bands).alias("band")
    )
    return broadcast_if_small(banded, items=1 + F.size("template") / 12)


def _band(size: Column) -> Column:
    return floor(log(_BAND_RATIO, size))
