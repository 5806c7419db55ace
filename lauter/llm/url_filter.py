"""Classify URLs as allowed or blocked based on the words they contain.

Host names are segmented into words, and a multinomial naive Bayes classifier scores the host and path words. Manual
rules override the classifier. Each distinct name, host and URL is processed once, and the model is a DataFrame, so
neither a hot host nor a large vocabulary overloads a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from lauter.functions.columns import quoted_col
from lauter.llm.segmentation import WordModel, digest, letter_runs
from lauter.operators.joins import join_null_safe
from lauter.sources.files import materialize

# Words that label a host as blocked when no labelled URLs are given: gambling, pornography, pharma, fraud and ads.
SEED_WORDS = (
    *(
        "bets",
        "betting",
        "casino",
        "gambling",
        "jackpot",
        "lottery",
        "poker",
        "roulette",
        "slots",
    ),
    *("adult", "escorts", "porn", "porno", "xxx"),
    *("cialis", "pills", "viagra"),
    *("keygen", "malware", "payday", "phishing", "spam", "warez"),
    *("ads", "adserver", "clickbait", "popunder"),
)

# Additive smoothing pseudocount per token, split between the classes in proportion to their sizes.
SMOOTHING = 1.0

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` ("allow" or "block") to a ``path`` prefix on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    word_model: WordModel,
    rules: Sequence[UrlRule] = (),
    labelled: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matched ``rule``, ``verdict``, ``host_words`` and ``block_log_odds``.

    The longest matching rule takes precedence, with ties broken by list order. Rules compile to a single expression,
    so limit them to a few hundred. If none matches, ``rule`` is null and the URL is blocked when its log odds are
    positive. The classifier is trained on ``labelled`` (``url``, boolean ``blocked``) if given. Otherwise it is trained
    on all of ``pages``, labelling a URL as blocked if its host words include any of ``seed_words``.

    A URL that is null or lacks "://" has an empty host and path and is scored by the class prior alone. Long URLs are
    not truncated. Returns one row per input row, including rows with null or duplicate ids. Other columns are ignored,
    and empty input produces an empty result.
    """
    parsed_urls = pages.select(
        quoted_col(id_col).alias("id"), *extract_host_and_path(quoted_col(url_col))
    )
    tokenized_urls = _tokenize_urls(parsed_urls, word_model)
    if labelled is None:
        seeds = lit(list(seed_words)).cast("array<string>")
        examples = tokenized_urls.withColumn(
            "blocked", arrays_overlap("host_words", seeds)
        )
    else:
        labels = (
            labelled.select(*extract_host_and_path(col("url")), "blocked")
            .dropna()
            .distinct()
        )
        examples = labels.join(_tokenize_urls(labels, word_model), ["host", "path"])
    scored = join_null_safe(
        parsed_urls, _with_log_odds(tokenized_urls, examples), ["host", "path"]
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        when(r.fits(col("host"), col("path")), lit([r.name, r.verdict]))
        for r in sorted_rules
    ]
    with_rules = scored.withColumn(
        "ruling", coalesce(*rule_matches, lit(None).cast("array<string>"))
    )
    prediction = when(col("block_log_odds") > 0, "block").otherwise("allow")
    decision_cols = [
        col("ruling")[0].alias("rule"),
        coalesce(col("ruling")[1], prediction).alias("verdict"),
    ]
    return with_rules.select(
        col("id").alias(id_col),
        "host",
        "path",
        *decision_cols,
        "host_words",
        "block_log_odds",
    )


def extract_host_and_path(url: Column) -> list[Column]:
    """Extract ``host`` (from the first "://" up to "/", "?" or "#", A-Z lowercased) and ``path`` (up to "?" or "#")."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    ]


def strip_html(html: Column) -> Column:
    """Approximate a web page's text by replacing HTML tags and character entities with spaces."""
    return regexp_replace(html, r"<[^<>]*+>|&#?\w++;", " ")


def _tokenize_urls(parsed_urls: DataFrame, word_model: WordModel) -> DataFrame:
    """Return each distinct (``host``, ``path``) with its ``digest``, ``host_words`` and all words as ``tokens``."""
    distinct_urls = materialize(parsed_urls.select("host", "path").distinct())
    host_parts = posexplode(letter_runs("host")).alias("at", "name")
    names = (
        distinct_urls.select("host")
        .distinct()
        .withColumn("digest", digest("host"))
        .select("digest", host_parts)
    )
    segmented = join_null_safe(names, word_model.segment(names), ["name"])
    ordered_words = sort_array(collect_list(struct("at", "words")))["words"]
    hosts = segmented.groupBy("digest").agg(flatten(ordered_words).alias("host_words"))

    host_words = coalesce("host_words", array().cast("array<string>"))
    tokens = concat(
        host_words, transform(letter_runs("path"), lambda word: concat(lit("/"), word))
    )
    joined = join_null_safe(
        distinct_urls.withColumn("digest", digest("host")), hosts, ["digest"], "left"
    )
    columns = {
        "host_words": host_words,
        "tokens": tokens,
        "digest": digest("host", "path"),
    }
    return materialize(joined.withColumns(columns))


def _with_log_odds(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """Train a naive Bayes model on ``examples`` and add each URL's ``block_log_odds``."""
    is_blocked = col("blocked")
    n_tokens = size("tokens")
    class_stats = (
        examples.groupBy("blocked")
        .agg(count("*").alias("urls"), F.sum(n_tokens).alias("tokens"))
        .head(2)
    )
    url_counts = {True: 0, False: 0} | {
        row["blocked"]: row["urls"] for row in class_stats
    }
    token_counts = {True: 0, False: 0} | {
        row["blocked"]: row["tokens"] for row in class_stats
    }
    prior = math.log((url_counts[True] + 1) / (url_counts[False] + 1))
    blocked_share = (token_counts[True] + 1) / (
        token_counts[True] + token_counts[False] + 2
    )

    ratio = (count_if(is_blocked) / blocked_share + SMOOTHING) / (
        count_if(~is_blocked) / (1 - blocked_share) + SMOOTHING
    )
    weights = (
        examples.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(log(ratio).alias("weight"))
    )
    weighted_tokens = join_null_safe(
        urls.select("digest", explode("tokens").alias("token")), weights, ["token"]
    )
    evidence = weighted_tokens.groupBy("digest").agg(F.sum("weight").alias("evidence"))
    log_odds = F.round(prior + coalesce("evidence", lit(0.0)), 9).alias(
        "block_log_odds"
    )
    return urls.join(evidence, "digest", "left").select(
        "host", "path", "host_words", log_odds
    )
