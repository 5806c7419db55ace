"""Tests for the URL filter's word segmentation, naive Bayes classifier and override rules. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from lauter.llm import queries
from lauter.llm.segmentation import ALPHABET_SIZE, WordModel, viterbi_segment
from lauter.llm.tables import read_table
from lauter.llm.url_filter import SEED_WORDS, classify_urls
from tests.helpers import make_df, sort_rows, rows
from tests.llm.corpus import documents, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
BENIGN_WORDS = [
    "garden",
    "tools",
    "city",
    "library",
    "daily",
    "news",
    "roads",
    "school",
    "music",
    "club",
]
SPAM_WORDS = ["lucky", "spin", "bonus", "cash", "miracle", "diet"]


@pytest.fixture(scope="module")
def words(spark):
    corpus = documents(
        spark,
        [
            " ".join(
                BENIGN_WORDS
                + SPAM_WORDS
                + ["best", "online", "example", "a", "to", "new"]
            )
        ]
        * 3,
    )
    return WordModel.fit(corpus, col("text"), SEED_WORDS)


def expected_rule_verdict(url):
    """Return the URL's host and path, plus the name and verdict of the longest matching rule, if any."""
    schemeless_url = (url or "").partition("://")[2]
    host = re.split("[/?#]", schemeless_url)[0]
    path = re.split("[?#]", schemeless_url[len(host) :])[0]
    host = host.encode().lower().decode()
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    rule = max(
        (rule for rule in host_rules if path.startswith(rule.path)),
        key=lambda rule: len(rule.name),
        default=None,
    )
    return host, path, rule and rule.name, rule and rule.verdict


def collect_rule_verdicts(classified_df):
    return rows(
        classified_df,
        "page_id",
        "host",
        "path",
        "rule",
        when(col("rule").isNotNull(), col("verdict")),
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(-9, 0)),
)
def test_viterbi_finds_highest_scoring_segmentation(text, scores):
    def score_segmentation(segmentation):
        return sum(
            scores.get(word, -5 - (len(word) - 1) * math.log(ALPHABET_SIZE))
            for word in segmentation
        )

    segmentations = [
        "".join(map("".join, zip(text, separators))).split()
        for separators in product(["", " "], repeat=len(text))
    ]
    actual = viterbi_segment(text, scores, -5)
    assert "".join(actual) == text and score_segmentation(actual) == pytest.approx(
        max(map(score_segmentation, segmentations))
    )


def test_seed_words_match_within_hostnames_but_not_within_other_words(spark, words):
    names = [
        "bestonlinecasino",
        "xqzpoker24",
        "cityroads",
        *map("".join, product(BENIGN_WORDS[:4], repeat=2)),
    ]
    classified_df = classify_urls(
        make_df(
            spark, PAGE_SCHEMA, enumerate(f"http://{name}.example/" for name in names)
        ),
        words,
    )
    assert rows(classified_df, "page_id", "host_words", "verdict")[:4] == [
        (0, ["best", "online", "casino", "example"], "block"),
        (1, ["xqz", "poker", "example"], "block"),
        (2, ["city", "roads", "example"], "allow"),
        (3, ["garden", "garden", "example"], "allow"),
    ]


def test_naive_bayes_trained_on_labelled_urls_classifies_unseen_hosts(spark, words):
    rng, cases = random.Random(1), {}
    while len(cases) < 300:
        blocked = rng.random() < 0.3
        host_words = [
            *rng.sample(SPAM_WORDS if blocked else BENIGN_WORDS, 2),
            rng.choice(["best", "online", "club"]),
        ]
        path = rng.choice(["offer", "index"] if blocked else ["about", "index"])
        cases[f"https://{''.join(host_words)}.example/{path}"] = blocked, [
            *host_words,
            "example",
            f"/{path}",
        ]
    train_urls = list(cases)[:200]
    test_urls = list(cases)[200:]
    labelled_df = make_df(
        spark,
        "url string, blocked boolean",
        [(url, cases[url][0]) for url in train_urls] + [("x", None)],
    )
    classified_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, enumerate(test_urls)), words, labelled=labelled_df
    )

    block_counts, allow_counts = (
        Counter(
            t for url in train_urls for t in cases[url][1] if cases[url][0] == label
        )
        for label in (True, False)
    )
    block_share = (block_counts.total() + 1) / (
        block_counts.total() + allow_counts.total() + 2
    )
    for page_id, verdict, log_odds in rows(
        classified_df, "page_id", "verdict", "block_log_odds"
    ):
        blocked, tokens = cases[test_urls[page_id]]
        likelihood_ratios = [
            ((block_counts[t] + block_share) / block_share)
            / ((allow_counts[t] + 1 - block_share) / (1 - block_share))
            for t in tokens
        ]
        assert log_odds == pytest.approx(
            math.log(
                (block_counts["example"] + 1)
                / (allow_counts["example"] + 1)
                * math.prod(likelihood_ratios)
            )
        )
        assert verdict == ("block" if blocked else "allow")


def test_url_verdicts_query_applies_rules_and_classifies_unmatched_urls(
    spark, sample_dir
):
    classified_df = queries.url_verdicts(spark, sample_dir)
    pages = read_table(spark, sample_dir, "pages")
    assert collect_rule_verdicts(classified_df) == [
        (page_id, *expected_rule_verdict(url))
        for page_id, url in rows(pages, "page_id", "url")
    ]
    for host, verdict in rows(classified_df.where("rule IS NULL"), "host", "verdict"):
        assert (verdict == "block") == any(
            word in SEED_WORDS for word in re.split("[.-]", host)
        )


def test_handles_edge_case_rows(spark, words):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://ORG/",
            "http://xorg/",
            "http://É.com/de/",
        ],
        *[
            "x://Example.org/en/10?a#b",
            "http://a.example.org?/es/",
            "http://example.org:80/es/",
            "http://a.com/DE/",
        ],
        *[
            "a?b://c.com/fr/\n://d",
            "http://notexample.org/es/",
            f"http://{'ab' * 30_000}.com/de/{'c/' * 50_000}",
        ],
    ]
    pages = [*enumerate(urls), (3, urls[3]), (3, urls[5]), (None, urls[8])]
    classified_df = classify_urls(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages)),
        words,
        queries.URL_RULES,
    )
    assert collect_rule_verdicts(classified_df) == sort_rows(
        (page_id, *expected_rule_verdict(url)) for page_id, url in pages
    )
    assert set(rows(classified_df.where("rule IS NULL"), "verdict")) == {("allow",)}


def test_handles_empty_input(spark):
    pages = make_df(spark, PAGE_SCHEMA, [])
    assert rows(classify_urls(pages, WordModel.fit(pages, col("url")))) == []
