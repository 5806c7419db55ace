"""Tests for quality metrics, quality rules and rule ordering in the filter cascade."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr

from lauter.llm import queries
from lauter.llm.cascade import (
    estimate_rules,
    evaluate_documents,
    filter_documents,
    order_rules,
    run_cascade,
)
from lauter.llm.quality_rules import RULES, Rule, Text
from lauter.llm.tables import read_table
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(random.Random(5))

# Synthetic texts, keyed by the rule that each is built to violate.
LOW_QUALITY_TEXTS = {
    "too_short": "Just a few words.",
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nMenu" * 9,
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "word_length": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "capitals": CLEAN_TEXT.upper(),
    "digits": " ".join(map(str, range(1000, 1040))),
    "bullets": "\n".join(f"• {line}" for line in CLEAN_TEXT.split("\n")),
    "teasers": CLEAN_TEXT.replace(".\n", "…\n"),
    "broken_encoding": CLEAN_TEXT.replace("n", "\ufffd"),
    "placeholder": f"Lorem ipsum dolor sit amet. {CLEAN_TEXT}",
}


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        sum(n - 1 for n in Counter(lines).values()),
        len(repeated),
    )


def passes_all_rules(text):
    return not any([rule.rejects(Text((text or "").encode())) for rule in RULES])


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(Text(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(Text(CLEAN_TEXT.encode()))


def test_query_computes_metrics_and_applies_all_rules(spark, sample_dir):
    expected = []
    for doc_id, text in rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        n_words, *other_metrics, n_repeat_words = expected_metrics(text)
        base_failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
        passed = not base_failed and passes_all_rules(text)
        expected.append(
            (doc_id, n_words, *other_metrics, n_repeat_words, base_failed, passed)
        )
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert rows(result_df) == expected

    labelled_df = result_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).where("NOT base_failed")
    assert labelled_df.agg(avg(expr("int(int(kept) = quality)"))).first()[0] > 0.99


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(text):
        time.sleep(0.01)
        return text.n_words > 0

    rules = [
        Rule("idle", lambda text: False),
        Rule("slow but strict", slow_predicate),
        Rule(
            "slow and lenient", lambda text: slow_predicate(text) and text.n_words < 5
        ),
        Rule("quick", lambda text: text.n_words < 20),
    ]
    estimates = estimate_rules(
        documents(spark, ["word " * count for count in range(1, 41)]), rules
    )
    assert [estimate.rejected for estimate in estimates] == pytest.approx(
        [0, 1, 0.1, 0.475]
    )
    assert [rule.name for rule in order_rules(estimates)] == [
        "quick",
        "slow but strict",
        "slow and lenient",
        "idle",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("wordless", lambda text: not text.words),
        Rule("needs a word", lambda text: text.words[0] == b"bad"),
    ]
    result_df = documents(spark, ["", "bad", "good"]).select(
        "doc_id", run_cascade(col("text"), rules)["rejected_by"]
    )
    assert rows(result_df) == [(0, "wordless"), (1, "needs a word"), (2, None)]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    expected = sort_rows(
        (doc_id, *expected_metrics(text), passes_all_rules(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        rows(evaluate_documents(docs_df, measures=METRIC_COLUMNS).drop("rejected_by"))
        == expected
    )
    filtered_df = filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in rows(filtered_df, "doc_id")] == [
        None,
        4,
        4,
        5,
        5,
        6,
        7,
        8,
    ]


def test_handles_empty_input(spark):
    assert rows(evaluate_documents(make_edge_case_documents(spark, []))) == []
