"""Tests for the licence scan against brute-force span-to-template matching. Names and years are fictional."""

import random
import re
from itertools import pairwise

import pytest

from lauter.llm import queries
from lauter.llm.licence_templates import TEMPLATES
from lauter.llm.licences import scan_licences
from lauter.llm.tables import read_table
from tests.helpers import assert_same_rows, get_executed_plan, make_df, sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

SENTENCE_END = r"[.!?](?![^\W_])"


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def get_sentence_run_bigrams(text, max_bigrams):
    """Yield the bigram set of each run of consecutive sentences with at most ``max_bigrams`` distinct bigrams."""
    sentences = [
        re.findall(r"[^\W_]+", part)
        for part in re.split(rf"{SENTENCE_END}|\n\n", text.lower())
    ]
    for start in range(len(sentences)):
        run_bigrams, words = set(), []
        for sentence in sentences[start:]:
            words = words[-1:] + sentence
            run_bigrams = run_bigrams.union(pairwise(words))
            if len(run_bigrams) > max_bigrams:
                break
            yield run_bigrams


def expected_scan(doc_rows, templates, min_dice):
    template_bigrams = [(licence, bigrams(text)) for licence, text in templates]
    vocabulary = set().union(*(b for _, b in template_bigrams))
    max_bigrams = 2 * max(len(b) for _, b in template_bigrams) / min_dice
    for doc_id, text in doc_rows:
        parts = {
            text,
            *text.split("\n\n"),
            *text.split("\n"),
            *re.split(rf"{SENTENCE_END}|\n", text),
        }
        runs = (
            run
            for run in get_sentence_run_bigrams(text, max_bigrams)
            if 2 * len(run & vocabulary) >= min_dice * len(run)
        )
        spans = [span for span in (*map(bigrams, parts), *runs) if span & vocabulary]
        best_per_span = [
            min(
                (-2 * len(a & b) / (len(a) + len(b)), name)
                for name, b in template_bigrams
            )
            for a in spans
        ]
        if matches := [match for match in best_per_span if -match[0] >= min_dice]:
            yield doc_id, min(matches)[1], -min(matches)[0], sorted(
                {name for _, name in matches}
            )
        else:
            yield doc_id, None, None, []


@pytest.mark.parametrize("min_dice", [0.3, 0.8, 1.0])
def test_size_bounds_do_not_prune_true_matches(spark, min_dice):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(70)]

    def generate_span():
        start = rng.randrange(6)
        return " ".join(words[start : start + rng.randrange(60)])

    templates = [(f"L{i % 9}", generate_span()) for i in range(25)]
    texts = [
        rng.choice(["\n", "\n\n"]).join(
            generate_span() for _ in range(rng.randint(1, 3))
        )
        for _ in range(400)
    ]
    result_df = scan_licences(
        documents(spark, texts),
        make_df(spark, "licence string, text string", templates),
        min_dice,
    )
    assert_same_rows(
        rows(result_df), expected_scan(enumerate(texts), templates, min_dice)
    )


def test_detects_licences_despite_comment_markers_line_breaks_and_copyright_lines(
    spark,
):
    longest_templates = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    header = "\n".join(
        f" * {line}"
        for line in f"Copyright (c) 2001 Nobody\n\n{longest_templates['MIT']}".split(
            "\n"
        )
    )
    body = generate_text(random.Random(2), 40)
    cases = {
        f"/*\n{header}\n */\n{body}": ["MIT"],
        longest_templates["BSD-2-Clause"]
        .upper()
        .replace("\n", "\r\n"): ["BSD-2-Clause"],
        longest_templates["BSD-3-Clause"].replace(
            "copyright holder", "Nobody Institute"
        ): ["BSD-3-Clause"],
        f"© 1999 Nobody in Particular Ltd. All rights reserved.\n{body}": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"Released under the MIT licence\n{body}\nLicensed under CC BY-SA 4.0": [
            "CC-BY-SA-4.0",
            "MIT",
        ],
        f"// SPDX-License-Identifier: GPL-2.0-or-later\n{body}": ["GPL-2.0"],
        f"# SPDX-License-Identifier: BSD-2-Clause\n# SPDX-License-Identifier: EPL-2.0\n{body}": [
            "BSD-2-Clause"
        ],
        f"{longest_templates['GPL-3.0'].replace('General', 'Affero General')}\n\n{body}": [
            "AGPL-3.0"
        ],
        "This work is licensed under the table, and we talked about the MIT License at length over lunch.": [],
    }
    assert rows(scan_licences(documents(spark, cases)), "doc_id", "licences") == list(
        enumerate(cases.values())
    )


def test_detects_licences_across_paragraphs_and_within_lines(spark):
    longest_templates = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    body = generate_text(random.Random(3), 40)
    header = "\n".join(
        f"# {line}" for line in longest_templates["BSD-2-Clause"].split("\n")
    )
    cases = {
        f"{longest_templates['BSD-2-Clause']}\n\n{body}": ["BSD-2-Clause"],
        f"{body}\n{header}\n{body}": ["BSD-2-Clause"],
        f"{body}\n\n{longest_templates['BSD-3-Clause']}\n\n{body}": ["BSD-3-Clause"],
        f"Acme Ltd. All rights reserved.\n{body}": ["LicenseRef-All-Rights-Reserved"],
        f"A title of some words\nLicensed under CC BY-SA 4.0. {body}": ["CC-BY-SA-4.0"],
        f"{'Say it again. ' * 5000}Released under the\nMIT License. {body}": ["MIT"],
    }
    actual = rows(scan_licences(documents(spark, cases)), "doc_id", "licences", "dice")
    assert actual == [
        (doc_id, licences, 1.0) for doc_id, licences in enumerate(cases.values())
    ]


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    result_df = queries.licence_scan(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|ExistingRDD",
        get_executed_plan(result_df),
    )
    expected = list(
        expected_scan(
            rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"),
            TEMPLATES,
            0.8,
        )
    )
    assert any(licence for _, licence, _, _ in expected)
    assert_same_rows(rows(result_df), expected)


def test_handles_edge_case_rows(spark):
    licensed_rows = [
        (doc_id, text and f"{text}\nReleased under the MIT License.")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    result_df = scan_licences(make_edge_case_documents(spark, licensed_rows))
    assert rows(result_df, "doc_id", "licence") == sort_rows(
        (doc_id, "MIT" if text else None) for doc_id, text in licensed_rows
    )


def test_handles_empty_input_and_invalid_templates(spark):
    assert rows(scan_licences(make_edge_case_documents(spark, []))) == []
    invalid_templates_df = make_df(
        spark,
        "licence string, text string",
        [("A", None), (None, "two words"), ("B", "one")],
    )
    assert rows(
        scan_licences(documents(spark, ["two words"]), invalid_templates_df)
    ) == [(0, None, None, [])]
