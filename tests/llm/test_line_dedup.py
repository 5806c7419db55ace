"""Tests for patience diff alignment and line-level deduplication."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lauter.llm import queries
from lauter.llm.line_dedup import MIN_OVERLAP_CHARS, remove_duplicate_lines
from lauter.llm.patience import align
from lauter.llm.tables import read_table
from tests.helpers import sort_rows, measure_max_join_rows, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_sentence,
)

_draw = random.Random(3)
A, B, C, D, E = (generate_sentence(_draw, 20) for _ in range(5))
HEADER = "Welcome to a made-up web site"
FOOTER = "Thank you for reading this page"


def edited(spark, *texts, **options):
    result_df = remove_duplicate_lines(
        documents(spark, map("\n".join, texts)), **options
    )
    return [text.split("\n") for _, text in rows(result_df)]


def assert_only_and_all_duplicates_removed(texts, removed_per_doc):
    """Assert that every previously seen run of at least ``MIN_OVERLAP_CHARS`` is removed, and that no unseen line is."""
    seen_lines, seen_runs = set(), set()
    for text, removed in zip(texts, removed_per_doc, strict=True):
        lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        runs = set()
        for start in range(len(lines)):
            cumulative_chars = enumerate(
                accumulate(len(line) for _, line in lines[start:]), start + 1
            )
            stop = next(
                (
                    stop
                    for stop, chars in cumulative_chars
                    if chars >= MIN_OVERLAP_CHARS
                ),
                start,
            )
            runs.add(run := tuple(line for _, line in lines[start:stop]))
            assert run not in seen_runs or {
                line_no for line_no, _ in lines[start:stop]
            } <= set(removed)
        assert {dict(lines)[line_no] for line_no in removed} <= seen_lines
        seen_lines |= {line for _, line in lines}
        seen_runs |= runs


def expected_removed_lines(texts, moved_blocks=True):
    """Yield the line numbers to remove from each text, by brute-force comparison with every earlier text."""
    docs = [
        [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        for text in texts
    ]
    doc_ids_by_line = defaultdict(set)
    seen_runs = set()
    for doc_id, doc in enumerate(docs):
        distinct_lines, removed, runs = {line for _, line in doc}, set(), set()
        for earlier_id in set().union(
            *(doc_ids_by_line[line] for line in distinct_lines)
        ):
            earlier = [line for _, line in docs[earlier_id] if line in distinct_lines]
            later = [
                (line_no, line)
                for line_no, line in doc
                if earlier_id in doc_ids_by_line[line]
            ]
            aligned = dict(
                later[j] for _, j in align(earlier, [line for _, line in later])
            )
            if sum(map(len, aligned.values())) >= MIN_OVERLAP_CHARS:
                removed.update(aligned)
        for lines in (
            part for start in range(len(doc)) for part in (doc[start:], doc[start::-1])
        ):
            cumulative_chars = enumerate(accumulate(len(line) for _, line in lines), 1)
            run = dict(
                sorted(
                    lines[
                        : next(
                            (
                                stop
                                for stop, chars in cumulative_chars
                                if chars >= MIN_OVERLAP_CHARS
                            ),
                            0,
                        )
                    ]
                )
            )
            runs.add(content := tuple(run.values()))
            if moved_blocks and content in seen_runs:
                removed.update(run)
        seen_runs |= runs
        for line in distinct_lines:
            doc_ids_by_line[line].add(doc_id)
        yield sorted(removed)


@given(*[st.lists(st.integers(0, 8), max_size=25)] * 2)
def test_alignment_is_ordered_and_maximal(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    for (i, j), (k, m) in pairwise([(-1, -1), *matches, (len(a), len(b))]):
        assert i < k and j < m
        assert not set(a[i + 1 : k]) & set(b[j + 1 : m])


def test_alignment_prefers_unique_lines_over_longer_match():
    assert align("}}}U", "U}}}") == [(3, 0)]


def test_removes_aligned_block_including_short_lines_from_later_document_only(spark):
    earlier = ["Yes.", A, "}", B]
    later = [C, A, "  }", "", B, "Yes."]
    assert edited(spark, earlier, later) == [earlier, [C, "", "Yes."]]


def test_removing_scattered_short_lines_requires_min_overlap_regardless_of_frequency(
    spark,
):
    short_lines = ["First made-up step of a list", "Second made-up step of a list"]
    texts = (
        [short_lines[0], A, short_lines[1]],
        [short_lines[0], B, short_lines[1]],
        [short_lines[0], C],
    )
    assert edited(spark, *texts) == [texts[0], [B], texts[2]]
    assert edited(spark, *texts, rare_documents=1) == [texts[0], [B], texts[2]]


@pytest.mark.parametrize("holders", [20, 21, 300])
def test_removes_header_and_footer_regardless_of_document_frequency(spark, holders):
    pages = [[HEADER, f"Page {i}", FOOTER] for i in range(holders - 1)]
    texts = [[HEADER, A], [B, FOOTER], *pages]
    assert edited(spark, *texts) == [*texts[:3], *(page[1:2] for page in pages[1:])]


def test_aligns_with_documents_beyond_first_occurrence(spark):
    texts = [HEADER, A], [B, FOOTER], [HEADER, C, FOOTER], [HEADER, D, FOOTER]
    assert edited(spark, *texts) == [*texts[:3], [D]]


def test_removes_moved_block_including_short_last_line(spark):
    assert edited(spark, [A], [A, "}", B, C, D], [B, C, D, E, A, "}"])[2] == [E]


def test_candidate_with_reordered_rare_lines_does_not_mask_other_candidates(spark):
    texts = (
        [A, B, C, HEADER, "One", FOOTER],
        [HEADER, "Two", FOOTER],
        [HEADER, "Three", FOOTER, A, B, C],
    )
    assert edited(spark, *texts, rare_documents=2)[2] == ["Three"]


@pytest.mark.parametrize(
    ("rare_documents", "moved_blocks"), [(1, True), (6, True), (6, False), (1000, True)]
)
def test_matches_all_pairs_alignment(spark, rare_documents, moved_blocks):
    rng = random.Random(5)
    line_pool = [generate_sentence(rng, rng.choice([1, 2, 4, 12])) for _ in range(80)]
    weights = [1 / rank for rank in range(1, 81)]
    texts = [
        "\n".join(rng.choices(line_pool, weights, k=rng.randrange(10)))
        for _ in range(150)
    ]
    docs_df = documents(spark, texts)
    result_df = remove_duplicate_lines(
        docs_df, rare_documents, moved_blocks=moved_blocks, removed_col="gone"
    )
    assert [list(removed) for *_, removed in rows(result_df)] == list(
        expected_removed_lines(texts, moved_blocks)
    )


@pytest.mark.parametrize("footer", [[FOOTER], []])
def test_join_output_scales_linearly_when_many_outlines_share_a_header(spark, footer):
    def measure_join_rows(n_sections):
        pages = [
            [HEADER, f"Made-up section number {i}", *footer] for i in range(n_sections)
        ] * 3
        texts = ["\n".join(page) for page in pages]
        actual = []
        docs_df = documents(spark, texts)
        count = measure_max_join_rows(
            spark,
            lambda: actual.extend(
                rows(remove_duplicate_lines(docs_df, 2, removed_col="gone"))
            ),
        )
        assert [list(removed) for *_, removed in actual] == list(
            expected_removed_lines(texts)
        )
        return count

    assert 0 < measure_join_rows(100) <= 6 * measure_join_rows(20)


@pytest.mark.parametrize("moved_blocks", [True, False])
def test_finds_duplicates_between_long_and_short_outlines(spark, moved_blocks):
    rng = random.Random(6)
    line_pool = [
        generate_sentence(rng, rng.choice([1, 2, 3, 4, 12])) for _ in range(120)
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.choice([3, 8, 16, 17, 40])))
        for _ in range(100)
    ]
    result_df = remove_duplicate_lines(
        documents(spark, texts), 8, moved_blocks=moved_blocks, removed_col="gone"
    )
    assert [list(removed) for *_, removed in rows(result_df)] == list(
        expected_removed_lines(texts, moved_blocks)
    )


def test_removes_moved_and_repeated_blocks_unless_disabled(spark):
    earlier, later = [A, B, C], [C, D, A, B, E, B]
    assert edited(spark, earlier, later)[1] == [D, E]
    assert edited(spark, earlier, [C, D, A, B], moved_blocks=False)[1] == [C, D]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    footer = ["Home", "About the authors", "Terms of service", "Write to the editors"]
    texts = [[f"Page {i}", A, *footer] for i in range(300)]
    assert edited(spark, *texts) == [texts[0], *(text[:1] for text in texts[1:])]


def test_deduplicates_documents_with_few_distinct_lines(spark):
    rng = random.Random(4)
    line_pool = [
        "",
        *(generate_sentence(rng, rng.choice([1, 2, 4, 12])) for _ in range(12)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(150)]
    result_df = remove_duplicate_lines(documents(spark, texts), removed_col="gone")
    assert_only_and_all_duplicates_removed(
        texts, [removed for *_, removed in rows(result_df)]
    )


def test_query_removes_and_reports_duplicate_lines(spark, sample_dir):
    texts = [
        text
        for _, text in rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    actual = rows(queries.deduplicated_lines(spark, sample_dir))
    assert_only_and_all_duplicates_removed(
        texts, [removed for _, _, removed, _ in actual]
    )
    for original, (_, text, removed, count) in zip(texts, actual):
        assert text == "\n".join(
            line
            for line_no, line in enumerate(original.split("\n"))
            if line_no not in removed
        )
        assert count == len(removed)


def test_handles_edge_case_rows(spark):
    long_duplicate = (10, dict(EDGE_CASE_ROWS)[8] + "\nThe end")
    result_df = remove_duplicate_lines(
        make_edge_case_documents(spark, [*EDGE_CASE_ROWS, long_duplicate])
    )
    expected = [
        (doc_id, "" if doc_id == 7 else text) for doc_id, text in EDGE_CASE_ROWS
    ] + [(10, "The end")]
    assert rows(result_df) == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    )


def test_handles_empty_input(spark):
    assert rows(remove_duplicate_lines(make_edge_case_documents(spark, []))) == []
