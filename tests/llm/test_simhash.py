"""Tests for SimHash fingerprints and near-duplicate groups against a pure-Python reference implementation."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from lauter.llm import queries
from lauter.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lauter.llm.tables import read_table
from tests.helpers import make_df, sort_rows, find_connected_components, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def expected_groups(doc_rows):
    fingerprints = [simhash(text) for _, text in doc_rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    for group in find_connected_components(range(len(fingerprints)), edges):
        group_id = min(
            (doc_rows[i][0] for i in group if doc_rows[i][0] is not None), default=None
        )
        yield from ((doc_rows[i][0], fingerprints[i], group_id) for i in group)


def collect_unsigned_hashes(groups_df):
    return sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    )


def test_near_duplicates_query_matches_all_pairs_comparison(spark, sample_dir):
    expected = expected_groups(
        rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert rows(queries.near_duplicates(spark, sample_dir)) == sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_incremental_edits_are_grouped_transitively(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, lines=150)]
    for _ in range(60):
        texts.append(texts[-1] + " " + rng.choice(texts[0].split()))
    actual = collect_unsigned_hashes(near_duplicate_groups(documents(spark, texts)))
    assert actual == sorted(expected_groups(list(enumerate(texts))))
    assert len({fingerprint for _, fingerprint, _ in actual}) > 3 * len(
        {group_id for *_, group_id in actual}
    )


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 128), (2, 128), (2, 6), (3, 20)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_size
):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 11)]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4)
        for _ in range(500)
    }
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    pairs_df = find_hamming_pairs(
        make_df(spark, "fingerprint bigint", zip(signed * 2)), max_distance, bucket_size
    )
    assert rows(pairs_df) == [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert collect_unsigned_hashes(near_duplicate_groups(docs)) == sort_rows(
        expected_groups(EDGE_CASE_ROWS)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        4,
        5,
        5,
        6,
        8,
        9,
    ]


def test_handles_empty_input(spark):
    assert rows(near_duplicate_groups(make_edge_case_documents(spark, []))) == []
