"""Tests for tokenization against the reference tokenizer, bin-packing local search and sequence packing."""

import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lauter.llm import queries
from lauter.llm.bins import best_fit_decreasing, consolidate_bins
from lauter.llm.packing import assemble_sequences, pack_sequences
from lauter.llm.tables import read_table
from lauter.llm.tokenizing import tokenize_to_pieces
from tests.helpers import make_df, sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

BYTE_LEVEL = queries.BYTE_LEVEL_TOKENIZER


def expected_pieces(doc_rows, tokenizer_name=BYTE_LEVEL, size=2048):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in doc_rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = sorted({0, *range(len(ids) - size, 0, -size)})
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def get_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [BYTE_LEVEL, "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_at_word_boundaries(spark, name):
    rng = random.Random(1)
    parts = [
        *"   \n\n\t\r.,'1aZé中😀",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "\x7f",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4_000)]
    pieces_df = tokenize_to_pieces(
        documents(spark, texts), get_tokenizer_path(name), max_tokens=8
    )
    assert rows(pieces_df) == list(expected_pieces(enumerate(texts), name, size=8))


def test_token_ids_match_tokenizer_for_all_one_and_two_byte_characters(spark):
    texts = [f"{char}{char} a{char}b {char}s" for char in map(chr, range(0x800))]
    pieces_df = tokenize_to_pieces(
        documents(spark, texts), get_tokenizer_path(BYTE_LEVEL)
    )
    assert rows(pieces_df) == list(expected_pieces(enumerate(texts)))


def test_swaps_reduce_best_fit_bin_count():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(consolidate_bins(initial_bins, lengths, 10))) == (
        3,
        2,
    )


def test_local_search_eliminates_most_excess_bins():
    lengths = random.Random(2).choices(range(400, 900), k=5_000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert (
        len(consolidate_bins(initial_bins, lengths, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


@given(st.lists(st.integers(1, 30), max_size=30))
def test_local_search_preserves_items_and_reaches_local_optimum(lengths):
    def get_subset_sums(items, subset_sizes):
        return {
            sum(lengths[item] for item in subset)
            for count in subset_sizes
            for subset in combinations(items, count)
        }

    initial_bins = best_fit_decreasing(lengths, 30)
    bins = consolidate_bins(initial_bins, lengths, 30)
    bins_with_load = [(sum(lengths[item] for item in items), items) for items in bins]
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < load <= 30 for load, _ in bins_with_load) and len(bins) <= len(
        initial_bins
    )
    if 30 * (len(bins) - 1) >= sum(lengths):
        for (load, target_bin), (other_load, source_bin) in permutations(
            bins_with_load, 2
        ):
            gains = {
                added - removed
                for added in get_subset_sums(source_bin, (1, 2))
                for removed in get_subset_sums(target_bin, (0, 1, 2))
            }
            assert not any(max(load, other_load) < load + gain <= 30 for gain in gains)


def test_query_sequence_count_is_near_lower_bound(spark, sample_dir):
    packed_df = queries.packed_documents(spark, sample_dir)
    expected = expected_pieces(
        rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert rows(packed_df.drop("sequence_id", "offset")) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    ]
    sequence_lengths = get_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048
    )


def test_assembled_sequences_contain_each_piece_at_its_offset_across_shards(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark, [generate_text(rng, rng.randrange(6)) for _ in range(300)]
    )
    packed_df = pack_sequences(
        tokenize_to_pieces(docs_df, get_tokenizer_path(BYTE_LEVEL), 200),
        200,
        pieces_per_share=50,
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        get_sequence_lengths(packed_df)
    )
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_pieces_with_invalid_length_are_left_unassigned(spark):
    pieces_df = make_df(
        spark, "size int, offset string", [(None, "x"), (0, "x"), (11, "x"), (10, "x")]
    )
    packed_df = pack_sequences(with_conflicting_columns(pieces_df), 10, "size")
    assert rows(packed_df, "size", "offset") == [
        (None, None),
        (0, None),
        (10, 0),
        (11, None),
    ]
    assert set(rows(packed_df, "row", "length")) == {("mine", "mine")}


def test_handles_edge_case_rows(spark):
    packed_df = pack_sequences(
        tokenize_to_pieces(
            make_edge_case_documents(spark), get_tokenizer_path(BYTE_LEVEL)
        )
    )
    assert rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        expected_pieces(EDGE_CASE_ROWS)
    )
    assert max(get_sequence_lengths(packed_df)) == 2048


def test_handles_empty_input(spark):
    assert (
        rows(
            assemble_sequences(
                pack_sequences(
                    queries.build_sequence_pieces(make_edge_case_documents(spark, []))
                )
            )
        )
        == []
    )
