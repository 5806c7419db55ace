"""Tests for chunked encoding against the SentencePiece library, round-trip decoding, and the max-plus scan."""

import random
import struct
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lauter.llm import queries
from lauter.llm.max_plus import MATRIX_TYPE, best_paths, multiply
from lauter.llm.sentence_pieces import decode, encode
from lauter.llm.tables import read_table
from tests.helpers import make_df, sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def make_unigram_model(scores):
    """Return a serialized unigram model containing ``<unk>`` and the given pieces with their synthetic scores."""

    def serialize_piece(text, score, piece_type):
        fields = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return b"\x0a" + bytes([len(fields)]) + fields

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_max_plus_scan_matches_brute_force_best_path(spark):
    rng = np.random.default_rng(1)
    state_counts = [1, 3, 2, 4, 1, 3, 3, 2]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]
    matrices[2][0, :2] = -np.inf
    a, b, c = matrices[1:4]
    assert np.allclose(multiply(multiply(a, b), c), multiply(a, multiply(b, c)))

    expected_path = max(
        product(*map(range, state_counts)),
        key=lambda states: sum(m[edge] for m, edge in zip(matrices, pairwise(states))),
    )
    chain = [(7, step, matrix.tolist()) for step, matrix in enumerate(matrices)]
    steps_df = make_df(spark, f"chain int, step int, matrix {MATRIX_TYPE}", chain)
    assert rows(best_paths(steps_df, 3)) == [
        (7, step, *edge) for step, edge in enumerate(pairwise(expected_path))
    ]


def test_round_trip_query_matches_library_ids_and_restores_text(
    spark, sample_dir, library
):
    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in docs
    ]
    assert rows(queries.sentencepiece_round_trip(spark, sample_dir)) == expected


def test_chunking_preserves_ids_when_token_boundaries_depend_on_distant_text(
    spark, path, library
):
    rng = random.Random(2)
    fragments = [*"   \n\t.=-aeéñ中梦😀▁", "the", "ing", "<s>", "<0x41>", "\x00"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [
        prefix + pattern * count
        for prefix in ("", "x")
        for pattern in (" ", "a", "=", "ab")
        for count in (700, 701, 703)
    ]
    texts += ["".join(rng.choices("acgt", k=3_000)), generate_text(rng, 40)]
    encoded_df = encode(
        documents(spark, texts), path, chunk_chars=64, chunks_per_block=4
    )
    assert rows(encoded_df) == list(enumerate(library.encode(texts)))


def test_unigram_encoding_matches_library_path_scores(spark, tmp_path):
    rng = random.Random(3)
    pieces = {
        *"▁ab",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("ab", k=rng.randint(1, 5)))
            for _ in range(40)
        ),
    }
    (tmp_path / "model").write_bytes(
        make_unigram_model(
            {piece: -rng.randrange(64, 640) / 64 for piece in sorted(pieces)}
        )
    )
    model = SentencePieceProcessor(model_file=f"{tmp_path}/model")
    texts = [
        "".join(rng.choices("ab ?", [30, 30, rare_weight, rare_weight], k=500))
        for rare_weight in (0, 0, 1, 9)
        for _ in range(8)
    ]
    texts.append(" " * 100)
    encoded_df = encode(
        documents(spark, texts), f"{tmp_path}/model", chunk_chars=24, chunks_per_block=3
    )
    for doc_id, ids, text in rows(
        encoded_df.withColumn("text", decode(col("ids"), f"{tmp_path}/model"))
    ):
        expected = model.encode(texts[doc_id])
        assert (sum(map(model.get_score, ids)), text) == (
            sum(map(model.get_score, expected)),
            model.decode(expected),
        )


def test_decode_handles_null_control_and_invalid_ids(spark, path, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = enumerate(
        [
            None,
            [],
            [library.bos_id(), word_id, library.eos_id()],
            [word_id, lead_byte_id, None, -1, 10**6],
        ]
    )
    decoded_df = make_df(spark, "number int, ids array<int>", cases).select(
        "number", decode(col("ids"), path)
    )
    assert rows(decoded_df) == [
        (0, ""),
        (1, ""),
        (2, "the"),
        (3, "the\ufffd" + " ⁇ " * 3),
    ]


def test_encode_rejects_chunk_size_below_minimum(spark, path):
    with pytest.raises(ValueError, match="at least 64"):
        encode(documents(spark, []), path, chunk_chars=63)


def test_handles_edge_case_rows(spark, path, library):
    round_trip_df = encode(make_edge_case_documents(spark), path).withColumn(
        "text", decode(col("ids"), path)
    )
    assert rows(round_trip_df) == sort_rows(
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark, path):
    assert (
        rows(
            encode(make_edge_case_documents(spark, []), path).select(
                decode(col("ids"), path)
            )
        )
        == []
    )
