"""Tests for ``PieceAutomaton`` token counts against the ``tokenizers`` WordPiece implementation."""

from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from lauter.llm import queries
from lauter.llm.lattice import SPACE, normal_piece_ids
from lauter.llm.tables import read_table
from lauter.llm.token_counts import PieceAutomaton, count_tokens
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_tokenizer_path,
    split_words,
)

vocab_strategy = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


def count_tokens_greedily(doc_rows):
    """Yield each document's ID and its word, token and unknown-word counts using greedy longest-match tokenization."""
    vocab = normal_piece_ids(
        SentencePieceProcessor(
            model_file=get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
        )
    )

    def count_pieces(word):
        prefixed_word, pos, num_pieces = SPACE + word, 0, 0
        while pos < len(prefixed_word):
            length = next(
                (
                    n
                    for n in range(min(16, len(prefixed_word) - pos), 0, -1)
                    if prefixed_word[pos : pos + n] in vocab
                ),
                0,
            )
            if not length:
                return 0
            pos, num_pieces = pos + length, num_pieces + 1
        return num_pieces

    for doc_id, text in doc_rows:
        counts = [count_pieces(word) for word in split_words(text)]
        yield doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)


@given(
    vocab_strategy,
    vocab_strategy,
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=10),
)
def test_counts_match_wordpiece_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    initial_pieces, continuation_pieces = initial_pieces | {
        "a",
        "b",
    }, continuation_pieces | {"a", "c"}
    vocab = ["[UNK]", *initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    model = WordPiece(
        {piece: piece_id for piece_id, piece in enumerate(vocab)}, unk_token="[UNK]"
    )
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in [
        *words,
        *(a + b + b[:-1] for a in initial_pieces for b in continuation_pieces),
    ]:
        assert automaton.count(word) == sum(
            token.value != "[UNK]" for token in model.tokenize(word)
        )


def test_automaton_loads_from_vocabulary_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = PieceAutomaton.from_vocabulary_file(f"{tmp_path}/vocab.txt")
    assert rows(
        count_tokens(documents(spark, ["abcdz abcdx", "abcd ##b"]), automaton)
    ) == [(0, 2, 5, 0), (1, 2, 2, 2)]


def test_word_piece_counts_query_matches_greedy_reference(spark, sample_dir):
    expected = count_tokens_greedily(
        rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert rows(queries.word_piece_counts(spark, sample_dir)) == list(expected)


def test_handles_edge_case_rows(spark):
    automaton = PieceAutomaton.from_sentencepiece(
        get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    assert rows(count_tokens(make_edge_case_documents(spark), automaton)) == sort_rows(
        count_tokens_greedily(EDGE_CASE_ROWS)
    )


def test_handles_empty_input(spark):
    assert (
        rows(count_tokens(make_edge_case_documents(spark, []), PieceAutomaton([], [])))
        == []
    )
