"""Linear-time WordPiece token counting without materializing the tokens (Song et al., 2021).

WordPiece splits a word by greedy longest-match-first lookup. The vocabulary is stored as a trie. When a node has no
transition for the next character, its failure link points to the node for the suffix that remains after popping the
fully matched pieces. Each node stores the number of pieces popped, so no character is read twice.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lauter.functions.columns import quoted_col
from lauter.llm.batches import (
    ArrayFunction,
    Words,
    as_list,
    map_texts_with_setup,
    memoized,
    segment_sums,
)
from lauter.llm.lattice import SPACE, normal_piece_ids

WORD_ROOT, SUFFIX_ROOT = 0, 1


class PieceAutomaton:
    """Two tries, one of word-initial pieces and one of suffix pieces, with failure links between nodes.

    An empty initial piece represents a standalone word marker, which may be followed directly by a suffix piece.
    """

    def __init__(self, initial_pieces: Iterable[str], suffix_pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_ROOT, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(SUFFIX_ROOT, piece) for piece in suffix_pieces if piece
        }
        self.links = [
            SUFFIX_ROOT if node in terminal_nodes else None
            for node in range(len(self.children))
        ]
        self.pops = [int(node in terminal_nodes) for node in range(len(self.children))]

        queue = deque([WORD_ROOT, SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node not in terminal_nodes:
                    self._link(node, parent, character)

    @classmethod
    def from_vocabulary_file(cls, path: str) -> "PieceAutomaton":
        """Build from a WordPiece vocabulary file with one piece per line, where suffix pieces start with "##"."""
        pieces = [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
        return cls(
            (p for p in pieces if not p.startswith("##")),
            (p[2:] for p in pieces if p.startswith("##")),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceAutomaton":
        """Build from a SentencePiece model's vocabulary, where initial pieces start with the whitespace marker."""
        pieces = normal_piece_ids(SentencePieceProcessor(model_file=path))
        return cls(
            (p[1:] for p in pieces if p[0] == SPACE),
            (p for p in pieces if p[0] != SPACE),
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot fully tokenize it."""
        children = self.children
        links = self.links
        pops = self.pops
        node, n_pieces = WORD_ROOT, 0
        for character in word:
            while character not in children[node]:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node is None:
                    return 0
            node = children[node][character]
        while node != SUFFIX_ROOT:
            node, n_pieces = links[node], n_pieces + pops[node]
            if node is None:
                return 0
        return n_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, node: int, parent: int, character: str) -> None:
        """Set the node's failure link by following its parent's links to a transition on ``character``, if any."""
        target = self.links[parent]
        n_popped = self.pops[parent]
        while target is not None and character not in self.children[target]:
            target, n_popped = self.links[target], n_popped + self.pops[target]
        if target is not None:
            self.links[node], self.pops[node] = (
                self.children[target][character],
                n_popped,
            )


def count_tokens(
    docs: DataFrame,
    automaton: PieceAutomaton,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_tokens`` and ``n_unknown_words``, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one token,
    matching WordPiece's single unknown token. Null or empty text yields zero counts, and long texts are not truncated.
    Returns one row per input row, including rows with null or duplicate ids. Other columns are ignored, and empty
    input produces an empty result.
    """
    count_cols = ["n_words", "n_tokens", "n_unknown_words"]

    def setup() -> ArrayFunction:
        count_pieces = memoized(
            lambda words: pa.array(map(automaton.count, as_list(words)), pa.int32())
        )

        def count_batch(texts: pa.Array) -> pa.Array:
            words = Words.split(texts)
            piece_counts = count_pieces(words.distinct).to_numpy()[words.codes]
            sums = [
                segment_sums(values, words.bounds)
                for values in (np.maximum(piece_counts, 1), piece_counts == 0)
            ]
            return pa.StructArray.from_arrays(
                [np.diff(words.bounds), *sums], count_cols
            )

        return count_batch

    counts = map_texts_with_setup(
        quoted_col(text_col), setup, ", ".join(f"{name} bigint" for name in count_cols)
    )
    doc_counts = docs.select(quoted_col(id_col).alias("id"), counts.alias("counts"))
    return doc_counts.select(col("id").alias(id_col), "counts.*")
