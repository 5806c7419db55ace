"""Text metrics and the heuristic rules that use them to reject low-quality documents.

The rules follow those published for the Gopher and C4 corpora (Rae et al., 2021; Raffel et al., 2020), relaxed so
that they apply to short documents and to any language with space-separated words.
"""

import re
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from operator import eq

from lauter.llm.batches import WHITESPACE

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦", "▪"))
ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
PLACEHOLDER = re.compile(rb"[Ll]orem ipsum dolor")

# In UTF-8, these bytes continue a multi-byte character and never start one.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Text:
    """UTF-8 text split into words on ASCII whitespace. Metrics are computed lazily and cached."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.lines = [line for line in data.split(b"\n") if line.strip()]
        self.n_words = len(self.words)

    def count(self, characters: bytes) -> int:
        """Count the total occurrences of the given ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """The number of code points in words."""
        return len(self.data) - self.count(WHITESPACE + _UTF8_CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters typical of markup rather than prose."""
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated 5-grams, including their first occurrences."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        n_covered = covered_end = 0
        if len(counts) < len(ngrams):
            for start, ngram in enumerate(ngrams):
                if counts[ngram] > 1:
                    n_covered += start + REPEAT_WINDOW - max(start, covered_end)
                    covered_end = start + REPEAT_WINDOW
        return n_covered


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true when a text should be rejected."""

    name: str
    rejects: Callable[[Text], bool]


def _exceeds_line_fraction(
    text: Text, fraction: float, predicate: Callable[[bytes], bool]
) -> bool:
    """Return whether more than ``fraction`` of the lines, and at least three, satisfy ``predicate``."""
    return sum(map(predicate, text.lines)) > max(2, fraction * len(text.lines))


RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    Rule("repeated_lines", lambda text: text.n_dup_lines > 0.5 * len(text.lines)),
    Rule(
        "stuttering",
        lambda text: sum(map(eq, text.words, text.words[1:])) > 0.3 * text.n_words,
    ),
    Rule("symbols", lambda text: text.n_symbols > max(3, 0.1 * text.n_words)),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule(
        "capitals",
        lambda text: text.count(string.ascii_uppercase.encode())
        > 0.5 * text.word_chars,
    ),
    Rule(
        "digits",
        lambda text: text.count(string.digits.encode()) > 0.6 * text.word_chars,
    ),
    Rule(
        "bullets",
        lambda text: _exceeds_line_fraction(
            text, 0.9, lambda line: line.lstrip().startswith(BULLETS)
        ),
    ),
    Rule(
        "teasers",
        lambda text: _exceeds_line_fraction(
            text, 0.3, lambda line: line.rstrip().endswith(ELLIPSES)
        ),
    ),
    Rule(
        "broken_encoding",
        lambda text: text.data.count("�".encode()) > 0.02 * text.word_chars,
    ),
    Rule("placeholder", lambda text: PLACEHOLDER.search(text.data) is not None),
)
