"""Token ids from a file of the ``tokenizers`` library, and their division into pieces that fit a training sequence."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lauter.functions.columns import quoted_col
from lauter.llm.batches import (
    ArrayFunction,
    Words,
    as_bytes,
    as_list,
    as_list_array,
    sizes_to_offsets,
    map_texts_with_setup,
    memoized,
    utf8_buffers,
)

# Token ids are stored as little-endian unsigned 32-bit numbers, which a training loop can map into memory.
ID_TYPE = np.dtype("<u4")

# The library holds about a kilobyte for every word of a call, and is fastest while they fit the processor's cache.
_WORDS_PER_CALL = 512

# Latin letters after at most one space: the byte-level pattern never divides such a word.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's token ids followed by ``end_id``, in pieces of at most ``max_tokens``.

    A row has the document's id, the ``piece`` number from 0, the ``start`` of the piece among the document's ids,
    its ``length`` and its ``ids`` as bytes. Only a longer document is cut, and all its pieces but the first are full.
    The strings of special tokens are ordinary text. A null or empty text gives one piece that holds ``end_id``. Every
    row gets its own pieces, whether its id is null or repeated. Other columns are ignored, and an empty table gives
    an empty result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    by_words = _is_plain_byte_level(json.loads(definition))
    piece_type = pa.struct(
        {
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def pieces(tokens: pa.ListScalar) -> list[tuple]:
        ids = np.append(tokens.values.to_numpy(), end_id).astype(ID_TYPE)
        stops = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
        spans = enumerate(zip([0, *stops], stops))
        return [
            (number, start, stop - start, ids[start:stop].tobytes())
            for number, (start, stop) in spans
        ]

    def prepare() -> ArrayFunction:
        encode = _build_encoder(definition, by_words)
        return lambda texts: pa.array(map(pieces, encode(texts)), pa.list_(piece_type))

    cut = map_texts_with_setup(
        quoted_col(text_col),
        prepare,
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
    )
    return docs.select(quoted_col(id_col), inline_outer(cut))


def _build_encoder(definition: str, by_words: bool) -> ArrayFunction:
    """A function from texts to lists of ids. With ``by_words``, it tokenizes each distinct word only once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(tokenizer.encode_batch_fast([text], **options)[0].ids, np.int32)

    if not by_words:
        return lambda texts: pa.array(map(encode, as_list(texts)), pa.list_(pa.int32()))

    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(number))
            for number in range(tokenizer.get_vocab_size())
        ]
    )
    byte_characters = _byte_level_alphabet()
    merge = tokenizer.model.tokenize

    def encode_plain(words: pa.Array) -> np.ndarray:
        """Words that need no splitting go straight to the model, which takes half the time."""
        spelt = (
            b"\0".join(as_bytes(words))
            .decode("latin-1")
            .translate(byte_characters)
            .split(byte_characters[0])
        )
        return np.array([token.id for word in spelt for token in merge(word)], np.int32)

    @memoized
    def encode_words(words: pa.Array) -> pa.Array:
        """Many words go into one call, and their ids are told apart again by the number of bytes that they spell."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_first = np.argsort(~is_plain, kind="stable")
        n_plain = is_plain.sum()
        words, starts = words.take(plain_first), range(
            n_plain, len(words), _WORDS_PER_CALL
        )
        others = [encode(as_list(words[at : at + _WORDS_PER_CALL])) for at in starts]
        ids = np.concatenate([encode_plain(words[:n_plain]), *others])
        return as_list_array(
            ids,
            np.searchsorted(sizes_to_offsets(token_bytes[ids]), utf8_buffers(words)[1]),
        ).take(np.argsort(plain_first))

    def encode_by_words(texts: pa.Array) -> pa.Array:
        words = Words.cut(texts, _guaranteed_token_starts)
        return words.concatenate(encode_words(words.distinct))

    return encode_by_words


def _byte_level_alphabet() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else a spare one."""
    alphabet = set(ByteLevel.alphabet())
    spare = iter(sorted(character for character in alphabet if ord(character) > 0xFF))
    return "".join(
        character if character in alphabet else next(spare)
        for character in map(chr, range(256))
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether a tokenizer splits unchanged text by the usual byte-level pattern, into tokens that spell every byte."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    changes = [
        definition["normalizer"],
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    return (
        (splitter.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not any([splitter["add_prefix_space"], *changes])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )


def _guaranteed_token_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bytes at which the byte-level pattern starts a new match, whatever surrounds them.

    These are a space next to visible ASCII, any other ASCII after the last letter of a word, and what follows a
    lone line feed between visible ASCII.
    """
    visible = (data > 0x20) & (data < 0x7F)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    visible_next = np.roll(visible, -1)
    visible_next[bounds[bounds > 0] - 1] = False
    word_start = (data == ord(" ")) & (np.roll(visible, 1) | visible_next)
    word_end = np.roll(letter, 1) & ~letter & (data < 0x80)
    line_start = np.roll(visible, 2) & np.roll(data == ord("\n"), 1) & visible
    return word_start | word_end | line_start
