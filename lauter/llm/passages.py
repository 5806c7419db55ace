"""Split texts into passages and extract a feature vector for each passage."""

import string
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.batches import (
    Words,
    as_bytes,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
    utf8_buffers,
)

# Character classes whose relative frequencies are features. One extra class covers all other bytes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "#*$%&|<>",
    "+/=@[\\]^_`{}~",
)
WORD_BUCKETS = 256

# Shape features come first: character class frequencies, passage length, word length and three repetition rates.
NUM_SHAPE_FEATURES = len(CHARACTER_CLASSES) + 1 + 5
NUM_FEATURES = NUM_SHAPE_FEATURES + WORD_BUCKETS

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text's passages.

    Each text is split evenly into passages of at most ``passage_words`` words. A blank text has one empty passage.
    """
    words = Words.split(texts)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(1, -(-n_words // passage_words))
    bag_offsets = sizes_to_offsets(n_passages)
    text_ids = segment_ids(bag_offsets)
    starts = (
        words.bounds[text_ids]
        + (np.arange(bag_offsets[-1]) - bag_offsets[text_ids])
        * n_words[text_ids]
        // n_passages[text_ids]
    )
    passage_offsets = np.append(starts, len(words.codes))

    lengths = np.diff(passage_offsets)
    inverse_lengths = 1 / np.maximum(lengths, 1)[:, None]
    class_counts = _character_counts(words, passage_offsets)
    n_characters = class_counts.sum(axis=1, keepdims=True)
    features = [
        np.sqrt(class_counts / np.maximum(n_characters, 1)),
        np.log1p(lengths)[:, None],
        np.log1p(n_characters * inverse_lengths),
        _repetition_counts(words, passage_offsets) * inverse_lengths,
        np.sqrt(_bucket_counts(words, passage_offsets) * inverse_lengths),
    ]
    return np.hstack(features, dtype=np.float32), bag_offsets


def _histograms(values: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Count the occurrences of each integer below ``n_bins`` in each segment of ``values``."""
    return np.bincount(
        segment_ids(offsets) * n_bins + values, minlength=(len(offsets) - 1) * n_bins
    ).reshape(-1, n_bins)


def _character_counts(words: Words, passage_offsets: np.ndarray) -> np.ndarray:
    byte_to_class = np.full(256, len(CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = utf8_buffers(words.distinct)
    counts_per_word = _histograms(
        byte_to_class[data], offsets, len(CHARACTER_CLASSES) + 1
    )
    return np.column_stack(
        [
            segment_sums(counts[words.codes], passage_offsets)
            for counts in np.ascontiguousarray(counts_per_word.T)
        ]
    )


def _repetition_counts(words: Words, passage_offsets: np.ndarray) -> np.ndarray:
    """Count consecutive duplicate words, words seen earlier in the passage, and trigrams seen earlier in the text."""
    codes = words.codes.astype(np.uint64) + np.uint64(1)
    text_ids = segment_ids(words.bounds)
    positions = np.arange(len(codes)) - words.bounds[text_ids]
    lag1_codes, lag2_codes = (
        np.roll(codes, lag) * (positions >= lag) for lag in (1, 2)
    )
    word_hashes = (
        segment_ids(passage_offsets).astype(np.uint64) * _HASH_MULTIPLIER + codes
    )
    trigram_hashes = (
        (text_ids.astype(np.uint64) * _HASH_MULTIPLIER + lag2_codes) * _HASH_MULTIPLIER
        + lag1_codes
    ) * _HASH_MULTIPLIER + codes
    repeat_masks = [
        codes == lag1_codes,
        pd.Index(word_hashes).duplicated(),
        pd.Index(trigram_hashes).duplicated(),
    ]
    return np.column_stack(
        [segment_sums(mask, passage_offsets) for mask in repeat_masks]
    )


def _bucket_counts(words: Words, passage_offsets: np.ndarray) -> np.ndarray:
    """Return a hashed bag of words for each passage, ignoring case and leading or trailing punctuation."""
    normalized = pc.ascii_trim(pc.utf8_lower(words.distinct), string.punctuation)
    buckets = np.fromiter(map(crc32, as_bytes(normalized)), np.int64) % WORD_BUCKETS
    return _histograms(buckets[words.codes], passage_offsets, WORD_BUCKETS)
