"""Helpers for vectorised text processing: size-bounded batches, dictionary-encoded words and per-word caching."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Maximum bytes of text per slice, which bounds task memory. A larger text gets its own slice.
SLICE_BYTES = 2 << 20

# Functions that cache nothing between slices run just as fast on smaller slices.
SMALL_SLICE_BYTES = 512 << 10

# A task's word cache stops growing at this size. Frequent words appear early, so they are cached first.
MEMO_BYTES = 6 << 20

WHITESPACE = b" \t\n\v\f\r"

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_texts(text: Column, function: ArrayFunction, result_type: str) -> Column:
    """Apply an Arrow array function to a text column. Nulls are passed to it as empty strings."""
    return map_texts_with_setup(text, lambda: function, result_type, SMALL_SLICE_BYTES)


def map_texts_with_setup(
    text: Column,
    setup: Callable[[], ArrayFunction],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_texts``, for a function that is expensive to build: each task calls ``setup`` once to create it."""

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for texts in batches:
            function = function or setup()
            for chunk in slice_by_size(
                texts, pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield function(chunk)
                pa.default_memory_pool().release_unused()
        del function
        release_freed_memory()

    return map_batches(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def release_freed_memory() -> None:
    """Return freed memory to the OS. Worker processes outlive their tasks, and glibc would otherwise retain it."""
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_by_size(
    values: pa.Array, sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized value gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(values):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + limit, side="right") - 1,
        )
        yield values[start:stop]
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[bounds])


def as_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return as_list(texts.cast(pa.large_binary()))


def as_list(texts: pa.Array) -> list:
    """Like ``to_pylist``, but many times faster on short strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def cut(
        cls,
        texts: pa.Array,
        find_splits: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> "Words":
        """Split texts losslessly before each byte flagged by ``find_splits``, which receives their ``utf8_buffers``."""
        data, text_bounds = utf8_buffers(texts)
        split_mask = np.append(find_splits(data, text_bounds), True)
        split_mask[text_bounds] = True
        offsets = np.flatnonzero(split_mask)
        tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_bounds),
        )

    def concatenate(self, lists: pa.Array) -> pa.Array:
        """Given one list per distinct word, concatenate them in word order into one list per text."""
        per_word = lists.take(self.codes)
        return as_list_array(per_word.values, per_word.offsets.to_numpy()[self.bounds])


def memoized(function: ArrayFunction) -> ArrayFunction:
    """Cache the results of a function over distinct words until the cache reaches ``MEMO_BYTES``, without eviction."""
    cached_words = pa.array([], pa.large_string())
    cached_results = function(cached_words)

    def look_up(words: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_results
        words = words.cast(cached_words.type)
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(cache_misses))
        results = pa.concat_arrays([cached_results, function(cache_misses)])
        if cached_words.nbytes + cached_results.nbytes < MEMO_BYTES:
            cached_words, cached_results = (
                pa.concat_arrays([cached_words, cache_misses]),
                results,
            )
        return results.take(indices)

    return look_up
