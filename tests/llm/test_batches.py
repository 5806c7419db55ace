"""Tests for the vectorised text batch helpers and the CLI."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from lauter.llm import batches
from lauter.llm.__main__ import main
from lauter.llm.batches import (
    SLICE_BYTES,
    Words,
    as_list_array,
    memoized,
    slice_by_size,
)
from tests.helpers import rows
from tests.llm.corpus import documents, split_words


@given(st.lists(st.text("aé \n\x0b "), min_size=2))
def test_word_splitting_handles_sliced_arrays(texts):
    def decode_words(words):
        return as_list_array(words.distinct.take(words.codes), words.bounds).to_pylist()

    sliced = pa.array(texts)[1:]
    assert decode_words(Words.split(sliced)) == [
        split_words(text) for text in texts[1:]
    ]
    assert [
        "".join(parts)
        for parts in decode_words(Words.cut(sliced, lambda data, _: data == ord(" ")))
    ] == texts[1:]


def test_only_single_value_slices_exceed_size_limit():
    sizes = np.array([1, SLICE_BYTES - 1, 1, 3 * SLICE_BYTES, 0, 5])
    assert [part.to_pylist() for part in slice_by_size(pa.array(range(6)), sizes)] == [
        [0, 1],
        [2],
        [3],
        [4, 5],
    ]


def test_full_cache_keeps_entries_and_recomputes_misses(monkeypatch):
    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache_misses = []
    monkeypatch.setattr(batches, "MEMO_BYTES", 20)
    cached_lengths = memoized(compute_lengths)
    for words in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"]):
        assert cached_lengths(pa.array(words)).to_pylist() == [
            len(word) for word in words
        ]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_cli_writes_query_result(spark, tmp_path):
    documents(spark, ["two words"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["word_piece_counts", str(tmp_path), f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(0, 2, 2, 0)]
