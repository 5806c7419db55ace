"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Texts are read once, and all later stages operate on 64-bit fingerprints. Fingerprints are deduplicated before the
pair search, so each is processed once regardless of how many documents share it.
"""

from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
)
from xxhash import xxh64_intdigest

from lauter.functions.columns import quoted_col
from lauter.llm.batches import as_bytes, map_texts
from lauter.llm.tables import to_keyed_structs, document_key
from lauter.operators.components import connected_components
from lauter.operators.joins import join_null_safe, union_all
from lauter.sources.files import materialize

BITS = 64
HASH_SEED = 42

# Number of blocks per join key. At distance 2 this gives a 38-bit key, so chance collisions are rare.
BLOCKS_PER_KEY = 3


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Text that is null or has no
    words gets fingerprint 0 and is matched like any other. Long texts are not truncated, and duplicate rows are
    preserved. Null ids are skipped when labelling groups, so ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input produces an empty result.
    """
    members = _assign_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).select("doc.id", "fingerprint", "group")
    component_ids = members.groupBy("group").agg(F.min("id").alias("component_id"))
    return join_null_safe(members, component_ids, ["group"]).select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicate_groups`` group, choosing the smallest id (nulls first)."""
    members = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    representatives = members.groupBy("group").agg(F.min("doc").alias("doc"))
    return (
        to_keyed_structs(docs, id_col, text_col)
        .join(representatives, "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and ``group``, the group's representative fingerprint."""
    simhash = fingerprint(quoted_col(text_col), shingle_words)
    fingerprints = materialize(
        docs.select(
            document_key(id_col, text_col).alias("doc"), simhash.alias("fingerprint")
        )
    )
    components = connected_components(
        find_hamming_pairs(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = join_null_safe(fingerprints, components, ["fingerprint"], "left")
    return members.select(
        "doc", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Text shorter than a shingle is treated as one shingle.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)

    return map_texts(
        text,
        lambda texts: pa.array(map(compute_simhash, as_bytes(texts)), pa.int64()),
        "bigint",
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 128
) -> DataFrame:
    """Find all pairs ``a < b`` of ``fingerprint`` values within Hamming distance ``max_distance``.

    The differing bits fall in at most ``max_distance`` blocks, so a matching pair agrees on all other blocks and
    shares the bucket keyed by them. A bucket with more than ``bucket_size`` values is not self-joined. Instead, its
    remaining bits are split into blocks again, which preserves all pairs by the same argument. Because the values are
    distinct, buckets are guaranteed to be small once few bits remain.
    """
    if not 0 <= max_distance <= BITS - BLOCKS_PER_KEY:
        raise ValueError(f"max_distance must lie between 0 and {BITS - BLOCKS_PER_KEY}")
    bucket_keys = ["mask", "key"]
    within_limit = col("count") <= min(max(bucket_size, 2**max_distance), 2**62)
    initial_masks = _bigint_array(_extend_masks(0, max_distance, BLOCKS_PER_KEY))
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", explode(initial_masks))
    )
    small_buckets = []
    while True:
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        sizes = entries.groupBy(bucket_keys).count().where(col("count") > 1)
        entries = materialize(join_null_safe(entries, sizes, bucket_keys))
        small_buckets.append(entries.where(within_limit))
        oversized = entries.where(~within_limit)
        masks = oversized.agg(collect_set("mask")).first()[
            0
        ]  # Mask count is bounded by max_distance, not data size.
        if not masks:
            break
        extended_masks = map_from_arrays(
            _bigint_array(masks),
            array([_bigint_array(_extend_masks(m, max_distance, 1)) for m in masks]),
        )
        entries = oversized.select(
            "fingerprint", explode(extended_masks[col("mask")]).alias("mask")
        ).distinct()

    candidates = union_all(*small_buckets)
    left, right = (
        candidates.select(*bucket_keys, col("fingerprint").alias(side)) for side in "ab"
    )
    is_match = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )
    return left.join(right, bucket_keys).where(is_match).select("a", "b").distinct()


def _extend_masks(mask: int, max_distance: int, added_blocks: int) -> list[int]:
    """Return extensions of ``mask`` such that any near-duplicate pair matching on it also matches on at least one."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    unmasked_bits = [bit_value for bit_value in bit_values if not mask & bit_value]
    n_blocks = max_distance + added_blocks
    blocks = [sum(unmasked_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [mask + sum(selected) for selected in combinations(blocks, added_blocks)]


def _bigint_array(values: Iterable[int]) -> Column:
    return array([lit(value).cast("bigint") for value in values])
