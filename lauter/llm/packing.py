"""Bin-pack document pieces into as few training sequences as possible, without truncation (Ding et al., 2024).

Pieces are hash partitioned into shards of a fixed target size, and each shard is packed independently. A shard is a
representative sample of all lengths, so packing it separately wastes about one sequence, and no source or length can
cause skew. Only lengths are sent to the packer.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lauter.functions.columns import quoted_col
from lauter.llm.batches import sizes_to_offsets, segment_ids
from lauter.llm.bins import best_fit_decreasing, consolidate_bins
from lauter.sources.files import materialize

PIECES_PER_SHARD = 25_000


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    length_col: str = "length",
    pieces_per_share: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Each shard is packed by best-fit decreasing, then refined by moves and swaps between its underfull sequences.
    Duplicate rows are packed separately, and pieces of equal length are placed in input order. A row whose length is
    null, non-positive or over ``capacity`` gets nulls. Existing ``sequence_id`` and ``offset`` columns are replaced,
    other columns pass through, and empty input gives an empty result.
    """
    length = quoted_col(length_col).cast("bigint")
    indexed_df = materialize(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            length.alias("length"),
            struct("*").alias("row"),
        )
    )
    items = indexed_df.select("item", "length").where(
        col("length").between(1, capacity)
    )
    n_shards = items.count() // pieces_per_share + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("item")
        lengths = shard["length"].to_pylist()
        bins = consolidate_bins(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        packed = shard.take(np.concatenate(bins))
        bin_offsets = sizes_to_offsets([len(bin_items) for bin_items in bins])
        bin_starts = bin_offsets[segment_ids(bin_offsets)]
        token_offsets = sizes_to_offsets(packed["length"].to_numpy())[:-1]
        item_ids = packed["item"]
        return pa.table(
            {
                "item": item_ids,
                "sequence_id": item_ids.take(bin_starts),
                "offset": token_offsets - token_offsets[bin_starts],
            }
        )

    # Shards are small but CPU-heavy, so set the partition count explicitly to stop Spark from coalescing them.
    n_partitions = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded_df = items.withColumn(
        "share", pmod(xxhash64("item"), lit(n_shards))
    ).repartition(n_partitions, "share")
    assignments = sharded_df.groupBy("share").applyInArrow(
        pack_shard, "item bigint, sequence_id bigint, offset bigint"
    )
    added_cols = ["sequence_id", "offset"]
    passthrough_cols = [
        col("row")[name].alias(name) for name in pieces.drop(*added_cols).columns
    ]
    return indexed_df.join(assignments, "item", "left").select(
        *passthrough_cols, *added_cols
    )


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Concatenate packed ``tokenize_to_pieces`` output into one row per sequence.

    Each row has the sequence's ``ids`` as bytes and the start ``offsets`` of its pieces.
    """
    parts = sort_array(collect_list(struct("offset", quoted_col(ids_col).alias("ids"))))
    sequences = (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
