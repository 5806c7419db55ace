"""Monitors for in-progress loads: completeness, failure rates and out-of-bounds coordinates.

Pages are tracked in bitmaps, one integer per block of pages. This makes duplicate pages a no-op, allows
partial aggregation before the shuffle, and spreads a large load over many small keys to avoid skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    when,
    window,
)

from lauter.functions.columns import bit_mask
from lauter.functions.responses import required_page_count, record_count, parse_total
from lauter.model import COORDINATES, LOAD_KEYS
from lauter.operators.clean import drop_missing_ids
from lauter.operators.joins import union_all
from lauter.reports.geography import filter_outside_country
from lauter.streaming.job import UpsertingJob

_PAGES_PER_BLOCK = 60
_SLIDE_DURATION = "15 minutes"


def _with_page_bits(responses_df: DataFrame) -> DataFrame:
    """Add each page's bitmap ``block`` index and its ``bit`` mask within that block."""
    page_index = col("page").cast("bigint") - 1
    return responses_df.withColumns(
        {
            "block": floor(page_index / _PAGES_PER_BLOCK),
            "bit": bit_mask(pmod(page_index, lit(_PAGES_PER_BLOCK))),
        }
    )


class CompletenessMonitor(UpsertingJob):
    """Tracks which loads have all their pages. Totals and page responses may arrive in either order."""

    inputs = ["api_totals", "api_pages"]
    keys = [*LOAD_KEYS, "block"]

    def changes(self, totals_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        pages_expected = when(
            col("by_country").isNull(), required_page_count(parse_total())
        )
        expected_df = totals_df.select(
            *LOAD_KEYS, lit(0).alias("block"), pages_expected.alias("pages_expected")
        )
        valid_bit = when(record_count().isNotNull(), col("bit"))
        received_df = _with_page_bits(responses_df).select(
            *LOAD_KEYS, "block", valid_bit.alias("bits")
        )
        return self._merge_blocks(expected_df, received_df)

    def read(self) -> DataFrame:
        block = col("block")
        bits = col("bits")
        pages_expected = col("pages_expected")
        stored_df = super().read()
        # The first missing page is in block 0 or a block that follows a stored one, and that block may have no row.
        empty_blocks_df = stored_df.select(
            *LOAD_KEYS, explode(array(lit(0), block + 1)).alias("block")
        )
        first_unset_bit = bit_count(bits.bitwiseXOR(bits + 1))
        missing_page = when(
            (block >= 0) & (first_unset_bit <= _PAGES_PER_BLOCK),
            block * _PAGES_PER_BLOCK + first_unset_bit,
        )
        by_load = self._merge_blocks(stored_df, empty_blocks_df).groupBy(LOAD_KEYS)
        return by_load.agg(
            F.max(pages_expected).alias("pages_expected"),
            F.sum(bit_count(bits)).alias("pages_good"),
            when(
                F.min(missing_page) <= F.max(pages_expected),
                F.min(missing_page).cast("int"),
            ).alias("first_missing"),
            coalesce(F.min(missing_page) > F.max(pages_expected), lit(False)).alias(
                "complete"
            ),
        )

    def _merge_blocks(self, *dfs: DataFrame) -> DataFrame:
        by_block = union_all(*dfs).groupBy(self.keys)
        return by_block.agg(
            F.max("pages_expected").alias("pages_expected"),
            coalesce(bit_or("bits"), lit(0)).alias("bits"),
        )


class FailureRateMonitor(UpsertingJob):
    """Counts responses and failures in one-hour windows sliding every 15 minutes, and flags failure rates over 10%.

    The state holds bitmaps of received and failed pages per 15-minute interval. Setting ``max_delay``
    (e.g. '3 days') adds a watermark that evicts older state, at the cost of dropping responses delayed beyond it.
    """

    inputs = ["api_pages"]
    keys = ["quarter", *LOAD_KEYS, "attempt", "block"]

    def __init__(self, spark: SparkSession, path: str, max_delay: str | None = None):
        super().__init__(spark, path)
        self._max_delay = max_delay

    def changes(self, responses_df: DataFrame) -> DataFrame:
        if self._max_delay:
            ltz_df = responses_df.withColumn(
                "fetched_at", col("fetched_at").cast("timestamp_ltz")
            )
            responses_df = ltz_df.withWatermark("fetched_at", self._max_delay)
        failed_bit = when(record_count().isNull(), col("bit"))
        return (
            _with_page_bits(responses_df)
            .groupBy(
                window("fetched_at", _SLIDE_DURATION).alias("quarter"), *self.keys[1:]
            )
            .agg(
                bit_or("bit").alias("answered"),
                coalesce(bit_or(failed_bit), lit(0)).alias("failed"),
            )
            .withColumn("quarter", col("quarter.start").cast("timestamp_ntz"))
        )

    def read(self) -> DataFrame:
        intervals_df = super().read()
        return (
            intervals_df.groupBy(window("quarter", "1 hour", _SLIDE_DURATION))
            .agg(
                F.sum(bit_count("answered")).alias("responses"),
                F.sum(bit_count("failed")).alias("failures"),
            )
            .select(col("window.start").alias("window_start"), "responses", "failures")
            .withColumn("alert", col("failures") * 10 > col("responses"))
        )


class CoordinateMonitor(UpsertingJob):
    """Keeps one alert per id and position outside its country's ``bounds``, deduplicated across loads."""

    inputs = ["brewery_loads"]
    keys = ["id", "country", *COORDINATES]

    def __init__(self, spark: SparkSession, path: str, bounds: DataFrame):
        super().__init__(spark, path)
        self._bounds = bounds

    def changes(self, deliveries_df: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
        return (
            filter_outside_country(drop_missing_ids(deliveries_df), self._bounds)
            .withColumns({name: col(name) + 0.0 for name in COORDINATES})
            .groupBy(self.keys)
            .agg(
                F.min("load_date").alias("first_load"),
                F.max("load_date").alias("last_load"),
            )
        )
