"""Fault injection for verifying restart recovery on real data and storage."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.plans.daily import DailyRun
from lauter.sources.feeds import FeedSource
from lauter.sources.tables import PathTable
from lauter.sources.versions import PublishedTable


class InjectedFailureError(Exception):
    """Raised to simulate a failure."""


@dataclass(frozen=True)
class _FailingTable(PublishedTable):
    """A table that fails after writing about half of its partitions."""

    def replace(self, df: DataFrame) -> None:
        with self.folder.publish() as version:
            partial_df = df.where(F.hash(*self.partition_by) >= 0)
            PathTable(self.spark, version.path, self.partition_by, self.format).replace(
                partial_df
            )
            raise InjectedFailureError(self.path)


def simulate_silver_failure(
    spark: SparkSession, source: FeedSource, output: str
) -> None:
    """Start the daily run into ``output`` and abort it with bronze finished and silver partially written."""
    run = DailyRun(spark, source, output)
    run.silver = _FailingTable(spark, run.silver.path, run.silver.partition_by)
    with suppress(InjectedFailureError):
        run.run()
