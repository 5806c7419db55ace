"""Count reconciliation against source totals, and quality gates that fail a run when a load is incomplete."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    lit,
    when,
)

from lauter.sources.files import new_work_folder
from lauter.sources.tables import PathTable

# Maximum number of violations in the exception message. The exception and its table still expose all of them.
MAX_REPORTED_MESSAGES = 20


class QualityGateError(ValueError):
    """Raised when a quality gate detects an incomplete load.

    Attributes:
        offenders: One (``gate``, ``message``) row per failed page or mismatched count.
        path: Path of the table that stores those rows.
    """

    def __init__(self, table: PathTable):
        self.offenders = table.read()
        self.path = table.path
        summary = "; ".join(
            row["message"] for row in self._in_order().take(MAX_REPORTED_MESSAGES)
        )
        super().__init__(
            f"The gates found {self.offenders.count()} faults, all named in {self.path}: {summary}"
        )

    def messages(self) -> Iterator[str]:
        """Iterate over all violation messages, fetching one partition at a time."""
        return (row["message"] for row in self._in_order().toLocalIterator())

    def _in_order(self) -> DataFrame:
        return self.offenders.orderBy(desc("gate"), "message")


def reconcile_counts(
    counts: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare ``counts`` (keys, actual) with ``totals`` (keys, expected) and assign each key a ``status``.

    A full outer join keeps keys from both sides. Null keys are reported but never match.
    """
    actual = col("actual")
    expected = col("expected")
    status = (
        when(expected.isNull(), "unexpected")
        .when(actual.isNull(), "missing")
        .when(actual < expected, "short")
        .when(actual > expected, "excess")
        .otherwise("ok")
    )
    return counts.join(totals, list(keys), "full").select(
        *keys, actual, expected, status.alias("status")
    )


def filter_mismatches(report: DataFrame) -> DataFrame:
    """Return the rows of a ``reconcile_counts`` report whose counts do not match."""
    return report.where(col("status") != "ok")


def page_violations(failed_pages: DataFrame) -> DataFrame:
    """Return a (``gate``, ``message``) row for each page in ``failed_pages``."""
    page_cols = ["feed_id", col("load_date").cast("string"), "page"]
    message = format_string("feed %d on %s: page %d still fails", *page_cols)
    return failed_pages.select(lit("page").alias("gate"), message.alias("message"))


def count_mismatch_violations(report: DataFrame) -> DataFrame:
    """Return a (``gate``, ``message``) row for each mismatch in a ``reconcile_counts`` report."""
    keys = report.columns[: report.columns.index("actual")]
    key_label = concat_ws(
        ", ", *[concat(lit(f"{key} "), col(key).cast("string")) for key in keys]
    )
    actual = coalesce("actual", lit(0))
    expected = coalesce(col("expected").cast("string"), lit("no total"))
    message = format_string(
        "%s: %s (%d against %s)", key_label, "status", actual, expected
    )
    return filter_mismatches(report).select(
        lit("count").alias("gate"), message.alias("message")
    )


def raise_on_violations(violations: DataFrame, table: PathTable | None = None) -> None:
    """Write ``violations`` to ``table`` and raise ``QualityGateError`` if there are any.

    By default, a new table is created in the shared work directory.
    """
    table = table or PathTable(
        violations.sparkSession, new_work_folder(violations.sparkSession, "gate-errors")
    )
    table.replace(violations)
    if not table.read().isEmpty():
        raise QualityGateError(table)


def validate_pages(failed_pages: DataFrame) -> None:
    """Raise a ``QualityGateError`` listing every page in ``failed_pages``, if there are any."""
    raise_on_violations(page_violations(failed_pages))


def validate_counts(report: DataFrame) -> None:
    """Raise a ``QualityGateError`` listing every country with a mismatch in a ``reconcile_counts`` report, if any."""
    raise_on_violations(count_mismatch_violations(report))
