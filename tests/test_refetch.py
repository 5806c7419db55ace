"""Test the requests sent and the records written when refetching overlapping pages."""

import json

from lauter.plans.refetch import PageRefetcher
from tests.feeds import Recording, make_brewery
from tests.helpers import make_input_df, rows


def test_refetches_only_overlapping_pages_and_recovers_skipped_raw_record(
    spark, tmp_path
):
    breweries = [make_brewery(f"b{n}") for n in range(120)]
    breweries_with_overlap = [*breweries[:50], breweries[49], *breweries[51:]]
    responses_df = make_input_df(
        spark, "api_pages", Recording().load(1, 1, breweries_with_overlap).pages
    )
    refetch_source = (
        Recording().load(1, 1, breweries, failures={1: 2, 2: 1}).source(spark)
    )
    refetcher = PageRefetcher(spark, refetch_source, str(tmp_path))
    report_df = refetcher.run(responses_df).select(
        "page", "overlapping_ids", "refetched", "recovered_ids"
    )
    assert rows(report_df) == [(1, 1, False, None), (2, 1, True, 1)]
    assert refetch_source.requested == [(1, 1, 1), (1, 2, 1), (1, 1, 2), (1, 2, 2)]
    assert [
        json.loads(payload)
        for (payload,) in rows(refetcher.recovered.read(), "payload")
    ] == [breweries[50]]
