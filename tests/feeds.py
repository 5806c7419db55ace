"""Synthetic feed recordings and a spy source that tracks requests."""

import json
from collections import Counter

from lauter.sources.feeds import RecordedSource
from tests.helpers import day, make_input_df, make_timestamp, rows, write_tables


def make_brewery(record_id, **overrides):
    location = {
        "country": "Aland",
        "state": " North",
        "city": "007",
        "latitude": "10.5",
        "longitude": "20.5",
    }
    return {
        "id": record_id,
        "name": "Hop Inn",
        "brewery_type": "micro",
        **location,
        **overrides,
    }


class Recording:
    """Builder for ``api_totals`` and ``api_pages`` rows, one load at a time."""

    def __init__(self):
        self.totals, self.pages = [], []

    def load(self, feed_id, load_day, records, failures=None, total=None):
        """Add a load, with accurate counts unless ``total`` is given. ``failures`` maps a page to its failure count."""
        base_row = {
            "feed_id": feed_id,
            "load_date": day(load_day),
            "fetched_at": make_timestamp(load_day),
            "status": 200,
        }
        counts = {
            None: total or len(records),
            **Counter(record["country"].strip() for record in records),
        }
        for country, count in counts.items():
            self.totals.append(
                base_row | {"by_country": country, "body": json.dumps({"total": count})}
            )
        for page in range(1, len(records) // 50 + 2):
            failed_attempts = (failures or {}).get(page, 0)
            body = json.dumps(records[(page - 1) * 50 : page * 50])
            self.pages += [
                base_row | {"page": page, "attempt": n + 1, "status": 429}
                for n in range(failed_attempts)
            ]
            self.pages.append(
                base_row | {"page": page, "attempt": failed_attempts + 1, "body": body}
            )
        return self

    def source(self, spark):
        totals_df = make_input_df(spark, "api_totals", self.totals)
        pages_df = make_input_df(spark, "api_pages", self.pages)
        return SpySource(RecordedSource(totals_df, pages_df))

    def write(self, folder):
        return write_tables(folder, api_totals=self.totals, api_pages=self.pages)


class SpySource:
    """Source wrapper that records page requests in ``requested``, and records waits in ``pauses`` without sleeping."""

    def __init__(self, source):
        self._source = source
        self.requested, self.pauses = [], []

    def __getattr__(self, name):
        return getattr(self._source, name)

    def pages(self, requests_df):
        self.requested += rows(requests_df, "feed_id", "page", "attempt")
        return self._source.pages(requests_df)

    def wait(self, seconds):
        self.pauses.append(seconds)
