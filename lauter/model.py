"""Column names shared by all layers."""

RECORD_FIELDS = [
    "id",
    "name",
    "brewery_type",
    "street",
    "city",
    "state",
    "postal_code",
    "country",
    "latitude",
    "longitude",
    "phone",
    "website_url",
]
PLACE_FIELDS = ["country", "state", "city"]
COORDINATES = ["latitude", "longitude"]

# Fields tracked in the change history.
TRACKED_FIELDS = ["name", "brewery_type", *PLACE_FIELDS, *COORDINATES]

# The gold tables aggregate brewery counts by these dimensions.
DIMENSIONS = [*PLACE_FIELDS, "brewery_type"]
COUNT_COL = "NumBreweries"

# A load is one feed on one day. It consists of pages, and a page may be requested several times.
LOAD_KEYS = ["feed_id", "load_date"]
PAGE_KEYS = [*LOAD_KEYS, "page"]
RESPONSE_KEYS = [*PAGE_KEYS, "attempt"]
