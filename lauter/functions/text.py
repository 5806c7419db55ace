"""Text cleaning and normalisation. These functions never raise on invalid input, regardless of ANSI mode."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from lauter.functions.columns import ColumnOrName, to_column

_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# A raw document's object key is this prefix plus its id, or the placeholder if the id is null.
OBJECT_PREFIX = "Bronze/"
NULL_ID_PLACEHOLDER = "None"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces (but not tabs or non-breaking spaces) and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def to_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double; anything else, such as 'NaN' or '1.5d', becomes null."""
    text = to_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def object_key(record_id: ColumnOrName) -> Column:
    """Build the raw store's object key for a record id."""
    return concat(lit(OBJECT_PREFIX), coalesce(record_id, lit(NULL_ID_PLACEHOLDER)))


def normalise_phone(phone: ColumnOrName) -> Column:
    """Keep only a phone number's ASCII digits; null for placeholders with no non-zero digit."""
    return when(to_column(phone).rlike("[1-9]"), regexp_replace(phone, "[^0-9]", ""))


def normalise_url(url: ColumnOrName) -> Column:
    """Lowercase a URL and strip its scheme, 'www.' and trailing slashes; null if the result is empty."""
    stripped_url = regexp_replace(lower(url), r"^(?:https?://)?(?:www\.)?", "")
    return nullif(rtrim(stripped_url, lit("/")), lit(""))


def normalise_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase text and remove non-alphanumeric characters; null if the result is empty."""
    return nullif(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", ""), lit(""))


def normalise_unicode(text: ColumnOrName) -> Column:
    """Apply ``normalise_alphanumeric`` to the NFKD form, which also strips accents and expands ligatures.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct values.
    """

    @pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFKD", value), na_action="ignore"
        )

    return normalise_alphanumeric(decompose(text))
