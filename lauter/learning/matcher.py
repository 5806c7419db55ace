"""Unsupervised record linkage: learn which field agreements identify two listings as the same brewery.

Implements the Fellegi-Sunter (1969) model with four latent classes of record pair, fitted by
expectation maximisation (EM) to the pair count of each agreement pattern. Pairs are never
materialised: exact counts are derived from group sizes, and the listings that satisfy a match
rule are found by grouping on the rule's fields.

An agreement pattern is a bit mask over ``MATCH_FIELDS``.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from lauter.functions.columns import all_of
from lauter.functions.geo import grid_index, is_valid_coordinate
from lauter.functions.text import normalise_alphanumeric, normalise_phone, normalise_url
from lauter.model import COORDINATES
from lauter.operators.clean import clean_records, current_listings
from lauter.operators.components import cluster_by_shared_keys
from lauter.operators.joins import join_null_safe
from lauter.sources.files import materialize

MATCH_FIELDS = ["name", "website", "phone", "street", "postal_area", "spot"]

# Initial EM agreement rates per latent class and field. Chains and neighbours get their own
# classes because they agree on several fields at once without being the same brewery.
_INITIAL_AGREEMENT_RATES = {
    "same": [0.6, 0.6, 0.6, 0.6, 0.9, 0.6],
    "chain": [0.9, 0.9, 1e-3, 1e-4, 0.02, 1e-4],
    "neighbours": [1e-5, 1e-5, 1e-5, 1e-3, 0.9, 0.01],
    "unrelated": [1e-6, 1e-6, 1e-6, 1e-5, 1e-3, 1e-6],
}

# True matches agree on each field often, but not always. These bounds keep the 'same' class from drifting.
_MATCH_AGREEMENT_BOUNDS = (0.25, 0.95)
_EM_STEPS = 200
_CELLS_PER_DEGREE = 400
_AGREEMENT_PATTERNS = range(2 ** len(MATCH_FIELDS))


@dataclass(frozen=True)
class MatchRule:
    """A set of match fields (``clues``) and the minimum match probability of listings that agree on all of them."""

    clues: tuple[str, ...]
    probability: float


def extract_match_fields(records: DataFrame) -> DataFrame:
    """Return each id with its ``MATCH_FIELDS`` normalised for comparison. Unknown values are null."""
    fields = [
        "name",
        "website_url",
        "phone",
        "street",
        "postal_code",
        "country",
        *COORDINATES,
    ]
    postal_prefix = normalise_alphanumeric(substring_index("postal_code", "-", 1))
    has_valid_location = is_valid_coordinate() & (
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    grid_cell = concat_ws(
        "/", *[grid_index(degrees, _CELLS_PER_DEGREE) for degrees in COORDINATES]
    )
    return clean_records(current_listings(records, fields)).select(
        "id",
        normalise_alphanumeric("name").alias("name"),
        normalise_url("website_url").alias("website"),
        normalise_phone("phone").alias("phone"),
        normalise_alphanumeric("street").alias("street"),
        concat(normalise_alphanumeric("country"), lit("/"), postal_prefix).alias(
            "postal_area"
        ),
        when(has_valid_location, grid_cell).alias("spot"),
    )


def _pattern_fields(pattern: int) -> tuple[str, ...]:
    return tuple(field for bit, field in enumerate(MATCH_FIELDS) if pattern >> bit & 1)


def _all_not_null(fields: tuple[str, ...]) -> Column:
    return all_of(col(field).isNotNull() for field in fields)


def count_agreement_patterns(listings: DataFrame) -> list[int]:
    """For each pattern, count the listing pairs that agree on exactly its fields."""
    group_size = col("count").cast("decimal(15, 0)")
    pattern_totals = (
        _group_sizes(listings)
        .groupBy("pattern")
        .agg(F.sum(group_size * (group_size - 1) / 2))
    )
    inclusive_counts = dict(pattern_totals.take(len(_AGREEMENT_PATTERNS))) | {
        0: math.comb(listings.count(), 2)
    }

    # Group totals include pairs that also agree on other fields; apply inclusion-exclusion to get exact counts.
    pair_counts = [
        int(inclusive_counts.get(pattern, 0)) for pattern in _AGREEMENT_PATTERNS
    ]
    for bit in range(len(MATCH_FIELDS)):
        for pattern in _AGREEMENT_PATTERNS:
            if not pattern >> bit & 1:
                pair_counts[pattern] -= pair_counts[pattern | 1 << bit]
    return pair_counts


def _group_sizes(listings: DataFrame) -> DataFrame:
    """For each non-empty ``pattern``, group listings by its fields and return each group's ``count``.

    A listing is exploded only into patterns whose first field value it shares with another listing. Most
    names, websites and phone numbers are unique, so this prunes most patterns for most listings.
    """
    hashed = listings.select(
        [
            when(col(field).isNotNull(), xxhash64(field)).alias(field)
            for field in MATCH_FIELDS
        ]
    )
    values = hashed.select(
        "*", posexplode(array(MATCH_FIELDS)).alias("first_clue", "value")
    ).dropna(subset="value")
    duplicate_values = (
        values.groupBy("value", "first_clue").count().where(col("count") > 1)
    )
    candidates = join_null_safe(
        values, duplicate_values, ["value", "first_clue"], "left_semi"
    )

    patterns_by_first_field = lit(
        [
            [p for p in _AGREEMENT_PATTERNS[1:] if _pattern_fields(p)[0] == field]
            for field in MATCH_FIELDS
        ]
    )
    exploded = candidates.withColumn(
        "pattern", explode(get(patterns_by_first_field, "first_clue"))
    )
    key_cols = [
        when(bit_get("pattern", lit(bit)) == 1, col(field)).otherwise(0)
        for bit, field in enumerate(MATCH_FIELDS)
    ]
    return (
        exploded.where(all_of(value.isNotNull() for value in key_cols))
        .groupBy("pattern", xxhash64(*key_cols))
        .count()
    )


def estimate_match_probabilities(pair_counts: list[int]) -> np.ndarray:
    """Fit the model to the output of ``count_agreement_patterns`` and return each pattern's match probability."""
    counts = np.array(pair_counts, dtype=float)
    agreements = np.array(
        [
            [pattern >> bit & 1 for bit in range(len(MATCH_FIELDS))]
            for pattern in _AGREEMENT_PATTERNS
        ],
        dtype=float,
    )
    initial_rates = np.array(list(_INITIAL_AGREEMENT_RATES.values()))
    num_listings = np.sqrt(2 * counts.sum())
    rates = initial_rates
    class_sizes = (
        np.array(
            [num_listings / 50, num_listings / 50, counts.sum() / 100, counts.sum()]
        )
        + 1
    )
    for _ in range(_EM_STEPS):
        joint = class_sizes * np.exp(
            agreements @ np.log(rates).T + (1 - agreements) @ np.log1p(-rates).T
        )
        posterior = joint / joint.sum(axis=1, keepdims=True)
        expected_counts = posterior * counts[:, None]
        # Smooth with one pseudocount per class at the initial rates to keep the estimates away from 0 and 1.
        class_sizes = expected_counts.sum(axis=0) + 1
        rates = (
            (expected_counts.T @ agreements + initial_rates) / class_sizes[:, None]
        ).clip(max=1 - 1e-9)
        rates[0] = rates[0].clip(*_MATCH_AGREEMENT_BOUNDS)
    return posterior[:, 0]


def learn_rules(listings: DataFrame, threshold: float = 0.9) -> list[MatchRule]:
    """Learn the minimal field sets whose match probability reaches ``threshold`` regardless of the other fields."""
    probabilities = estimate_match_probabilities(count_agreement_patterns(listings))
    lower_bounds = {
        p: min(
            probabilities[superset]
            for superset in _AGREEMENT_PATTERNS
            if superset & p == p
        )
        for p in _AGREEMENT_PATTERNS[1:]
    }
    candidates = [
        pattern
        for pattern, probability in lower_bounds.items()
        if probability >= threshold
    ]
    minimal_patterns = [
        p
        for p in candidates
        if not any(other != p and other & p == other for other in candidates)
    ]
    return [
        MatchRule(_pattern_fields(pattern), float(lower_bounds[pattern]))
        for pattern in minimal_patterns
    ]


def apply_rules(listings: DataFrame, rules: list[MatchRule]) -> DataFrame:
    """Return each id with its cluster and the ``evidence`` and ``match_probability`` of its best match."""

    def build_match_key(rule: MatchRule) -> Column:
        match_key = struct(
            lit(rule.probability),
            lit(",".join(rule.clues)),
            to_json(array(*rule.clues)),
        )
        return when(_all_not_null(rule.clues), match_key)

    key_array = array([build_match_key(rule) for rule in rules])
    key_array = key_array.cast(
        "array<struct<match_probability: double, evidence: string, values: string>>"
    )
    match_keys = listings.select("id", inline(array_compact(key_array)))
    duplicate_keys = (
        match_keys.groupBy("evidence", "values").count().where(col("count") > 1)
    )
    matches = materialize(
        join_null_safe(match_keys, duplicate_keys, ["evidence", "values"], "left_semi")
    )
    best_matches = matches.groupBy("id").agg(
        F.max(struct("match_probability", "evidence")).alias("link")
    )
    clusters = cluster_by_shared_keys(
        listings.select("id"), matches.drop("match_probability")
    )
    return clusters.join(best_matches.select("id", "link.*"), "id", "left")


def match_listings(records: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Learn match rules from an export and apply them to the same records."""
    listings = materialize(extract_match_fields(records))
    return apply_rules(listings, learn_rules(listings, threshold))
