"""An exact similarity join on spatial distance and edit distance that stays selective in dense areas.

Listings are blocked by grid cubes a few hundred metres wide. Dense cubes are also blocked by name: the alphabet
is partitioned into character classes, and since an edit affects at most two classes, two similar names are equal
once the affected classes are removed. Each way of removing that many classes gives a blocking signature.
Unlike substring blocking, every signature draws on the whole name, so common suffixes do not hurt selectivity.
Only a few numeric columns are shuffled with each signature. Names and positions are joined to the remaining pairs.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
    transform,
    when,
    xxhash64,
)

from lauter.functions.columns import let, bit_mask
from lauter.functions.geo import (
    grid_cell_key,
    grid_cells_within_radius,
    distance_m,
    position,
)
from lauter.operators.joins import join_null_safe, join_salted
from lauter.sources.files import materialize

# Maps a listings-per-cube threshold to the number of character classes a signature keeps above it. More classes
# mean more signatures per listing, but better selectivity.
SIGNATURE_CLASSES_BY_DENSITY = {200: 2, 50_000: 3, 2_000_000: 5}

# At this size a listing probes fewer than three cubes on average.
_CUBE_SIDE_IN_RADII = 5
_ROUNDING_MARGIN = 1.001
_ROWS_PER_SALT = 1_000


def find_similar_neighbours(
    listings: DataFrame,
    max_distance_m: float,
    max_edits: int,
    classes_by_density: Mapping[int, int] = SIGNATURE_CLASSES_BY_DENSITY,
) -> DataFrame:
    """Find all pairs of ``listings`` (id, name, latitude, longitude) that are nearby and have similar names.

    Returns ``id_a`` < ``id_b``, ``name_edits`` and ``distance_m``. ``classes_by_density`` affects only performance.
    """
    # Checkpoint the generated row ids so that a task retry cannot change them.
    derived_cols = {
        "no": monotonically_increasing_id(),
        "bigrams": _bigram_bitmask(),
        "position": position(),
    }
    indexed = materialize(
        listings.withColumns(derived_cols).select("id", "name", *derived_cols)
    )
    probes = _explode_to_nearby_cubes(indexed, max_distance_m * _ROUNDING_MARGIN)
    pairs = _generate_candidate_pairs(probes, max_edits, classes_by_density)
    for side in "ab":
        details = indexed.select(
            [
                col(name).alias(f"{name}_{side}")
                for name in ("no", "id", "name", "position")
            ]
        )
        pairs = pairs.join(details, f"no_{side}")
    scored_pairs = pairs.select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        levenshtein("name_a", "name_b", max_edits).alias("name_edits"),
        distance_m("position_a", "position_b").alias("distance_m"),
    )
    return scored_pairs.where(
        (col("distance_m") <= max_distance_m) & (col("name_edits") >= 0)
    )


def _explode_to_nearby_cubes(listings: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each listing to every non-empty ``cube`` within ``radius_m``, with its listing count in ``crowd``."""
    cube_size = lit(_CUBE_SIDE_IN_RADII * radius_m)
    containing_cube = grid_cell_key("position", cube_size)
    cube_counts = listings.groupBy(containing_cube.alias("cube")).agg(
        count("*").alias("crowd")
    )
    probes = listings.withColumn(
        "cube", explode(grid_cells_within_radius("position", lit(radius_m), cube_size))
    )
    return join_null_safe(
        probes.withColumn("at_home", col("cube") == containing_cube),
        cube_counts,
        ["cube"],
    )


def _generate_candidate_pairs(
    probes: DataFrame, max_edits: int, classes_by_density: Mapping[int, int]
) -> DataFrame:
    """Return the pairs ``no_a`` < ``no_b`` that share a blocking key: a signature in the cube containing ``no_a``."""
    blocking_keys = transform(
        _blocking_signatures(max_edits, classes_by_density),
        lambda signature: xxhash64("cube", signature),
    )
    keyed_probes = materialize(
        probes.select("no", "bigrams", "at_home", blocking_keys.alias("blocks"))
    )

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            explode("blocks").alias("block"),
            col("no").alias(f"no_{side}"),
            col("bigrams").alias(f"bigrams_{side}"),
            get("blocks", 0).alias(f"first_{side}"),
        )

    pairs = join_salted(
        prepare_join_side(keyed_probes.where("at_home"), "a"),
        prepare_join_side(keyed_probes, "b"),
        "block",
        "no_a",
        _ROWS_PER_SALT,
    )
    # An edit removes at most two bigrams and adds at most two.
    passes_bigram_filter = (
        bit_count(col("bigrams_a").bitwiseXOR(col("bigrams_b"))) <= 4 * max_edits
    )
    # Identical names match in every block, so keep only the match from the first.
    is_duplicate = (col("first_a") == col("first_b")) & (col("block") != col("first_a"))
    return (
        pairs.where((col("no_a") < col("no_b")) & passes_bigram_filter & ~is_duplicate)
        .select("no_a", "no_b")
        .distinct()
    )


def _bigram_bitmask() -> Column:
    """Hash the character bigrams of ``name`` into a 64-bit mask."""

    def hash_bigrams(characters: Column) -> Column:
        return transform(
            characters,
            lambda character, index: F.hash(character, get(characters, index + 1)),
        )

    def set_bit(mask: Column, bigram_hash: Column) -> Column:
        return mask.bitwiseOR(bit_mask(pmod(bigram_hash, lit(64))))

    return aggregate(
        let(split("name", ""), hash_bigrams), lit(0).cast("bigint"), set_bit
    )


def _blocking_signatures(
    max_edits: int, classes_by_density: Mapping[int, int]
) -> Column:
    """Return the signatures of ``name`` for the cube's density (``crowd``). Sparse cubes use one constant signature."""

    def build_signatures(num_retained: int) -> Column:
        num_classes = num_retained + 2 * max_edits
        masks = lit(
            [
                sum(1 << class_id for class_id in subset)
                for subset in combinations(range(num_classes), num_retained)
            ]
        )

        def compute_signature(codes: Column, mask: Column) -> Column:
            return xxhash64(
                mask,
                F.filter(codes, lambda code: bit_get(mask, code % num_classes) == 1),
            )

        code_points = transform(split("name", ""), lambda character: F.ascii(character))
        return let(
            code_points,
            lambda codes: transform(masks, lambda mask: compute_signature(codes, mask)),
        )

    tiers = [
        when(col("crowd") > threshold, build_signatures(num_retained))
        for threshold, num_retained in sorted(classes_by_density.items())
    ]
    return coalesce(*reversed(tiers), array(lit(0).cast("bigint")))
