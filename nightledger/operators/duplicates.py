"""Detect duplicate listings of the same home by comparing calendar availability changes.

A listing's *change dates* are the dates on which it switches between available and booked.
"""

from fractions import Fraction
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    sequence,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from nightledger.operators.components import connected_components
from nightledger.operators.nights import listing_months, with_adjacent_days
from nightledger.operators.scaling import (
    skew_aware_join,
    checkpoint_reliably,
    lookup_join,
    repartition_if_small,
    salted_join,
)
from nightledger.schemas import LISTING_KEYS, SNAPSHOT_KEYS

# Calendars with fewer change dates than this are too likely to match by chance.
MIN_CHANGES = 6

_PATTERN_KEYS = [*SNAPSHOT_KEYS, "pattern"]

# Growth factor between the consecutive size classes used to index sets.
_SIZE_CLASS_GROWTH = 1.25

# Prime modulus for partitions that differ in 0, 1, 2, ... dates. Each yields at most 40 masks.
_MODULI = (2, 13, 5, 3, 2)


def extract_change_dates(calendar: DataFrame) -> DataFrame:
    """Return ``changes`` (sorted epoch days) and their hash for each snapshot and listing."""
    change_bitmask = "(open_days & booked_before) | (booked_days & open_before)"
    change_days = f"filter(sequence(1, 31), day -> bit_get({change_bitmask}, day) = 1)"
    change_dates = expr(
        f"transform({change_days}, day -> unix_date(stay_month) + day - 1)"
    )
    return (
        with_adjacent_days(listing_months(calendar))
        .groupBy(*LISTING_KEYS)
        .agg(sort_array(flatten(collect_list(change_dates))).alias("changes"))
        .withColumn("pattern", unhex(md5(col("changes").cast("string"))))
    )


def find_similar_calendars(
    calendar: DataFrame, min_similarity: float = 0.8, min_changes: int = MIN_CHANGES
) -> DataFrame:
    """Find listing pairs per snapshot whose change dates meet a Jaccard ``similarity`` threshold.

    The result is exact. Listings with identical dates are deduplicated to one pattern and expanded
    into pairs only in the output. Distinct patterns are compared only if they share a signature.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {min_similarity}"
        )
    listing_patterns = checkpoint_reliably(
        extract_change_dates(calendar).where(F.size("changes") >= max(min_changes, 1))
    )
    patterns = checkpoint_reliably(
        repartition_if_small(
            listing_patterns.groupBy(*_PATTERN_KEYS, "changes").count(), *_PATTERN_KEYS
        )
    )
    exact_matches = patterns.where(col("count") > 1).selectExpr(
        *SNAPSHOT_KEYS,
        "pattern AS pattern_a",
        "pattern AS pattern_b",
        "1D AS similarity",
    )
    pairs = _find_similar_patterns(patterns, Fraction(str(min_similarity))).unionByName(
        exact_matches
    )
    for side in "ab":
        listings = listing_patterns.selectExpr(
            *SNAPSHOT_KEYS, f"pattern AS pattern_{side}", f"listing_id AS id_{side}"
        )
        pairs = salted_join(
            listings, pairs, [*SNAPSHOT_KEYS, f"pattern_{side}"], f"id_{side}"
        )
    return pairs.where("pattern_a != pattern_b OR id_a < id_b").select(
        *SNAPSHOT_KEYS,
        least("id_a", "id_b").alias("listing_a"),
        greatest("id_a", "id_b").alias("listing_b"),
        "similarity",
    )


def group_duplicate_listings(
    calendar: DataFrame, min_changes: int = MIN_CHANGES
) -> DataFrame:
    """Group listings that are transitively connected by identical change dates in any snapshot.

    Each listing is connected only to the minimum ID that shares its pattern, so the edge count grows
    linearly rather than quadratically. ``group_id`` is the group's minimum listing ID.
    """
    listings = checkpoint_reliably(
        extract_change_dates(calendar).select(
            *LISTING_KEYS,
            when(F.size("changes") >= min_changes, col("pattern")).alias("pattern"),
        )
    )
    shared_patterns = (
        listings.where(col("pattern").isNotNull())
        .groupBy(*_PATTERN_KEYS)
        .agg(F.min("listing_id").alias("root"), count("*").alias("listings"))
        .where(col("listings") > 1)
    )
    edges = lookup_join(
        listings, shared_patterns, _PATTERN_KEYS, "inner"
    ).withColumnRenamed("listing_id", "node")
    components = connected_components(edges, ["city"]).withColumnRenamed(
        "node", "listing_id"
    )
    group_sizes = components.groupBy("city", col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    listing_groups = (
        listings.select("city", "listing_id")
        .distinct()
        .join(components, ["city", "listing_id"], "left")
        .select("city", "listing_id", coalesce("root", "listing_id").alias("group_id"))
    )
    return lookup_join(listing_groups, group_sizes, ["city", "group_id"]).fillna(
        {"group_size": 1}
    )


def _find_similar_patterns(patterns: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the unique pairs of distinct patterns that meet the similarity threshold."""
    candidates = _find_candidate_pairs(patterns, threshold)
    for side in "ab":
        change_dates = patterns.selectExpr(
            *SNAPSHOT_KEYS, f"pattern AS pattern_{side}", f"changes AS {side}"
        )
        candidates = skew_aware_join(
            candidates, change_dates, [*SNAPSHOT_KEYS, f"pattern_{side}"], "inner"
        )
    intersection_size = F.size(array_intersect("a", "b"))
    union_size = F.size("a") + F.size("b") - intersection_size
    return candidates.where(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select(
        *SNAPSHOT_KEYS,
        "pattern_a",
        "pattern_b",
        (intersection_size / union_size).alias("similarity"),
    )


def _find_candidate_pairs(patterns: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct patterns that share a signature and pass the size filter."""
    size = F.size("changes")
    max_match_size = floor(
        size.cast("bigint") * threshold.denominator / threshold.numerator
    )
    signatures_a = _generate_signatures(patterns, size, threshold).toDF(
        *SNAPSHOT_KEYS, "signature", "pattern_a", "size_a"
    )
    signatures_b = _generate_signatures(patterns, max_match_size, threshold).toDF(
        *SNAPSHOT_KEYS, "signature", "pattern_b", "size_b"
    )
    return (
        salted_join(
            checkpoint_reliably(signatures_a),
            signatures_b,
            [*SNAPSHOT_KEYS, "signature"],
            "pattern_a",
        )
        .where("size_b < size_a OR (size_b = size_a AND pattern_b < pattern_a)")
        .where(_meets_threshold(col("size_b"), col("size_a"), threshold))
        .select(*SNAPSHOT_KEYS, "pattern_a", "pattern_b")
        .distinct()
    )


def _generate_signatures(
    patterns: DataFrame, max_size: Column, threshold: Fraction
) -> DataFrame:
    """Generate LSH signatures for each pattern, from its own size class through that of ``max_size``.

    Two sets of at most ``n`` dates with similarity ``t`` differ in at most ``2n(1-t)/(1+t)`` dates.
    Dates are hashed into enough partitions that at least one contains at most four differences. A
    signature is the hash of a partition's dates after applying a mask from :func:`_build_masks`, and
    at least one mask is guaranteed to exclude all those differences. Similar sets therefore always
    share a signature. Unrelated sets collide only if they agree on half of a partition (about twenty
    dates across both sets), or on nearly all of a small set.
    See Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
    """
    max_diff_ratio = 2 * (1 - threshold) / (1 + threshold)
    size = F.size("changes")
    size_classes = sequence(
        *(ceil(log(_SIZE_CLASS_GROWTH, bound)) for bound in (size, max_size))
    )
    class_max_size = floor(F.pow(lit(_SIZE_CLASS_GROWTH), "size_class"))
    max_differences = floor(
        class_max_size * max_diff_ratio.numerator / max_diff_ratio.denominator
    )
    masks = lit([_build_masks(radius) for radius in range(len(_MODULI))])
    partition_dates_sql = "filter(changes, date -> pmod(hash(date), parts) = part)"
    mask_bits_sql = (
        "transform(in_part, date -> masks[int(pmod(xxhash64(date), size(masks)))])"
    )
    masked_dates = expr("filter(in_part, (date, n) -> bit_get(shown[n], mask) = 1)")
    return (
        patterns.withColumn("size_class", explode(size_classes))
        .withColumns({"differences": max_differences, "size": size})
        .withColumn("parts", expr(f"differences DIV {len(_MODULI)} + 1"))
        .withColumn("masks", masks[expr("int(differences DIV parts)")])
        .withColumn("part", expr("explode(sequence(0, parts - 1))"))
        .withColumn("in_part", expr(partition_dates_sql))
        .withColumn("shown", expr(mask_bits_sql))
        .withColumn("mask", expr("explode(sequence(0, size(masks) - 1))"))
        .select(
            *SNAPSHOT_KEYS,
            xxhash64("size_class", "part", "mask", masked_dates),
            "pattern",
            "size",
        )
    )


def _build_masks(radius: int) -> list[int]:
    """Return, for each date hash bucket, a bitset of the masks that include it.

    Any ``radius`` buckets are excluded together by at least one mask. Buckets and masks are the
    directions of a vector space with ``radius + 1`` dimensions over a prime field. A mask excludes
    the buckets that are orthogonal to it.
    """
    modulus = _MODULI[radius]
    vectors = product(range(modulus), repeat=radius + 1)
    directions = np.array(
        [vector for vector in vectors if next(filter(None, vector), 0) == 1]
    )
    inclusion_matrix = directions @ directions.T % modulus != 0
    return (inclusion_matrix << np.arange(len(directions))).sum(axis=1).tolist()


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    scaled_numerator = numerator.cast("bigint") * threshold.denominator
    return scaled_numerator >= denominator.cast("bigint") * threshold.numerator
