"""Fuzzy-match product names that are missing from the catalog to catalog names by edit distance.

Uses Pass-Join (Li, Deng, Wang and Feng, 2011) to avoid a cross join. If a catalog name is split into k + 1 segments,
any k edits leave at least one segment intact near its original position. Each unmatched name therefore joins a fixed
number of its substrings against the segments, and the edit distance is computed only for the resulting candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.products import PRODUCT_KEY, named_products
from tillflow.operators.skew import broadcast_if_small
from tillflow.sources.scratch import materialize

MAX_DISTANCE = 4

_JOIN_KEYS = ("length", "segment", "letters")


def suggest_listings(
    df: DataFrame, catalog: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the ``row_count`` and closest catalog match for each normalized name missing from the catalog.

    ``distance`` is the minimum Levenshtein distance to a normalized catalog name, and ``candidates`` counts the
    catalog rows at that distance. ``product_id`` is the smallest id among them and ``catalog_name`` its original
    name. With no match within ``max_distance``, ``candidates`` is 0 and the other match columns are null. Names that
    are null, or empty after normalization, are ignored; all others are compared without truncation. Both inputs are
    first aggregated to distinct names and materialized to scratch tables.
    """
    if max_distance < 0:
        raise ValueError("A distance cannot be negative.")
    first_listing = F.min(
        F.struct("product_id", F.col("product_name").alias("catalog_name"))
    ).alias("first")
    catalog_names = (
        named_products(catalog)
        .groupBy(F.col(PRODUCT_KEY).alias("listed"))
        .agg(F.count("*").alias("listings"), first_listing)
    )
    catalog_names = materialize(catalog_names, "listed-names")
    # Aggregate by raw name first so that each distinct spelling is normalized only once.
    sold_names = (
        named_products(df.groupBy("product_name").count())
        .groupBy(PRODUCT_KEY)
        .agg(F.sum("count").alias("row_count"))
    )
    unmatched = materialize(
        sold_names.join(
            catalog_names, F.col(PRODUCT_KEY) == F.col("listed"), "left_anti"
        ),
        "unlisted-names",
    )

    candidate_pairs = _generate_probe_substrings(unmatched, max_distance).join(
        broadcast_if_small(_split_into_segments(catalog_names, max_distance)),
        list(_JOIN_KEYS),
    )
    distances = candidate_pairs.select(
        PRODUCT_KEY,
        "listed",
        F.levenshtein(PRODUCT_KEY, "listed", max_distance).alias("distance"),
    )
    matches = distances.filter("distance >= 0").distinct().join(catalog_names, "listed")
    by_distance = matches.groupBy(PRODUCT_KEY, "distance").agg(
        F.sum("listings").alias("candidates"), F.min("first").alias("first")
    )
    nearest = by_distance.groupBy(PRODUCT_KEY).agg(
        F.min(F.struct("distance", "candidates", "first.*")).alias("nearest")
    )
    return (
        unmatched.join(nearest, PRODUCT_KEY, "left")
        .select(PRODUCT_KEY, "row_count", "nearest.*")
        .fillna(0, ["candidates"])
    )


def _split_into_segments(catalog_names: DataFrame, max_distance: int) -> DataFrame:
    segments = catalog_names.select(
        "listed",
        F.length("listed").alias("length"),
        F.explode(F.lit(list(range(max_distance + 1)))).alias("segment"),
    )
    start, size = _segment_span(max_distance)
    return segments.withColumn("letters", F.substring("listed", start + 1, size))


def _generate_probe_substrings(names: DataFrame, max_distance: int) -> DataFrame:
    """Generate the substrings that could match an unedited catalog segment, for each length difference (``longer``).

    Any match has an unedited segment i with at most i edits before it and at most ``max_distance - i`` after it.
    """
    offsets = range(-max_distance, max_distance + 1)
    probe_specs = [
        F.struct(
            F.lit(length_diff).alias("longer"),
            F.lit(segment).alias("segment"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff + shift) <= max_distance - segment
    ]
    probes = names.select(
        PRODUCT_KEY, F.length(PRODUCT_KEY).alias("own_length")
    ).select("*", F.inline(F.array(*probe_specs)))
    probes = probes.withColumn("length", F.col("own_length") + F.col("longer"))
    start, size = _segment_span(max_distance)
    start += F.col("shift")
    valid_probes = probes.filter(
        (F.col("length") > 0) & (start >= 0) & (start + size <= F.col("own_length"))
    )
    return valid_probes.withColumn(
        "letters", F.substring(PRODUCT_KEY, start + 1, size)
    ).select(PRODUCT_KEY, *_JOIN_KEYS)


def _segment_span(max_distance: int) -> tuple[Column, Column]:
    """Return the 0-based start and size of ``segment`` in a name of ``length``. Short names have empty segments."""
    start, end = (
        F.floor((F.col("segment") + step) * F.col("length") / (max_distance + 1))
        for step in (0, 1)
    )
    return start.cast("int"), (end - start).cast("int")
