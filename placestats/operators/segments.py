"""Street segments turned into house-number intervals.

Each segment row describes two sides of one block: the left (odd) range
``left_low..left_high`` and the right (even) range ``right_low..right_high``,
under a long name (``full_name``) and a short one (``label``).  A ticket can
name the street either way, so every side is listed once per distinct name;
listing the names as rows keeps the address match a pure equi-join on the
name instead of an OR condition that no hash join can use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.address import (
    bound_key_array,
    bound_key_decimal,
    house_key_array,
    is_blank,
)

# Fields a segment row needs to take part in the first-match job, in the
# order they are checked.
FIRST_MATCH_REQUIRED = (
    "left_low",
    "left_high",
    "right_low",
    "right_high",
    "label",
    "borough",
    "full_name",
)


def segment_sides(segments: DataFrame, key: str = "array", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per segment row and side: segment_id, borough, full_name,
    label, side, low, high (+ ``extra`` columns).  Blank bounds are 0."""
    bound = bound_key_array if key == "array" else bound_key_decimal
    sides = F.array(
        F.struct(F.lit(1).alias("side"), bound("left_low").alias("low"), bound("left_high").alias("high")),
        F.struct(F.lit(0).alias("side"), bound("right_low").alias("low"), bound("right_high").alias("high")),
    )
    return segments.select(
        "segment_id", "borough", "full_name", "label", *extra, F.inline(sides)
    )


def street_names() -> F.Column:
    """Distinct non-empty lower-cased names among full_name and label."""
    names = F.array(F.lower("full_name"), F.lower("label"))
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != F.lit(""))))


def segment_intervals(segments: DataFrame, key: str = "array") -> DataFrame:
    """Distinct (segment_id, name, borough, side, low, high) intervals.

    A row with neither name gives one interval with a NULL name, which
    matches nothing but keeps the segment visible.
    """
    return (
        segment_sides(segments, key)
        .select(
            "segment_id",
            F.explode_outer(street_names()).alias("name"),
            "borough",
            "side",
            "low",
            "high",
        )
        .distinct()
    )


def first_match_rows(segments: DataFrame) -> DataFrame:
    """Segment rows usable for first-match, one row per side and name.

    Only rows whose range bounds, label and full name are non-empty and whose
    borough is set take part.  Bounds are integer-array keys (NULL when
    malformed, which matches nothing).
    """
    kept = segments.where(~excluded_condition())
    sides = F.array(
        F.struct(
            F.lit(1).alias("side"),
            house_key_array("left_low").alias("low"),
            house_key_array("left_high").alias("high"),
        ),
        F.struct(
            F.lit(0).alias("side"),
            house_key_array("right_low").alias("low"),
            house_key_array("right_high").alias("high"),
        ),
    )
    return kept.select(
        "row_no", "segment_id", "borough", street_names().alias("_names"), F.inline(sides)
    ).select(
        "row_no", "segment_id", "borough", F.explode("_names").alias("name"), "side", "low", "high"
    )


def excluded_condition() -> F.Column:
    cond = None
    for c in FIRST_MATCH_REQUIRED:
        b = is_blank(c) if c != "borough" else F.col(c).isNull()
        cond = b if cond is None else cond | b
    return cond


def segment_rows_excluded(segments: DataFrame) -> DataFrame:
    """Segment rows left out of first-match, with the first blank field."""
    field = None
    for c in FIRST_MATCH_REQUIRED:
        b = is_blank(c) if c != "borough" else F.col(c).isNull()
        field = F.when(b, F.lit(c)) if field is None else field.when(b, F.lit(c))
    return segments.select("row_no", "segment_id", field.alias("field")).where(
        F.col("field").isNotNull()
    )


def first_match_segment_ids(segments: DataFrame) -> DataFrame:
    """Distinct segment ids among the rows that first-match keeps."""
    return segments.where(~excluded_condition()).select("segment_id").distinct()
