"""Geotagged post lines: parsing, usable points, quarantine, de-duplication.

Field positions of a post record: 0 post id, 1 latitude, 2 longitude,
3 posted time (UTC ``YYYY-MM-DD HH:MM:SS``), 4 user id, 5 language, 6 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.geo import parse_coordinate, project_x, project_y
from placestats.functions.text import split_fields, split_fields_repaired

MIN_POST_FIELDS = 7


def split_post_lines(lines: DataFrame, repair: bool = True, sep: str = "|") -> DataFrame:
    """Every line with its ``fields`` array (after whole-line repair when
    ``repair``).

    The array is produced by exploding a one-element array: a generator's
    output is materialized, so the optimizer neither copies the parse into
    every later use nor pushes filters on the fields below an earlier
    repartition, back into the scan task.
    """
    fields = split_fields_repaired("line", sep) if repair else split_fields("line", sep)
    return lines.select("line_id", "source_file", "line", F.explode(F.array(fields)).alias("fields"))


def parse_posts(lines: DataFrame, repair: bool = True, sep: str = "|") -> DataFrame:
    """Records of at least seven fields: line_id, source_file, post_id, lat,
    lon, posted, user, text -- all strings exactly as parsed."""
    f = F.col("fields")
    return (
        split_post_lines(lines, repair, sep)
        .where(F.col("line") != F.lit(""))
        .where(F.size(f) >= MIN_POST_FIELDS)
        .select(
            "line_id",
            "source_file",
            F.get(f, 0).alias("post_id"),
            F.get(f, 1).alias("lat"),
            F.get(f, 2).alias("lon"),
            F.get(f, 3).alias("posted"),
            F.get(f, 4).alias("user"),
            F.get(f, 6).alias("text"),
        )
    )


def with_point(posts: DataFrame, all_posts: bool = False) -> DataFrame:
    """Posts with usable coordinates, adding lon_d, lat_d (degrees) and the
    projected x, y (EPSG:2263, US feet).  With ``all_posts``, posts without
    them stay too and have no x and y."""
    lat = parse_coordinate("lat", -90.0, 90.0)
    lon = parse_coordinate("lon", -180.0, 180.0)
    usable = F.col("lat_d").isNotNull() & F.col("lon_d").isNotNull()
    return (
        posts.withColumn("lat_d", lat)
        .withColumn("lon_d", lon)
        .where(F.lit(True) if all_posts else usable)
        .withColumn("x", project_x("lon_d", "lat_d"))
        .withColumn("y", project_y("lon_d", "lat_d"))
    )


def post_points(posts: DataFrame) -> DataFrame:
    """line_id, lon, lat (degrees) and x, y in US feet."""
    return with_point(posts).select(
        "line_id",
        F.col("lon_d").alias("lon"),
        F.col("lat_d").alias("lat"),
        "x",
        "y",
    )


def post_rejects(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Lines the zone jobs cannot use, with the first reason: 'empty',
    'short' (under seven fields after repair) or 'coordinates'."""
    f = F.col("fields")
    lat = parse_coordinate(F.get(f, 1), -90.0, 90.0)
    lon = parse_coordinate(F.get(f, 2), -180.0, 180.0)
    reason = (
        F.when(F.col("line") == F.lit(""), F.lit("empty"))
        .when(F.size(f) < MIN_POST_FIELDS, F.lit("short"))
        .when(lat.isNull() | lon.isNull(), F.lit("coordinates"))
    )
    return (
        split_post_lines(lines, True, sep)
        .select("line_id", "source_file", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id (exact text), the line with the smallest line_id.

    A ``min`` over a struct led by line_id is aggregated partially, so a post
    id repeated many times is reduced in every task before the shuffle.
    """
    return (
        posts.groupBy("post_id")
        .agg(F.min(F.struct("line_id", "lat", "lon", "text")).alias("_p"))
        .select("post_id", "_p.line_id", "_p.lat", "_p.lon", "_p.text")
    )


def post_day(posted) -> F.Column:
    """Date of a 'YYYY-MM-DD HH:MM:SS' UTC time, NULL when it does not parse."""
    c = F.col(posted) if isinstance(posted, str) else posted
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
