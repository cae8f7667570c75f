"""Zone-rate jobs: geotagged posts that mention watch terms, per zone.

Inputs are the ``post_lines``, ``zones`` and ``watch_terms`` tables.  Cheap
tests run first: parsing and the coordinate check are row-local, the term
test runs before the spatial join, and only the columns needed later travel
through the join and the zone pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestats.operators.clusters import density_clusters
from placestats.operators.nearest import nearest_zone
from placestats.operators.overlaps import points_in_both, zone_overlaps as _zone_overlaps
from placestats.operators.posts import (
    distinct_posts,
    parse_posts,
    post_day,
    post_points as _post_points,
    post_rejects as _post_rejects,
    with_point,
)
from placestats.operators.terms import (
    per_list,
    phrase_flag,
    phrase_hits,
    post_phrases,
    substring_flag,
    substring_hits,
    term_list,
    term_list_first_field,
    with_hit_terms,
)
from placestats.operators.zones import (
    box_candidates,
    hotspots,
    pick_zone,
    prepare_zones,
    rate_per_zone,
    with_zone,
    zone_bounds as _zone_bounds,
    zone_neighbours,
)
from placestats.operators.common import new_shared_path, spread
from placestats.sources.files import store_table
from placestats.sources.tables import read_table


def _lines(spark, folder):
    return spread(read_table(spark, folder, "post_lines"))


def _zones(spark, folder):
    return read_table(spark, folder, "zones")


def _terms(spark, folder):
    return read_table(spark, folder, "watch_terms")


# ---------------------------------------------------------------- frames


def placed_posts(points: DataFrame, zones: DataFrame, pick: str = "first") -> DataFrame:
    """Posts with usable points and one containing zone; ``points`` carries
    line_id, x, y and any flags to keep."""
    return pick_zone(points, prepare_zones(zones), pick)


def zone_rate(posts: DataFrame, zones: DataFrame, pick: str) -> DataFrame:
    """Count placed posts per zone and divide by population, by zone_id."""
    placed = placed_posts(posts, zones, pick)
    counts = placed.groupBy("zone_id").agg(F.count(F.lit(1)).alias("posts"))
    return rate_per_zone(counts, zones).select("zone_id", "rate").orderBy("zone_id")


def usable_points(lines: DataFrame, *keep: str) -> DataFrame:
    return with_point(parse_posts(lines)).select("line_id", "x", "y", *keep)


def term_posts(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Usable posts whose text contains a watch term (substring)."""
    pts = usable_points(lines, "text", "posted")
    return substring_flag(pts, term_list(terms)).where("hit").drop("hit")


def phrase_posts(lines: DataFrame, terms: DataFrame, whole_text: bool = True) -> DataFrame:
    pts = usable_points(lines, "text")
    return phrase_flag(pts, term_list(terms), whole_text=whole_text).where("hit").drop("hit")


def placed_hits(lines: DataFrame, terms: DataFrame, zones: DataFrame, phrases: bool, pick: str) -> DataFrame:
    """(line_id, zone_id, term) for every term of every placed post.  The terms
    ride along while the zone is chosen, so posts are read once."""
    hits = with_hit_terms(usable_points(lines, "text"), terms, phrases).select("line_id", "x", "y", "hit_terms")
    return placed_posts(hits, zones, pick).select("line_id", "zone_id", F.explode("hit_terms").alias("term"))


def rate_by_list(lines: DataFrame, terms: DataFrame, zones: DataFrame, phrases: bool, pick: str) -> DataFrame:
    """(list_no, zone_id, posts, rate); a post counts for each list it hits."""
    hits = per_list(placed_hits(lines, terms, zones, phrases, pick), terms)
    counts = hits.groupBy("list_no", "zone_id").agg(F.count(F.lit(1)).alias("posts"))
    return rate_per_zone(counts, zones).select("list_no", "zone_id", "posts", "rate")


# ---------------------------------------------------------------- folder jobs


def parse_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw pipe-delimited post lines split into fields (whole-quoted lines
    repaired), records of at least seven fields."""
    return parse_posts(_lines(spark, folder)).select("line_id", "post_id", "lat", "lon", "text")


def post_points(spark: SparkSession, folder: str) -> DataFrame:
    """Usable coordinates projected to EPSG:2263 (US feet)."""
    return _post_points(parse_posts(_lines(spark, folder)))


def post_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines the zone jobs cannot use, with the first reason."""
    return _post_rejects(_lines(spark, folder))


def post_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id, the earliest line."""
    return distinct_posts(parse_posts(_lines(spark, folder)))


def watch_term_list(spark: SparkSession, folder: str) -> DataFrame:
    """Both term lists concatenated, empty lines dropped, distinct."""
    return term_list(_terms(spark, folder))


def watch_term_list_first_field(spark: SparkSession, folder: str) -> DataFrame:
    """Term list taking only the first CSV field of each line."""
    return term_list_first_field(_terms(spark, folder))


def post_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, term) for every term a post contains as a substring."""
    posts = parse_posts(_lines(spark, folder)).select("line_id", "text")
    return substring_hits(posts, term_list(_terms(spark, folder)))


def post_phrase_hits(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, term) for every term equal to a word or run of words."""
    posts = parse_posts(_lines(spark, folder)).select("line_id", "text")
    return phrase_hits(posts, term_list(_terms(spark, folder)))


def post_ngram_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Every phrase (tokens and runs of 2..7 tokens) of every post."""
    posts = parse_posts(_lines(spark, folder)).select("line_id", "text")
    return post_phrases(posts).select("line_id", "start", "n", "phrase")


def zone_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of every zone, in degrees."""
    return _zone_bounds(_zones(spark, folder))


def zone_box_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, zone_id) where the zone's degree box covers the point."""
    pts = with_point(parse_posts(_lines(spark, folder))).select("line_id", "lon_d", "lat_d")
    boxes = _zone_bounds(_zones(spark, folder)).select(
        "zone_id",
        F.col("min_lon").alias("minx"),
        F.col("min_lat").alias("miny"),
        F.col("max_lon").alias("maxx"),
        F.col("max_lat").alias("maxy"),
    )
    return box_candidates(pts, boxes, "lon_d", "lat_d").select("line_id", "zone_id")


def point_zone_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable point in the lowest-id zone that strictly contains it."""
    return placed_posts(usable_points(_lines(spark, folder)), _zones(spark, folder), "first").select(
        "line_id", "zone_id"
    )


def point_zone_last(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable point in the highest-id zone that strictly contains it."""
    return placed_posts(usable_points(_lines(spark, folder)), _zones(spark, folder), "last").select(
        "line_id", "zone_id"
    )


def zone_term_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Substring-matching posts per resident, lowest containing zone."""
    posts = term_posts(_lines(spark, folder), _terms(spark, folder)).select("line_id", "x", "y")
    return zone_rate(posts, _zones(spark, folder), "first")


def zone_term_rate_last_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Substring-matching posts per resident, highest containing zone."""
    posts = term_posts(_lines(spark, folder), _terms(spark, folder)).select("line_id", "x", "y")
    return zone_rate(posts, _zones(spark, folder), "last")


def zone_phrase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase-matching posts per resident, highest containing zone."""
    posts = phrase_posts(_lines(spark, folder), _terms(spark, folder)).select("line_id", "x", "y")
    return zone_rate(posts, _zones(spark, folder), "last")


def zone_phrase_rate_short_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """zone_phrase_rate with runs stopping one token short of the text."""
    posts = phrase_posts(_lines(spark, folder), _terms(spark, folder), whole_text=False)
    return zone_rate(posts.select("line_id", "x", "y"), _zones(spark, folder), "last")


def zone_post_rate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable post per resident, highest containing zone."""
    return zone_rate(usable_points(_lines(spark, folder)), _zones(spark, folder), "last")


def zone_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Substring-matching posts per zone with population, before division."""
    zones = _zones(spark, folder)
    posts = term_posts(_lines(spark, folder), _terms(spark, folder)).select("line_id", "x", "y")
    counts = placed_posts(posts, zones, "first").groupBy("zone_id").agg(F.count(F.lit(1)).alias("posts"))
    return rate_per_zone(counts, zones).select("zone_id", "population", "posts")


def zone_term_rate_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """zone_term_rate computed for each term list separately."""
    return rate_by_list(_lines(spark, folder), _terms(spark, folder), _zones(spark, folder), phrases=False, pick="first")


def zone_phrase_rate_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """zone_phrase_rate computed for each term list separately."""
    return rate_by_list(_lines(spark, folder), _terms(spark, folder), _zones(spark, folder), phrases=True, pick="last")


def zone_term_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each zone's usable posts that mention a watch term."""
    pts = usable_points(_lines(spark, folder), "text")
    flagged = substring_flag(pts, term_list(_terms(spark, folder))).select("line_id", "x", "y", "hit")
    placed = placed_posts(flagged, _zones(spark, folder), "first")
    return placed.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("hit").cast("bigint")).alias("term_posts"),
    ).withColumn("share", F.col("term_posts") / F.col("posts"))


def zone_term_hits_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Placed posts per (zone, term) containing the term."""
    hits = placed_hits(_lines(spark, folder), _terms(spark, folder), _zones(spark, folder), phrases=False, pick="first")
    return hits.groupBy("zone_id", "term").agg(F.count(F.lit(1)).alias("posts"))


def zone_phrase_hits_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Placed posts per (zone, term) with a word or word run equal to the
    term, each post in its highest-id containing zone."""
    hits = placed_hits(_lines(spark, folder), _terms(spark, folder), _zones(spark, folder), phrases=True, pick="last")
    return hits.groupBy("zone_id", "term").agg(F.count(F.lit(1)).alias("posts"))


def zone_daily_term_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Term-matching posts per zone and posting day (UTC)."""
    posts = term_posts(_lines(spark, folder), _terms(spark, folder))
    dated = posts.withColumn("day", post_day("posted")).where(F.col("day").isNotNull())
    placed = placed_posts(dated.select("line_id", "x", "y", "day"), _zones(spark, folder), "first")
    return placed.groupBy("zone_id", "day").agg(F.count(F.lit(1)).alias("posts"))


def borough_term_surges(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Days on which a borough had more term-matching posts than the ``days``
    before suggest, from the first day that has so many days before it."""
    boroughs = _zones(spark, folder).select("zone_id", "borough")
    daily = zone_daily_term_posts(spark, folder).join(boroughs, "zone_id").groupBy("borough", "day").agg(F.sum("posts").alias("posts"))
    past = Window.partitionBy("borough").orderBy(F.unix_date("day"))
    before = F.coalesce(F.sum("posts").over(past.rangeBetween(-days, -1)), F.lit(0))
    rows = daily.select("borough", "day", "posts", (before / days).alias("expected"), F.min("day").over(past).alias("_first"))
    return rows.where(F.datediff("day", "_first") >= days).select(
        "borough", "day", "posts", "expected", F.try_divide(F.col("posts") - F.col("expected"), F.sqrt("expected")).alias("score")
    )


def zone_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """How far the rates of term-matching posts in each zone and its
    neighbours lie jointly above or below those of all zones."""
    lived_in = _zones(spark, folder).where("population > 0")
    counts = zone_term_counts(spark, folder).select("zone_id", "posts")
    rate = F.coalesce("posts", F.lit(0)) / F.col("population")
    rates = lived_in.select("zone_id", "population").join(counts, "zone_id", "left").select("zone_id", rate.alias("rate"))
    return hotspots(rates, zone_neighbours(lived_in))


def home_zone_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Residents who mention a watch term, per zone: (zone_id, users, matching,
    rate).  A user lives in the zone that holds most of their posts, the
    lowest of equals; users without a placed post are left out.

    Posts are counted per user and zone in every task first, so a user with
    very many posts is a few rows.
    """
    posts = parse_posts(_lines(spark, folder)).where("user != ''")
    flagged = with_point(substring_flag(posts, term_list(_terms(spark, folder))), all_posts=True)
    placed = with_zone(flagged.select("user", "hit", "x", "y"), prepare_zones(_zones(spark, folder)))
    counts = placed.groupBy("user", "zone_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("hit").alias("hit"))
    most = F.min(F.when(F.col("zone_id").isNotNull(), F.struct((-F.col("n")).alias("n"), "zone_id")))
    users = counts.groupBy("user").agg(most["zone_id"].alias("zone_id"), F.bool_or("hit").alias("hit")).where("zone_id IS NOT NULL")
    homes = users.groupBy("zone_id").agg(F.count(F.lit(1)).alias("users"), F.count_if("hit").alias("matching"))
    return rate_per_zone(homes, _zones(spark, folder), "matching").select("zone_id", "users", "matching", "rate")


def nearest_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that lie in no zone, each with the nearest zone and the distance
    to it in feet: (line_id, zone_id, distance)."""
    zones = prepare_zones(_zones(spark, folder))
    outside = with_zone(usable_points(_lines(spark, folder)), zones).where("zone_id IS NULL").drop("zone_id")
    outside = store_table(outside, new_shared_path(spark, "outside-posts"))
    return nearest_zone(outside, zones).select("line_id", "zone_id", "distance")


def zone_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of zones that share at least 1 % of the smaller one's area, with
    the posts in both, whose zone depends on the choice of the first or the last:
    (zone_a, zone_b, area, share, posts); areas in square feet."""
    zones = prepare_zones(_zones(spark, folder))
    return points_in_both(usable_points(_lines(spark, folder)), zones, _zone_overlaps(zones))


def post_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Spots where posts with a watch term crowd together, wherever zone
    borders run: (cluster, posts, x, y).  At least five posts lie within 500
    feet of each of a spot's dense posts."""
    return density_clusters(term_posts(_lines(spark, folder), _terms(spark, folder)))
