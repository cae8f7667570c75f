"""Readers for the raw file formats and writers for the job outputs.

Record width matters (tickets need at least 42 fields, segments 29, posts
7), and Spark's CSV reader cannot tell a missing field from an empty one.
So CSV files are read as raw lines -- through the CSV reader with a
delimiter and quote that never occur, which still skips the header of every
file -- and split by the quote-aware splitter of ``functions.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.functions.text import decode_field, raw_fields

# Zero-based field positions of the ticket CSV.
TICKET_FIELDS = {
    "summons_number": 0,
    "plate_id": 1,
    "registration_state": 2,
    "issue_date": 4,
    "violation_code": 5,
    "violation_time": 19,
    "violation_county": 21,
    "house_number": 23,
    "street_name": 24,
}
TICKET_MIN_FIELDS = 42

# Zero-based field positions of the street segment CSV.
SEGMENT_FIELDS = {
    "segment_id": 0,
    "left_low": 2,
    "left_high": 3,
    "right_low": 4,
    "right_high": 5,
    "label": 10,
    "borough": 13,
    "full_name": 28,
}
SEGMENT_MIN_FIELDS = 29

_NEVER = "\u0001"


def file_name() -> F.Column:
    """Name of the source file a row came from: the file's own name, or the
    value of a Hive-style ``source_file=<name>`` parent folder."""
    # Paths are URL-encoded, but a plus sign stands for itself.
    end = F.substring_index("_metadata.file_path", "/", -2)
    path = F.url_decode(F.replace(end, F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract(path, r"source_file=([^/]+)/[^/]+$", 1)
    return F.coalesce(F.nullif(folder, F.lit("")), F.regexp_extract(path, r"([^/]+)$", 1))


def read_csv_lines(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Raw lines of every CSV file under ``path`` (recursively), each file's
    header skipped, with ``source_file`` (the file name) and ``received_at``
    (the file's modification time)."""
    df = (
        spark.read.schema("line string")
        .option("header", header)
        .option("sep", _NEVER)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NEVER)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    return df.select(
        F.coalesce("line", F.lit("")).alias("line"),
        file_name().alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def positional(lines: DataFrame, fields: dict[str, int], min_fields: int, sep: str = ",") -> DataFrame:
    """Records of at least ``min_fields`` fields, named by position.

    Only the named fields are decoded, and only in lines with a quote.  Both
    they and the split are materialized by exploding one-element arrays, so that
    no later use or filter of a field splits the line again.
    """
    keep = [c for c in lines.columns if c != "line"]
    quoted = F.col("line").contains('"').alias("_q")
    split = lines.select(*keep, quoted, F.explode(F.array(raw_fields("line", sep))).alias("_f")).where(F.size("_f") >= min_fields)
    # One function for all fields: written out for each, the generated code gets too long to be compiled.
    found = F.array(*[F.get("_f", i) for i in fields.values()])
    decoded = F.when(F.col("_q"), F.transform(found, decode_field)).otherwise(found)
    named = [F.get("_n", i).alias(name) for i, name in enumerate(fields)]
    return split.select(*keep, F.explode(F.array(decoded)).alias("_n")).select(*keep, *named)


def read_ticket_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ticket CSV folder as rows with the ticket table's columns."""
    t = positional(read_csv_lines(spark, path), TICKET_FIELDS, TICKET_MIN_FIELDS)
    return t.select(
        F.col("summons_number").try_cast("bigint").alias("summons_number"),
        "plate_id",
        "registration_state",
        "issue_date",
        F.col("violation_code").try_cast("int").alias("violation_code"),
        "violation_time",
        "violation_county",
        "house_number",
        "street_name",
        "source_file",
        "received_at",
    )


def read_segment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Street segment CSV as rows with the segment table's columns.

    ``row_no`` follows file order within one file (monotonically increasing
    ids rise with the split offset); borough is NULL when blank.
    """
    s = positional(read_csv_lines(spark, path), SEGMENT_FIELDS, SEGMENT_MIN_FIELDS)
    return s.select(
        "segment_id",
        F.monotonically_increasing_id().alias("row_no"),
        "left_low",
        "left_high",
        "right_low",
        "right_high",
        "label",
        F.col("borough").try_cast("int").alias("borough"),
        "full_name",
    )


def read_post_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless post files as raw lines: line_id, source_file, line."""
    df = spark.read.option("recursiveFileLookup", True).text(path)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        file_name().alias("source_file"),
        F.col("value").alias("line"),
    )


def read_term_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One term per line; ``list_no`` is the 1-based position of the file."""
    frames = [
        spark.read.text(p).select(F.lit(i + 1).alias("list_no"), F.col("value").alias("term"))
        for i, p in enumerate(paths)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_geojson_zones(
    spark: SparkSession, path: str, id_prop: str = "plctract10", pop_prop: str = "plctrpop10"
) -> DataFrame:
    """A GeoJSON FeatureCollection of Polygon / MultiPolygon zones as
    zone_id, population, geom_type, geometry (part, ring, vertex, [x, y]).

    Coordinates are read as raw JSON text and parsed per geometry type, since
    the two types nest to different depths.  One collection file is read by
    one task, so a very large layer should be split into several files.
    """
    schema = (
        "features array<struct<properties: map<string, string>, "
        "geometry: struct<type: string, coordinates: string>>>"
    )
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    f = raw.select(F.explode("features").alias("f")).select(
        F.col("f.properties").getItem(id_prop).alias("zone_id"),
        F.col("f.properties").getItem(pop_prop).try_cast("bigint").alias("population"),
        F.col("f.geometry.type").alias("geom_type"),
        F.col("f.geometry.coordinates").alias("coords"),
    )
    multi = "array<array<array<array<double>>>>"
    geometry = F.when(
        F.col("geom_type") == "Polygon", F.from_json(F.concat(F.lit("["), "coords", F.lit("]")), multi)
    ).otherwise(F.from_json("coords", multi))
    return f.select("zone_id", "population", "geom_type", geometry.alias("geometry"))


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, in the frame's order.

    A sorted frame is written as range partitions, so the part files taken
    in name order hold the lines in sort order; no single task ever holds
    the whole output.
    """
    df.select(column).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV rows, in the frame's order (part files in name order)."""
    (
        df.write.mode("overwrite")
        .option("header", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table; partitions present in ``df`` are replaced, so writing
    the same rows again leaves the table unchanged."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps do not
    compute it again."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
