"""Streaming versions of the trend, zone-rate and word-frequency jobs.

Each job reads new files of a folder as a stream, keeps its progress in a
checkpoint folder, and writes a new version of its result after every
micro-batch (``sources.versions``), so readers always find a whole table.  The
last few versions of a run stay.

* ``segment_trend_stream`` uses Spark's own stateful streaming aggregation:
  the state store holds the running counts and the checkpoint makes a restart
  resume exactly where it stopped.
* ``zone_term_rate_stream`` and ``word_frequency_stream`` match terms, whose
  plan depends on the size of the list, so each micro-batch is an ordinary
  job that adds its counts to the totals of the batch before.  A batch that
  runs again replaces its own totals, and missing ones stop the stream.
* ``daily_ticket_counts_watermarked`` closes each issue day once the event
  time watermark passes it and drops rows that arrive later.

All folders (input, checkpoint, output) must be on storage every executor
shares; nothing is kept on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placestats.functions.address import TREND_YEARS
from placestats.operators.address_join import range_join
from placestats.operators.posts import parse_posts, with_point
from placestats.operators.segments import segment_intervals
from placestats.operators.terms import substring_flag, term_list
from placestats.operators.tickets import clean_tickets, ticket_days
from placestats.operators.trend import pivot_trend
from placestats.operators.words import word_frequency
from placestats.operators.zones import pick_zone, prepare_zones, rate_per_zone
from placestats.sources.versions import RecentVersions, version_path


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """New Parquet files of ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(writer, checkpoint: str, until_done: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="30 seconds")
    return writer.start()


def segment_trend_stream(
    spark: SparkSession,
    tickets_folder: str,
    tickets_schema: StructType,
    segments: DataFrame,
    counties: DataFrame,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
):
    """Keep the segment trend table at ``output`` current.

    Each batch of new ticket rows is cleaned and range-joined to the static
    intervals; the running (segment_id, year) counts live in the streaming
    state, and after every batch the full report, zero rows included, is
    rewritten.  Lateness does not matter: a row counts in its issue year.
    """
    stream = read_stream(spark, tickets_folder, tickets_schema, files_per_batch)
    cleaned = clean_tickets(stream, counties).select(
        "year", "borough", "street", "side", "house_key"
    )
    matches = range_join(cleaned, segment_intervals(segments))
    counts = matches.groupBy("segment_id", "year").agg(F.count(F.lit(1)).alias("n"))
    ids = segments.select("segment_id")
    trends = RecentVersions(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        trends.write(pivot_trend(batch, ids, TREND_YEARS), batch_id)

    return start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, until_done)


def word_frequency_stream(
    spark: SparkSession,
    lines_folder: str,
    lines_schema: StructType,
    terms: DataFrame,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
):
    """Running word occurrence counts over term-matching posts."""
    stream = read_stream(spark, lines_folder, lines_schema, files_per_batch)
    frequencies = RecentVersions(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        posts = parse_posts(batch, repair=False).select("line_id", "text")
        matching = substring_flag(posts, term_list(terms)).where("hit").drop("hit")
        frequencies.write(add_totals(word_frequency(matching), output, batch_id), batch_id)

    return start(stream.writeStream.foreachBatch(publish), checkpoint, until_done)


def add_totals(counts: DataFrame, totals: str, batch_id: int) -> DataFrame:
    """``counts`` (key, number) added to the totals of the batch before, which
    must exist."""
    key, number = counts.columns
    if batch_id > 0:
        earlier = counts.sparkSession.read.schema(counts.schema).parquet(version_path(totals, batch_id - 1))
        counts = earlier.unionByName(counts)
    return counts.groupBy(key).agg(F.sum(number).cast("bigint").alias(number))


def zone_term_rate_stream(
    spark: SparkSession,
    lines_folder: str,
    lines_schema: StructType,
    zones: DataFrame,
    terms: DataFrame,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
):
    """Keep the zone term rate table at ``output`` current.

    A post line arrives in exactly one batch, so its zone pick is complete
    within the batch.  The totals are one small per-zone table for each batch,
    kept under the checkpoint folder.
    """
    stream = read_stream(spark, lines_folder, lines_schema, files_per_batch)
    totals = f"{checkpoint.rstrip('/')}/totals"
    prepared = prepare_zones(zones)
    kept_totals, rates = RecentVersions(totals), RecentVersions(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        pts = with_point(parse_posts(batch)).select("line_id", "x", "y", "text")
        hits = substring_flag(pts, term_list(terms)).where("hit").select("line_id", "x", "y")
        counts = pick_zone(hits, prepared, "first").groupBy("zone_id").agg(F.count(F.lit(1)).alias("posts"))
        current = spark.read.parquet(kept_totals.write(add_totals(counts, totals, batch_id), batch_id))
        rates.write(rate_per_zone(current, zones).select("zone_id", "rate"), batch_id)

    return start(stream.writeStream.foreachBatch(publish), f"{checkpoint.rstrip('/')}/offsets", until_done)


def daily_ticket_counts_watermarked(
    spark: SparkSession,
    tickets_folder: str,
    tickets_schema: StructType,
    counties: DataFrame,
    checkpoint: str,
    output: str,
    delay: str = "30 days",
    files_per_batch: int | None = None,
    until_done: bool = True,
):
    """Cleaned tickets per issue day from a receipt-ordered stream.

    The event time is the issue day; the watermark trails the latest issue
    day seen by ``delay``.  A day's count is appended once the watermark
    passes the day's end, and rows for days already closed are dropped.
    Days still open when the stream stops are not yet written.  Issue days
    after the day of receipt are typing errors; they are left out, since one
    of them would close every day before it.
    """
    stream = read_stream(spark, tickets_folder, tickets_schema, files_per_batch)
    days = ticket_days(clean_tickets(stream, counties)).where(F.col("issue_day") <= F.to_date("received_at"))
    days = days.withColumn("issue_ts", F.col("issue_day").cast("timestamp"))
    counts = (
        days.withWatermark("issue_ts", delay)
        .groupBy(F.window("issue_ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        # Windows start at midnight UTC; their last moment lies in the issue day in every time zone.
        .select(F.to_date(F.col("w.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("issue_day"), "n")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", output)
    return start(writer, checkpoint, until_done)
