"""A log of tickets that were changed after they were first received.

The rows received so far lie in a table beside the stream's progress.  Each batch
adds its own, and compares the versions of those tickets that it is not the first
to bring, so a correction is paired with what it replaces however late it comes.
Files may be cut anywhere: when rows of one moment are spread over batches and a
later one turns out to be the version of that moment, its entry is written
again with a higher revision, and ``corrections`` reads the last one.  A batch
that runs again replaces its own rows and entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placestats.operators.common import broadcast_if_small
from placestats.operators.tickets import TICKET_COLUMNS, latest_tickets
from placestats.sources.versions import write_version
from placestats.streaming.jobs import read_stream, start

COMPARED = [c for c in TICKET_COLUMNS if c not in ("summons_number", "received_at", "source_file")]
MOMENT = ("summons_number", "received_at")
# Ticket numbers alone take little room, so more of them than of other rows are broadcast.
MAX_NUMBERS = 2_000_000
LOG = "summons_number long, corrected_at timestamp, received_at timestamp, changed array<string>, old_code int, new_code int, revision long"


def batch_entries(received: DataFrame, batch: int) -> DataFrame:
    """Log entries that follow from the rows of ``batch``, where ``received``
    holds those of all batches up to it, numbered by ``v``.

    An entry without changes stands where an earlier one may have to go.  Most
    tickets come once; only the numbers of all rows are compared to leave them out.
    """
    tickets = received.groupBy("summons_number").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("v"))
    again = tickets.where((F.col("n") > 1) & (F.col("v") == batch)).select("summons_number")
    rows = received.join(broadcast_if_small(again, MAX_NUMBERS), "summons_number", "left_semi")
    seen = rows.groupBy(*MOMENT).agg(F.min("v").alias("first"), F.max("v").alias("last"))
    rows = latest_tickets(rows, MOMENT).join(seen, list(MOMENT))
    in_order = Window.partitionBy("summons_number").orderBy("received_at")
    before = F.lag(F.struct("received_at", "last", *COMPARED)).over(in_order)
    pairs = rows.withColumn("before", before).where("before IS NOT NULL")
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull())
    return pairs.where((F.col("last") == batch) | (F.col("before.last") == batch)).select(
        "summons_number",
        F.col("received_at").alias("corrected_at"),
        F.col("before.received_at").alias("received_at"),
        changed.alias("changed"),
        F.col("before.violation_code").alias("old_code"),
        F.col("violation_code").alias("new_code"),
        F.lit(batch).cast("long").alias("revision"),
        "first",
    ).where((F.size("changed") > 0) | (F.col("first") < batch)).drop("first")


def late_corrections_stream(
    spark: SparkSession,
    tickets_folder: str,
    tickets_schema: StructType,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
):
    """Add to the log at ``output`` while ticket files arrive in order of
    receipt.  Rows without a number or a time of receipt are left out."""
    stream = read_stream(spark, tickets_folder, tickets_schema, files_per_batch)
    rows = stream.where("summons_number IS NOT NULL AND received_at IS NOT NULL").select(*TICKET_COLUMNS)
    table = f"{checkpoint.rstrip('/')}/received"
    numbered = StructType(rows.schema.fields).add("v", "long")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table, batch_id)
        received = batch.sparkSession.read.schema(numbered).parquet(table).where(F.col("v") <= batch_id)
        write_version(batch_entries(received, batch_id), output, batch_id)

    return start(rows.writeStream.foreachBatch(publish), f"{checkpoint.rstrip('/')}/offsets", until_done)


def corrections(spark: SparkSession, output: str) -> DataFrame:
    """One row for each correction in the log: (summons_number, corrected_at,
    received_at, changed, old_code, new_code)."""
    entry = F.struct("received_at", "changed", "old_code", "new_code")
    last = spark.read.schema(LOG).parquet(output).groupBy("summons_number", "corrected_at").agg(F.max_by(entry, "revision").alias("e"))
    return last.where(F.size("e.changed") > 0).select("summons_number", "corrected_at", "e.received_at", "e.changed", "e.old_code", "e.new_code")
