"""Streaming jobs: results after all files equal the batch jobs, and a
restart from the checkpoint neither double counts nor misses rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from placestats.operators import terms
from placestats.operators.tickets import TICKET_COLUMNS, clean_tickets, latest_tickets, ticket_days
from placestats.plans import segments, words
from placestats.sources.tables import read_table
from placestats.streaming import corrections, jobs


def _stage(df, order, folder, parts):
    """Write ``df`` as ``parts`` files in ``order``, one write after another
    (a global window is fine for these few thousand test rows)."""
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{folder}/chunk={i:03d}")


def test_missing_totals_are_an_error(spark, scratch):
    counts = spark.createDataFrame([("a", 1)], "word string, freq long")
    with pytest.raises(AnalysisException):
        jobs.add_totals(counts, f"{scratch}/none", 3).collect()


def test_watermarked_days_drop_only_late_rows(spark, sf01, scratch):
    tickets = read_table(spark, sf01, "tickets")
    counties = read_table(spark, sf01, "county_codes")
    _stage(tickets, "received_at", f"{scratch}/in", 4)
    jobs.daily_ticket_counts_watermarked(
        spark, f"{scratch}/in/*", tickets.schema, counties, f"{scratch}/ck", f"{scratch}/out", files_per_batch=1
    ).awaitTermination()
    streamed = {r.issue_day: r.n for r in spark.read.parquet(f"{scratch}/out").collect()}
    full = {
        r.issue_day: r.n
        for r in segments.daily_ticket_counts(spark, sf01).groupBy("issue_day").agg(F.sum("n").alias("n")).collect()
    }
    assert streamed
    for day, n in streamed.items():
        assert 0 < n <= full[day]


def _replay_watermark(batches, delay_days):
    """Brute-force replay of the watermarked daily count, one batch per file.

    The watermark in effect during batch b trails the latest issue day of
    the batches before it by ``delay_days``.  A row is dropped as late when
    its day ended at or before the watermark of the previous batch; a day is
    written once its end is at or before the current watermark.  A final
    batch with no data writes the days the last watermark closes.
    """
    one = dt.timedelta(days=1)
    never = dt.date.min
    marks = [never]
    latest = never
    for rows in batches:
        latest = max([latest, *rows])
        marks.append(latest - dt.timedelta(days=delay_days) if latest != never else never)
    open_days, written = Counter(), {}
    for b, rows in enumerate(batches):
        late_mark = marks[b - 1] if b > 0 else never
        for day in rows:
            if late_mark != never and day + one <= late_mark:
                continue
            open_days[day] += 1
        for day in [d for d in open_days if marks[b] != never and d + one <= marks[b]]:
            written[day] = open_days.pop(day)
    for day in [d for d in open_days if d + one <= marks[-1]]:
        written[day] = open_days.pop(day)
    return written


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_watermarked_days_equal_brute_force_replay(spark, sf01, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _compare_with_replay(spark, sf01, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _compare_with_replay(spark, sf01, scratch):
    tickets = read_table(spark, sf01, "tickets")
    counties = read_table(spark, sf01, "county_codes")
    _stage(tickets, "received_at", f"{scratch}/in", 4)
    jobs.daily_ticket_counts_watermarked(
        spark, f"{scratch}/in/*", tickets.schema, counties, f"{scratch}/ck", f"{scratch}/out", files_per_batch=1
    ).awaitTermination()
    streamed = {r.issue_day: r.n for r in spark.read.parquet(f"{scratch}/out").collect()}
    batches = [
        [r.issue_day for r in ticket_days(clean_tickets(spark.read.parquet(f"{scratch}/in/chunk={i:03d}"), counties)).where("issue_day <= to_date(received_at)").collect()]
        for i in range(1, 5)
    ]
    assert streamed == _replay_watermark(batches, 30)


def test_corrections_are_paired_whatever_the_batches(spark, sf001, scratch):
    """Rows of one moment are made to fall into different batches."""
    tickets = read_table(spark, sf001, "tickets")
    some = tickets.orderBy("summons_number").limit(60)
    changes = [("violation_code", "violation_code + 1", 5), ("plate_id", "'NEW'", 9), ("street_name", "NULL", 9), ("violation_code", "1", 9), ("source_file", "'a'", 20)]
    for column, value, days in changes:
        later = some.withColumn(column, F.expr(value).cast(some.schema[column].dataType))
        tickets = tickets.unionByName(later.withColumn("received_at", F.expr(f"received_at + INTERVAL {days} DAYS")))
    tickets.write.parquet(f"{scratch}/all")
    tickets = spark.read.parquet(f"{scratch}/all")
    _stage(tickets, "received_at", f"{scratch}/whole", 5)
    for i in range(1, 6):  # a restart before each file
        spark.read.parquet(f"{scratch}/whole/chunk={i:03d}").coalesce(1).write.parquet(f"{scratch}/in/chunk={i:03d}")
        corrections.late_corrections_stream(spark, f"{scratch}/in/*", tickets.schema, f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    got = {(r.summons_number, r.corrected_at): tuple(r)[2:] for r in corrections.corrections(spark, f"{scratch}/out").collect()}

    moments = tickets.select("received_at").distinct().collect()
    assert len(moments) < tickets.count()
    # The version of each moment, found by the rule of the current-ticket table.
    by_moment = tickets.withColumn("_n", F.col("summons_number")).withColumn("summons_number", F.xxhash64("_n", "received_at"))
    kept = latest_tickets(by_moment.drop("_n")).join(by_moment.select("summons_number", "_n").distinct(), "summons_number").collect()
    want, last = {}, {}
    compared = [c for c in TICKET_COLUMNS if c not in ("summons_number", "received_at", "source_file")]
    for r in sorted(kept, key=lambda r: (r["_n"], r.received_at)):
        before = last.get(r["_n"])
        changed = [c for c in compared if before and before[c] != r[c]]
        if changed:
            want[r["_n"], r.received_at] = (before.received_at, changed, before.violation_code, r.violation_code)
        last[r["_n"]] = r
    assert got == want and len(want) > 100


def test_corrections_do_not_depend_on_the_order_of_files(spark, scratch):
    """Made-up versions of two tickets: a file with earlier receipts comes last."""
    schema = "summons_number long, plate_id string, registration_state string, issue_date string, violation_code int, violation_time string, violation_county string, house_number string, street_name string, source_file string, received_at timestamp"

    def ticket(number, day, code):
        return (number, "P", "NY", "01/05/2016", code, "0900A", "NY", "11", "MAIN ST", "a.csv", dt.datetime(2016, 2, day))

    for rows in ([ticket(1, 1, 10), ticket(2, 1, 10), ticket(2, 1, 10)], [ticket(1, 9, 30), ticket(2, 9, 20)], [ticket(1, 5, 20), ticket(2, 5, 20)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        corrections.late_corrections_stream(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema, f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    got = sorted((r.summons_number, r.received_at.day, r.corrected_at.day, r.old_code, r.new_code) for r in corrections.corrections(spark, f"{scratch}/out").collect())
    assert got == [(1, 1, 5, 10, 20), (1, 5, 9, 20, 30), (2, 1, 5, 10, 20)]
