"""Ticket validation, quarantine and de-duplication.

A ticket row passes when, in this order of checks,

1. ``blank``: issue_date, violation_county, house_number and street_name are
   all non-NULL and non-empty (no trimming);
2. ``year``: the third '/'-separated part of issue_date is exactly one of
   the wanted years as text (month and day are not checked);
3. ``county``: violation_county equals an alias of the county table exactly;
4. ``house_number``: ASCII ``N`` or ``N-M`` with parts that fit a bigint.

Passing rows get ``year``, ``borough``, ``street`` (lower-cased, spaces
kept), ``house_key`` (array of bigints) and ``side`` (1 odd, 0 even).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.address import (
    TREND_YEARS,
    calendar_day,
    house_key_array,
    is_blank,
    street_side,
    year_part,
)
from placestats.operators.common import broadcast_if_small

TICKET_COLUMNS = (
    "summons_number",
    "plate_id",
    "registration_state",
    "issue_date",
    "violation_code",
    "violation_time",
    "violation_county",
    "house_number",
    "street_name",
    "source_file",
    "received_at",
)

REJECT_REASONS = ("blank", "year", "county", "house_number")


def classify_tickets(
    tickets: DataFrame, counties: DataFrame, years=TREND_YEARS
) -> DataFrame:
    """Every ticket row with its derived fields and ``reason`` (NULL = kept).

    ``counties`` has columns ``alias`` and ``borough``; it is joined by a
    size-checked broadcast, so the ticket side is never shuffled for it.
    """
    year_texts = [str(y) for y in years]
    lookup = broadcast_if_small(
        counties.select(F.col("alias").alias("_alias"), F.col("borough").alias("_borough"))
    )
    joined = tickets.join(lookup, tickets["violation_county"] == lookup["_alias"], "left")
    key = house_key_array("house_number")
    yr = year_part("issue_date")
    blank = (
        is_blank("issue_date")
        | is_blank("violation_county")
        | is_blank("house_number")
        | is_blank("street_name")
    )
    reason = (
        F.when(blank, F.lit("blank"))
        .when(yr.isNull() | ~yr.isin(year_texts), F.lit("year"))
        .when(F.col("_alias").isNull(), F.lit("county"))
        .when(key.isNull(), F.lit("house_number"))
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("year", F.when(F.col("reason").isNull(), yr.cast("int")))
        .withColumn("borough", F.when(F.col("reason").isNull(), F.col("_borough")))
        .withColumn("street", F.when(F.col("reason").isNull(), F.lower("street_name")))
        .withColumn("house_key", F.when(F.col("reason").isNull(), key))
        .withColumn("side", street_side("house_key"))
        .drop("_alias", "_borough")
    )


def clean_tickets(tickets: DataFrame, counties: DataFrame, years=TREND_YEARS) -> DataFrame:
    """Passing rows with summons_number, year, borough, street, house_key, side
    plus the untouched ticket columns that later jobs need."""
    keep = [c for c in ("plate_id", "source_file", "issue_date", "received_at") if c in tickets.columns]
    return (
        classify_tickets(tickets, counties, years)
        .where(F.col("reason").isNull())
        .select("summons_number", "year", "borough", "street", "house_key", "side", *keep)
    )


def ticket_rejects(tickets: DataFrame, counties: DataFrame, years=TREND_YEARS) -> DataFrame:
    """Rows that fail a check, with the first failing check as ``reason``."""
    return (
        classify_tickets(tickets, counties, years)
        .where(F.col("reason").isNotNull())
        .select(
            "summons_number",
            "source_file",
            "issue_date",
            "violation_county",
            "house_number",
            "street_name",
            "reason",
        )
    )


def latest_tickets(tickets: DataFrame, by: tuple[str, ...] = ("summons_number",)) -> DataFrame:
    """One row per summons_number: the latest received version.  With
    received_at in ``by``, the version of each moment of receipt.

    Ties on received_at go to the largest violation_code, then the smallest
    source_file, then the smallest remaining columns in table order.  The
    choice is a ``min`` over one ordering struct, aggregated partially in
    every task before the shuffle, so a summons number repeated on a large
    share of the rows never gathers its rows in one task.  The struct holds
    every column, so the row is read back from it and shuffled only once.
    """
    cols = [c for c in TICKET_COLUMNS if c in tickets.columns]
    first = ("received_at", "violation_code", "source_file")
    rest = [c for c in cols if c not in ("summons_number", *first)]
    order = F.struct(
        (-F.unix_micros("received_at")).alias("received_at"),
        (-F.col("violation_code").cast("bigint")).alias("violation_code"),
        *[F.col(c) for c in ("source_file", *rest)],
    )
    chosen = {c: F.col(f"_row.{c}") for c in cols if c not in by}
    if "received_at" in chosen:
        chosen["received_at"] = F.timestamp_micros(-chosen["received_at"])
    if "violation_code" in chosen:
        chosen["violation_code"] = (-chosen["violation_code"]).cast(tickets.schema["violation_code"].dataType)
    return (
        tickets.groupBy(*by)
        .agg(F.min(order).alias("_row"))
        .select(*by, *[value.alias(c) for c, value in chosen.items()])
        .select(*cols)
    )


def ticket_days(cleaned: DataFrame) -> DataFrame:
    """Cleaned tickets with ``issue_day``, the real calendar date written in
    issue_date; rows without one are left out."""
    return cleaned.withColumn("issue_day", calendar_day("issue_date")).where(
        F.col("issue_day").isNotNull()
    )
