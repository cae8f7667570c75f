"""Address range join: ticket addresses against street-side intervals.

A ticket fits an interval when borough, street name and side are equal and
``low <= house_key <= high``.  Joining on the three equality keys alone
would compare every address of a street with every interval of that street,
which is quadratic on a long street such as Broadway.  So both sides also
carry a *house bucket*: the first house-number part divided by a block
width.  An address lies in exactly one bucket; an interval is listed once per
bucket it spans.  Since ``low <= key <= high`` implies
``bucket(low) <= bucket(key) <= bucket(high)`` for any non-decreasing bucket
function, the extra equi-key drops no match, and the range check is a
residual on a handful of rows.

Buckets come in levels, each eight times as wide as the one before.  An
interval lies on the narrowest level where it spans few buckets, and an
address is looked up once on every level that some interval uses, which is
nearly always one.  So very long ranges are neither capped nor matched apart.

The join is a plain DataFrame join: Catalyst picks broadcast or sort-merge by
size, and adaptive execution splits skewed keys at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# House numbers per bucket: one city block.
BLOCK_WIDTH = 100
# An interval is listed in at most one bucket more than this.
MAX_SPAN = 8
# Decimal keys beyond this are clamped before bucketing (monotone, so exact).
_DECIMAL_CLAMP = 1.0e17


def _bucket(key: Column, kind: str, width: int) -> Column:
    if kind == "array":
        return F.floor(F.element_at(key, 1) / F.lit(width)).cast("bigint")
    return F.floor(F.least(key, F.lit(_DECIMAL_CLAMP)) / F.lit(float(width))).cast("bigint")


def range_join(probe: DataFrame, intervals: DataFrame, key_kind: str = "array", width: int = BLOCK_WIDTH) -> DataFrame:
    """Inner join of ``probe`` rows (borough, street, side, house_key, ...)
    with ``intervals`` (borough, name, side, low, high, ...).

    Returns the probe columns plus the interval columns other than the join
    keys; one row per (probe row, fitting interval).
    """
    usable = intervals.where(
        F.col("borough").isNotNull()
        & F.col("name").isNotNull()
        & F.col("low").isNotNull()
        & F.col("high").isNotNull()
        & (F.col("low") <= F.col("high"))
    )
    iv_cols = [c for c in intervals.columns if c not in ("borough", "name", "side")]
    first, last = (_bucket(F.col(c), key_kind, width) for c in ("low", "high"))
    span = last - first + 1
    level = F.when(span <= MAX_SPAN, 0).otherwise(F.ceil(F.log2(span / MAX_SPAN) / 3)).cast("int")
    leveled = usable.select(
        F.col("borough").alias("_i_borough"),
        F.col("name").alias("_i_name"),
        F.col("side").alias("_i_side"),
        *iv_cols,
        level.alias("_i_level"),
        first.alias("_first"),
        last.alias("_last"),
    )
    iv = leveled.select(
        "*", F.explode(F.sequence(_wider("_first", "_i_level"), _wider("_last", "_i_level"))).alias("_i_bucket")
    ).drop("_first", "_last")
    levels = leveled.select(F.collect_set("_i_level")).scalar()
    at = probe.withColumn("_bucket", _bucket(F.col("house_key"), key_kind, width)).withColumn("_level", F.explode(levels))
    p = at.withColumn("_bucket", _wider("_bucket", "_level"))
    fits = (
        (p["borough"] == iv["_i_borough"])
        & (p["street"] == iv["_i_name"])
        & (p["side"] == iv["_i_side"])
        & (p["_level"] == iv["_i_level"])
        & (p["_bucket"] == iv["_i_bucket"])
        & (p["house_key"] >= iv["low"])
        & (p["house_key"] <= iv["high"])
    )
    return p.join(iv, fits, "inner").select(*probe.columns, *iv_cols)


def _wider(bucket: str, level: str) -> Column:
    """The bucket of the level that holds a bucket of level 0."""
    return F.expr(f"shiftright({bucket}, 3 * {level})")


def address_counts(cleaned: DataFrame, *group: str) -> DataFrame:
    """Cleaned tickets pre-aggregated per address (and ``group`` columns).

    Many tickets share an address, so aggregating before the range join
    (with map-side partial aggregation) shrinks the join input and defuses
    hot streets before any shuffle.
    """
    return cleaned.groupBy("borough", "street", "side", "house_key", *group).agg(
        F.count(F.lit(1)).alias("n")
    )


def decimal_probe(probe: DataFrame) -> DataFrame:
    """Replace the array house key with its decimal form."""
    from placestats.functions.address import house_key_decimal_from_array

    return probe.withColumn("house_key", house_key_decimal_from_array("house_key"))
