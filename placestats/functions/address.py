"""Expressions for ticket and street-segment address fields.

House numbers come in two forms: ``N`` and the Queens-style ``N-M``.  Two
comparison keys are offered:

* the integer-array key, ``12-05`` -> ``[12, 5]``; Spark orders arrays
  element by element with a shorter prefix first, which is the natural
  address order;
* the decimal key, ``12-05`` -> ``12.5`` (the second part loses its leading
  zeros and becomes the fraction).  It misorders ``12-10`` below ``12-02``
  and is kept only because some reports were produced that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits, optionally a hyphen and more ASCII digits; \z is the absolute
# end of input, so a trailing newline does not slip through.
HOUSE_NUMBER_PATTERN = r"^[0-9]+(-[0-9]+)?\z"

# Years the trend reports cover by default.
TREND_YEARS = (2015, 2016, 2017, 2018, 2019)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL or the empty string (no trimming)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def house_key_array(c) -> Column:
    """``N`` -> ``[N]``, ``N-M`` -> ``[N, M]`` as bigints; any other form, or a
    part beyond a signed 64-bit integer, gives NULL."""
    c = _col(c)
    first, last = (F.substring_index(c, "-", n).try_cast("bigint") for n in (1, -1))
    ok = c.rlike(HOUSE_NUMBER_PATTERN) & first.isNotNull() & last.isNotNull()
    return F.when(ok, F.when(c.contains("-"), F.array(first, last)).otherwise(F.array(first)))


def house_key_decimal_from_array(key) -> Column:
    """Decimal key from an array key: ``[N]`` -> N.0, ``[N, M]`` -> N.M."""
    key = _col(key)
    text = F.when(
        F.size(key) == 2,
        F.concat(F.get(key, 0).cast("string"), F.lit("."), F.get(key, 1).cast("string")),
    ).otherwise(F.get(key, 0).cast("string"))
    return text.cast("double")


def bound_key_array(c) -> Column:
    """Range bound of a segment side: blank -> ``[0]``, else as house_key_array."""
    c = _col(c)
    return F.when(c == F.lit(""), F.array(F.lit(0).cast("bigint"))).otherwise(house_key_array(c))


def bound_key_decimal(c) -> Column:
    """Range bound as a decimal key: blank -> 0.0, else as the decimal key."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(0.0)).otherwise(
        house_key_decimal_from_array(house_key_array(c))
    )


def street_side(key) -> Column:
    """1 (left) when the last part of the house number is odd, else 0 (right)."""
    return (F.element_at(_col(key), -1) % 2).cast("int")


def year_part(issue_date) -> Column:
    """Third '/'-separated part of an issue date, as text, or NULL."""
    return F.get(F.split(_col(issue_date), "/"), 2)


def calendar_day(issue_date) -> Column:
    """The real calendar date written as month/day/year, else NULL.

    Month and day may have one or two digits; impossible dates such as
    ``17/41/2016`` or ``02/30/2019`` give NULL.
    """
    parts = F.split(_col(issue_date), "/")
    m, d, y = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ok = m.rlike(r"^[0-9]{1,2}\z") & d.rlike(r"^[0-9]{1,2}\z") & y.rlike(r"^[0-9]{4}\z")
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def linear_slope(counts: list[Column], years: tuple[int, ...]) -> Column:
    """Least-squares slope of count on year, as one exact integer ratio.

    With k years x_i, the weights w_i = k*x_i - sum(x) give
    slope = sum(w_i * n_i) / sum(w_i * x_i); the denominator is a constant,
    so Spark and any SQL engine compute the same double.
    """
    k = len(years)
    total = sum(years)
    weights = [k * y - total for y in years]
    denom = sum(w * y for w, y in zip(weights, years))
    num = None
    for w, n in zip(weights, counts):
        term = n * F.lit(w)
        num = term if num is None else num + term
    return (num / F.lit(denom)).cast("double")
