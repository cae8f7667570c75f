"""Expressions for delimited records, tokens and word runs.

Records are split with one regular expression evaluated in the JVM, so no
row ever enters a Python worker.  A field that starts with ``"`` runs to the
next quote that is not doubled (``""`` stands for one quote) and delimiters
inside it do not split; text after the closing quote up to the next
delimiter is kept, as Python's ``csv`` module does.  A quote that is never
closed runs to the end of the line.  Possessive quantifiers keep the regular
expression linear and free of deep backtracking on long posts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word runs (n-grams) go up to this many tokens.
MAX_PHRASE_TOKENS = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once.

    Catalyst inlines a column's defining expression into every place that
    uses it, including the body of a higher-order function, where it would
    be evaluated again for every array element (re-parsing a whole line per
    term, say).  Passing the value through a one-element array makes it a
    lambda variable, computed once per row.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def field_pattern(sep: str) -> str:
    """Regex matching one delimiter followed by one field (group 1)."""
    s = re.escape(sep)
    return rf'{s}("(?:[^"]++|"")*+(?:"[^{s}]*+)?|[^{s}]*+)'


def decode_field(f: Column) -> Column:
    """A field of ``raw_fields`` without its quotes."""
    inner = F.regexp_extract(f, r'(?s)^"((?:[^"]++|"")*+)', 1)
    after = F.regexp_extract(f, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    return F.when(f.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), after)).otherwise(f)


def raw_fields(line, sep: str = "|") -> Column:
    """All fields of a delimited record as written, quotes included.

    A delimiter is put in front of the line so that every field, the first
    included, is matched as "delimiter + field"; an empty line gives one
    empty field.  A line without quotes is split at its delimiters, which
    takes a fraction of the time.
    """
    line = _col(line)
    quoted_line = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern(sep)), 1)
    return F.when(line.contains('"'), quoted_line).otherwise(F.split(line, re.escape(sep), -1))


def split_fields(line, sep: str = "|") -> Column:
    """All fields of a delimited record, quotes removed."""
    return F.transform(raw_fields(line, sep), decode_field)


def split_fields_repaired(line, sep: str = "|") -> Column:
    """Fields of a record, re-split when the first field still holds the
    delimiter (a line that was quoted whole)."""
    fields = split_fields(line, sep)
    first = F.get(fields, 0)
    return F.when(first.contains(sep), split_fields(first, sep)).otherwise(fields)


def tokens(text, strip: str = "") -> Column:
    """Split on single spaces, keeping case and empty tokens; characters in
    ``strip`` are deleted first."""
    t = _col(text)
    if strip:
        t = F.translate(t, strip, "")
    return F.split(t, " ", -1)


def phrase_bound(toks: Column, max_n: int = MAX_PHRASE_TOKENS, whole_text: bool = True) -> Column:
    """Longest run length: min(max_n, k), or min(max_n, k - 1) (at least 1)
    when runs must stop one token short of the whole text."""
    k = F.size(toks)
    if whole_text:
        return F.least(F.lit(max_n), k)
    return F.greatest(F.lit(1), F.least(F.lit(max_n), k - 1))


def quoted(value) -> Column:
    """The text in quotes as Python writes it: double quotes if it holds
    single ones alone, with what would end the quotes or the line escaped."""
    text = F.col(value) if isinstance(value, str) else value
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\0", "\\x00")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    single = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.contains(text, F.lit("'")) & ~F.contains(text, F.lit('"'))
    return F.when(double, F.concat(F.lit('"'), text, F.lit('"'))).otherwise(single)
