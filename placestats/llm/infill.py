"""Fill-in-the-middle transformation: move the middle of a text to its end.

A text is a row of units: runs of the letters A-Z, and single other
characters.  Two random ranks cut it into prefix, middle and suffix, which are
then written in another order behind markers.

The cuts are found in an indexable skip list over the text's bytes.  Each link
of an express lane carries its width in units and in code points.  A search
runs along the highest lane while the units passed stay below the rank, then
goes on in the lane underneath, so it ends at the exact byte and knows how
many code points precede it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestats.llm.batches import quoted, slices, without

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the next higher lane spans.
STRIDE = 16
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_NEW = "units long, form string, prefix_chars long, middle_chars long, infill string"


class SkipList:
    """Units and code points of a UTF-8 text, found by rank."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        letter = _LETTER[data]
        char = (data & 0xC0) != 0x80
        unit = char.copy()
        unit[1:] &= ~(letter[1:] & letter[:-1])
        self.size, self.units, self.chars = len(data), int(unit.sum()), int(char.sum())
        #: From the lowest lane, whose links are single bytes, upwards.
        self.lanes = [(unit.view(np.int8), char.view(np.int8))]
        while len(self.lanes[-1][0]) > STRIDE:
            at = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(w, at, dtype=np.int64) for w in self.lanes[-1]))

    def find(self, rank: int) -> tuple[int, int]:
        """Byte and code point at which unit number ``rank`` begins; the
        text's end for the rank after its last unit."""
        if rank >= self.units:
            return self.size, self.chars
        link, left, chars = 0, rank, 0
        for units, points in reversed(self.lanes):
            link *= STRIDE
            # The next units are all passed, or the unit begins in this link.
            for u, c in zip(units[link : link + STRIDE].tolist(), points[link : link + STRIDE].tolist(), strict=True):
                if u > left:
                    break
                left, chars, link = left - u, chars + c, link + 1
        return link, chars


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers below 2**32 that depend on seed and key alone; a null key
    counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(digest, i * 8 + 1, F.lit(8)), 16, 10).cast("long"))


def transform(df: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Add ``infill``, the rearranged text, and how it was made.

    ``percent`` of the texts are rearranged, of those ``suffix_first`` percent
    with the suffix in front (form ``spm``) and the others with the prefix in
    front (``psm``).  The rest, empty texts and texts that hold a marker stay as
    they are (``plain``) and have no ``prefix_chars`` and ``middle_chars``.
    ``units`` counts the units of the whole text.

    A null text counts as empty.  Equal ids get equal draws.  Existing columns
    of the new names are replaced; others pass through.
    """
    new = T.StructType.fromDDL(_NEW)
    kept = without(df, new.names)
    names = kept.columns + new.names
    source = kept.select("*", draws(F.col(quoted(id_col)), seed).alias("_draws"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("_text"))

    def one(text: str, h: list[int]) -> tuple:
        raw = text.encode()
        index = SkipList(raw)
        plain = not raw or h[2] % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE))
        if plain:
            return index.units, "plain", None, None, text
        first, last = sorted((h[0] % (index.units + 1), h[1] % (index.units + 1)))
        (a, before), (b, until) = index.find(first), index.find(last)
        prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
        if h[3] % 100 < suffix_first:
            return index.units, "spm", before, until - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return index.units, "psm", before, until - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            rows = [one(t, h) for t, h in zip(b.columns[-1].to_pylist(), b.columns[-2].to_pylist(), strict=True)]
            made = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-2], *made], names=names)

    return source.mapInArrow(run, T.StructType(kept.schema.fields + new.fields))


def restored(infill: Column, form: Column) -> Column:
    """The original text of a rearranged one.

    No part of such a text holds a marker, so the markers are the only ones.
    """
    part = F.split(infill, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "plain", infill)
        .when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
        .when(form == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1)))
    )
