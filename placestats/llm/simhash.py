"""SimHash near-duplicates through a Gray-order hierarchical index.

Fingerprints that differ in few bits must agree on one of a few bit blocks,
so rows meet only where they share a block's value.  There they are sorted by
Gray rank, which puts like patterns side by side, and runs of them form the
nodes of a hierarchy.  A node keeps the bits on which all its members agree.
Two nodes whose common bits already differ too often are dropped with
everything below them; the others are compared one level down, to the
fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.batches import add_columns, quoted, store
from placestats.operators.components import connected_components

#: A block value shared by more fingerprints is divided by further blocks.
MOST_ROWS = 1 << 15
FANOUT = 8
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, words: int) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of the text's word
    shingles, A-Z lower-cased; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    n = max(1, len(tokens) - words + 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hashed(joined[a:b], 42) for a, b in zip(starts, ends[min(words, len(tokens)) - 1 :].tolist(), strict=False)), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist()))


def fingerprints(df: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """Add ``simhash`` (long, the 64 bits).  Null and empty texts get 0."""

    def run(texts: pa.Array) -> list:
        raw = texts.cast(pa.binary()).to_pylist()
        return [pa.array(np.array([fingerprint(t or b"", words) for t in raw], np.uint64).view(np.int64))]

    return add_columns(df, text, "simhash long", run)


class Index:
    """Levels of nodes over fingerprints sorted by block value and Gray rank."""

    def __init__(self, block: np.ndarray, prints: np.ndarray):
        self.levels = [(block, block, np.full(len(prints), ~np.uint64(0)), prints)]
        while len(self.levels[-1][0]) > FANOUT:
            low, high, same, bits = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            ones, any_one = np.bitwise_and.reduceat(bits, at), np.bitwise_or.reduceat(bits, at)
            same = np.bitwise_and.reduceat(same, at) & ~(ones ^ any_one)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), same, ones))

    def alike(self, level: int, i: np.ndarray, j: np.ndarray, distance: int) -> np.ndarray:
        low, high, same, bits = self.levels[level]
        near = np.bitwise_count((bits[i] ^ bits[j]) & same[i] & same[j]) <= distance
        return near & (low[i] <= high[j]) & (low[j] <= high[i])


def linked(block: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, smallest fingerprint that it is linked with) for the
    fingerprints linked within a block value, directly or through others.

    Once two nodes' members are all linked with each other, the pair is
    dropped too, so a dense group costs little more than its size.
    """
    order = np.lexsort((gray_rank(prints), block))
    block, prints = block[order], prints[order]
    index = Index(block, prints)
    group = np.arange(len(prints))
    top = len(index.levels) - 1
    n = len(index.levels[top][0])
    i, j = np.triu_indices(n)
    todo = [(top, i, j)]
    while todo:
        level, i, j = todo.pop()
        if len(i) > PAIRS_AT_ONCE:
            half = len(i) // 2
            todo += [(level, i[half:], j[half:]), (level, i[:half], j[:half])]
            continue
        keep = index.alike(level, i, j, distance)
        i, j = i[keep], j[keep]
        if level == 0:
            group = merge(group, i, j)
            continue
        size = FANOUT**level
        at = np.arange(0, len(group), size)
        least, most = np.minimum.reduceat(group, at), np.maximum.reduceat(group, at)
        split = (least[i] != most[i]) | (least[j] != most[j]) | (least[i] != least[j])
        i, j = i[split], j[split]
        below = len(index.levels[level - 1][0])
        for part in range(0, len(i), PAIRS_AT_ONCE // FANOUT**2):
            a, b = (x[part : part + PAIRS_AT_ONCE // FANOUT**2, None] * FANOUT + np.arange(FANOUT) for x in (i, j))
            a, b = np.repeat(a, FANOUT, axis=1).ravel(), np.tile(b, FANOUT).ravel()
            real = (a <= b) & (b < below) if level > 1 else (a < b) & (b < below)
            todo.append((level - 1, a[real], b[real]))
    smallest = np.full(len(prints), np.iinfo(np.int64).max)
    signed = prints.view(np.int64)
    np.minimum.at(smallest, group, signed)
    other = smallest[group]
    moved = other != signed
    return signed[moved], other[moved]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray code."""
    out = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


def merge(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Groups after linking members ``i`` and ``j``; a group's number is its smallest member."""
    while len(i):
        a, b = group[i], group[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        to = np.arange(len(group))
        np.minimum.at(to, np.maximum(a, b), np.minimum(a, b))
        while (to != (up := to[to])).any():
            to = up
        group = to[group]
    return group


def blocks(bits: list[int], distance: int) -> list[int]:
    """Masks that cut ``bits`` into distance + 1 blocks; prints within the
    distance agree on at least one."""
    return [sum(1 << int(b) for b in part) for part in np.array_split(bits, distance + 1)]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b) such that linking them joins all of the distinct ``simhash``
    values that differ in at most ``distance`` bits.

    Prints that more than MOST_ROWS share a block value with are divided
    again by blocks of the remaining bits, up to three times.  By then they
    agree on half of their bits, and the index drops most of their pairs.
    """
    rows, found = prints.select("simhash", F.lit(0).cast("long").alias("mask")), []
    free = {0: list(range(64))}
    for last in (False, False, True):
        cuts = {m: {m | b: [x for x in bits if not b >> x & 1] for b in blocks(bits, distance)} for m, bits in free.items()}
        deeper = F.create_map(*[x for m, to in cuts.items() for x in (F.lit(signed(m)), F.array(*[F.lit(signed(t)) for t in to]))])
        rows = rows.select("simhash", F.explode(deeper[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("value", F.col("simhash").bitwiseAND(F.col("mask")))
        free = {m: bits for to in cuts.values() for m, bits in to.items()}
        if last:
            found.append(rows)
            break
        # At most one value in MOST_ROWS rows is hot, so this table is small.
        hot = store(rows.groupBy("mask", "value").count().where(F.col("count") > MOST_ROWS), "simhash-hot")
        if hot.isEmpty():
            found.append(rows)
            break
        hot = F.broadcast(hot.drop("count"))
        found.append(rows.join(hot, ["mask", "value"], "left_anti"))
        rows = rows.join(hot, ["mask", "value"], "left_semi").select("simhash", "mask")
    met = reduce(DataFrame.unionByName, found).repartition("mask", "value")
    return met.select("mask", "value", "simhash").mapInArrow(lambda b: joined(b, distance), "a long, b long")


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def joined(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links of one partition; it holds whole block values."""
    if got := [b for b in batches if b.num_rows]:
        rows = pa.Table.from_batches(got)
        mask, value, prints = (rows[c].to_numpy() for c in ("mask", "value", "simhash"))
        block = np.unique(np.column_stack([mask, value]), axis=0, return_inverse=True)[1].ravel()
        a, b = linked(block, prints.view(np.uint64), distance)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """Every row's id with ``simhash`` and ``component_id``, the smallest id
    reachable through texts whose fingerprints differ in at most ``distance`` bits.

    Texts without words share the fingerprint 0 and are linked like others.
    Rows without an id keep a null id, and a component of such rows alone has
    a null component_id.  Equal texts form one fingerprint before any
    comparison, so a large group of copies costs one row.
    """
    docs = store(
        fingerprints(df.select(F.col(quoted(id_col)).alias("doc_id"), F.col(quoted(text)).alias("text")), "text", words).select("doc_id", "simhash"),
        "simhash-prints",
    )
    prints = store(docs.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    parts = connected_components(links(prints, distance), "a", "b")
    rooted = prints.join(parts, prints["simhash"] == parts["node"], "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = store(rooted.join(first, "root").select("simhash", "component_id"), "simhash-components")
    return docs.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")
