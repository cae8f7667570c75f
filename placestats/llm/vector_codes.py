"""Vector compression: product codes from integer codebooks.

Vectors are cut into equal consecutive parts, and each part is replaced by the
number of the nearest entry in the codebook of its position.  The codebooks
are learned by Lloyd's method: assign every part, then move each entry to the
mean of its parts.

An assignment looks only at active entries.  Each part keeps its entry and the
exact squared distance to it.  While that entry has not moved, only entries
that have moved can be nearer, so the part is compared with those alone.
Parts whose own entry moved are compared with the whole codebook.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestats.llm.batches import quoted, store, without
from placestats.llm.topk import matrix

#: Vectors compared at once in a task.
ROWS_AT_ONCE = 1 << 13


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of every row, the lower one on ties, and
    the squared distance to it."""
    gap = ((x[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    at = gap.argmin(axis=1)
    return at, gap[np.arange(len(x)), at]


def reassign(x: np.ndarray, entry: np.ndarray, error: np.ndarray, book: np.ndarray, moved: np.ndarray) -> None:
    """Update ``entry`` and ``error`` of one part position in place.

    ``moved`` tells which entries differ from those that ``error`` was
    measured against.
    """
    stale = moved[entry]
    entry[stale], error[stale] = nearest(x[stale], book)
    active = np.flatnonzero(moved)
    rest = np.flatnonzero(~stale)
    if len(active) and len(rest):
        at, gap = nearest(x[rest], book[active])
        at = active[at]
        closer = (gap < error[rest]) | ((gap == error[rest]) & (at < entry[rest]))
        entry[rest[closer]], error[rest[closer]] = at[closer], gap[closer]


def _whole(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose vector is whole, with its integer components as ``_v``."""
    v = F.col(quoted(vector)).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(v.isNotNull() & ~odd).select("*", F.transform(v, lambda x: F.floor(x * scale).cast("long")).alias("_v"))


def compress(
    df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """``df`` with ``code`` (one byte for each part) and ``error`` (squared
    distance to the coded vector), and the codebooks [part, entry, position].

    Components become ``floor(scale * x)``.  Codebooks start as the parts of
    the first vectors in order of ``id_col``, rows without an id last; with
    fewer vectors than ``entries`` they are shorter.  An entry that no part
    uses stays.  Means are rounded down.

    Rows whose vector is null or holds null or non-finite components are left
    out; repeated rows all count.  Shorter vectors, and lengths that are not a
    multiple of ``parts``, are filled up with zeros.  Components so large that
    squared distances would exceed 64 bits are set to the largest that do not.
    Other columns pass through; existing ones named code or error are replaced.

    Each round's assignments are kept on the executors' disks.  A lost
    executor's share is computed again from the codebooks of earlier rounds.
    """
    kept = without(df, ["code", "error"]) if vector.lower() not in ("code", "error") else df
    rows = _whole(kept, vector, scale)
    columns = [c for c in kept.columns if c.lower() not in ("code", "error")]
    first = rows.orderBy(F.col(quoted(id_col)).asc_nulls_last(), "_v").limit(entries).select("_v").collect()
    width = rows.agg(F.max(F.size("_v"))).first()[0] or 1
    deep = -(-width // parts)
    bound = math.isqrt(2**62 // (deep * parts)) // 2

    def cut(column: pa.Array) -> np.ndarray:
        return np.clip(matrix(column, deep * parts), -bound, bound).reshape(len(column), parts, deep)

    books = np.zeros((len(first), parts * deep), np.int64)
    for i, r in enumerate(first):
        books[i, : len(r["_v"])] = np.clip(np.array(r["_v"], dtype=np.int64), -bound, bound)
    books = books.reshape(len(first), parts, deep).transpose(1, 0, 2).copy()

    rows = rows.select(*[quoted(c) for c in columns], "_v", F.lit(None).cast("binary").alias("_entry"), F.lit(None).cast("binary").alias("_error"))
    held = []
    moved = np.ones(books.shape[:2], bool)
    for turn in range(rounds + 1):

        def assign(batches: Iterator[pa.RecordBatch], books=books, moved=moved, new=turn == 0) -> Iterator[pa.RecordBatch]:
            for big in batches:
                for b in (big.slice(i, ROWS_AT_ONCE) for i in range(0, big.num_rows, ROWS_AT_ONCE)):
                    x = cut(b.column("_v"))
                    if new:
                        entry, error = np.zeros((len(x), parts), np.int64), np.zeros((len(x), parts), np.int64)
                    else:
                        entry, error = _unpack(b.column("_entry"), np.uint8, parts), _unpack(b.column("_error"), np.int64, parts)
                    for p in range(parts):
                        reassign(x[:, p], entry[:, p], error[:, p], books[p], moved[p])
                    state = [pa.array([r.tobytes() for r in entry.astype(np.uint8)]), pa.array([r.tobytes() for r in error])]
                    yield pa.RecordBatch.from_arrays([*b.columns[:-2], *state], names=b.schema.names)

        rows = rows.mapInArrow(assign, rows.schema)
        if turn == rounds or not len(first):
            break
        rows = rows.persist(StorageLevel.DISK_ONLY)
        held.append(rows)
        means = _means(rows, books, cut)
        books, moved = means, (means != books).any(axis=2)
        if len(held) > 1:
            held.pop(0).unpersist()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            error = _unpack(b.column("_error"), np.int64, parts).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns[:-3], b.column("_entry"), pa.array(error)], names=[*columns, "code", "error"])

    fields = [*rows.schema.fields[:-3], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    done = store(rows.mapInArrow(finish, T.StructType(fields)), "vector-codes")
    for old in held:
        old.unpersist()
    return done, books


def _unpack(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), parts).astype(np.int64)


def _means(rows: DataFrame, books: np.ndarray, cut) -> np.ndarray:
    """The mean of every entry's parts; sums are taken in each task first."""
    parts, entries, deep = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(parts * entries * deep, np.int64), np.zeros(parts * entries, np.int64)
        for b in batches:
            cell = _unpack(b.column("_entry"), np.uint8, parts) + np.arange(parts) * entries
            n += np.bincount(cell.ravel(), minlength=len(n))
            np.add.at(total.reshape(-1, deep), cell.ravel(), cut(b.column("_v")).reshape(-1, deep))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.repeat(n, deep))], names=["at", "total", "n"])

    sums = rows.select("_v", "_entry").mapInArrow(run, "at long, total long, n long").groupBy("at")
    out = books.copy().ravel()
    for r in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        out[r["at"]] = int(r["total"]) // r["n"]
    return out.reshape(books.shape)


def error_by_label(coded: DataFrame, label: str) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over rows of equal ``label``;
    nulls are one label.

    Labels that hold at least a thousandth of the rows are few, so their sums
    are broadcast; only the rows of other labels are shuffled.
    """
    key = F.col(quoted(label))
    sums = coded.groupBy(key.alias("_label")).agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_n"))
    sums = store(sums, "label-errors")
    all_rows = sums.agg(F.sum("_n")).first()[0] or 0
    often = F.broadcast(sums.where(F.col("_n") * 1000 >= all_rows).withColumnRenamed("label_error", "_often").drop("_n"))
    marked = coded.join(often, key.eqNullSafe(F.col("_label")), "left").drop("_label")
    hot = marked.where("_often IS NOT NULL").withColumnRenamed("_often", "label_error")
    rare = sums.where(F.col("_n") * 1000 < all_rows).drop("_n")
    rest = marked.where("_often IS NULL").drop("_often").join(rare, key.eqNullSafe(F.col("_label"))).drop("_label")
    return hot.unionByName(rest)
