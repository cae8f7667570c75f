"""Exact top-k inner products by no-random-access aggregation.

Each dimension of the candidates is a list sorted by value.  The lists are
read from their ends inwards, a stretch at a time.  What has been read gives
every candidate a lower and an upper bound on its score: an unread component
lies between the two ends reached.  Reading stops when no more than a few
candidates can still be among a query's best; their scores are then resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.llm.batches import quoted

#: Queries sent to the executors at once, and candidates compared at once.
QUERIES_AT_ONCE = 1 << 14
ROWS_AT_ONCE = 1 << 13
#: Shares of the lists read, from both ends, before bounds are compared.
STRETCHES = (0.3, 0.6, 0.8)


def best(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query number, id, score) of every query's k best rows; ties go to the
    smaller id, and a row with the query's own id is passed over.

    Bounds are sums of exact integers in double precision, with a margin for
    rounding when values are very large; final scores are 64-bit integers.
    """
    n, dims = rows.shape
    lists = np.sort(rows, axis=0).astype(np.float64)
    values = rows.astype(np.float64)
    up, down = np.maximum(queries, 0).T.astype(np.float64), np.minimum(queries, 0).T.astype(np.float64)
    margin = np.abs(queries).sum(axis=1) * float(np.abs(values).max(initial=0)) * 2.0**-44
    open_pairs = np.ones((n, queries.shape[0]), bool)
    k_own = min(k + 1, n)  # one more, as the query itself may be among them
    for share in STRETCHES if n > 4 * k_own else ():
        read = int(n * share / 2)
        low, high = lists[read], lists[n - 1 - read]
        seen = (values <= low) | (values >= high)
        least, most = np.where(seen, values, low), np.where(seen, values, high)
        lower, upper = least @ up + most @ down, most @ up + least @ down
        enough = np.partition(lower, n - k_own, axis=0)[n - k_own]
        open_pairs = upper >= enough - margin
        if open_pairs.mean() < 0.02:
            break
    row, query = np.nonzero(open_pairs & (ids[:, None] != own[None, :]))
    score = np.empty(len(row), np.int64)
    for part in range(0, len(row), 1 << 18):
        at = slice(part, part + (1 << 18))
        score[at] = np.einsum("ij,ij->i", rows[row[at]], queries[query[at]])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[row[rank < k]], score[rank < k]


def vectors(df: DataFrame, id_col: str, vector: str, scale: int) -> DataFrame:
    """(id, v) with v = floor(scale * x) as long; vectors that are null or
    hold null or non-finite components are left out.  Rows of one id count
    once, with the smallest vector."""
    v = F.col(quoted(vector)).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("long"))
    return df.where(v.isNotNull() & ~odd).select(F.col(quoted(id_col)).alias("id"), whole.alias("v")).where("id IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def top_k(df: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): for each query row its k best other rows.

    ``is_query`` is an SQL condition on ``id``.  Queries are sent out in
    groups of bounded size, and each task reads its own candidates' lists;
    only k rows for each query and batch are then ranked together.  A query
    with fewer other rows gets them all.
    """
    rows = vectors(df, id_col, vector, scale)
    queries = rows.where(is_query)
    size = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    parts = max(1, -(-size[0] // QUERIES_AT_ONCE))
    found = None
    for part in range(parts):
        group = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        asked = df.sparkSession.sparkContext.broadcast(
            (group["id"].to_numpy().astype(np.int64), matrix(group["v"].combine_chunks(), width) if group.num_rows else np.zeros((0, width), np.int64))
        )

        def run(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            own, q = asked.value
            for b in batches:
                for at in range(0, b.num_rows, ROWS_AT_ONCE):
                    some = b.slice(at, ROWS_AT_ONCE)
                    ids, values = some.column("id").to_numpy().astype(np.int64), matrix(some.column("v"), width)
                    for first in range(0, len(own), 512):
                        no, got, score = best(values, ids, q[first : first + 512], own[first : first + 512], k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[first + no]), pa.array(got), pa.array(score)], names=["query_id", "id", "score"]
                        )

        near = rows.mapInArrow(run, "query_id long, id long, score long")
        found = near if found is None else found.union(near)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
