"""Months in which the level of a series of counts shifted.

A series is cut into runs of constant level.  Counts are taken as Poisson, so
a run of L months with S events is worth ``S * ln(S / L)``, and each cut costs
the logarithm of the number of months.  The best cuts are found exactly by
dynamic programming over all ends of runs, for many series at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9
SERIES_AT_ONCE = 512


def best_cuts(counts: np.ndarray) -> list[list[int]]:
    """Positions at which each row of ``counts`` is cut.

    Sums within the tolerance of the greatest are equal; of those the fewest
    cuts win, then the earliest.
    """
    n, months = counts.shape
    cost = np.log(months)
    total = np.concatenate([np.zeros((n, 1)), np.cumsum(counts, axis=1)], axis=1)
    events = total[:, None, :] - total[:, :, None]  # from the first index to the second
    length = np.arange(months + 1)[None, :] - np.arange(months + 1)[:, None]
    worth = np.where(events > 0, events * np.log(np.maximum(events, 1) / np.maximum(length, 1)), 0.0)
    worth[:, length <= 0] = -np.inf
    # rest[k][:, i]: the best worth of the months from i on with k cuts.
    rest = [worth[:, :, months]]
    best, fewest = rest[0][:, 0].copy(), np.zeros(n, int)
    most = worth[:, np.arange(months), np.arange(1, months + 1)].sum(axis=1)  # no runs are worth more than single months
    while len(rest) < months and (most - cost * len(rest) >= best - TOLERANCE).any():
        rest.append((worth + rest[-1][:, None, :]).max(axis=2))
        best = np.maximum(best, rest[-1][:, 0] - cost * (len(rest) - 1))
    sums = np.stack([r[:, 0] - cost * k for k, r in enumerate(rest)], axis=1)
    fewest = (sums >= best[:, None] - TOLERANCE).argmax(axis=1)
    out = []
    for i in range(n):
        cuts, at, so_far = [], 0, -cost * fewest[i]
        for k in range(fewest[i] - 1, -1, -1):
            sums = so_far + worth[i, at] + rest[k][i]
            cut = int(np.argmax(sums >= best[i] - TOLERANCE))
            so_far += worth[i, at, cut]
            cuts.append(cut)
            at = cut
        out.append(cuts)
    return out


def change_points(series: DataFrame, key: str, counts: str = "counts") -> DataFrame:
    """(key, at, before, after): one row for each cut, with the position of the
    first month after it and the mean counts of the runs on either side.

    All arrays in ``counts`` have the same length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for b in (big.slice(i, SERIES_AT_ONCE) for i in range(0, big.num_rows, SERIES_AT_ONCE)):
                rows = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1).astype(float)
                of, at, before, after = [], [], [], []
                for i, cuts in enumerate(best_cuts(rows)):
                    ends = [0, *cuts, rows.shape[1]]
                    means = [rows[i, a:z].mean() for a, z in zip(ends, ends[1:], strict=False)]
                    of += [i] * len(cuts)
                    at, before, after = at + cuts, before + means[:-1], after + means[1:]
                made = [b.column(0).take(pa.array(of, pa.int32())), pa.array(at, pa.int32()), pa.array(before, pa.float64()), pa.array(after, pa.float64())]
                yield pa.RecordBatch.from_arrays(made, names=[key, "at", "before", "after"])

    kind = series.schema[key].dataType.simpleString()
    return series.select(key, counts).mapInArrow(run, f"{key} {kind}, at int, before double, after double")
