"""Mixing sources to target weights by proportionate-fair scheduling.

The rows of each source are cut into blocks, one for each slot of the mix.
Ideally all sources would advance at once, each by its share of every slot,
and when one runs out the others would go on with their shares scaled up.  A
block may be placed no earlier than the slot in which that ideal begins it,
and must be placed by the slot in which the ideal completes it.  Filling each
slot with the released block of the earliest deadline meets all of them, so
after any number of slots every source is less than one block away from its
ideal.

Times come from the exact weights, so nothing adds up over a long mix.  One
task goes through the slots with a few numbers for each source; the rows
themselves are placed in parallel.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.llm.batches import quoted, without

ROWS_PER_PART = 4_000
SLOTS_AT_ONCE = 1 << 16
#: Times this close to a whole slot are taken for it.
ROUNDING = 1e-6


def schedule(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """(source, block) of every slot in turn; both count from 0.

    Sources without a positive weight come after all others.
    """
    least = min((w for w in weights if w > 0), default=1.0)
    weights = [w if w > 0 else least * 1e-12 for w in weights]
    # In the ideal mix a source places ``weight`` blocks a round, whoever else is left.
    order = sorted((n / w, n, w) for n, w in zip(blocks, weights, strict=True))
    ends = [end for end, _, _ in order]
    done = [0, *accumulate(n for _, n, _ in order)]
    active = [*accumulate((w for _, _, w in reversed(order)), initial=0.0)][::-1]

    def slot(rounds: float) -> float:
        i = bisect_left(ends, rounds)
        return done[i] + rounds * active[i]

    waiting: list[tuple[int, int, int, int]] = []
    ready: list[tuple[int, int, int]] = []

    def release(now: int, source: int, block: int, begins: float) -> None:
        completed = slot((block + 1) / weights[source])
        heapq.heappush(waiting, (max(now, floor(begins + ROUNDING)), ceil(completed - ROUNDING), source, block))

    for s, n in enumerate(blocks):
        if n:
            release(0, s, 0, 0.0)
    for now in range(done[-1]):
        while waiting and (waiting[0][0] <= now or not ready):
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, s, block = heapq.heappop(ready)
        yield s, block
        if block + 1 < blocks[s]:
            release(now + 1, s, block + 1, slot((block + 1) / weights[s]))


def mix(
    df: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    id_col: str = "doc_id",
    block: int = 16,
    power: float = 0.5,
) -> DataFrame:
    """Add ``mix_slot`` (the slot of the row's block) and ``mix_position``
    (the row's place in the mix, with gaps after blocks that are not full).

    ``weights`` gives the sources' target weights; rows of a source that it
    leaves out come after all others.  Without it a source of n rows weighs
    ``n ** power``, so 0.5 evens out large and small ones.
    Every row is kept.  Rows of a source are taken in the order of a hash of
    their ids; null and empty source names are one source.  Existing columns
    of the new names are replaced.
    """
    df = without(df, ["mix_slot", "mix_position"])
    name = F.coalesce(F.col(quoted(source)).cast("string"), F.lit(""))
    counts = df.groupBy(name.alias("source")).agg(F.count("*").alias("n"))
    total = df.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["source"], r["n"]) for b in batches for r in b.to_pylist())
        weigh = [n**power if weights is None else weights.get(s, 0.0) for s, n in rows]
        slots = enumerate(schedule([-(-n // block) for _, n in rows], weigh))
        while part := list(islice(slots, SLOTS_AT_ONCE)):
            yield pa.RecordBatch.from_pydict(
                {"source": [rows[s][0] for _, (s, _) in part], "block": [b for _, (_, b) in part], "slot": [t for t, _ in part]}
            )

    slots = counts.repartition(1).mapInArrow(run, "source string, block long, slot long")

    # A source's rows are numbered in parts, since one source may hold most rows.
    parts = max(1, -(-total // ROWS_PER_PART))
    order = F.xxhash64(F.col(quoted(id_col)))
    rows = df.select(
        F.struct("*").alias("row"), name.alias("source"), F.pmod(order, F.lit(parts)).alias("part"), order.alias("order"), F.col(quoted(id_col)).alias("id")
    )
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    starts = rows.groupBy("source", "part").agg(F.count("*").alias("n")).select("source", "part", "n", before.alias("before"))
    blocks = F.sequence(F.floor(F.col("before") / block), F.floor((F.col("before") + F.col("n") - 1) / block))
    # A source's later blocks have later slots, so sorted slots are in the order of its blocks.
    placed = starts.select("source", "part", "before", F.explode(blocks).alias("block")).join(slots, ["source", "block"])
    placed = placed.groupBy("source", "part").agg(F.first("before").alias("before"), F.sort_array(F.collect_list("slot")).alias("slots"))
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("order", "id")) - 1
    numbered = rows.withColumn("within", within).join(placed, ["source", "part"])
    n = F.col("before") + F.col("within")
    slot = F.get("slots", (F.floor(n / block) - F.floor(F.col("before") / block)).cast("int"))
    return numbered.select("row.*", slot.alias("mix_slot"), (slot * block + n % block).alias("mix_position"))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The rows in the order of the mix, without its columns: part files in
    name order hold consecutive stretches."""
    last = mixed.agg(F.max("mix_slot")).first()[0] or 0
    parts = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("mix_slot") * parts / F.lit(last + 1)).cast("int")
    return mixed.repartitionById(parts, part).sortWithinPartitions("mix_position").drop("mix_slot", "mix_position")
