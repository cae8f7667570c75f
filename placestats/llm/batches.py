"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestats.operators.common import new_shared_path

BATCH_BYTES = 1 << 24


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names, in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def slices(batches: Iterator[pa.RecordBatch], text: int | str = -1, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text, or one
    longer text, which bounds a task's memory whatever the texts' lengths."""
    for b in batches:
        column = b.columns[text] if isinstance(text, int) else b.column(text)
        part = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), b.num_rows]
        for start, stop in pairwise(cuts):
            yield b.slice(start, stop - start)


def add_columns(df: DataFrame, text: str, fields: str, fn: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with the columns that ``fn`` makes from each batch of ``text``.

    ``fields`` is a DDL list of the new columns.  Existing columns of those
    names are replaced; all others pass through unchanged.
    """
    new = T.StructType.fromDDL(fields)
    kept = without(df, new.names)
    source = kept.select("*", F.col(quoted(text)).cast("string").alias("_text"))
    names = kept.columns + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *fn(b.columns[-1])], names=names)

    return source.mapInArrow(run, T.StructType(kept.schema.fields + new.fields))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Offsets of each text's words, and all words in order.

    Words are runs of characters other than ASCII white space.  A null text
    has none.  ``lower`` folds A-Z only.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    starts = lists.offsets.to_numpy()
    return before[starts - starts[0]], words.filter(real)


def encode(words: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Codes of the words, and the distinct words as UTF-8 bytes."""
    d = words.dictionary_encode()
    return d.indices.to_numpy(), d.dictionary.cast(pa.binary()).to_pylist()


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; 0 for empty ranges.

    Each range is summed by itself, so equal texts get equal sums wherever
    they stand in a batch.
    """
    out = np.zeros(len(offsets) - 1, dtype=values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full])
    return out


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back, so
    later steps neither recompute it nor depend on the executors that made it."""
    spark: SparkSession = df.sparkSession
    path = new_shared_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, limits: dict, id_col: str, text_col: str) -> DataFrame:
    """(text, label) of a bounded random sample of the labelled documents.

    ``labels`` has columns id and label; about ``limits[label]`` rows of each
    label are drawn by a hash of the id, so the sample is the same in every
    run and its size is known before it is broadcast.
    """
    have = {r["label"]: r["count"] for r in labels.where(F.col("label").isin(list(limits))).groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, n in have.items():
        share = F.when(F.col("label") == label, min(1.0, limits[label] / n)).otherwise(share)
    drawn = labels.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    return rows.join(F.broadcast(drawn.select("id", "label")), "id").select("text", "label")


def in_one_task(sample: DataFrame) -> DataFrame:
    """A bounded sample of (text, label) as one ordered partition.

    The exchange keeps the scan and the drawing of the sample spread over the
    cluster.  The order makes what is learned the same in every run.
    """
    return sample.repartition(1).sortWithinPartitions("label", F.xxhash64("text"), "text")
