"""Connected components of link tables, and whole groups out of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftnet.llm.tables import stored


def _linked(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id in links, a table of pairs a, b.

    Alternates two steps: larger neighbours are linked to a node's smallest neighbour, then smaller
    ones. Each round writes its links as a table; the driver only compares their checksums. The
    number of rounds grows with the logarithm of the longest chain. Ids without links don't occur.
    """
    now, before = stored(_linked(links, "a", "b"), "links"), None
    while before != (now_is := now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        before = now_is
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _linked(both.where("v > u").join(least, "u"), "v", "m")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        smaller = large.join(least, "u")
        now = stored(_linked(smaller.select("v", "m").union(least.select("u", "m")), "v", "m"), "links")
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(now.select("v", "v").distinct())


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about `rows` rows that hold whole groups, and the bounds of the groups in them.

    The batches are sorted by key. No more than `rows` and one group are in memory at a time.
    """
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> Iterator[tuple[pa.Table, np.ndarray]]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        end = bounds[-1] if last else bounds[-2]
        held[:] = table.slice(end).to_batches()
        if end:
            yield table.slice(0, end), bounds if last else bounds[:-1]

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield from cut(False)
    if held:
        yield from cut(True)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the nodes 0 to n - 1 that each node reaches by the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
