"""Exact counts of 64-bit hashes over a whole corpus that is stored in blocks.

Each block asks for its different hashes once, in sorted lists that are split by hash into buckets. A
bucket adds up what all blocks have, and answers each list with the totals in the same order. So
frequent hashes are no heavier than others, and answers don't repeat the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed byte by byte of their places, so that small ones take little room."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def block_counts(blocks: DataFrame, columns: list[str], hashes: Callable[..., np.ndarray], buckets: int) -> DataFrame:
    """block, bucket and totals: how often all blocks have each of the block's different hashes, in their order.

    hashes makes a block's hashes, with repeats, out of the given columns.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, *data = (column[row].as_py() for column in batch.columns)
                keys, n = np.unique(hashes(*data), return_counts=True)
                cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(cuts))
                steps = [packed(np.diff(keys[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in full]
                counts = [packed(n[cuts[i]:cuts[i + 1]]) for i in full]
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array([number] * len(full), pa.int64()), pa.array(steps, pa.binary()), pa.array(counts, pa.binary())],
                                                 names=["bucket", "block", "steps", "n"])

    def answer(lists: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in lists["steps"]]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpacked(x.as_py()) for x in lists["n"]]))[at]
        ends = np.cumsum([len(x) for x in keys])
        return pa.table({"block": lists["block"], "bucket": lists["bucket"], "totals": pa.array([packed(x) for x in np.split(totals, ends[:-1])], pa.binary())})

    asked = blocks.select("block", *columns).mapInArrow(ask, "bucket long, block long, steps binary, n binary")
    return asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, totals binary")


def totals_of(answers: pa.Table) -> np.ndarray:
    """The totals of one block's different hashes, in their order."""
    return np.concatenate([np.zeros(0, np.uint64), *(unpacked(x.as_py()) for x in answers.sort_by("bucket")["totals"])]).astype(np.int64)
