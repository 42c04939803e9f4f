"""Small helpers that the operators of this package share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.session import work_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write df as a table in the shared work folder and read it back.

    Later steps then start from files that every executor can reach, whichever executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids that may be broadcast; as a lookup table they take about 32 MB.
FEW_IDS = 1_000_000


def checked_broadcast(ids: DataFrame) -> DataFrame:
    """Broadcast a stored table of ids if it is small, so that the texts it selects needn't be shuffled."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def row_of(df: DataFrame) -> Column:
    """The whole row as one struct, so that working columns can't clash with the columns of df."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def back_to_rows(df: DataFrame, like: DataFrame, row: str = "row") -> DataFrame:
    """Undo row_of: the columns of `like`, in their order."""
    return df.select(*[F.col(f"{row}.`{c}`").alias(c) for c in like.columns])


def text_slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut an Arrow array of texts into slices of about `limit` bytes, so that long texts don't add up in memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = int(sizes[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the bounds of each text in it; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: dict[int, int]) -> DataFrame:
    """text and label of up to most[value] documents of each label value, drawn by a hash of doc_id.

    learn says of which labelled rows models may learn. The sample is as large as `most` allows at
    every size of the tables, so it may be broadcast and collected.
    """
    parts = [labels.where(learn & (F.col(label) == value)).select("doc_id", F.lit(value).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for value, n in most.items()]
    drawn = reduce(DataFrame.unionByName, parts)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
