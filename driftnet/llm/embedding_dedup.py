"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, projected on random (2-stable) directions and quantised. A few
projections together name a bucket of a table; several tables make up for neighbours that a bucket's
border parts. Within buckets, vectors of the same label are compared by their exact cosines.

Equal vectors are compared once and count as often as they occur. A bucket of more than BLOCK vectors
is compared block against block, each pair of blocks by itself, so no vector is left out and no task
gets a whole hot bucket. Each pair counts in the first table that has both in one bucket. Tasks
return numbers of links, and links to the smallest id of each connected set, never all pairs.

With the default projections, two vectors at cosine 0.93 meet in some table with a probability of
about 0.97, closer ones more surely. Vectors that are null, zero, without label, or hold null or
non-finite numbers link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm.graphs import components, roots, whole_groups
from driftnet.llm.tables import stored

COSINE = 0.93
TABLES, PROJECTIONS, WIDTH = 16, 10, 2.0
BLOCK = 1000
SEED = 5


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(tables: int, projections: int, width: float) -> Callable[[Column], Column]:
    """A column function: the bucket of a vector in each table."""

    @F.arrow_udf("array<int>")
    def keys(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), tables), np.int32)
        sizes = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(sizes):
            random = np.random.default_rng([SEED, size])
            directions, shifts = random.standard_normal((size, tables * projections)), random.uniform(0, width, tables * projections)
            at = np.flatnonzero(sizes == size)
            cells = np.floor((units(vectors.take(pa.array(at))) @ directions + shifts) / width).astype(np.int64).reshape(len(at), tables, projections)
            code = np.full((len(at), tables), size, np.uint64)
            for i in range(projections):
                code = (code ^ cells[:, :, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(29)
            out[at] = (code >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, tables), pa.int32()), pa.array(out.ravel()))

    return keys


def links_in_groups(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: id, n (rows linked in this group) and root (smallest id it is linked with here)."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            ids, weights, place, block = (table.column(c).to_numpy() for c in ("id", "weight", "place", "block"))
            vectors, keys = (table.column(c).combine_chunks() for c in ("embedding", "keys"))
            keys = np.asarray(keys.flatten()).reshape(len(ids), -1)
            out = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                sizes = np.diff(vectors.slice(start, end - start).offsets.to_numpy())
                if end - start < 2 or sizes.min() != sizes.max():
                    continue
                rows, k, b = units(vectors.slice(start, end - start)), keys[start:end], block[start:end]
                near = np.triu(rows @ rows.T >= cosine, 1)
                if b.min() != b.max():
                    near &= b[:, None] != b[None, :]  # pairs within a block have a group of their own
                x, y = np.nonzero(near)
                first = (k[x] == k[y]).argmax(axis=1) == place[start]
                x, y = x[first], y[first]
                if not len(x):
                    continue
                own, w = ids[start:end], weights[start:end]
                n = np.bincount(x, w[y], len(own)) + np.bincount(y, w[x], len(own))
                order = np.argsort(own, kind="stable")
                rank = np.argsort(order, kind="stable")
                root = own[order][roots(len(own), rank[x], rank[y])[rank]]
                at = np.flatnonzero(n)
                out.append((own[at], n[at].astype(np.int64), root[at]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["id", "n", "root"])

    return linked


def near_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links among different vectors (id, weight, label, embedding): id, n and root, several rows to an id."""
    keys = bucket_keys(TABLES, PROJECTIONS, WIDTH)
    keyed = stored(vectors.withColumn("keys", keys("embedding")), "hashed-vectors")
    bucket = F.xxhash64("label", "place", "key")
    sizes = (keyed.select("label", F.posexplode("keys").alias("place", "key")).groupBy(bucket.alias("bucket")).count()
             .where("count > 1").select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    placed = (keyed.select("*", F.posexplode("keys").alias("place", "key")).withColumn("bucket", bucket).join(sizes, "bucket")
              .withColumn("block", block).withColumn("pair", F.explode(pairs))
              .withColumn("bucket", F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", "pair")))
              .select("bucket", "place", "block", "id", "weight", "embedding", "keys"))
    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(links_in_groups(cosine), "id long, n long, root long")


def mark_near_duplicates(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row of embeddings (vec_id, embedding, label)."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    groups = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    vectors = stored(groups, "different-vectors")
    found = stored(near_links(vectors, cosine), "vector-links")
    numbers = found.groupBy("id").agg(F.sum("n").alias("n"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = vectors.join(numbers, "id", "left").join(reached, "id", "left")
    marked = (rows.where("usable").join(known, ["label", "embedding"])
              .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return marked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label."""
    return mark_near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
