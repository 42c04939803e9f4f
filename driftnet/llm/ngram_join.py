"""Documents whose sets of word n-grams are alike by their Jaccard similarity: an exact set join.

All n-grams follow one order, rare ones first. Two sets that are alike enough share at least L of the
first n - a + L n-grams of each, for every L up to the overlap a that similarity demands. A longer
prefix costs more lookups but lets fewer chance meetings through to verification, so each document
takes the L with the lowest estimated cost, and a pair must share the smaller L of the two.

Frequencies are estimated by a table of COUNTERS shared counters over the whole corpus. They decide the
order and the costs, not the result.

Documents with equal sets are joined once. An n-gram in the prefixes of up to FEW documents gives
pairs, which are counted. One in more prefixes (a common passage, or copies with small changes by the
hundred) gives a crowd. Small sketches of the sets tell most chance pairs apart for certain, so common
passages don't chain documents together. Only what still hangs together is compared by its whole sets,
as a group, and yields a tree of links. Large crowds and groups are compared in pairs of blocks of
documents with sets of similar size, so no task holds a large one, and no table all its pairs. Documents
without words, and null texts, link with nothing. Rows with one doc_id are one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.graphs import components, roots, whole_groups
from driftnet.llm.shingles import shingles
from driftnet.llm.tables import checked_broadcast, documents, stored, text_slices

#: Words in an n-gram; percentage of the union that two sets must share.
WORDS, PERCENT = 5, 80
COUNTERS, PART = 1 << 20, 1 << 12
MOST_SHARED = 8
#: Work of verifying an n-gram of a candidate, in lookups.
VERIFY = 0.1
FEW, BLOCK = 32, 400


def frequency_classes(docs: DataFrame, words: int) -> np.ndarray:
    """For each counter, the binary logarithm of how many n-grams of the corpus it has counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                total += np.bincount((shingles(part, words)[0] & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        parts = [p.tobytes() for p in np.minimum(total, (1 << 32) - 1).astype(np.uint32).reshape(-1, PART) if p.any()]
        places = np.flatnonzero(total.reshape(-1, PART).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.float64)
        classes = [np.ceil(np.log2(np.maximum(t, 1))).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(classes, pa.binary())], names=["part", "classes"])

    found = (docs.select("text").mapInArrow(count, "part int, counts binary")
             .repartition("part").mapInArrow(add, "part int, classes binary").collect())
    classes = np.zeros((COUNTERS // PART, PART), np.uint8)
    for row in found:
        classes[row["part"]] = np.frombuffer(row["classes"], np.uint8)
    return classes.ravel()


def ordered_sets(texts: pa.Array, words: int, classes: np.ndarray) -> Iterator[np.ndarray]:
    """The n-grams of each text as sorted numbers: their frequency class above 56 bits of hash."""
    for part in text_slices(texts):
        hashes, bounds = shingles(part, words)
        keys = classes[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(keys[a:b])


def shared_wanted(keys: np.ndarray, overlap: int, usual: float) -> int:
    """How many n-grams a document's prefix must share with another's, by the lowest estimated cost."""
    most = min(MOST_SHARED, overlap)
    lookups = np.cumsum(np.maximum(np.exp2(keys[:len(keys) - overlap + most] >> np.uint64(56)) - usual, 0) + 1)[len(keys) - overlap:]
    return int(np.argmin(lookups * (1 + VERIFY * len(keys) / np.arange(1, most + 1)))) + 1


def prefixes(spark: SparkSession, words: int, percent: int, classes: np.ndarray) -> Callable:
    """A column function: n_shingles, digest and sketch of the set, shared (L) and the prefix of a text."""
    shared = spark.sparkContext.broadcast(classes)

    @F.arrow_udf("n_shingles long, digest long, sketch binary, shared int, prefix array<long>")
    def prefix(texts: pa.Array) -> pa.Array:
        classes, sizes, digests, sketches, wanted, firsts = shared.value, [], [], [], [], []
        usual = 2.0 * np.exp2(np.median(classes))
        for keys in ordered_sets(texts, words, classes):
            n, overlap = len(keys), -(-percent * len(keys) // 100)
            sizes.append(n)
            digests.append(int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None)
            sketches.append(sketch(keys))
            wanted.append(shared_wanted(keys, overlap, usual) if n else 0)
            firsts.append(keys[:n - overlap + wanted[-1]].view(np.int64) if n else keys.view(np.int64))
        bounds = np.cumsum([0, *map(len, firsts)])
        flat = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(sketches, pa.binary()), pa.array(wanted, pa.int32()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))],
            names=["n_shingles", "digest", "sketch", "shared", "prefix"])

    return prefix


def sketch(hashes: np.ndarray) -> bytes:
    """A bit for each place that an odd number of the hashes falls on; there are about as many places as hashes."""
    places = 1 << max(6, int(len(hashes)).bit_length())
    odd = np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def most_common(a: bytes, b: bytes, together: int) -> float:
    """The most n-grams that two sets of `together` can have in common, by their sketches.

    Common ones cancel out, so each place where the sketches differ takes one that is in one set only.
    The places of the longer sketch are folded onto those of the shorter.
    """
    short = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, short), axis=0) for x in (a, b))
    return (together - int(np.bitwise_count(a ^ b).sum())) / 2


def may_be_alike(percent: int) -> Callable:
    """A column function of two sketches and the sizes of their sets: false only if the sets are surely not alike."""
    def near(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        together = n_a.to_numpy().astype(np.int64) + n_b.to_numpy()
        common = np.array([most_common(x, y, n) for x, y, n in zip(a.to_pylist(), b.to_pylist(), together.tolist())])
        return pa.array(100 * common >= percent * (together - common))

    return F.arrow_udf(near, "boolean")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and grams (the sorted hashes of its n-grams)."""
    def grams(texts: pa.Array) -> pa.Array:
        sets = [np.unique(h[a:b]) for part in text_slices(texts) for h, bounds in [shingles(part, words)] for a, b in zip(bounds[:-1], bounds[1:])]
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(flat))

    return docs.select("doc_id", F.arrow_udf(grams, "array<long>")("text").alias("grams"))


def alike_by_grams(percent: int) -> Callable[[pa.Table], np.ndarray]:
    """Which documents of a table with their grams are alike, as a matrix."""
    def overlaps(sets: pa.ListArray) -> np.ndarray:
        rows = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
        _, column, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = counts[column] > 1
        column = np.unique(column[common], return_inverse=True)[1]
        rows, total = rows[common], np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # some n-grams at a time, to bound memory
            a, b = np.searchsorted(column, [start, start + 4096])
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[rows[a:b], column[a:b] - start] = 1
            total += holds @ holds.T
        return total.astype(np.int64)

    def alike(part: pa.Table) -> np.ndarray:
        sets = part.column("grams").combine_chunks()
        size, both = np.diff(sets.offsets.to_numpy()), overlaps(sets)
        return 100 * both >= percent * (size[:, None] + size[None, :] - both)

    return alike


def alike_by_sketches(percent: int) -> Callable[[pa.Table], np.ndarray]:
    """Which documents of a table with their sketches may be alike, as a matrix; the others surely aren't."""
    def alike(part: pa.Table) -> np.ndarray:
        size, sketches = part.column("n_shingles").to_numpy(), part.column("sketch").to_pylist()
        length, near = np.array(list(map(len, sketches))), np.zeros((len(size), len(size)), bool)
        for short in np.unique(length):
            a, b = np.flatnonzero(length == short), np.flatnonzero((length >= short) & (percent * length <= 200 * short))  # longer ones have too many n-grams
            folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, short // 8), axis=0) for i in b])
            own = np.frombuffer(b"".join(sketches[i] for i in a), np.uint64).reshape(len(a), -1)
            differ = np.zeros((len(a), len(b)), np.int64)
            for place in range(short // 8):
                differ += np.bitwise_count(own[:, place, None] ^ folded[None, :, place])
            together = size[a][:, None] + size[b][None, :]
            common = np.minimum((together - differ) / 2, np.minimum(size[a][:, None], size[b][None, :]))
            found = 100 * common >= percent * (together - common)
            near[np.ix_(a, b)] |= found
            near[np.ix_(b, a)] |= found.T
        return near

    return alike


def links_in_parts(alike: Callable[[pa.Table], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: a, b with b the smallest document that a is linked with in its part of a group."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part", 2 * BLOCK):
            for start, end in zip(bounds[:-1], bounds[1:]):
                part = table.slice(start, end - start)
                part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))
                ids, block = part.column("doc_id").to_numpy(), part.column("block").to_numpy()
                found = np.triu(alike(part), 1)
                if (block != block[0]).any():
                    found &= block[:, None] != block[None, :]  # pairs within a block have a part of their own
                root = roots(len(ids), *np.nonzero(found))
                at = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[root[at]])], names=["a", "b"])

    return linked


def links_between(parts: DataFrame, alike: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links a, b that connect the documents of each part that are alike."""
    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(links_in_parts(alike), "a long, b long")


def alike_links(docs: DataFrame, firsts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links a, b that connect all documents of firsts (doc_id, n_shingles, sketch, shared, prefix) that are alike."""
    places = firsts.select("doc_id", "n_shingles", "shared", F.explode("prefix").alias("gram"))
    same = Window.partitionBy("gram")
    met = places.select("*", F.count("*").over(same).alias("n"), F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
    met = stored(met.where("n > 1"), "shared-prefix-grams")

    few = met.where(F.col("n") <= FEW)
    a, b = few.select("gram", F.struct("doc_id", "n_shingles", "shared").alias("a")), few.select("gram", F.struct("doc_id", "n_shingles", "shared").alias("b"))
    pairs = (a.join(b, "gram").where("a.doc_id < b.doc_id")
             .where(100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
             .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
             .agg(F.count("*").alias("both"), F.min(F.least("a.shared", "b.shared")).alias("wanted")).where("both >= wanted"))
    sketches = firsts.select("doc_id", "n_shingles", "sketch")
    a, b = (sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"{c}_sketch"), F.col("n_shingles").alias(f"{c}_n")) for c in ("a", "b"))
    near = pairs.select("a", "b").join(a, "a").join(b, "b").where(may_be_alike(percent)("a_sketch", "b_sketch", "a_n", "b_n")).select("a", "b")

    # The n-grams of one passage have the same documents, which needn't be compared for each of them.
    crowds = met.where(F.col("n") > FEW).select("doc_id", "n_shingles", F.xxhash64("n", "first", "last").alias("group")).distinct()
    crowds = stored(comparisons(stored(crowds, "crowds"), percent), "crowd-comparisons")
    near = near.unionByName(links_between(crowds.join(sketches, "doc_id"), alike_by_sketches(percent)))

    groups = stored(components(near).select(F.col("id").alias("doc_id"), F.col("component").alias("group")), "groups")
    sets = full_sets(docs.select("doc_id", "text").join(checked_broadcast(groups.select("doc_id")), "doc_id", "left_semi"), words)
    parts = comparisons(groups.join(firsts.select("doc_id", "n_shingles"), "doc_id"), percent)
    return links_between(stored(sets, "sets").join(checked_broadcast(stored(parts, "comparisons")), "doc_id"), alike_by_grams(percent))


def comparisons(groups: DataFrame, percent: int) -> DataFrame:
    """doc_id, block and part: the parts in which each document of groups (doc_id, group, n_shingles) is compared.

    A group of up to BLOCK documents is one part. In larger ones, sets fall into levels by their size so
    that those of alike ones are the same or next to each other, and levels into blocks. Each pair of
    blocks whose sets may be alike is a part, and so is each block by itself.
    """
    step = 1.001 * math.log(100 / percent) or 1.0  # a little more than alike sets can differ by, so that rounding does no harm
    large = groups.groupBy("group").count().where(F.col("count") > BLOCK).select("group")
    small = groups.join(large, "group", "left_anti").select("doc_id", F.lit(0).cast("long").alias("block"), F.xxhash64("group").alias("part"))
    placed = groups.join(large, "group").withColumn("level", F.floor(F.log("n_shingles") / step).cast("int"))
    blocks = placed.groupBy("group", "level").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = placed.join(blocks, ["group", "level"]).select("doc_id", "group", F.struct("level", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("number")).alias("block"))
    others = blocks.select("group", "level", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("number")).select("group", "level", F.struct("level", "number").alias("other"))
    met = own.withColumn("level", F.explode(F.array(*[F.col("block.level") + i for i in (-1, 0, 1)]))).join(others, ["group", "level"])
    return small.unionByName(met.select("doc_id", F.xxhash64("block").alias("block"), F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("part")))


def alike_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) of each row of docs."""
    prefix = prefixes(docs.sparkSession, words, percent, frequency_classes(docs, words))
    found = stored(docs.select("doc_id", prefix("text").alias("found")).select("doc_id", "found.*"), "prefixes")
    equal = found.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    first = stored(equal, "equal-sets")
    more = found.join(first.where("n > 1"), ["digest", "n_shingles"]).where("doc_id != first_id").select("doc_id").distinct()
    more = stored(more.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_anti"), "equal-documents")
    firsts = found.where("n_shingles > 0").join(checked_broadcast(more), "doc_id", "left_anti")
    reached = components(alike_links(docs, firsts, words, percent)).select(F.col("id").alias("first_id"), "component")
    reached = first.join(reached, "first_id", "left").where("n > 1 or component is not null").select("digest", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    return (found.select("doc_id", "n_shingles", "digest").join(reached, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_alike(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of docs without those that are linked to a document with a smaller doc_id, directly or not."""
    gone = stored(alike_documents(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(checked_broadcast(gone), "doc_id", "left_anti").select(docs.columns)


def alike_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of documents that share 85 % of their runs of four words."""
    return alike_documents(documents(spark, sf_dir), words=4, percent=85)
