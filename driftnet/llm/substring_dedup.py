"""Passages that several documents share, found by content-defined chunking.

A gear hash rolls over the bytes of a text and ends a chunk where its value is small. It depends on
the last WINDOW bytes only, so two texts that share a passage cut it alike, whatever stands before
it or was inserted elsewhere. Chunks are far shorter than a passage, and common words share some by
chance. What counts are runs of neighbouring chunks that only just reach SHORTEST bytes: from each chunk
on, and up to each chunk. A run is shared if another document has it whole; runs that overlap or touch
join to spans.

Runs are counted by hash over the whole corpus first, and only those that occur again are compared by
document. Of each run, the document with the smallest doc_id keeps its copy. Repeats within one document
don't count. Offsets are bytes of the UTF-8 text and never part a character. Null and empty texts have no
spans; rows with one doc_id are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.block_counts import block_counts, packed, totals_of, unpacked
from driftnet.llm.shingles import BASE, mix
from driftnet.llm.tables import documents, flat_bytes, stored, text_slices

#: Mean size of a chunk, the bytes that its end depends on, and the size of the shortest span.
CHUNK, WINDOW, SHORTEST = 24, 16, 90
#: Chunks of a block of documents, and of the corpus for each bucket of counts.
BLOCK = 1 << 20
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the bytes that end a chunk. Texts stand between bounds; none depends on the one before it."""
    rolled, width = GEAR[data], 1
    while width < WINDOW:  # doubles the window: two bits of shift for each byte
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(2 * width))
        width *= 2
    ends = rolled < np.uint32((1 << 32) // CHUNK)
    ends[1:] &= ~ends[:-1]  # repeated characters would end a chunk at each byte
    whole = np.append((data[1:] & 0xC0) != 0x80, True)  # bytes that end a character
    ends &= whole
    starts = bounds[:-1][np.diff(bounds) > 0]
    for i in range(WINDOW):
        ends[np.minimum(starts + i, len(data) - 1)] = False
    ends[np.append(starts[1:], len(data)) - 1] = True
    cuts = np.append(0, np.flatnonzero(ends) + 1)
    for i in np.flatnonzero(np.diff(cuts) > 8 * CHUNK):
        # Mostly a few words over and over, whose hashes are never small: cut at the lowest one each time.
        gap, middle = rolled[cuts[i]:cuts[i + 1]], (cuts[i + 1] - cuts[i]) // 2
        ends[cuts[i]:cuts[i + 1]] |= (gap == gap[middle:middle + 4 * CHUNK].min()) & whole[cuts[i]:cuts[i + 1]]
    return ends


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of chunks of each text, and the length and digest of each chunk."""
    data, bounds = flat_bytes(texts)
    cuts = np.append(0, np.flatnonzero(chunk_ends(data, bounds)) + 1) if len(data) else np.zeros(1, np.int64)
    raw, at = data.tobytes(), cuts.tolist()
    digests = np.frombuffer(b"".join(hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(at[:-1], at[1:])), np.uint64)
    return np.diff(np.searchsorted(cuts, bounds)), np.diff(cuts), digests


def chunk_blocks(docs: DataFrame) -> DataFrame:
    """Documents as blocks of about BLOCK chunks: doc_ids, their numbers of chunks (sizes), and the chunks' lengths and digests."""
    def block(number: int, ids: list, found: list) -> pa.RecordBatch:
        ids, (sizes, lengths, digests) = pa.concat_arrays(ids), map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([packed(sizes)]), pa.array([packed(lengths)]), pa.array([digests.tobytes()]), pa.array([len(digests)]),
        ], names=["block", "doc_ids", "sizes", "lengths", "digests", "n_chunks"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, found = 0, [], []
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text")):
                ids.append(batch.column("doc_id").slice(at, len(part)))
                found.append(chunks(part))
                at += len(part)
                if sum(len(digests) for _, _, digests in found) >= BLOCK:
                    yield block(number, ids, found)
                    number, ids, found = number + 1, [], []
        if ids:
            yield block(number, ids, found)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(blocks, f"block long, doc_ids array<{id_type}>, sizes binary, lengths binary, digests binary, n_chunks long")


def runs(sizes: bytes, lengths: bytes, digests: bytes, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: the place of the document, start, end and hash of each run of chunks that only just reaches `shortest` bytes."""
    sizes, digests = unpacked(sizes).astype(np.int64), np.frombuffer(digests, np.uint64)
    cuts, of = np.append(0, np.cumsum(unpacked(lengths).astype(np.int64))), np.repeat(np.arange(len(sizes)), sizes)
    last = np.cumsum(sizes)
    first, each = last - sizes, np.arange(len(of))
    until = np.searchsorted(cuts, cuts[:-1] + shortest)  # runs from each chunk on
    since = np.searchsorted(cuts, cuts[1:] - shortest, side="right") - 1  # and up to each chunk, if they aren't the same
    onward, back = until <= last[of], (since >= first[of]) & (until[since] != each + 1)
    a, b = np.concatenate([each[onward], since[back]]), np.concatenate([until[onward], each[back] + 1])
    # The sum of digest * BASE^(place in the run), out of sums from the start of the block.
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(of), BASE)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(of), np.uint64(pow(int(BASE), -1, 1 << 64)))))
    sums = np.append(np.uint64(0), np.cumsum(digests * powers[:-1], dtype=np.uint64))
    base = cuts[first[of[a]]]
    return of[a], cuts[a] - base, cuts[b] - base, mix((sums[b] - sums[a]) * inverse[a])


def shared_runs(docs: DataFrame, shortest: int) -> DataFrame:
    """doc_id, start, end and first_id (the document that keeps it) of every run that documents share."""
    blocks = stored(chunk_blocks(docs), "chunk-blocks")
    n_chunks = blocks.agg(F.sum("n_chunks")).first()[0] or 0
    columns = ["sizes", "lengths", "digests"]

    def again(block: pa.Table, answers: pa.Table) -> pa.Table:
        of, start, end, hashes = runs(*(block[c][0].as_py() for c in columns), shortest)
        _, at = np.unique(hashes, return_inverse=True)
        more = totals_of(answers)[at] > 1
        ids = block["doc_ids"].combine_chunks().flatten().take(pa.array(of[more]))
        return pa.table({"run": hashes[more].view(np.int64), "doc_id": ids, "start": start[more].astype(np.int32), "end": end[more].astype(np.int32)})

    counts = block_counts(blocks, columns, lambda *block: runs(*block, shortest)[-1], 1 + n_chunks // BLOCK)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(again, f"run long, doc_id {id_type}, start int, end int"), "repeated-runs")
    owners = (rows.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id").select("run", "first_id"))
    # The runs of a passage that many documents share are split among tasks only where the join starts from tables.
    return rows.join(stored(owners, "shared-runs"), "run").select("doc_id", "start", "end", "first_id")


def shared_spans(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, start, end, first_id, repeated and kept of each shared passage.

    repeated lists the parts (start, end), again of `shortest` bytes or more, that other documents
    keep; kept says that there are none.
    """
    order, own = Window.partitionBy("doc_id").orderBy("start", "end"), F.col("doc_id") == F.col("first_id")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    new_span = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    new_part = ~F.col("own") & F.coalesce(F.col("start") > F.max(F.when(~F.col("own"), F.col("end"))).over(before), F.lit(True))
    parts = (shared_runs(docs, shortest).withColumn("own", own)
             .withColumns({"new_span": new_span.cast("int"), "new_part": new_part.cast("int")})
             .withColumns({"span": F.sum("new_span").over(so_far), "part": F.sum("new_part").over(so_far)})
             .groupBy("doc_id", "span", "part", "own").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id")))
    elsewhere = F.when(~F.col("own"), F.struct("start", "end"))
    return (parts.groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"),
                                                F.array_sort(F.collect_list(elsewhere)).alias("repeated"))
            .drop("span").withColumn("kept", F.size("repeated") == 0))


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given spans (start and end in bytes, sorted)."""
    out = []
    for text, cuts in zip(texts, spans):
        raw, parts, at = (text.as_py() or "").encode(), [], 0
        for cut in cuts.as_py() or []:
            parts.append(raw[at:cut["start"]])
            at = cut["end"]
        out.append(b"".join([*parts, raw[at:]]).decode() if text.is_valid else None)
    return pa.array(out, pa.string())


def drop_shared_passages(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """docs with each shared passage left only in the document that keeps it."""
    cuts = (shared_spans(docs, shortest).where("not kept").groupBy(F.col("doc_id").alias("of"))
            .agg(F.array_sort(F.flatten(F.collect_list("repeated"))).alias("cuts")))
    both = docs.join(cuts, F.col("doc_id") == F.col("of"), "left")
    cut = F.arrow_udf(without_spans, "string")("text", "cuts")
    return both.select(*[cut.alias(c) if c == "text" else docs[c] for c in docs.columns])


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that documents share, wherever it occurs."""
    return shared_spans(documents(spark, sf_dir))
