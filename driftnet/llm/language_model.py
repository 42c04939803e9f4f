"""Scores of documents under a word-pair language model of the corpus itself, with stupid backoff.

A word scores as the share of its predecessor's occurrences that it follows. Where no other document
has the pair, it scores BACKOFF times its own share of all words. A document's score is the mean
logarithm over its words: text unlike the rest of the corpus scores low.

All words and pairs count, however rare, as 64-bit hashes. Documents are stored in blocks of about
BLOCK words, and each block asks once how often the corpus has its different words and pairs.

A document's own pairs don't speak for it. Words are parted by white space, A-Z in lower case. Null and
empty texts have no words and a null score. Rows with one doc_id are one document with one score, to
which each row adds its words; rows without a doc_id count as one, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.block_counts import block_counts, packed, totals_of, unpacked
from driftnet.llm.shingles import BASE, mix, words
from driftnet.llm.tables import documents, stored, text_slices

BACKOFF = 0.4
#: Words of a block, and of the corpus for each bucket.
BLOCK = 1 << 21
#: Stands for the word before the first one.
START = np.uint64(0x5851F42D4C957F2D)


def word_blocks(docs: DataFrame) -> DataFrame:
    """Documents as blocks of words: doc_ids and their numbers of words (sizes), and the words as places in a vocabulary."""
    def block(number: int, ids: list, sizes: list, hashes: list) -> pa.RecordBatch:
        ids, sizes, hashes = pa.concat_arrays(ids), np.concatenate(sizes), np.concatenate(hashes)
        vocabulary, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")  # frequent words get small numbers
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([packed(sizes)]),
            pa.array([packed(vocabulary[order])]), pa.array([packed(place[at])]), pa.array([len(hashes)]), pa.array([np.count_nonzero(sizes)], pa.int64()),
        ], names=["block", "doc_ids", "sizes", "vocabulary", "words", "n_words", "n_texts"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, sizes, hashes = 0, [], [], []
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text")):
                found, bounds = words(part)
                ids.append(batch.column("doc_id").slice(at, len(part)))
                sizes.append(np.diff(bounds))
                hashes.append(found)
                at += len(part)
                if sum(map(len, hashes)) >= BLOCK:
                    yield block(number, ids, sizes, hashes)
                    number, ids, sizes, hashes = number + 1, [], [], []
        if ids:
            yield block(number, ids, sizes, hashes)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(blocks, f"block long, doc_ids array<{id_type}>, sizes binary, vocabulary binary, words binary, n_words long, n_texts long")


def words_and_pairs(sizes: bytes, vocabulary: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: the number of words of each document, the hashes of all words followed by those of their pairs, and which words are first."""
    sizes = unpacked(sizes).astype(np.int64)
    hashes = unpacked(vocabulary)[unpacked(places).astype(np.int64)]
    first = np.zeros(len(hashes), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    before = np.where(first, START, np.roll(hashes, 1))
    return sizes, np.concatenate([hashes, mix(before * BASE + hashes)]), first


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and score of each row of docs."""
    blocks = stored(word_blocks(docs), "word-blocks")
    all_words, all_texts = (n or 0 for n in blocks.agg(F.sum("n_words"), F.sum("n_texts")).first())

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, hashes, first = words_and_pairs(*(block[c][0].as_py() for c in ("sizes", "vocabulary", "words")))
        of, sums = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(sizes))
        if len(of):
            keys, at = np.unique(hashes, return_inverse=True)
            totals = totals_of(answers)
            word, pair = totals[at[:len(of)]], at[len(of):]
            _, own, n = np.unique(of * len(keys) + pair, return_inverse=True, return_counts=True)
            others, before = totals[pair] - n[own], np.where(first, all_texts, np.roll(word, 1))
            sums = np.bincount(of, np.log(np.where(others > 0, others / before, BACKOFF * word / all_words)), len(sizes))
        return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "n_words": sizes, "sum": sums})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = block_counts(blocks, ["sizes", "vocabulary", "words"], lambda *block: words_and_pairs(*block)[1], 1 + all_words // BLOCK)
    rows = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, f"doc_id {id_type}, n_words long, sum double")
    same = Window.partitionBy("doc_id")
    n_words = F.sum("n_words").over(same)
    return rows.select("doc_id", n_words.alias("n_words"), F.when(n_words > 0, F.sum("sum").over(same) / n_words).alias("score"))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its score under the model of the whole corpus."""
    return score_documents(documents(spark, sf_dir))
