"""Quality scores by nearest-neighbour voting in a latent-semantic space.

The terms of a text are short runs of character kinds (capitals, digits, symbols, ...) and how much
its words and lines repeat, so that a model holds for texts of any language or topic. A truncated
singular value decomposition of the labelled sample's terms gives the latent space. The sample's
vectors are broadcast; every document is compared with all of them in blocks of exact cosine
products, and its nearest neighbours vote with their similarity for their labels.

The sample has at most SAMPLE rows of each label. Null and empty texts have no direction; they and
all texts without a labelled sample get the neutral score. Scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm.tables import documents, flat_bytes, labelled_sample, text_slices

SAMPLE = 2000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Documents that score lower are rejected.
GOOD = 0.3
NEUTRAL = 0.5

KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "\"'`()[]{}", "-_/\\|", "#$%&*@^~=+<>"]
OTHER_KIND = len(KINDS)
RUN = 3
LEVELS = 12


def _kind_table() -> np.ndarray:
    table = np.full(256, OTHER_KIND, np.int64)
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    return table


KIND_OF = _kind_table()
N_RUNS = (OTHER_KIND + 1) ** RUN


def _levels(share: float) -> np.ndarray:
    """A share from 0 to 1 as terms: neighbouring levels have most terms in common."""
    return (np.arange(LEVELS) < round(share * LEVELS)).astype(np.float32)


def terms(texts: pa.Array) -> np.ndarray:
    """A row of term weights for each text; all zero for an empty text."""
    data, bounds = flat_bytes(texts)
    sizes, n = np.diff(bounds), len(texts)
    out = np.zeros((n, N_RUNS + 2 * LEVELS), np.float32)
    if len(data) >= RUN:
        kinds, base = KIND_OF[data], OTHER_KIND + 1
        runs = kinds[2:] + base * (kinds[1:-1] + base * kinds[:-2]) + N_RUNS * np.repeat(np.arange(n), sizes)[2:]
        out[:, :N_RUNS] = np.bincount(runs, minlength=n * N_RUNS).reshape(n, N_RUNS)
        out[:, :N_RUNS] = np.sqrt(out[:, :N_RUNS] / np.maximum(sizes, 1)[:, None])
    raw = data.tobytes()
    for i in np.flatnonzero(sizes):
        text = raw[bounds[i]:bounds[i + 1]]
        words, lines = text.split(), text.split(b"\n")
        # Long texts repeat more of their words than short ones, by about the square root of their length.
        out[i, N_RUNS:] = np.concatenate([_levels(min(1, len(set(words)) / max(1, len(words)) ** 0.75 / 2)), _levels(len(set(lines)) / len(lines))]) / 4
    return out


@dataclass
class Neighbours:
    """weights and projection lead from terms to the latent space, where the labelled vectors lie."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, rows: np.ndarray) -> np.ndarray:
        out = (rows * self.weights) @ self.projection
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows = terms(texts)
        if not len(self.labels):
            return np.full(len(rows), NEUTRAL)
        cosines = self.latent(rows) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        similar = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** 8
        votes = (similar * self.labels[near]).sum(axis=1) / np.maximum(similar.sum(axis=1), 1e-12)
        return np.where(rows.any(axis=1) & (similar.sum(axis=1) > 0), np.clip(votes, 0, 1), NEUTRAL)


def fit(sample: DataFrame) -> Neighbours:
    """sample: text and label, as labelled_sample draws it."""
    def term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch.column("text"), 1 << 21):
                rows = [r.astype(np.float16).tobytes() for r in terms(part)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label").slice(start, len(part))], names=["terms", "label"])
                start += len(part)

    found = sample.mapInArrow(term_rows, "terms binary, label int").toArrow()
    labels = found.column("label").to_numpy().astype(float)
    rows = np.frombuffer(b"".join(found.column("terms").to_pylist()), np.float16).astype(np.float32).reshape(len(labels), N_RUNS + 2 * LEVELS)
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 0.2
    weighted = rows * weights
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    model = Neighbours(weights, np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS]), np.zeros((0, DIMENSIONS), np.float32), labels)
    model.vectors = model.latent(rows)
    return model


def quality_score(spark: SparkSession, model: Neighbours) -> Callable[[Column], Column]:
    """A column function: the score of a text from 0 (poor) to 1 (good)."""
    shared = spark.sparkContext.broadcast(astuple(model))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        near = Neighbours(*shared.value)
        parts = [near.scores(part) for part in text_slices(texts, 1 << 21)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored


def held_out() -> Column:
    """A fifth of the documents, from whose labels nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of the column `text`, learned from the labels of docs that aren't held out."""
    sample = labelled_sample(docs, labels, "quality", ~held_out(), {0: SAMPLE, 1: SAMPLE})
    return quality_score(docs.sparkSession, fit(sample))("text")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its score and whether it is good enough (predicted = 1)."""
    docs = documents(spark, sf_dir)
    score = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
