"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mix over its share of the corpus. A
document is repeated as often as a Poisson distribution with that mean says at a uniform number
that a seeded hash of the document gives, so a rerun repeats the same documents as often. The
copies are then dealt out and sorted by another hash, which shuffles the whole mix.

Shares are measured in characters, plus one per document. Null sources form a source of their own.
Null texts count as empty. Rows with one doc_id are repeated equally often; where it is null, the text
takes its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm.tables import back_to_rows, documents, row_of, stored

SEED = 17
#: Without given weights, a source weighs as its size to this power: large sources are toned down.
EXPONENT = 0.5


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, volume: float = 1.0) -> DataFrame:
    """source, size, share (of the mix that is wanted) and rate (mean repetitions of a document).

    weights gives a weight for each source; sources that it leaves out get none of the mix. volume
    is the size of the mix as a multiple of the corpus.
    """
    sizes = stored(docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + F.lit(1)).alias("size")), "source-sizes")
    weight = F.pow("size", F.lit(EXPONENT))
    if weights is not None:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(total["weight"] or 1))
    return sizes.select("source", "size", share.alias("share"),
                        (share * F.lit(float(total["size"] or 0) * volume) / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... repetitions, as far as double precision tells them from 1."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k)
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step)["steps"]).otherwise(F.array(F.lit(1.0)))


def mixed(docs: DataFrame, weights: dict[str | None, float] | None = None, volume: float = 1.0, seed: int = SEED) -> DataFrame:
    """`row` (the document) and `copy` (from 0), in shuffled order."""
    steps = source_rates(docs, weights, volume).select(F.col("source").alias("of"), poisson_steps(F.col("rate")).alias("steps"))
    key = F.coalesce("row.doc_id", F.xxhash64("row.text"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2**53))
    repeated = (docs.select(row_of(docs).alias("row"))
                .join(steps, F.col("row.source").eqNullSafe(F.col("of")))
                .withColumn("chance", chance)
                .withColumn("times", F.size(F.filter("steps", lambda s: s <= F.col("chance"))))
                .where("times > 0")
                .select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), key, "copy")
    return repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row", "copy")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, volume: float = 1.0, seed: int = SEED) -> DataFrame:
    """The mix, with the columns of docs."""
    return back_to_rows(mixed(docs, weights, volume, seed), docs)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus with its texts; `copy` tells the repetitions of a document apart."""
    docs = documents(spark, sf_dir)
    return mixed(docs).select("row.*", "copy")
