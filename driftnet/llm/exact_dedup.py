"""Exact duplicates of texts that differ in white space at most.

Frequent digests and rare ones take different ways. A Misra-Gries sketch (Spark's frequent-items
aggregate) names every digest that could hold more than a small share of the rows. Their groups are
then counted exactly, which map-side aggregation reduces to a row per task and digest, and the
winners are broadcast: copies of a frequent text are settled where they lie. Only the other digests
are shuffled, and none of them is frequent enough to weigh down a task.

Null texts count as empty. Of equal texts the one with the most code points in its original form
stays, then the one with the smallest doc_id (null ids last). Rows that repeat both doc_id and text
are one document to `mark_copies`, which marks them alike; `drop_copies` leaves a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.tables import back_to_rows, documents, row_of, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Digests that the sketch tracks; it names each one that holds more than about 1/3000 of the rows.
TRACKED = 4096
#: Digests that may be settled by broadcast. A row of the broadcast table takes about 100 bytes.
MOST_FREQUENT = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lower-case hex."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _keys(docs: DataFrame) -> list[Column]:
    return [F.col("doc_id"), text_digest(F.col("text")).alias("digest"),
            F.length(F.coalesce("text", F.lit(""))).cast("long").alias("size")]


def _best() -> Column:
    """Sorts the row that stays first."""
    return F.struct((-F.col("size")).alias("less"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("keep_id"))


def frequent_groups(keys: DataFrame) -> DataFrame:
    """Exact size and winner of every digest that the sketch finds frequent: MOST_FREQUENT rows at most."""
    found = keys.select(F.expr(f"explode(approx_top_k(digest, {MOST_FREQUENT}, {TRACKED}))").alias("found"))
    named = found.where("found.count > 1").select(F.col("found.item").alias("digest"))
    return (keys.join(F.broadcast(named), "digest")
            .groupBy("digest").agg(F.count("*").alias("group_size"), F.min(_best()).alias("best"))
            .where("group_size > 1"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    keys = stored(docs.select(*_keys(docs)), "digests")
    frequent = stored(frequent_groups(keys), "frequent-digests")
    settled = keys.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    rest = (keys.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
            .withColumns({"group_size": F.count("*").over(same), "best": F.min(_best()).over(same)}))
    return settled.unionByName(rest).select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.keep_id")) & (F.col("size") == -F.col("best.less"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, one for each different text, with all their columns."""
    frequent = stored(frequent_groups(stored(docs.select(*_keys(docs)), "digests")), "frequent-digests")
    rows = docs.select(row_of(docs).alias("row"), *_keys(docs))
    winners = F.broadcast(frequent.select("digest", "best"))
    left = rows.join(winners, "digest", "left").where(F.col("best").isNull() | (_best() == F.col("best")))
    first = Window.partitionBy("digest").orderBy(_best(), F.xxhash64("row.text"))
    return back_to_rows(left.withColumn("place", F.row_number().over(first)).where("place = 1"), docs)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return mark_copies(documents(spark, sf_dir))
