"""Search indexes held as tables, and searches as joins and set operations.

An index is a document table (record_key + stored fields) and a postings table
(field, term, record_key, tf, positions). Queries are Python objects evaluated into
DataFrames of matching record keys; there is no query-string parser and no server.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftnet.operators.text import POSTINGS, all_postings_of, index_terms, text_postings_of, tokenize_latin

TEXT_FIELDS = ("title", "body")


def current_documents(records: DataFrame, key: str = "record_key") -> DataFrame:
    """Per key the latest version (updated_at, then body); keys whose latest is deleted drop out."""
    cols = [c for c in records.columns if c != key]
    best = records.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("updated_at", "body")).alias("_d"))
    return best.select(key, "_d.*").filter(~F.coalesce(F.col("deleted"), F.lit(False)))


def _field_postings(field: str, postings: Column) -> Column:
    return F.transform(F.coalesce(postings, F.array().cast(POSTINGS)),
                       lambda p: F.struct(F.lit(field).alias("field"), p["term"].alias("term"),
                                          p["tf"].alias("tf"), p["positions"].alias("positions")))


def _text_field(field: str, as_field: str | None = None) -> Column:
    """Postings of a text field of one document, computed where the document is (no shuffle)."""
    return _field_postings(as_field or field, F.when(F.col(field).isNotNull(), text_postings_of(F.col(field))))


def _list_field(field: str) -> Column:
    """Postings of a list field of one document: each lower-cased item is a term at its 1-based
    index; repeated items add to one term's frequency."""
    items = F.filter(F.transform(F.coalesce(F.col(field), F.array().cast("array<string>")),
                                 lambda x, i: F.struct(F.lower(x).alias("term"), (i + 1).cast("int").alias("pos"))),
                     lambda x: x["term"].isNotNull())
    terms = F.array_distinct(F.transform(items, lambda x: x["term"]))
    per_term = F.transform(terms, lambda t: F.struct(
        t.alias("term"), F.transform(F.filter(items, lambda x: x["term"] == t), lambda x: x["pos"]).alias("positions")))
    return _field_postings(field, F.transform(per_term, lambda p: F.struct(
        p["term"].alias("term"), F.size(p["positions"]).cast("long").alias("tf"), p["positions"].alias("positions"))))


def text_postings(docs: DataFrame, field: str, key: str = "record_key", as_field: str | None = None) -> DataFrame:
    """Postings of one text field: tf and ascending 1-based positions per (term, document)."""
    return docs.select(key, F.inline(_text_field(field, as_field))).select("field", "term", key, "tf", "positions")


def build_postings(docs: DataFrame, text_fields=TEXT_FIELDS, list_fields=("tags",), key: str = "record_key") -> DataFrame:
    """Postings (field, term, key, tf, positions) of every text and list field, one pass over docs.

    A document's postings depend on that document alone, so they are built row by row where
    the document already is: one scan, one tokenizer pass, and no shuffle.
    """
    names = F.array(*[F.lit(f) for f in text_fields])
    texts = F.transform(all_postings_of(*text_fields), lambda p: F.struct(
        names[p["text"]].alias("field"), p["term"].alias("term"), p["tf"].alias("tf"), p["positions"].alias("positions")))
    return (docs.select(key, F.inline(F.concat(texts, *[_list_field(f) for f in list_fields])))
            .select("field", "term", key, F.col("tf").cast("long"), F.col("positions").cast("array<int>")))


SHARD = "shard"


def _to_shards(df: DataFrame, shards: int, key: str) -> DataFrame:
    """Rows hashed on the key into a multiple of `shards` partitions, as many as the cluster
    has cores: a partition's rows all fall in one shard (hash mod n mod shards = hash mod
    shards), while the work is spread over every core rather than `shards` tasks."""
    n = shards * max(1, df.sparkSession.sparkContext.defaultParallelism // shards)
    return df.repartition(n, key)


def _write_postings(postings: DataFrame, out: str, shards: int, key: str) -> None:
    """Postings under out/postings/shard=<hash(key) mod shards>, sorted by (field, term)."""
    (postings.withColumn(SHARD, F.pmod(F.hash(F.col(key)), F.lit(shards)))
     .sortWithinPartitions(SHARD, "field", "term")
     .write.mode("overwrite").partitionBy(SHARD).parquet(f"{out}/postings"))


def read_index(spark, out: str) -> tuple[DataFrame, DataFrame]:
    """(docs, postings) of a written index; the shard folders are layout, not data."""
    return spark.read.parquet(f"{out}/docs"), spark.read.parquet(f"{out}/postings").drop(SHARD)


def write_index(docs: DataFrame, postings: DataFrame, out: str, shards: int = 8, key: str = "record_key") -> None:
    """Postings in `shards` shards hashed by document key, the document table, then a commit marker."""
    from driftnet.sources import fs
    _write_postings(_to_shards(postings, shards, key), out, shards, key)
    docs.write.mode("overwrite").parquet(f"{out}/docs")
    fs.touch(docs.sparkSession, f"{out}/_COMMITTED")


def index_documents(docs: DataFrame, out: str, shards: int = 8, key: str = "record_key") -> None:
    """Write the document table, then the postings built from the written table, then the
    commit marker; documents are computed once however many fields are indexed.

    Stored documents are hashed to their shards before tokenizing: a document's postings
    stay in its partition, so the one shuffle moves documents, not postings.
    """
    from driftnet.sources import fs
    docs.write.mode("overwrite").parquet(f"{out}/docs")
    stored = _to_shards(docs.sparkSession.read.parquet(f"{out}/docs"), shards, key)
    _write_postings(build_postings(stored, key=key), out, shards, key)
    fs.touch(docs.sparkSession, f"{out}/_COMMITTED")


def upsert_documents(docs: DataFrame, postings: DataFrame, batch: DataFrame, key: str = "record_key"):
    """Replace documents with the batch's ids; batch tombstones remove them.

    Returns (docs, postings) of the updated index: postings of replaced and removed documents
    are dropped and postings of the new versions added.
    """
    touched = batch.select(key).distinct()
    fresh = batch.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    new_docs = docs.join(touched, key, "left_anti").unionByName(fresh, allowMissingColumns=True)
    new_post = postings.join(touched, key, "left_anti").unionByName(build_postings(fresh))
    return new_docs, new_post


def delete_documents(docs: DataFrame, postings: DataFrame, matches: DataFrame, key: str = "record_key"):
    """Remove matching documents and their postings."""
    return docs.join(matches, key, "left_anti"), postings.join(matches, key, "left_anti")


# ----------------------------------------------------------------------------------------
# Boolean queries as objects.

@dataclass(frozen=True)
class Term:
    field: str
    value: str


@dataclass(frozen=True)
class Range:
    """Lexicographic range over an expression of the document table; None leaves an end open."""
    expr: str
    lo: str | None = None
    hi: str | None = None
    lo_inclusive: bool = True
    hi_inclusive: bool = False


@dataclass(frozen=True)
class And:
    parts: tuple


@dataclass(frozen=True)
class Or:
    parts: tuple


@dataclass(frozen=True)
class AndNot:
    include: object
    exclude: object


def evaluate(q, docs: DataFrame, postings: DataFrame, key: str = "record_key") -> DataFrame:
    """Matching document keys: terms and ranges filter; AND, OR and AND-NOT are semi-joins,
    distinct unions and anti-joins."""
    if isinstance(q, Term):
        return postings.filter((F.col("field") == q.field) & (F.col("term") == q.value)).select(key).distinct()
    if isinstance(q, Range):
        v = F.expr(q.expr)
        cond = v.isNotNull()
        if q.lo is not None:
            cond = cond & ((v >= q.lo) if q.lo_inclusive else (v > q.lo))
        if q.hi is not None:
            cond = cond & ((v <= q.hi) if q.hi_inclusive else (v < q.hi))
        return docs.filter(cond).select(key).distinct()
    if isinstance(q, And):
        out = evaluate(q.parts[0], docs, postings, key)
        for p in q.parts[1:]:
            out = out.join(evaluate(p, docs, postings, key), key, "left_semi")
        return out
    if isinstance(q, Or):
        out = evaluate(q.parts[0], docs, postings, key)
        for p in q.parts[1:]:
            out = out.unionByName(evaluate(p, docs, postings, key))
        return out.distinct()
    if isinstance(q, AndNot):
        return evaluate(q.include, docs, postings, key).join(evaluate(q.exclude, docs, postings, key), key, "left_anti")
    raise TypeError(f"not a query: {q!r}")


# ----------------------------------------------------------------------------------------
# Keyword search over a table of requests.

def query_terms(requests: DataFrame, text: str = "query_text", quick: str | None = "quick") -> DataFrame:
    """Request terms with query positions; adjacent single Chinese characters form phrases.

    Quick mode drops single-character terms when longer terms hold more than half of all term
    characters. Each row: query_id, term, phrase (id of its phrase or null), offset in phrase.
    """
    t = requests.select("query_id", "field", F.coalesce(F.col(quick), F.lit(False)).alias("_quick") if quick
                        else F.lit(False).alias("_quick"), F.inline(index_terms(F.col(text))))
    w = Window.partitionBy("query_id")
    t = t.withColumn("_len", F.length("term"))
    t = t.withColumn("_long", F.sum(F.when(F.col("_len") > 1, F.col("_len")).otherwise(0)).over(w)) \
         .withColumn("_all", F.sum("_len").over(w))
    drop_single = F.col("_quick") & (F.col("_long") * 2 > F.col("_all"))
    t = t.filter(~(drop_single & (F.col("_len") == 1)))
    # a run of single Chinese characters at consecutive positions and offsets is one phrase
    o = Window.partitionBy("query_id").orderBy("pos")
    prev_single = F.lag("cjk_single").over(o)
    prev_end = F.lag("end_off").over(o)
    starts = F.col("cjk_single") & ~(F.coalesce(prev_single, F.lit(False)) & (prev_end == F.col("start_off")))
    t = t.withColumn("_start", F.when(starts, F.col("pos")))
    t = t.withColumn("_ph", F.when(F.col("cjk_single"), F.max("_start").over(o.rowsBetween(Window.unboundedPreceding, 0))))
    size = Window.partitionBy("query_id", "_ph")
    t = t.withColumn("_n", F.when(F.col("_ph").isNotNull(), F.count("*").over(size)))
    phrase = F.when(F.col("_n") > 1, F.col("_ph"))
    return t.select("query_id", "field", "term", "pos", phrase.alias("phrase"),
                    F.when(F.col("_n") > 1, F.col("pos") - F.col("_ph")).alias("offset"))


def distinct_searches(requests: DataFrame, by: tuple = ("field", "quick")) -> tuple[DataFrame, DataFrame]:
    """Requests that look for the same terms in the same way, as one: (a request of each search, and search and
    query_id of every request). `search` is the smallest query_id; padding, case and width don't tell searches apart."""
    first = F.try_element_at("_terms", F.lit(1))["start_off"]
    alike = F.transform("_terms", lambda t: F.struct(t["term"], t["cjk_single"], t["start_off"] - first, t["end_off"] - first))
    same = Window.partitionBy(*[F.coalesce(F.col(c).cast("string"), F.lit("false")) for c in by], "_alike")
    named = (requests.withColumn("_terms", index_terms(F.col("query_text"))).withColumn("_alike", alike)
             .withColumn("search", F.min("query_id").over(same)))
    one = named.filter(F.col("query_id") == F.col("search")).dropDuplicates(["query_id"]).select(requests.columns)
    return one, named.select("search", "query_id").distinct()


def for_requests(found: DataFrame, members: DataFrame) -> DataFrame:
    """Results of distinct searches (query_id, ...) for every request that belongs to them."""
    return found.withColumnRenamed("query_id", "search").join(F.broadcast(members), "search").select("query_id", *[c for c in found.columns if c != "query_id"])


def _asked(postings: DataFrame, terms: DataFrame, on: list[str], key: str) -> DataFrame:
    """Postings of the terms that requests ask for, with all those of a document in one partition.

    They are few bytes but meet many requests, so the partitions are not to be merged by their size.
    """
    n = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return postings.join(F.broadcast(terms.select(*on).distinct()), on, "left_semi").repartition(n, key)


def keyword_search(requests: DataFrame, postings: DataFrame, key: str = "record_key", docs: DataFrame | None = None) -> DataFrame:
    """(query_id, key) where every query term occurs in the request's field and each phrase of
    single Chinese characters occurs at consecutive positions. Other columns of `docs` (one row per key)
    go along with the matches.

    A document's postings are brought together once. It then meets the requests whose rarest term it
    holds and is checked for their other terms in place, so hits and matches are never shuffled.
    """
    qt = query_terms(requests)
    asked = _asked(postings, qt, ["field", "term"], key)
    counts = asked.groupBy("field", "term").agg(F.count("*").alias("_df"))
    wanted = qt.join(counts, ["field", "term"], "left").groupBy("query_id", "field").agg(
        F.min_by("term", F.coalesce("_df", F.lit(0))).alias("term"), F.collect_set("term").alias("_words"),
        F.collect_set(F.when(F.col("phrase").isNotNull(), F.struct("phrase", "offset", "term"))).alias("_phrases"))
    held = (asked.groupBy(key, "field", "term").agg(F.flatten(F.collect_list("positions")).alias("positions"))
            .groupBy(key, "field").agg(F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("_at")))
    if docs is not None:
        held = held.join(docs, key)
    met = held.select("*", F.explode(F.map_keys("_at")).alias("term")).join(F.broadcast(wanted), ["field", "term"])
    at = lambda term: F.col("_at")[term]
    whole = lambda first: F.exists(at(first["term"]), lambda p: F.forall("_phrases", lambda x: (
        (x["phrase"] != first["phrase"]) | F.array_contains(at(x["term"]), (p + x["offset"]).cast("int")))))
    found = met.filter(F.forall("_words", lambda t: F.map_contains_key("_at", t))) \
        .filter(F.forall("_phrases", lambda x: (x["offset"] != 0) | whole(x)))
    return found.select("query_id", key, *[c for c in (docs.columns if docs is not None else []) if c != key])


# ----------------------------------------------------------------------------------------
# Ranked top-k.

@dataclass(frozen=True)
class RankSpec:
    """Boosted fields, tie-breaker, minimum share of query terms matched and phrase boost."""
    boosts: tuple = (("title", 2.0), ("body", 1.0), ("tags", 1.5))
    tie: float = 0.1
    min_match: float = 0.5
    phrase_boost: float = 1.0


def ranked_search(requests: DataFrame, docs: DataFrame, postings: DataFrame, spec: RankSpec = RankSpec(),
                  key: str = "record_key") -> DataFrame:
    """Top k documents per request by a documented TF-IDF score.

    Field score = boost x sum over matched terms of (1 + ln tf) x idf, idf = ln(1 + N / df).
    Document score = best field + tie x the other fields, plus phrase_boost when all query
    terms occur at consecutive title positions. A document must match at least
    ceil(min_match x terms) distinct terms. Ties rank by key.

    A document's postings are brought together once and meet all searches there. As common words match
    most documents, matches are far more than documents, so each task keeps the first k of a search only.
    """
    n_docs = docs.count()
    one, members = distinct_searches(requests, by=())
    most = members.join(requests.select("query_id", F.coalesce("k", F.lit(10)).alias("_k")), "query_id").groupBy(F.col("search").alias("query_id")).agg(F.max("_k").alias("k"))
    qt = one.select("query_id", F.inline(index_terms(F.col("query_text")))).select("query_id", "term", "pos")
    places = qt.groupBy("query_id", "term").agg(F.collect_list("pos").alias("at"))
    searches = places.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", "at"))).alias("terms")).join(most, "query_id").toArrow()
    boosts = F.create_map(*[x for f, b in spec.boosts for x in (F.lit(f), F.lit(b))])
    fields = [f for f, _ in spec.boosts]
    asked = postings.filter(F.col("field").isin(fields)).join(F.broadcast(qt.select("term").distinct()), "term", "left_semi")
    df_ = asked.groupBy("field", "term").agg(F.count("*").alias("_df"))
    score = boosts[F.col("field")] * (1 + F.log("tf")) * F.log(1 + F.lit(n_docs) / F.col("_df"))
    scored = asked.join(F.broadcast(df_), ["field", "term"]).select(
        key, "term", (F.array_position(F.lit(fields), F.col("field")) - 1).cast("int").alias("field"), score.alias("score"),
        F.when(F.col("field") == "title", F.col("positions")).alias("positions"))
    held = (scored.repartition(postings.sparkSession.sparkContext.defaultParallelism, key)
            .groupBy(key).agg(F.collect_list(F.struct("term", "field", "score", "positions")).alias("hits")).sortWithinPartitions(key))
    ids, kind = requests.schema["query_id"].dataType.simpleString(), held.schema[key].dataType.simpleString()
    found = held.mapInArrow(best_documents(searches, spec), f"query_id {ids}, `{key}` {kind}, score double")
    ranked = first_results(found, requests, members, "rank", F.desc("score"), F.asc(key))
    return ranked.select("query_id", "rank", key, "score")


def best_documents(searches: pa.Table, spec: RankSpec) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow over documents (key, hits) in the order of their keys: query_id, key and score of the first k of each search.

    searches: query_id, k and terms, each with its places in the query. A hit has the term, the number of
    the field, its score there, and positions if the field is the title.
    """
    vocabulary = pc.unique(pc.struct_field(pc.list_flatten(searches.column("terms")), "term")) if searches.num_rows else pa.array([], pa.string())
    number = {term: i for i, term in enumerate(vocabulary.to_pylist())}
    wanted = [(s["query_id"], s["k"], [(number[t["term"]], np.array(t["at"], np.int64)) for t in s["terms"]]) for s in searches.to_pylist() if s["k"] > 0]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[int, tuple[np.ndarray, pa.Array]] = {}
        for batch in batches:
            block = Hits(batch.column(1), vocabulary, len(spec.boosts))
            for query, k, terms in wanted:
                scores = block.scores(terms, spec)
                held = first.get(query)
                # Of equal scores the smaller key is the first, and that came earlier.
                at = np.flatnonzero(scores > (held[0][-1] if held and len(held[0]) == k else -np.inf))
                if len(at) > k:
                    least = np.partition(scores[at], -k)[-k]
                    above = at[scores[at] > least]
                    at = np.concatenate([above, at[scores[at] == least][:k - len(above)]])
                if len(at):
                    values, keys = scores[at], batch.column(0).take(pa.array(at))
                    if held:
                        values, keys = np.concatenate([held[0], values]), pa.concat_arrays([held[1], keys])
                    order = np.argsort(-values, kind="stable")[:k]
                    first[query] = values[order], keys.take(pa.array(order))
        for query, (values, keys) in first.items():
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(values), searches.schema.field("query_id").type), keys, pa.array(values)], names=["query_id", batch.schema.names[0], "score"])

    return best


class Hits:
    """Hits of some documents, in the order of their terms."""

    #: Positions of different documents lie this far apart.
    APART = 1 << 33

    def __init__(self, hits: pa.ListArray, vocabulary: pa.Array, fields: int) -> None:
        flat, doc = hits.flatten(), pc.list_parent_indices(hits).to_numpy()
        term = pc.index_in(flat.field("term"), vocabulary).to_numpy()
        order = np.lexsort((doc, term))
        self.documents, self.fields = len(hits), fields
        self.doc, term = doc[order], term[order]
        self.place = self.doc * fields + flat.field("field").to_numpy()[order]
        self.score = flat.field("score").to_numpy()[order]
        self.new = np.ones(len(order))  # 0 where the term was already found in another field of the document
        self.new[1:] = (term[1:] != term[:-1]) | (self.doc[1:] != self.doc[:-1])
        self.bounds = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        titles = flat.field("positions").take(pa.array(order))
        at = pc.list_parent_indices(titles).to_numpy()
        self.titles = self.doc[at] * self.APART + titles.flatten().to_numpy()
        self.title_bounds = np.searchsorted(term[at], np.arange(len(vocabulary) + 1))

    def scores(self, terms: list[tuple[int, np.ndarray]], spec: RankSpec) -> np.ndarray:
        """The score of each document, minus infinity if it matches too few of the terms."""
        parts = [slice(self.bounds[t], self.bounds[t + 1]) for t, _ in terms]
        together = lambda values: np.concatenate([values[p] for p in parts])
        by_field = np.bincount(together(self.place), together(self.score), self.documents * self.fields).reshape(-1, self.fields)
        most = by_field.max(axis=1)
        total = most + spec.tie * (by_field.sum(axis=1) - most)
        if len(terms) > 1:
            np.add.at(total, self.with_phrase(terms), spec.phrase_boost)
        matched = np.bincount(together(self.doc), together(self.new), self.documents)
        return np.where(matched >= max(1, math.ceil(len(terms) * spec.min_match)), total, -np.inf)

    def with_phrase(self, terms: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Documents in whose title all terms stand as far apart as in the query."""
        starts = None
        for t, at in terms:
            here = np.unique(self.titles[self.title_bounds[t]:self.title_bounds[t + 1], None] - at)
            starts = here if starts is None else np.intersect1d(starts, here, assume_unique=True)
            if not len(starts):
                break
        return np.unique((starts + self.APART // 2) // self.APART)


def first_results(found: DataFrame, requests: DataFrame, members: DataFrame, name: str, *order: Column) -> DataFrame:
    """The first k results of every request (10 if k is null), with their place in column `name`, from those of distinct searches."""
    ks = requests.select("query_id", F.coalesce("k", F.lit(10)).alias("_k")).distinct()
    # A literal bound (the largest k) lets Spark keep the top rows per search in each task
    # before the window's shuffle, so a search matching most documents is not sorted whole.
    max_k = ks.agg(F.max("_k")).first()[0] or 0
    w = Window.partitionBy("query_id").orderBy(*order)
    ranked = found.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= F.lit(max_k))
    return for_requests(ranked, members).join(ks, "query_id").filter(F.col(name) <= F.col("_k")).drop("_k")


# ----------------------------------------------------------------------------------------
# Suggestions, elevation, highlighting and radius search.

def deletions(term: Column, max_edits: int = 2) -> Column:
    """The term and every string obtained by deleting up to `max_edits` characters."""
    out = F.array(term)
    for _ in range(max_edits):
        out = F.array_distinct(F.flatten(F.transform(out, lambda t: F.array_union(
            F.array(t), F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                                    lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))))
    return out


def suggest(words: DataFrame, vocabulary: DataFrame, k: int = 3, max_edits: int = 2) -> DataFrame:
    """Up to k vocabulary terms within `max_edits` edits of each (query_id, word).

    Candidates are exact: two strings within d edits share a string reachable from each by at
    most d deletions, so joining deletion neighbourhoods finds every candidate without
    comparing all pairs; levenshtein then checks each one. Order: distance, higher document
    frequency, term.
    """
    wv = words.select("query_id", "word", F.explode(deletions(F.col("word"), max_edits)).alias("_v"))
    vv = vocabulary.select("term", "df", F.explode(deletions(F.col("term"), max_edits)).alias("_v"))
    cand = wv.join(vv, "_v").select("query_id", "word", "term", "df").distinct()
    cand = cand.withColumn("_d", F.levenshtein("word", "term")).filter((F.col("_d") >= 1) & (F.col("_d") <= max_edits))
    w = Window.partitionBy("query_id").orderBy("_d", F.desc("df"), "term")
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int"), "term")


def elevate(results: DataFrame, rules: DataFrame, key: str = "record_key") -> DataFrame:
    """Apply pin and exclude rules (query_id, key, action 'pin' | 'exclude') to ranked results.

    Excluded documents leave the list; pinned ones go first (in rule order `pin_rank`), even
    when the search did not return them; the rest keep their order after them.
    """
    ex = rules.filter(F.col("action") == "exclude").select("query_id", key)
    pins = rules.filter(F.col("action") == "pin").select("query_id", key, "pin_rank")
    kept = results.join(ex, ["query_id", key], "left_anti").join(pins.select("query_id", key), ["query_id", key], "left_anti")
    top = pins.select("query_id", key, F.lit(0).alias("_g"), F.col("pin_rank").alias("_o"))
    rest = kept.select("query_id", key, F.lit(1).alias("_g"), F.col("rank").alias("_o"))
    w = Window.partitionBy("query_id").orderBy("_g", "_o", key)
    ranked = top.unionByName(rest).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("query_id", "rank", key, (F.col("_g") == 0).alias("pinned"))


def elevation(rules: DataFrame, requests: DataFrame, docs: DataFrame, key: str = "record_key") -> DataFrame:
    """Rules for `elevate` from a table of (rule_id, query_text, key, action), for all requests with such a text.

    Texts are alike when they have the same terms in the same order, so padding, case and width don't
    matter. Pinned documents stand in the order of rule_id. Rules for documents that don't exist do
    nothing, and a document that is both pinned and excluded is excluded.
    """
    terms = F.transform(index_terms(F.col("query_text")), lambda t: t["term"]).alias("terms")
    texts = rules.select("rule_id", key, "action", terms).filter(F.size("terms") > 0).join(docs.select(key), key, "left_semi")
    given = requests.select("query_id", terms).join(texts, "terms").groupBy("query_id", key).agg(
        F.min("action").alias("action"), F.min("rule_id").alias("pin_rank"))
    return given.select("query_id", key, "action", "pin_rank")


EARTH_KM = 6371.0088
KM_PER_DEG = math.pi * EARTH_KM / 180
GRID_LEVELS = (0.1, 1.0, 10.0)
MAX_CELLS_PER_AXIS = 8


def _haversine(lat1, lon1, lat2, lon2) -> Column:
    r = F.lit(math.pi / 180)
    dlat, dlon = (lat2 - lat1) * r, (lon2 - lon1) * r
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * r) * F.cos(lat2 * r) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def near(centres: DataFrame, points: DataFrame, key: str = "record_key") -> DataFrame:
    """Points within each centre's radius by great-circle distance (sphere of 6371.0088 km).

    Points are placed in grid cells at three sizes; each centre picks the finest size whose
    bounding box spans at most a few cells per axis and lists those cells, so the join is an
    equi-join on (level, cell) followed by the exact distance test.
    """
    p = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = F.array(*[F.struct(F.lit(i).alias("level"), F.floor((F.col("lat") + 90) / g).cast("long").alias("cy"),
                               F.pmod(F.floor((F.col("lon") + 180) / g), F.lit(int(round(360 / g)))).cast("long").alias("cx"))
                      for i, g in enumerate(GRID_LEVELS)])
    pc = p.select(key, F.col("lat").alias("plat"), F.col("lon").alias("plon"), F.inline(cells))
    c = centres.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("radius_km").isNotNull())
    dlat = F.col("radius_km") / KM_PER_DEG
    coslat = F.cos(F.radians(F.least(F.lit(89.999), F.abs(F.col("lat")) + dlat)))
    dlon = F.least(F.lit(180.0), F.col("radius_km") / (KM_PER_DEG * coslat))
    level = F.lit(len(GRID_LEVELS) - 1)
    for i in reversed(range(len(GRID_LEVELS) - 1)):
        g = GRID_LEVELS[i]
        fits = (2 * dlat / g + 1 <= MAX_CELLS_PER_AXIS) & (2 * dlon / g + 1 <= MAX_CELLS_PER_AXIS)
        level = F.when(fits, F.lit(i)).otherwise(level)
    cs = c.withColumn("level", level).withColumn("_dlat", dlat).withColumn("_dlon", dlon)
    g = F.element_at(F.array(*[F.lit(x) for x in GRID_LEVELS]), F.col("level") + 1)
    nlon = F.round(360 / g).cast("long")
    cy = F.sequence(F.floor((F.greatest(F.col("lat") - F.col("_dlat"), F.lit(-90.0)) + 90) / g).cast("long"),
                    F.floor((F.least(F.col("lat") + F.col("_dlat"), F.lit(90.0)) + 90) / g).cast("long"))
    all_lon = F.col("_dlon") >= 180
    cx_lo = F.floor((F.col("lon") - F.col("_dlon") + 180) / g).cast("long")
    cx_hi = F.floor((F.col("lon") + F.col("_dlon") + 180) / g).cast("long")
    cx = F.when(all_lon, F.sequence(F.lit(0).cast("long"), nlon - 1)).otherwise(
        F.transform(F.sequence(cx_lo, cx_hi), lambda x: F.pmod(x, nlon)))
    cc = cs.select("query_id", F.col("lat").alias("clat"), F.col("lon").alias("clon"), "radius_km", "level",
                   F.explode(cy).alias("cy"), cx.alias("_cx")).select("*", F.explode("_cx").alias("cx")).drop("_cx") \
        .distinct()
    j = cc.join(pc, ["level", "cy", "cx"])
    d = _haversine(F.col("clat"), F.col("clon"), F.col("plat"), F.col("plon"))
    return j.withColumn("distance_km", d).filter(F.col("distance_km") <= F.col("radius_km")) \
        .select("query_id", key, "distance_km").distinct()
