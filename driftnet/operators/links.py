"""Redirects followed to their end, and pages ranked by the links they get.

Both work on whole link tables in rounds of joins. Each round writes its table, so a lost executor
costs no more than the round, and the driver sees counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftnet.session import stored


def chain_ends(redirects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where redirects (url, target; one per url) lead: (url, end, hops), and the redirects that never end.

    Every url points ahead, first by one redirect. Each round it takes over the pointer of the url it
    points to, so the distance doubles and a chain of n redirects takes about log2(n) rounds. Some url
    comes to its end in each round as long as any will: that one redirect further than all pointers
    reach. So a round that brings none to its end proves that what is left runs in circles.
    """
    sources = redirects.select(F.col("url").alias("target"), F.lit(False).alias("last"))
    now = stored(redirects.join(sources, "target", "left")
                 .select("url", F.col("target").alias("end"), F.lit(1).cast("long").alias("hops"), F.coalesce("last", F.lit(True)).alias("done")), "redirects")
    left = now.filter("not done").count()
    while left:
        ahead = now.select(F.col("url").alias("end"), F.col("end").alias("_end"), F.col("hops").alias("_hops"), F.col("done").alias("_done"))
        moved = now.filter("not done").join(ahead, "end").select("url", F.col("_end").alias("end"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_done").alias("done"))
        now = stored(now.filter("done").unionByName(moved), "redirects")
        before, left = left, now.filter("not done").count()
        if left == before:
            break
    return now.filter("done").drop("done"), redirects.join(now.filter("not done").select("url"), "url", "left_semi")


def circles(redirects: DataFrame) -> DataFrame:
    """url and size of the circle that it is in, of redirects (url, target) that never end.

    Pointers double as in chain_ends. The urls that pointers reach get fewer until only circles are
    left: if as many are reached from twice the distance, redirects only permute them. Then every url
    of a circle learns the smallest one of a stretch ahead, which names the circle in the end. Until
    then the greatest name of a circle goes in each round, as no url is in two stretches that follow
    each other.
    """
    now = stored(redirects.select("url", F.col("target").alias("end")), "circles")
    reached = now.select("end").distinct().count()
    while True:
        now = stored(now.join(now.select(F.col("url").alias("end"), F.col("end").alias("_end")), "end").select("url", F.col("_end").alias("end")), "circles")
        before, reached = reached, now.select("end").distinct().count()
        if reached == before:
            break
    inside = now.select(F.col("end").alias("url")).distinct()
    now = stored(redirects.join(inside, "url", "left_semi").select("url", F.col("target").alias("end"), F.col("url").alias("name")), "circles")
    names = now.select("name").distinct().count()
    while True:
        ahead = now.select(F.col("url").alias("end"), F.col("end").alias("_end"), F.col("name").alias("_name"))
        now = stored(now.join(ahead, "end").select("url", F.col("_end").alias("end"), F.least("name", "_name").alias("name")), "circles")
        before, names = names, now.select("name").distinct().count()
        if names == before:
            break
    return now.join(now.groupBy("name").agg(F.count("*").alias("size")), "name").select("url", "size")


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """url, final_url, hops and loop for each redirect (url, target; one per url).

    A loop ends at the first url that is met twice, and hops counts the redirects up to there.
    """
    ends, endless = chain_ends(redirects)
    ends = ends.select("url", F.col("end").alias("final_url"), "hops", F.lit(False).alias("loop"))
    endless = stored(endless, "endless-redirects")
    if endless.isEmpty():
        return ends
    inside = stored(circles(endless), "circles")
    entry, _ = chain_ends(endless.join(inside, "url", "left_anti"))  # a circle ends the way into it
    ways = entry.join(inside.withColumnRenamed("url", "end"), "end").select("url", F.col("end").alias("final_url"), (F.col("hops") + F.col("size")).alias("hops"))
    loops = inside.select("url", F.col("url").alias("final_url"), F.col("size").alias("hops")).unionByName(ways)
    return ends.unionByName(loops.withColumn("loop", F.lit(True)))


#: Share of a page's weight that its links pass on, and the relative error of a rank that is allowed.
DAMPING, ERROR = 0.85, 5e-4
#: Rounds of ranking between two looks at the error.
ROUNDS = 8


def rank_pages(links: DataFrame) -> DataFrame:
    """url, rank and inlinks of every page in links (source, url): distinct, none to the page itself.

    A page's weight is 1 plus what its links bring: DAMPING times the weight of each page that links to
    it, shared among that page's links. The rank is its part of all weights. That equals the ranks for
    which pages without links pass their weight to all pages alike, as that adds the same to each.

    Weights grow from 1 towards the solution w. If no weight grew by more than q in a round, they are
    at least (1 - q) w: then weights / (1 - q) can't grow any more, so they are no smaller than w.
    Only links between numbers are joined each round; a popular page's weight is added up within
    tasks first.
    """
    nodes = links.select("url").union(links.select("source")).distinct().select(F.monotonically_increasing_id().alias("id"), "url")
    nodes = stored(nodes, "linked-pages")
    a, b = nodes.select(F.col("id").alias("a"), F.col("url").alias("source")), nodes.select(F.col("id").alias("b"), "url")
    numbered = stored(links.join(a, "source").join(b, "url").select("a", "b"), "numbered-links")
    edges = stored(numbered.join(numbered.groupBy("a").agg((F.lit(DAMPING) / F.count("*")).alias("share")), "a"), "numbered-links")

    def step(weights: DataFrame) -> DataFrame:
        passed = edges.join(weights.select(F.col("id").alias("a"), "weight"), "a", "left")  # pages without inlinks keep weight 1
        return passed.groupBy(F.col("b").alias("id")).agg((1 + F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))).alias("weight"))

    weights = stored(edges.select(F.col("b").alias("id"), F.lit(1.0).alias("weight")).distinct(), "weights")
    grown = None
    while grown is None or grown > ERROR:
        for _ in range(ROUNDS):
            weights = step(weights)
        weights = stored(weights, "weights")
        after = step(weights).withColumnRenamed("weight", "after")
        grown = weights.join(after, "id").agg(F.max(F.col("after") - F.col("weight"))).first()[0] or 0.0
    inlinks = edges.groupBy(F.col("b").alias("id")).agg(F.count("*").alias("inlinks"))
    known = nodes.join(weights, "id", "left").join(inlinks, "id", "left").select("url", F.coalesce("weight", F.lit(1.0)).alias("weight"), F.coalesce("inlinks", F.lit(0)).alias("inlinks"))
    total = known.agg(F.sum("weight").alias("total"))
    return known.crossJoin(F.broadcast(total)).select("url", (F.col("weight") / F.col("total")).alias("rank"), "inlinks")
