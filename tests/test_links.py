"""Redirect chains, broken links and page ranks against plain Python."""

import datetime as dt
import random

import numpy as np
import pyarrow.parquet as pq

from driftnet.operators.links import follow_redirects, rank_pages
from driftnet.plans import pages
from driftnet.plans.crawl import classify_responses


def follow(url, target):
    """final url, hops and loop, step by step."""
    seen, hops = set(), 0
    while url in target:
        if url in seen:
            return url, hops, True
        seen.add(url)
        url, hops = target[url], hops + 1
    return url, hops, False


def test_redirects_of_any_length_and_loops(spark):
    rng = random.Random(1)
    target = {f"c{i}": f"c{i + 1}" for i in range(300)}  # a long chain
    target |= {f"l{i}": f"l{(i + 1) % 37}" for i in range(37)} | {f"t{i}": f"t{i + 1}" for i in range(70)} | {"t70": "l5", "self": "self", "x": "self"}
    target |= {f"r{i}": f"r{rng.randrange(400)}" for i in range(300)}
    got = follow_redirects(spark.createDataFrame(list(target.items()), "url string, target string")).collect()
    assert {r.url: (r.final_url, r.hops, r.loop) for r in got} == {u: follow(u, target) for u in target} and len(got) == len(target)
    assert follow_redirects(spark.createDataFrame([], "url string, target string")).count() == 0


def solved(links):
    """Ranks by solving the equations at once, weight of pages without links shared by all."""
    names = sorted({x for link in links for x in link})
    at, n = {u: i for i, u in enumerate(names)}, len(names)
    m = np.zeros((n, n))
    for s, t in links:
        m[at[t], at[s]] = 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))))


def check_ranks(got, links):
    want = solved(links)
    assert {r.url for r in got} == set(want) and len(got) == len(want) and abs(sum(r["rank"] for r in got) - 1) < 1e-9
    for r in got:
        assert abs(r["rank"] / want[r.url] - 1) < 1e-3 and r.inlinks == sum(t == r.url for _, t in links)


def test_ranks_solve_the_equations(spark):
    rng = random.Random(2)
    links = {(f"p{rng.randrange(60)}", f"p{int(rng.paretovariate(0.7)) % 60}") for _ in range(300)}
    links |= {(f"fan{i}", "star") for i in range(200)} | {("star", "moon"), ("moon", "star")} | {(f"ring{i}", f"ring{(i + 1) % 9}") for i in range(9)}
    links = {(s, t) for s, t in links if s != t}
    check_ranks(rank_pages(spark.createDataFrame(list(links), "source string, url string")).collect(), links)
    assert rank_pages(spark.createDataFrame([], "source string, url string")).count() == 0
