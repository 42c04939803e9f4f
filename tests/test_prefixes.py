"""Longest and shortest prefixes, and the coverage of seeds, against plain Python."""

import random

import pyarrow.parquet as pq
import pytest
from urlref import canon

from driftnet.operators.prefixes import match_prefixes
from driftnet.plans import crawl


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_prefixes_match_brute_force(spark, partitions):
    rng = random.Random(partitions)
    word = lambda n: "".join(rng.choices("ab/é漢", k=rng.randrange(n)))
    prefixes, texts = {word(5) for _ in range(60)} - {""} | {"a", "ab"}, [word(9) for _ in range(700)] + ["ab"] * 300 + [None]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    try:
        df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
        got = match_prefixes(df, "text", spark.createDataFrame([(p,) for p in [*prefixes, "a", None]], "p string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert len(got) == 1000
    for r in got:
        fit = sorted((p for p in prefixes if texts[r.id].startswith(p)), key=len)
        assert (r.text, r.longest, r.shortest) == (texts[r.id], *((fit[-1], fit[0]) if fit else (None, None)))


def test_seed_coverage_against_python(spark, sf001):
    seeds = {canon(r["line"].split("\t")[0]) for r in pq.read_table(f"{sf001}/inject_lines.parquet").to_pylist()} - {None}
    want = {s: [0, 0, 0, 0] for s in seeds}
    for page in crawl.normalize_crawl_urls(spark, sf001).collect():
        fit = [page.url[:n] for n in range(1, len(page.url) + 1) if page.url[:n] in seeds]
        if fit:
            want[fit[-1]][0] += 1
            want[fit[-1]][1] += page.status in ("db_fetched", "db_notmodified")
            want[fit[-1]][2] += page.status == "db_gone"
            want[fit[0]][3] += 1
    got = crawl.seed_coverage_report(spark, sf001).collect()
    assert len(got) == len(want) and {r.seed: [r.pages, r.fetched, r.gone, r.top_pages] for r in got} == want
    assert sum(r.pages for r in got) == sum(r.top_pages for r in got) > 0
