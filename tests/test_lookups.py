import pytest

from conftest import assert_same, duck_rows
from driftnet.plans import lookups as P

CASES = [
    (P.dictionary_encode_procs, P.DICTIONARY_ENCODE_SQL),
    (P.canonical_header_names, P.CANONICAL_HEADERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_lookup_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_bloom_prefilter_loses_no_unseen_url(spark, sf001):
    truth = {r[0] for r in duck_rows(sf001, P.FILTER_UNSEEN_TRUTH_SQL)}
    got = [r.url for r in P.bloom_prefilter_unseen(spark, sf001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == truth


def test_every_unseen_url_of_a_large_archive_is_found(spark, tmp_path):
    # Made-up URLs, enough that a filter with 0.5 % of false positives would lose some.
    for name, kind in (("crawl_db", "old"), ("fetched_pages", "new")):
        spark.range(20000).selectExpr(f"concat('http://{kind}.test/', id) AS url").write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.bloom_prefilter_unseen(spark, str(tmp_path)).count() == 20000
