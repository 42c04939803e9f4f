import os
import tempfile

import pytest
from driftnet.sources.tables import scan_multi


def _tmp():
    return tempfile.mkdtemp(prefix="sources-")


def test_scan_multi_unions_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([(2,)], "n long")
    out = scan_multi([(a, lambda d: d), (b, lambda d: d.withColumnRenamed("n", "id"))])
    assert sorted((r.id, r.s) for r in out.collect()) == [(1, "x"), (2, None)]
