"""Graph operators over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_triangles(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each triangle of the undirected graph once, as (a, b, c) with a < b < c.

    Edges are de-duplicated and self-loops dropped. Each edge is oriented from the endpoint of
    lower (degree, name) to the higher one, so every vertex keeps at most about sqrt(2m)
    out-edges: the wedges built from a vertex's out-edges stay bounded even for a hub host,
    and each triangle is found exactly once, from its lowest vertex. A wedge closes when its
    third edge exists (a semi-join).
    """
    e = (edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
         .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct())
    deg = (e.select(F.col("u").alias("x")).unionAll(e.select(F.col("v").alias("x")))
           .groupBy("x").agg(F.count("*").alias("d")))
    with_deg = (e.join(deg.withColumnRenamed("x", "u").withColumnRenamed("d", "du"), "u")
                .join(deg.withColumnRenamed("x", "v").withColumnRenamed("d", "dv"), "v"))
    lower_u = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = with_deg.select(
        F.when(lower_u, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(lower_u, F.col("v")).otherwise(F.col("u")).alias("dst"),
        F.when(lower_u, F.col("dv")).otherwise(F.col("du")).alias("ddst"))
    o1 = oriented.select(F.col("src"), F.col("dst").alias("x"), F.col("ddst").alias("dx"))
    o2 = oriented.select(F.col("src"), F.col("dst").alias("y"), F.col("ddst").alias("dy"))
    wedges = o1.join(o2, "src").filter((F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y"))))
    closing = oriented.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    tri = wedges.join(closing, ["x", "y"], "left_semi")
    s = F.array_sort(F.array("src", "x", "y"))
    return tri.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))
