"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.llm.rows import written


def _toward_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """One half-step of the star contraction of Kiveris et al. (2014).

    ``edges`` are (a, b) with a > b.  Upward, every node points its larger
    neighbours to its smallest neighbour; otherwise it points its smaller
    neighbours and itself there.
    """
    seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    pointed = seen.join(least, "a")
    if upward:
        out = pointed.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = pointed.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return out.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has a smaller node in its component.

    ``edges`` has the long columns ``a`` and ``b``; ``root`` is the smallest node
    that can be reached.  The rounds grow with the logarithm of a component's
    size, and each works on a table written to the shared folder.  A node with very many
    edges is aggregated before it is shuffled, and its edges are an ordinary
    skewed join.
    """
    state = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = written(state, "components"), None
    while True:
        sign = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == before or sign[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = sign
        state = written(_toward_smallest(_toward_smallest(state, upward=True), upward=False), "components")
