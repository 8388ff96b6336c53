"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.session import new_work_dir

GROUP_BYTES = 16 << 20


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write the frame to the shared work folder and read it back, so that a lost executor costs no recomputation.

    Row groups are small, as a task that reads long binary values holds a whole group of them.
    """
    path = new_work_dir(spark, name)
    schema = frame.schema
    frame.write.option("parquet.block.size", GROUP_BYTES).parquet(path)
    return spark.read.schema(schema).parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; the result has ``node`` and ``root``. Nodes
    without an edge do not appear. Each round points every neighbour of a node at the
    smallest one of them, first the larger neighbours, then the smaller ones and the node
    itself. The number of edges never grows and the rounds needed follow the logarithm of
    the longest path. Minima are combined before each shuffle, so a node with very many
    edges is no burden for a single task.
    """
    edges = written(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(
            least.select("a", F.least("a", "low").alias("low")), "a").select(F.col("other").alias("a"), F.col("low").alias("b")))
        large = large.union(least.where("low < a").select("a", "low")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = written(spark, small.select("e.a", "e.b").where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
