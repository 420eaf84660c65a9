"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, run_dir: str, name: str = "components") -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach: columns ``node, component``.

    Alternates the "large star" and "small star" steps, which link the neighbours of a node to the smallest one
    among them. The number of rounds grows with the logarithm of the longest path. Each round is written under
    ``run_dir``, so neither lineage nor driver memory grows with the graph. A round is one query of three shuffles: Spark's
    driver keeps a thread for each recent shuffle. Self-links and repeated links are ignored.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links.write.parquet(f"{run_dir}/{name}-links")
    links = spark.read.schema(links.schema).parquet(f"{run_dir}/{name}-links")
    seen = None
    turn = 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.withColumn("low", F.least("a", F.min("b").over(Window.partitionBy("a")))).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = F.min("b").over(Window.partitionBy("a"))
        small = large.withColumn("low", low).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct()
        path = f"{run_dir}/{name}-{turn}"
        seal = Observation()
        small.observe(seal, F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")).write.parquet(path)
        links = spark.read.schema(small.schema).parquet(path)
        state = (seal.get["links"], seal.get["hash"])
        if state == seen or state[0] == 0:
            break
        seen, turn = state, turn + 1
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
