"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest node of the component of every linked node: node, component.

    ``links`` has columns a and b, with a < b.  Alternates the large-star and
    small-star steps, which tie nodes to ever smaller neighbours and settle after
    few turns even on long chains.  Every turn is written under ``folder``.
    """
    spark = links.sparkSession
    seen, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("low").alias("a"), "b").where("a < b")
        # Now every link names its larger node second: tie the smaller neighbours of a node together.
        large = large.distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(lowest, "b").select(F.col("low").alias("low"), F.explode(F.array("a", "b")).alias("node"))
        path = os.path.join(folder, f"turn-{turn}")
        small.where("low < node").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct().write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
