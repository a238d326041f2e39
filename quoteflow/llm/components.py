"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.storage import checkpointed


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest member of its set) after joining the sets of a[i] and b[i]."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(label, nearer := label[label]):
            label = nearer


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of `links` (columns a, b) its smallest reachable node, as node, root.

    Alternates large-star and small-star steps, which keep the components while the links
    turn into one star for each, in a number of rounds that grows with the logarithm of
    the nodes. Each round's links are written to shared storage."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a")
        links = checkpointed(small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(lowest.select("a", F.col("least").alias("b"))).where("a != b").distinct())
