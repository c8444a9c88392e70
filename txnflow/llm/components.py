"""Connected components of a graph whose links never leave the cluster's tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: id, component_id. ``links`` has two id columns.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them (large star and small star), so paths shorten fast and
    the number of links never grows. It ends when a round changes nothing.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    now = stored(now, "links")
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        new = stored(small.unionByName(least.withColumnRenamed("low", "v")).distinct(), "links")
        changed = new.exceptAll(now).limit(1).count() or now.exceptAll(new).limit(1).count()
        now = new
        if not changed:
            break
    found = now.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return found.unionByName(found.select(F.col("component_id").alias("id"), "component_id").distinct())
