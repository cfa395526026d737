"""Connected components over tables of links, and the lineage cuts that iterative jobs need."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """This session's folder on storage that all executors share.

    ``spark.checkpoint.dir`` names its parent. Only a session on one machine may leave that unset;
    it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and go on from the stored rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut``, but as a compressed table: smaller for many rows of numbers."""
    folder = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has BIGINT columns ``a`` and ``b``; nulls, loops and repeated links are ignored.
    Returns ``node`` and ``component``, one row per node with a link to another node. Alternates
    two steps that point neighbours at smaller nodes until nothing changes; a node's neighbours
    meet only in a partially aggregated minimum, so a hub with many links is no bottleneck.
    """
    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    previous = None
    while True:
        # Larger neighbours of each node link to its smallest neighbour (or to itself).
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours of each node, and the node itself, link to the smallest of them.
        large = cut(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = cut(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .distinct()
        )
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == previous:
            break
        previous = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b"), F.col("b")).distinct())
