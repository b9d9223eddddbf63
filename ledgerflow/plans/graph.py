"""Jobs over the transfer graph: components, hop distance from mints, PageRank, activity clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.operators import analytics as A
from ledgerflow.operators import graph as G
from ledgerflow.operators.decode import transfers as decode_genuine
from ledgerflow.sources import tables

MAX_HOPS = 6


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_genuine(tables.raw_events(spark, data_dir))


def transfer_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected transfer graph, mints and burns left out."""
    t = _transfers(spark, data_dir)
    pairs = t.where((F.col("from_address") != ZERO_ADDRESS) & (F.col("to_address") != ZERO_ADDRESS)).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")
    )
    labels = G.connected_components(pairs)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("vertex").alias("address"), "component", "size")


def hop_distance(spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS) -> DataFrame:
    """Fewest transfer hops from any mint recipient to each address, up to six."""
    t = _transfers(spark, data_dir)
    pairs = t.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    seeds = t.where(F.col("from_address") == ZERO_ADDRESS).select(F.col("to_address").alias("vertex"))
    dist = G.hop_distances(pairs, seeds, max_hops)
    return dist.select(F.col("vertex").alias("address"), F.col("hops").cast("int").alias("hops"))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of addresses (damping 0.85) to a fixed point."""
    t = _transfers(spark, data_dir)
    weighted = t.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    return G.pagerank(weighted).select(F.col("vertex").alias("address"), "rank")


def funding_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address with its first funder and the origin of that money, to spot one owner behind many addresses."""
    return G.funding_roots(_transfers(spark, data_dir))


CLUSTERS = 5
FEATURES = ("log_sent", "log_received", "log_counterparties", "contracts", "log_span")


def address_activity_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Addresses grouped into ``k`` activity profiles by k-means over scaled behaviour features.

    Features: transfers sent and received, distinct counterparties, contracts
    touched and active block span (counts on a log scale). Training and
    assignment run on Spark ML, distributed over the addresses.
    """
    act = A.address_activity(_transfers(spark, data_dir))
    feats = act.select(
        "address",
        "sent",
        "received",
        "counterparties",
        "contracts",
        (F.col("last_block") - F.col("first_block")).alias("active_blocks"),
        F.log1p("sent").alias("log_sent"),
        F.log1p("received").alias("log_received"),
        F.log1p("counterparties").alias("log_counterparties"),
        F.log1p(F.col("last_block") - F.col("first_block")).alias("log_span"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "address",
        F.col("cluster").cast("int").alias("cluster"),
        "sent",
        "received",
        "counterparties",
        "contracts",
        "active_blocks",
    )
