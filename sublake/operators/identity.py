"""Subscriber identity clusters: subscriptions of the same person.

Subscriptions and person keys form a bipartite graph; clusters are its
connected components, found by min-label propagation with DataFrame
joins and aggregations. Each round shuffles only the (subscription,
person) edge list and the labels, and the labels are checkpointed to the
shared checkpoint folder so lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.functions.text import person_key_name, subscription_key
from sublake.session import ensure_checkpoint_dir


def person_edges(raw: DataFrame) -> DataFrame:
    """Distinct (subscription, person key) pairs of rows that have a key."""
    name = person_key_name("user_name")
    r = raw.where(F.col("uid").isNotNull()).select(
        subscription_key("uid").alias("uid"),
        F.when(
            (name != "") & name.isNotNull() & F.col("birth_date").isNotNull(),
            F.concat_ws("\u0000", name, F.col("birth_date")),
        ).alias("person"),
    )
    return r


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node of each node's component in a bipartite node-key graph.

    ``edges`` has (uid, person); ``nodes`` has uid. Labels start as the
    node itself; each round a person takes the smallest label of its
    nodes and each node the smallest label of its persons, until no label
    changes. The number of rounds is bounded by the graph's diameter.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select("uid", F.col("uid").alias("label")).checkpoint()
    while True:
        person_label = edges.join(labels, "uid").groupBy("person").agg(F.min("label").alias("plabel"))
        offered = edges.join(person_label, "person").groupBy("uid").agg(F.min("plabel").alias("offer"))
        step = (
            labels.join(offered, "uid", "left")
            .select(
                "uid",
                F.least("label", F.coalesce("offer", "label")).alias("label"),
                (F.coalesce("offer", "label") < F.col("label")).alias("_changed"),
            )
            .checkpoint()
        )
        labels = step.select("uid", "label")
        if step.where("_changed").limit(1).count() == 0:
            return labels


def subscriber_identity_clusters(raw: DataFrame) -> DataFrame:
    """uid, cluster_id (smallest uid of the cluster) and cluster_size."""
    pairs = person_edges(raw)
    nodes = pairs.select("uid").distinct()
    edges = pairs.where(F.col("person").isNotNull()).distinct()
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("uid", F.col("label").alias("cluster_id"), "cluster_size")
