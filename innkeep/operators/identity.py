"""Person records that are probably one human.

Two persons are linked when they share a contact number (exact text, not null or
'') or, as guests, a passport number.  Clusters are the connected components of
these links.  Pairs within a shared value are never enumerated: every record is
linked to the smallest person id holding the same value (a star), which is an
aggregate plus one join per value, however many records share it.  Components are
then found by iterated minimum-label propagation with pointer jumping; each round
is written to the checkpoint folder, so lineage stays short and a lost executor
only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.store import ensure_checkpoint_dir
from innkeep.sources.tables import HotelTables


def star_edges(values: DataFrame) -> DataFrame:
    """values: (node, value) -> edges (node, hub) where hub is the smallest node
    sharing the value."""
    hubs = values.groupBy("value").agg(F.min("node").alias("hub"))
    return values.join(hubs, "value").where(F.col("node") != F.col("hub")).select("node", "hub")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes: (node); edges: (node, hub), undirected.  Returns (node, label) with
    label = smallest node of the component.

    Runs until no label changes.  Labels only ever decrease and are bounded by the
    smallest node, so the loop ends; pointer jumping keeps the number of rounds
    near the logarithm of the component diameter.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select(F.col("node").alias("a"), F.col("hub").alias("b")).unionByName(
        edges.select(F.col("hub").alias("a"), F.col("node").alias("b"))).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    none = F.lit(None).cast(dict(labels.dtypes)["label"])
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .select(F.col("a").alias("node"), "label", none.alias("old"))
        # Each node's old label travels along, so that a change shows without another join.
        best = labels.withColumn("old", F.col("label")).unionByName(offered) \
            .groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        jumped = best.join(best.select(F.col("node").alias("label"), F.col("label").alias("up")),
                           "label", "left") \
            .select("node", F.least("label", F.coalesce("up", "label")).alias("label"), "old").checkpoint()
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    return labels


def person_identity_clusters(t: HotelTables) -> DataFrame:
    """person_id, cluster_id, cluster_size for persons in clusters of two or more."""
    persons = t.distinct("persons", "person_id", "contact_number")
    nodes = persons.select(F.col("person_id").alias("node")).distinct()
    phones = persons.where(F.col("contact_number").isNotNull() & (F.col("contact_number") != "")) \
        .select(F.col("person_id").alias("node"), F.col("contact_number").alias("value"))
    guests = t.distinct("guests", "customer_id", "pas_number").where(F.col("pas_number").isNotNull()) \
        .join(nodes.withColumnRenamed("node", "customer_id"), "customer_id", "left_semi")
    passports = guests.select(F.col("customer_id").alias("node"),
                              F.concat(F.lit("passport:"), F.col("pas_number").cast("string"))
                              .alias("value"))
    phones = phones.select("node", F.concat(F.lit("phone:"), F.col("value")).alias("value"))
    edges = star_edges(phones.unionByName(passports).distinct())
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("person_id"), F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("long"))
