"""Identity clusters: customer ids linked by a shared email or telephone, transitively.

Links are built as stars, never as all pairs: every id sharing a normalised email (or
a telephone of 10 or more characters) is linked to the smallest id holding it, so a
contact shared by a third of all rows yields one link per id.  Clusters are the
connected components of these links, found by iterative min-label propagation with
pointer jumping (each round every id takes the smallest label among itself and its
neighbours, then the label of its label).  Each round is a pair of joins and a
grouped ``min``, written as a table in the shared folder to cut lineage; the loop
ends when no label changes.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaylake.functions.columns import label_key
from quaylake.session import new_run_dir
from quaylake.sources import tables


def contact_links(customer_feed: DataFrame) -> DataFrame:
    """Undirected links (a, b), a != b, between ids sharing an email or telephone."""
    rows = customer_feed.where(F.col("customer_id").isNotNull())
    keys = (rows.select("customer_id", F.concat(F.lit("e:"), label_key("email")).alias("k"))
            .unionByName(rows.where(F.length("telephone") >= 10)
                         .select("customer_id", F.concat(F.lit("t:"), F.col("telephone"))
                                 .alias("k")))
            .where(F.col("k").isNotNull()).distinct())
    roots = keys.groupBy("k").agg(F.min("customer_id").alias("root"))
    star = keys.join(roots, "k").where(F.col("customer_id") != F.col("root"))
    both_ways = F.array(
        F.struct(F.col("customer_id").alias("a"), F.col("root").alias("b")),
        F.struct(F.col("root").alias("a"), F.col("customer_id").alias("b")))
    return star.select(F.inline(both_ways)).distinct()


def connected_components(vertices: DataFrame, links: DataFrame, work_dir: str | None = None) -> DataFrame:
    """(id, label) with label the smallest id of the vertex's component.

    Each round's labels are written as a table under ``work_dir`` (the shared folder by
    default), which cuts the lineage; the number of labels that changed is counted
    with ``observe`` during that same write, so a round is one job.
    """
    spark = vertices.sparkSession
    work_dir = work_dir or new_run_dir(spark, "connected_components")
    path = f"{work_dir}/labels_0"
    vertices.select(F.col("id"), F.col("id").alias("label")).write.parquet(path)
    labels = spark.read.parquet(path)
    for round_no in itertools.count(1):
        heard = (links.join(labels.withColumnRenamed("id", "b"), "b")
                 .select(F.col("a").alias("id"), "label"))
        stepped = labels.unionByName(heard).groupBy("id").agg(F.min("label").alias("label"))
        jumped = (stepped.join(stepped.select(F.col("id").alias("label"),
                                              F.col("label").alias("via")), "label", "left")
                  .select("id", F.least("label", F.coalesce("via", "label")).alias("label")))
        changes = Observation(f"label_changes_{uuid.uuid4().hex}")
        path = f"{work_dir}/labels_{round_no}"
        (jumped.join(labels.withColumnRenamed("label", "old"), "id")
         .observe(changes, F.count_if(F.col("label") != F.col("old")).alias("changed"))
         .select("id", "label").write.parquet(path))
        labels = spark.read.parquet(path)
        if not changes.get["changed"]:
            return labels

def customer_identity_clusters(customer_feed: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id of its cluster) and cluster_size."""
    ids = (customer_feed.where(F.col("customer_id").isNotNull())
           .select(F.col("customer_id").alias("id")).distinct())
    # Stored once: every round reads the links again.
    work_dir = new_run_dir(customer_feed.sparkSession, "identity_clusters")
    contact_links(customer_feed).write.parquet(f"{work_dir}/links")
    links = customer_feed.sparkSession.read.parquet(f"{work_dir}/links")
    labels = connected_components(ids, links, work_dir)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("customer_id"),
                                              F.col("label").alias("cluster_id"), "cluster_size")


def customer_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_clusters(tables.read_table(spark, root, tables.CUSTOMER_FEED))
