"""Merchant identity clusters: processor accounts and software companies
that belong to one merchant, as connected components of a link graph.

Links are expressed through hub nodes instead of pairs, so no group ever
emits all of its pairs: every account with a given billing client points
at that client's hub ('T:' node), and every account and company with a
given 15-character CRM key point at that key's hub ('K:' node, kept only
when the key has both an account and a company, as only those link).
Hub names sort after account ('A:') and company ('C:') names, and every
hub touches a real node, so a component's smallest name is a real node.

Components are found by min-label propagation with pointer jumping: each
round a node takes the smallest label among itself and its neighbours,
then the label of its label. Rounds are joins and grouped minimums (map-side
partial aggregation; AQE splits a hot hub's partition), and each round's
labels are checkpointed to the shared folder so lineage stays one round
long. The loop ends when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_graph(accounts: DataFrame, txns: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): real nodes and undirected hub edges (src, dst)."""
    acct = accounts.select(F.col("id"), F.left("ec_crm_id_c", F.lit(15)).alias("key"))
    comp = companies.select(F.col("coid"), F.left("sfdc_account_id", F.lit(15)).alias("key"))
    nodes = acct.select(F.concat(F.lit("A:"), "id").alias("node")).unionByName(
        comp.select(F.concat(F.lit("C:"), F.col("coid").cast("string")).alias("node")))
    both = (acct.where(F.col("key").isNotNull()).select("key").distinct()
            .join(comp.where(F.col("key").isNotNull()).select("key").distinct(), "key"))
    crm = (acct.join(both, "key").select(F.concat(F.lit("A:"), "id").alias("src"),
                                         F.concat(F.lit("K:"), "key").alias("dst"))
           .unionByName(comp.join(both, "key").select(
               F.concat(F.lit("C:"), F.col("coid").cast("string")).alias("src"),
               F.concat(F.lit("K:"), "key").alias("dst"))))
    billed = (txns.where(F.col("client_id").isNotNull() & F.col("account_id").isNotNull())
              .select("account_id", "client_id").distinct()
              .join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
              .select(F.concat(F.lit("A:"), "account_id").alias("src"),
                      F.concat(F.lit("T:"), F.col("client_id").cast("string")).alias("dst")))
    edges = crm.unionByName(billed)
    return nodes, edges


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node name of each node's component, for
    every node that has an edge."""
    e = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    e = e.checkpoint(eager=True)
    labels = e.groupBy(F.col("src").alias("node")).agg(F.least(F.col("node"), F.min("dst")).alias("label"))
    labels = labels.checkpoint(eager=True)
    while True:
        prop = (e.join(labels.select(F.col("node").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("m")))
        step = labels.join(prop, "node", "left").select(
            "node", F.least("label", F.coalesce("m", "label")).alias("label"))
        hop = step.select(F.col("node").alias("__n"), F.col("label").alias("__l"))
        jumped = (step.join(hop, step["label"] == hop["__n"], "left")
                  .select("node", F.least("label", F.coalesce("__l", "label")).alias("label")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def identity_clusters(accounts: DataFrame, txns: DataFrame, companies: DataFrame) -> DataFrame:
    nodes, edges = link_graph(accounts, txns, companies)
    labels = connected_components(edges)
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("cluster")))
