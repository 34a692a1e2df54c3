"""Connected components of the co-purchase graph.

Two products are linked when some order holds both.  Rather than emit every
pair of products of an order (quadratic in the order's size), the graph is
kept bipartite: one edge per distinct (order, product).  Products are
connected in the co-purchase graph exactly when they are connected through
orders in the bipartite one, so the components are the same.

Labels propagate by minimum until nothing changes:

1. each order takes the smallest label among its products;
2. each product takes the smallest label among its orders (and its own);
3. pointer jumping: a product takes its label's label, which halves long
   chains per round.

Labels only ever fall, so the rounds end.  A label is always a product of the same component and never above the
product itself, so at the fixed point every product carries its
component's smallest product_id.  Every step is a grouped minimum
(combined map-side) or an equi-join, and each round's labels are
checkpointed to the shared folder so lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import shared_folder


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _propagate(edges: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round; returns (order labels, new product labels)."""
    order_label = (
        edges.join(labels, "product_id").groupBy("order_id").agg(F.min("label").alias("label"))
    )
    via_orders = edges.join(order_label, "order_id").select("product_id", "label")
    best = via_orders.unionByName(labels).groupBy("product_id").agg(F.min("label").alias("label"))
    parent = best.select(F.col("product_id").alias("label"), F.col("label").alias("_jump"))
    jumped = best.join(parent, "label", "left").select(
        "product_id", F.least(F.col("label"), F.coalesce("_jump", "label")).alias("label")
    )
    return order_label, jumped


def product_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component label of every product and of every order.

    ``edges`` holds distinct (order_id, product_id) pairs.  Returns
    (product labels, order labels), each with columns (id, label).
    """
    labels = _checkpoint(edges.select("product_id").distinct().select("product_id", F.col("product_id").alias("label")))
    while True:
        order_label, new_labels = _propagate(edges, labels)
        new_labels = _checkpoint(new_labels)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "_old"), "product_id")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            # At the fixed point all products of an order share one label.
            order_label = edges.join(labels, "product_id").groupBy("order_id").agg(F.min("label").alias("label"))
            return labels, order_label


def linked_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): label is the smallest
    node of its component.  Each link counts as an order of two products."""
    ends = F.explode(F.array("a", "b")).alias("product_id")
    edges = _checkpoint(links.select(F.col("a").alias("order_id"), ends).distinct())
    return product_components(edges)[0].withColumnRenamed("product_id", "node")


def co_purchase_components(items: DataFrame) -> DataFrame:
    """Per product of ``items``: component_id (its component's smallest
    product_id), component_size (products) and orders (distinct orders with
    an item of a product in the component)."""
    edges = _checkpoint(items.select("order_id", "product_id").distinct())
    labels, order_label = product_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    orders = order_label.groupBy("label").agg(F.count(F.lit(1)).alias("orders"))
    return (
        labels.join(sizes, "label")
        .join(orders, "label")
        .select(
            "product_id",
            F.col("label").alias("component_id"),
            F.col("component_size").cast("long"),
            F.col("orders").cast("long"),
        )
    )
