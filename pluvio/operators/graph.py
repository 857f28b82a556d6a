"""Connected components of the actor graph (actor ids linked to the usernames they used).

Min-label propagation on the bipartite graph with pointer jumping: every id starts
with itself as label; each round a username takes the smallest label of its ids,
each id the smallest label of its usernames, and each id then jumps to the label
of its label.  Labels only decrease and always name an id of the same component,
so at the fixed point every node carries the smallest id of its component.  Each
round is a few joins and partial aggregates over the edge list; labels are
written to the checkpoint folder every round, so the plan does not grow with the
number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.skew import with_group_values
from pluvio.session import materialize


def connected_components(edges: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels for a bipartite graph.

    ``edges`` has columns (uid, uname); ``ids`` lists every id node (column uid).
    Returns (id_labels(uid, label), name_labels(uname, label)).  Iterates until no
    label changes; there is no round limit.
    """
    edges = materialize(edges.distinct(), "graph-edges")
    labels = materialize(ids.select("uid", F.col("uid").alias("label")).distinct(), "graph-labels")
    while True:
        name_labels = edges.join(labels, "uid").groupBy("uname").agg(F.min("label").alias("label"))
        via_names = edges.join(name_labels, "uname").groupBy("uid").agg(F.min("label").alias("nlabel"))
        step = labels.join(via_names, "uid", "left").select(
            "uid", F.col("label").alias("old"), F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        step = materialize(step, "graph-steps")
        # Most ids of a giant component share a label, so that label's own row is broadcast.
        used = step.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
        parent = used.join(step.select(F.col("uid").alias("label"), F.col("label").alias("plabel")), "label")
        jumped = materialize(
            with_group_values(step, parent, "label", "size").select("uid", "old", F.least("label", "plabel").alias("label")),
            "graph-labels",
        )
        labels = jumped.select("uid", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            break
    name_labels = edges.join(labels, "uid").groupBy("uname").agg(F.min("label").alias("label"))
    return labels, name_labels


def identity_groups(events: DataFrame) -> DataFrame:
    """Per userid text: group_key (smallest userid of its component), group_userids, group_usernames."""
    ids = events.where(F.col("userid").isNotNull()).select(F.col("userid").alias("uid")).distinct()
    edges = events.where(F.col("userid").isNotNull() & F.col("username").isNotNull()).select(
        F.col("userid").alias("uid"), F.col("username").alias("uname")
    )
    id_labels, name_labels = connected_components(edges, ids)
    id_sizes = id_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_userids"))
    name_sizes = name_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_usernames"))
    sizes = id_sizes.join(name_sizes, "label", "left").withColumn("size", F.col("group_userids"))
    return (
        with_group_values(id_labels, sizes, "label", "size")
        .select(
            F.col("uid").alias("userid"),
            F.col("label").alias("group_key"),
            F.col("group_userids").cast("bigint").alias("group_userids"),
            F.coalesce("group_usernames", F.lit(0)).cast("bigint").alias("group_usernames"),
        )
    )
