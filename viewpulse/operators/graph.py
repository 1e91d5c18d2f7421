"""Iterative graph jobs as DataFrame joins and aggregates.

Each iteration is one or two joins of the edge table with a per-node table
and a grouped aggregate.  The per-node table of every round is written to the
shared work folder, which cuts the lineage and lets a lost executor be
recovered from the last round, not the first.
Only scalars (a convergence measure) ever reach the driver: joins are told to
shuffle, as tables sent to every task in every round would pile up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)``: every node of ``links`` with the smallest node
    that it reaches; links with a null end are ignored.

    Each round contracts the graph twice.  First every node passes the links
    to its larger neighbours on to its smallest neighbour, then every node
    joins its smaller neighbours to the smallest of them.  Rounds grow with
    the logarithm of the longest path, and the loop ends when a round changes
    nothing: each node then hangs directly on the smallest of its component.
    Smallest neighbours are written before they are joined, so that adaptive
    execution can split the links of a hub over many tasks.
    """
    links = (links.select(F.greatest(a, b).alias("_high"), F.least(a, b).alias("_low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    links, state = written(links, "components"), None
    while True:
        links = written(_hang_lower(_pass_up(links)), "components")
        summary = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_high", "_low"))).first()
        if summary == state:
            break
        state = summary
    roots = links.select(F.col("_low").alias("node"), F.col("_low").alias("component")).distinct()
    return links.select(F.col("_high").alias("node"), F.col("_low").alias("component")).unionByName(roots)


def _smallest(links: DataFrame, node: str) -> DataFrame:
    smallest = links.groupBy(F.col("_high").alias(node)).agg(F.min("_low").alias("_root"))
    return written(smallest, "components")


def _pass_up(links: DataFrame) -> DataFrame:
    return (links.join(_smallest(links, "_low").hint("merge"), "_low", "left")
            .select("_high", F.coalesce("_root", "_low").alias("_low")).distinct())


def _hang_lower(links: DataFrame) -> DataFrame:
    links = written(links, "components")
    smallest = _smallest(links, "_high")
    moved = (links.join(smallest.hint("merge"), "_high").where(F.col("_low") != F.col("_root"))
             .select(F.col("_low").alias("_high"), F.col("_root").alias("_low")))
    return moved.unionByName(smallest.withColumnRenamed("_root", "_low")).distinct()


def bipartite_components(members: DataFrame, node: str, via: str, nodes: DataFrame) -> DataFrame:
    """``(node, component)``: components of ``node`` strings linked when they
    share a ``via`` string; the label is the smallest node of the component.
    ``nodes`` lists every node, including those without any link.

    Nodes and ``via`` values form one graph; a leading letter keeps them apart
    and sorts every node before every ``via`` value.
    """
    links = members.select(F.concat(F.lit("n"), node).alias("_node"), F.concat(F.lit("v"), via).alias("_via"))
    found = (connected_components(links, "_node", "_via").where(F.col("node").startswith("n"))
             .select(F.expr("substring(node, 2)").alias(node), F.expr("substring(component, 2)").alias("component")))
    return (nodes.select(node).distinct().join(found, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))


def component_sizes(labels: DataFrame, node: str) -> DataFrame:
    """Add ``size``, the number of nodes sharing the component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(node, "component", "size")


def pagerank(members: DataFrame, node: str, via: str, weight: str, damping: float = 0.85,
             tolerance: float = 1e-6) -> DataFrame:
    """``(node, rank)``: PageRank over nodes linked by the ``via`` values they
    share, where a link weighs the sum of the products of both ``weight``.

    ``members`` has one row per (node, via).  The links themselves are never
    built: a node's rank goes to its ``via`` values and from there to their
    nodes, less what would come back to the node itself.  A round thus costs as
    much as ``members`` is long, even if every two nodes are linked.

    Nodes without links are left out.  Teleport is uniform.  The loop ends when
    no rank changes by more than ``tolerance`` (relative), which damping brings
    about.
    """
    members = written(members.select(node, via, F.col(weight).cast("double").alias("_m")), "pagerank")
    m, rank, out = F.col("_m"), F.col("rank"), F.col("_out")
    totals = members.groupBy(via).agg(F.sum(m).alias("_all"))
    nodes = (members.join(totals, via).groupBy(node)
             .agg(F.sum(m * (F.col("_all") - m)).alias("_out"), F.sum(m * m).alias("_back")).where("_out > 0"))
    nodes = written(nodes, "pagerank")
    n, weights = nodes.agg(F.count(F.lit(1)), F.sum("_out")).first()
    # Weighted degree is where the walk would settle without teleport, so few rounds remain.
    ranks, change = nodes.withColumn("rank", out / F.lit(weights or 1.0)), 1.0 if n else 0.0
    while change > tolerance:
        passed = (members.join(ranks.select(node, (rank / out).alias("_share")).hint("merge"), node)
                  .groupBy(via).agg(F.sum(m * F.col("_share")).alias("_held")))
        received = members.join(passed.hint("merge"), via).groupBy(node).agg(F.sum(m * F.col("_held")).alias("_received"))
        fresh = F.lit((1 - damping) / n) + damping * (F.col("_received") - F.col("_back") * rank / out)
        ranks = written(ranks.join(received.hint("merge"), node).select(
            node, "_out", "_back", fresh.alias("rank"), (F.abs(fresh - rank) / rank).alias("_change")), "pagerank")
        change = ranks.agg(F.max("_change")).first()[0]
        ranks = ranks.drop("_change")
    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return ranks.select(F.col(node).alias("node"), (rank / F.lit(total)).alias("rank"))


def communities(members: DataFrame, node: str, via: str, weight: str) -> DataFrame:
    """``(node, community)``: nodes that mostly share the same ``via`` values.

    Every node starts with its own name as label.  ``via`` values and nodes then
    take turns in adopting the label that weighs most among their counterparts;
    they keep their own on ties.  Each change raises the total weight between
    equal labels, so the loop ends by itself.  A node's weights are scaled to
    one sum, so that a few nodes with very many members don't absorb the others.
    """
    sizes = members.groupBy(node).agg(F.sum(weight).alias("_all"))
    # Whole numbers, so that sums, and with them ties, don't depend on the order of rows.
    share = F.ceil(F.col(weight) * 1e9 / F.col("_all")).cast("long")
    members = written(members.join(sizes, node).select(node, via, share.alias("_share")), "communities")
    labels = written(members.select(node, F.col(node).alias("label")).distinct(), "communities")
    held, changed = None, True
    while changed:
        held = _adopt_labels(members, labels, node, via, held).drop("_changed")
        labels = _adopt_labels(members, held, via, node, labels)
        changed = not labels.where("_changed").isEmpty()
        labels = labels.drop("_changed")
    return labels.select(F.col(node).alias("node"), F.col("label").alias("community"))


def _adopt_labels(members: DataFrame, labels: DataFrame, giver: str, taker: str, own: DataFrame | None) -> DataFrame:
    votes = members.join(labels.hint("merge"), giver).groupBy(taker, "label").agg(F.sum("_share").alias("_votes"))
    if own is None:
        votes = votes.withColumn("_own", F.lit(None).cast("string"))
    else:
        votes = votes.join(own.withColumnRenamed("label", "_own").hint("merge"), taker)
    other = ~F.col("label").eqNullSafe(F.col("_own"))
    best = votes.groupBy(taker).agg(F.min(F.struct(F.negative("_votes"), other.alias("other"), "label")).alias("_best"))
    return written(best.select(taker, F.col("_best.label").alias("label"), F.col("_best.other").alias("_changed")), "communities")
