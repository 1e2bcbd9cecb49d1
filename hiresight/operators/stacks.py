"""Skill stacks: connected groups of skill names that are strongly co-requested.

Two names are joined when the postings carrying both are at least ``min_share`` of the
smaller name's postings. Stacks are the connected components of that graph, found by
iterative minimum-label propagation over DataFrames: each round a name takes the
smallest label among itself and its neighbours, then the label of that label, until no
label changes. The second step shortens the way, so the rounds grow with the logarithm of
the graph's diameter. Each round's labels are checkpointed to the
session's checkpoint folder, which cuts the lineage so a lost executor recomputes one
round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.functions.numeric import share_of
from hiresight.operators.demand import skill_demand, skill_pair_cooccurrence_all
from hiresight.operators.links import posting_skill_pairs
from hiresight.sources.tables import JobTables


def stack_edges(
    tables: JobTables,
    role: str | None = "Data Scientist",
    min_share: float = 0.5,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Undirected edges ``(src, dst)`` between strongly co-requested names, both directions.

    ``pairs`` is ``posting_skill_pairs`` when already computed.
    """
    demand = skill_demand(tables, role, pairs).where(F.col("skills").isNotNull())
    da = demand.select(F.col("skills").alias("skill_a"), F.col("demand_count").alias("da"))
    db = demand.select(F.col("skills").alias("skill_b"), F.col("demand_count").alias("db"))
    strong = (
        skill_pair_cooccurrence_all(tables, role, 1, pairs)
        .join(da, "skill_a")
        .join(db, "skill_b")
        .where(F.col("pair_count").cast("decimal(18,0)") >= share_of(min_share, F.least("da", "db")))
    )
    one = strong.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"))
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node: ``(node, label)``.

    ``nodes`` has one column ``node``; ``edges`` has ``src, dst`` in both directions.
    The edges are checkpointed once; each round is one join and one aggregate, and the
    only value brought to the driver is whether any label changed.
    """
    # The edges come from the all-pairs count over the bridge; written once, every
    # round reads the small edge list instead of recounting the pairs.
    edges = edges.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = edges.join(labels, edges["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label")
        )
        nearest = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        updated = nearest.join(onward, "label").select("node", F.least("label", "next").alias("label")).checkpoint()
        changed = (
            updated.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels


def skill_stacks(tables: JobTables, role: str | None = "Data Scientist", min_share: float = 0.5) -> DataFrame:
    """One row per non-null skill name with its stack: ``stack_id`` is the smallest name of
    the stack in binary order, ``stack_size`` its number of names."""
    # Demand, pair counts and nodes all come from these pairs, so they are written once.
    pairs = posting_skill_pairs(tables, role).checkpoint()
    nodes = skill_demand(tables, role, pairs).where(F.col("skills").isNotNull()).select(F.col("skills").alias("node"))
    labels = connected_labels(nodes, stack_edges(tables, role, min_share, pairs))
    sizes = labels.groupBy("label").agg(F.count("*").alias("stack_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("skills"), F.col("label").alias("stack_id"), "stack_size"
    )

