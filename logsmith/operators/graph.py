"""Random-surfer ranking of URL paths over the session transition graph.

Power iteration as a chain of Spark jobs: each step joins the current
scores with the weighted edges, sums the inflow per target path, and adds
the teleport and dangling-node shares.  Edges and scores stay
distributed; the driver only keeps three numbers per step (node count,
dangling mass, largest relative change).  Every step's scores are
checkpointed to the shared checkpoint folder, so the lineage stays one
step long and a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.session import checkpoint_dir


def path_rank(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 1000,
) -> DataFrame:
    """Score of every path of the transition graph, self transitions dropped.

    r(v) = (1 - d)/N + d * (sum over edges u->v of r(u) w(u,v)/W(u)
                           + sum over dangling nodes x of r(x)/N).
    Iterates until no score changes by more than ``tolerance`` relative.
    """
    spark = transitions.sparkSession
    checkpoint_dir(spark)
    transitions = transitions.checkpoint()
    edges = transitions.where(F.col("from_path") != F.col("to_path")).select(
        F.col("from_path").alias("src"), F.col("to_path").alias("dst"), F.col("transitions").cast("double").alias("w")
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint(eager=True)
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("path"), F.lit(0.0).alias("score")).limit(0)

    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("r")).checkpoint(eager=True)
    dangling_mass = ranks.where("dangling").agg(F.sum("r")).first()[0] or 0.0
    for _ in range(max_iterations):
        inflow = (
            edges.join(ranks.select(F.col("node").alias("src"), "r"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(inflow, "node", "left").select(
            "node",
            "dangling",
            (F.lit(base) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("r"),
            F.col("r").alias("_old"),
        )
        new = new.checkpoint(eager=True)
        summary = new.agg(
            F.max(F.abs(F.col("r") - F.col("_old")) / F.col("r")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("r")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = new.drop("_old")
        dangling_mass = summary["dangling_mass"] or 0.0
        if summary["change"] is not None and summary["change"] <= tolerance:
            break
    else:
        raise RuntimeError(f"path scores still change by more than {tolerance} after {max_iterations} iterations")
    return ranks.select(F.col("node").alias("path"), F.col("r").alias("score"))
