"""Graph algorithms over edge DataFrames: rings, connected components and PageRank.

The last two are iterative DataFrame programs.  Each round is a handful of joins and
grouped aggregations; the loop itself runs on the driver but only ever
fetches one number per round (a change count or a residual), never rows.
Lineage is cut every round with ``DataFrame.checkpoint()`` into the
cluster's checkpoint folder, so a lost executor recomputes one round, not
the whole history.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converge in O(log^2 n) rounds whatever the graph's diameter.  A hub
with millions of neighbours is handled by grouped ``min`` aggregations, which
combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import ensure_checkpoint_dir


def undirected(rows: DataFrame, *edges: tuple[str, str]) -> DataFrame:
    """Distinct edges in both directions, self-loops removed, as ``(src, dst)``.

    ``edges`` names the columns of ``rows`` that hold the ends of each edge.
    ``rows`` stands in the plan once: a union of the directions would repeat
    it, and all joins behind it, for every star of a round.
    """
    ends = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for pair in edges for a, b in (pair, pair[::-1])]
    return rows.select(F.inline(F.array(*ends))).where("src <> dst").distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest node of ``u``'s neighbourhood."""
    m = e.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("m", "src"))
    # Broadcasts would pass the nodes through the driver, several times a round.
    return undirected(e.join(m.hint("merge"), "src").where(F.col("dst") > F.col("src")), ("dst", "m"))


def _small_star(e: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    return undirected(smaller.join(m.hint("merge"), "src"), ("dst", "m"), ("src", "m"))


def _all_stars(e: DataFrame) -> bool:
    """Whether every component is a star around its smallest node.

    That holds once each node with a smaller neighbour has no other one.
    """
    ends = e.groupBy("src").agg(F.min("dst").alias("m"), F.count("*").alias("n"))
    return ends.where("m < src and n > 1").count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = undirected(edges, (src, dst)).checkpoint()
    for _ in range(max_rounds):
        if _all_stars(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Each component is now a star around its smallest node.
    return (e.groupBy("src").agg(F.min("dst").alias("m"))
            .select(F.col("src").alias("node"), F.least("src", "m").alias("component")))


def rings(flows: DataFrame, period: str) -> DataFrame:
    """Directed rings of two or three nodes in each ``period``, with the smallest ``amount`` on them.

    ``flows`` has one row per ``period``, ``src`` and ``dst`` with an ``amount``.
    Three nodes are found from the one with the fewest partners: it pairs up
    only its partners that have more, so a hub never pairs up all of its own.
    """
    both = F.col("src") < F.col("dst")
    pairs = (flows.groupBy(period, F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y"))
             .agg(F.sum(F.when(both, F.col("amount"))).alias("there"), F.sum(F.when(~both, F.col("amount"))).alias("back")))
    partners = (pairs.select(period, F.explode(F.array("x", "y")).alias("node")).groupBy(period, "node")
                .agg(F.count(F.lit(1)).alias("partners")))
    ranked = pairs
    for end in ("x", "y"):
        ranked = ranked.join(partners.select(period, F.col("node").alias(end), F.struct("partners", "node").alias(f"rank_{end}")), [period, end])
    up = F.col("rank_x") < F.col("rank_y")

    def side(low: str, high: str, there: str, back: str) -> DataFrame:
        """Each pair from its node with fewer partners to the other."""
        return ranked.select(
            period, F.when(up, F.col("rank_x")).otherwise(F.col("rank_y")).alias(low), F.when(up, F.col("rank_y")).otherwise(F.col("rank_x")).alias(high),
            F.when(up, F.col("there")).otherwise(F.col("back")).alias(there), F.when(up, F.col("back")).otherwise(F.col("there")).alias(back))

    threes = (side("a", "b", "ab", "ba").join(side("a", "c", "ac", "ca"), [period, "a"]).where(F.col("b") < F.col("c"))
              .join(side("b", "c", "bc", "cb"), [period, "b", "c"]))
    a, b, c = (F.col(n)["node"] for n in "abc")

    def ring(first: Column, second: Column, third: Column, *amounts: str) -> Column:
        """The ring if all its flows exist, from its smallest node on."""
        turns = [F.array(first, second, third), F.array(second, third, first), F.array(third, first, second)]
        # least() skips NULLs, so a missing flow is looked for first.
        exists = F.greatest(*[F.col(x).isNull() for x in amounts]) == F.lit(False)
        return F.when(exists, F.struct(F.array_min(F.array(*turns)).alias("nodes"), F.least(*amounts).alias("amount")))

    found = threes.select(period, F.explode(F.array(ring(a, b, c, "ab", "bc", "ca"), ring(a, c, b, "ac", "cb", "ba"))).alias("ring")).where("ring is not null")
    twos = pairs.where("there is not null and back is not null").select(
        period, F.struct(F.array("x", "y").alias("nodes"), F.least("there", "back").alias("amount")).alias("ring"))
    return twos.unionByName(found).select(
        period, F.array_join(F.col("ring.nodes").cast("array<string>"), ">").alias("ring"), F.size("ring.nodes").alias("size"), "ring.amount")


def pagerank(weighted_edges: DataFrame, damping: float = 0.85, tol: float = 1e-4,
             max_iter: int = 500) -> DataFrame:
    """Stationary PageRank of a weighted directed graph, as ``(node, rank)``.

    ``weighted_edges`` has ``src``, ``dst`` and a positive ``weight``; each
    node passes its rank to its successors in proportion to edge weight, and
    the rank of nodes without outgoing edges is spread evenly over all nodes.
    Ranks sum to 1.  Iteration stops when the L1 change bounds the relative
    error of every rank below ``tol``.
    """
    spark = weighted_edges.sparkSession
    ensure_checkpoint_dir(spark)
    w = weighted_edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    edges = (w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .repartition("src").checkpoint())
    nodes = (w.select(F.col("src").alias("node"))
             .unionByName(w.select(F.col("dst").alias("node"))).distinct())
    nodes = (nodes.join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                        "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
             .repartition("node").checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    # Residual bound: error <= change * damping / (1 - damping); the smallest
    # rank is at least (1 - damping) / n, so this keeps every relative error below tol.
    stop = tol * (1 - damping) / n * (1 - damping) / damping / 10
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        # Broadcasts would pass all ranks through the driver, once or twice a round.
        received = (edges.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                    .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1 - damping) / n + damping * dangling / n
        nxt = (ranks.join(received.withColumnRenamed("dst", "node").hint("merge"), "node", "left")
               .select("node", "has_out",
                       (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("prev"))
               .checkpoint())
        # One pass gives both the change and the next round's dangling mass.
        change, dangling = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("prev"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
        ranks = nxt.drop("prev")
        if change < stop:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
