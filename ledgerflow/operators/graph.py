"""Graph algorithms over the transfer graph, as iterated DataFrame joins.

Vertices are addresses, edges are transfers. Each round is a join of the edge
list with the current vertex values plus an aggregate (combined map-side, so a
hub address with a third of all edges is pre-reduced in every task), and the
round's result is checkpointed into the session's checkpoint directory. That
cuts the lineage, so the plan stays small however many rounds run and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.constants import ZERO_ADDRESS
from ledgerflow.session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round in the checkpoint directory and cut its lineage."""
    return cut_lineage(df)


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of every (src, dst) pair, distinct."""
    return pairs.select("src", "dst").unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("_m"))
    return (
        both.join(smallest, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = down.join(smallest, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    centre = smallest.select("src", F.col("_m").alias("dst"))
    return linked.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def connected_components(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex of its undirected component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edge set stops
    changing; it then is one star per component, centred on its smallest
    vertex. Rounds grow with the logarithm of the component size, not with its
    diameter. Columns: ``vertex``, ``component``.
    """
    vertices = _cut(
        pairs.select(F.col("src").alias("vertex")).unionByName(pairs.select(F.col("dst").alias("vertex"))).distinct()
    )
    edges = _cut(
        pairs.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )
    for _ in range(max_rounds):
        nxt = _cut(_small_star(_large_star(edges)))
        if nxt.exceptAll(edges).isEmpty() and edges.exceptAll(nxt).isEmpty():
            labels = nxt.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
            centres = nxt.select(F.col("dst").alias("vertex"), F.col("dst").alias("component"))
            starred = labels.unionByName(centres).distinct()
            alone = vertices.join(starred, "vertex", "left_anti").withColumn("component", F.col("vertex"))
            return starred.unionByName(alone)
        edges = nxt
    raise RuntimeError("connected components did not converge")


def hop_distances(pairs: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Fewest directed hops from any seed to each vertex, up to ``max_hops`` (breadth-first).

    ``pairs`` holds directed (src, dst) edges; ``seeds`` a ``vertex`` column.
    Columns: ``vertex``, ``hops``.
    """
    edges = _cut(pairs.select("src", "dst").distinct())
    reached = _cut(seeds.select("vertex").distinct().withColumn("hops", F.lit(0)))
    frontier = reached
    for hop in range(1, max_hops + 1):
        step = edges.join(frontier.select(F.col("vertex").alias("src")), "src").select(F.col("dst").alias("vertex"))
        fresh = _cut(step.distinct().join(reached.select("vertex"), "vertex", "left_anti").withColumn("hops", F.lit(hop)))
        if fresh.isEmpty():
            break
        reached = _cut(reached.unionByName(fresh))
        frontier = fresh
    return reached


def pagerank(
    weighted: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_rounds: int = 1000
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly, iterated to a fixed point.

    ``weighted`` holds (src, dst, w). Each round: rank'(v) = (1 - d)/N +
    d * (sum over in-edges of rank(u) w / W(u) + D / N), with D the rank held
    by vertices without out-edges. Stops when the total absolute change is
    below ``tolerance``. Columns: ``vertex``, ``rank``.
    """
    # Rounds carry numbers instead of names, and the weights as they are: both take a fraction of the room.
    ends = weighted.select(F.col("src").alias("vertex"), "w").unionByName(weighted.select(F.col("dst").alias("vertex"), F.lit(None).alias("w")))
    names = _cut(ends.groupBy("vertex").agg(F.sum("w").alias("out")).withColumn("v", F.monotonically_increasing_id()))
    n = names.count()
    source, target = (names.select(F.col("vertex").alias(end), F.col("v").alias(f"{end}_v")) for end in ("src", "dst"))
    edges = _cut(weighted.join(source, "src").join(target, "dst").select(F.col("src_v").alias("src"), F.col("dst_v").alias("dst"), "w"))
    ranks = names.select("v", "out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where("out IS NULL").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        given = ranks.where("out IS NOT NULL").select(F.col("v").alias("src"), (F.col("rank") / F.col("out")).alias("given"))
        incoming = edges.join(given, "src").groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("given") * F.col("w")).alias("_in"))
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
        nxt = _cut(
            ranks.join(incoming, "v", "left").select(
                "v", "out", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("_delta")
            )
        )
        # One pass gives both the change and the next round's dangling mass.
        stats = nxt.agg(
            F.sum("_delta").alias("delta"),
            F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = nxt.drop("_delta")
        dangling = stats["dangling"]
        if stats["delta"] < tolerance:
            return names.select("vertex", "v").join(ranks, "v").select("vertex", "rank")
    raise RuntimeError("pagerank did not converge")


def funding_roots(transfers: DataFrame) -> DataFrame:
    """Each address traced back through whoever first funded it to the origin of the chain.

    An address's funding is the first transfer with an amount that it receives; mints,
    burns and transfers to oneself are none. A chain ends at a funder who had no
    funding before. Chains are followed by doubling: each round joins every open
    chain with that of the address it has reached, so a chain of n steps takes about
    log2(n) rounds. Columns: ``address``, ``funder``, ``root``, ``depth``, ``group_size``.
    """
    sender, recipient = F.col("from_address"), F.col("to_address")
    given = transfers.where((sender != recipient) & (sender != ZERO_ADDRESS) & (recipient != ZERO_ADDRESS))
    when = F.struct("block_number", "log_index", "id")
    # The amount is tested inside the aggregate: a filter would be merged with the decoding of amounts.
    funding = F.when(F.col("amount") != "0", F.struct(when.alias("at"), sender.alias("funder")))
    first = given.groupBy(recipient.alias("address")).agg(F.min(funding).alias("f")).where(F.col("f").isNotNull())
    fundings = _cut(first.select("address", "f.funder", "f.at"))
    earlier = fundings.select(F.col("address").alias("funder"), F.col("at").alias("funder_at"))
    chains = _cut(
        fundings.join(earlier, "funder", "left").select(
            "address", "funder", F.col("funder").alias("root"), F.lit(1).alias("depth"),
            F.coalesce(F.col("funder_at") < F.col("at"), F.lit(False)).alias("open"),
        )
    )
    while not chains.where("open").isEmpty():
        reached = chains.select(
            F.col("address").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still_open")
        )
        followed = chains.where("open").join(reached, "root").select(
            "address", "funder", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("still_open").alias("open")
        )
        chains = _cut(chains.where(~F.col("open")).unionByName(followed))
    sizes = chains.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return chains.join(sizes, "root").select("address", "funder", "root", "depth", "group_size")
