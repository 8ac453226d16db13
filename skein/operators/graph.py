"""Friend graph: edges from adjacency lists, connected components and PageRank.

Iterative algorithms run a short, fixed plan per round and cut lineage by writing rounds to the
shared checkpoint folder (:class:`skein.session.RoundTables`), so plan size and recomputation stay
flat however many rounds run, and the rounds survive the loss of an executor.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.relational import pairs_within
from skein.session import RoundTables, cached_partitioning_kept, shuffle_partitions


def friend_edges(lists: DataFrame, user: str = "user_id", friends: str = "friends") -> DataFrame:
    """One directed edge per list entry: ``src, dst``. Repeats and self entries are kept."""
    entries = lists.select(F.col(user).alias("src"), F.explode(F.split(F.col(friends), ",")).alias("entry"))
    return entries.where(F.col("entry") != "").select("src", F.col("entry").cast("bigint").alias("dst"))


def graph_vertices(lists: DataFrame, edges: DataFrame, user: str = "user_id") -> DataFrame:
    """Every user with a line plus every id named in a list: ``id``."""
    return lists.select(F.col(user).alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    pairs = edges.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
    return pairs.where(F.col("lo") != F.col("hi")).distinct()


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, links, triangles, clustering`` of every vertex, ignoring direction, repeats and self edges.

    Every link points to its end with more links. Then even a hub has few outgoing links, at most about the square
    root of twice the number of all links, and each triangle is found once, at its corner with the fewest links.
    ``clustering`` is the linked share of the pairs of neighbours, null without such a pair.
    """
    tables = RoundTables(edges.sparkSession, "triangles")
    links = _undirected(edges)
    ends = links.select(F.explode(F.array("lo", "hi")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    end = lambda name: ends.select(F.col("id").alias(name), F.struct("links", "id").alias(f"{name}_end"))
    sized = links.join(end("lo"), "lo").join(end("hi"), "hi")
    up = tables.cut(sized.select(F.least("lo_end", "hi_end").alias("a"), F.greatest("lo_end", "hi_end").alias("b")))
    up = up.select(F.col("a.id").alias("corner"), F.col("b.id").alias("far"), F.col("b").alias("place"))
    open_pairs = pairs_within(up, "corner", "place", keep_group=True)
    closing = up.select(F.col("corner").alias("far_a"), F.col("far").alias("far_b"))
    found = open_pairs.join(closing, ["far_a", "far_b"]).select(F.explode(F.array("corner", "far_a", "far_b")).alias("id"))
    counts = found.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    full = vertices.join(ends, "id", "left").join(counts, "id", "left").select("id", number("links"), number("triangles"))
    pairs = F.col("links") * (F.col("links") - 1) / 2
    return full.withColumn("clustering", F.when(F.col("links") > 1, F.col("triangles") / pairs))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour above a vertex to the smallest member of its closed neighbourhood."""
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).union(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    up = both.where(F.col("v") > F.col("u")).join(low, "u")
    return up.select(F.col("m").alias("lo"), F.col("v").alias("hi")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = e.join(low, "hi").where(F.col("lo") != F.col("m")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    centre = low.select(F.col("m").alias("lo"), F.col("hi"))
    return spokes.union(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's root: no vertex is the larger end of
    two edges, or the larger end of one edge and the smaller end of another. Then each component
    is a star around its smallest vertex and the labels can be read off."""
    ends = F.array(
        F.struct(F.col("lo").alias("v"), F.lit(0).alias("upper")),
        F.struct(F.col("hi").alias("v"), F.lit(1).alias("upper")),
    )
    roles = e.select(F.explode(ends).alias("x")).select("x.*")
    per = roles.groupBy("v").agg(F.sum("upper").alias("upper"), F.count(F.lit(1)).alias("edges"))
    return per.where((F.col("upper") > 1) | ((F.col("upper") == 1) & (F.col("edges") > 1))).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``id, component`` where component is the smallest id reachable ignoring edge direction.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014) until the edges form
    one star per component around its smallest vertex, which takes O(log^2 n) rounds. Vertices
    without edges are their own component.
    """
    rounds = RoundTables(vertices.sparkSession, "components")
    e = rounds.cut(_undirected(edges))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = rounds.cut(_small_star(_large_star(e)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    root = e.groupBy("hi").agg(F.min("lo").alias("root"))
    labelled = vertices.join(root, vertices["id"] == root["hi"], "left")
    return labelled.select("id", F.coalesce("root", "id").alias("component"))


# Rounds between reliable checkpoints of the fixed-round PageRank: the plan never holds more than
# this many rounds, and rounds in between run as stages of one job.
CHECKPOINT_EVERY = 5


#: Neighbours in one list of the cached edges, about; a vertex with more has several lists.
LIST_LENGTH = 10_000


def _weighted_edges(edges: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """``(lists, hot)``: the ends ``dsts`` of every source's edges with their weight 1/outdeg(src) and a ``salt``,
    cached in order and hash-partitioned by ``(src, salt)``, and the ids of hot sources.

    A source with more edges than an average partition holds is hot: its edges are spread over
    ``parts`` salts by destination, so one source with a third of all edges still fills every
    task evenly; other sources keep salt 0. Ranks of hot sources are sent to each salt (see
    :func:`_to_salts`). The edges do not change between rounds; cached with their partitioning
    (see :func:`skein.session.cached_partitioning_kept`) and order, they are never shuffled or sorted again,
    a rank meets a list and not each edge, and a lost cache block is recomputed from the short scan lineage.
    """
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    total = outdeg.agg(F.sum("outdeg")).first()[0] or 0
    limit = max(1, -(-total // parts))
    hot = outdeg.where(F.col("outdeg") > limit).select(F.col("src").alias("id"))
    salt = F.when(F.col("outdeg") > limit, F.pmod(F.xxhash64("dst"), F.lit(parts)).cast("int")).otherwise(F.lit(0))
    piece = F.pmod(F.xxhash64("dst", F.lit(1)), F.ceil(F.col("outdeg") / LIST_LENGTH))
    w = edges.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"), salt.alias("salt"), piece.alias("piece"))
    lists = w.repartition(parts, "src", "salt").groupBy("src", "salt", "piece", "w").agg(F.collect_list("dst").alias("dsts"))
    return _cached(lists.select("src", "salt", "w", "dsts").sortWithinPartitions("src", "salt")), hot


def _cached(df: DataFrame) -> DataFrame:
    """Persist and materialise ``df``; a cached plan reports its partitioning once it is filled."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _to_salts(values: DataFrame, parts: int) -> DataFrame:
    """Rows keyed by ``src`` with a ``hot`` flag, copied to every salt for hot sources and to
    salt 0 otherwise."""
    salts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return values.select("*", F.explode(salts).alias("salt")).drop("hot")


def _with_hot(vertices: DataFrame, hot: DataFrame) -> DataFrame:
    flagged = vertices.join(hot.select("id", F.lit(True).alias("h")), "id", "left")
    return flagged.select(*vertices.columns, F.coalesce("h", F.lit(False)).alias("hot"))


def _scale_to_vertex_count(ranks: DataFrame, column: str) -> DataFrame:
    stats = ranks.agg(F.sum(column).alias("total"), F.count(F.lit(1)).alias("n")).first()
    factor = (stats["n"] / stats["total"]) if stats["total"] else 0.0
    return ranks.select("id", (F.col(column) * F.lit(factor)).alias("pagerank"))


def pagerank_fixed(vertices: DataFrame, edges: DataFrame, reset: float = 0.1, iterations: int = 20) -> DataFrame:
    """PageRank for exactly ``iterations`` synchronous rounds from rank 1, scaled to sum to |V|.

    r(v) = reset + (1 - reset) * sum over u -> v of r(u) / outdeg(u); sink mass is not
    redistributed. Edges and vertices stay cached in their hash partitioning, so a round moves
    only the ranks (one row per vertex, a few copies for hot sources) to the edges and the
    per-destination partial sums back; ranks are checkpointed every ``CHECKPOINT_EVERY`` rounds,
    which bounds the plan and the work an executor loss can cost.
    """
    spark = vertices.sparkSession
    parts = shuffle_partitions(spark)
    rounds = RoundTables(spark, "pagerank_fixed")
    with cached_partitioning_kept(spark):
        w, hot = _weighted_edges(edges, parts)
        verts = _cached(_with_hot(vertices.select("id"), hot).repartition(parts, "id"))
        try:
            ranks = verts.select("id", "hot", F.lit(1.0).alias("r"))
            for i in range(iterations):
                out = _to_salts(ranks.withColumnRenamed("id", "src"), parts)
                sent = w.join(out, ["src", "salt"]).select(F.explode("dsts").alias("dst"), (F.col("r") * F.col("w")).alias("c"))
                got = sent.groupBy("dst").agg(F.sum("c").alias("s")).withColumnRenamed("dst", "id")
                ranks = verts.join(got, "id", "left").select(
                    "id", "hot", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("r")
                )
                if (i + 1) % CHECKPOINT_EVERY == 0 or i + 1 == iterations:
                    ranks = rounds.cut(ranks)
            return _scale_to_vertex_count(ranks, "r")
        finally:
            w.unpersist()
            verts.unpersist()


def pagerank_converged(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 0.01,
                       max_rounds: int = 10_000) -> DataFrame:
    """Delta PageRank: start at r = delta = reset; each round vertices whose delta exceeds ``tol``
    send delta / outdeg along their out-edges, the new delta is (1 - reset) times what arrives and
    is added to r. Stops when no vertex sends; ranks are scaled to sum to |V|. Only the sending
    vertices move to the (cached, unmoved) edges; the state is checkpointed every round.
    """
    spark = vertices.sparkSession
    parts = shuffle_partitions(spark)
    rounds = RoundTables(spark, "pagerank_converged")
    with cached_partitioning_kept(spark):
        w, hot = _weighted_edges(edges, parts)
        try:
            outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg")).withColumnRenamed("src", "id")
            state = _with_hot(vertices.select("id"), hot).join(outdeg, "id", "left").select(
                "id", "hot", (F.coalesce("outdeg", F.lit(0)) > 0).alias("sends"), F.lit(reset).alias("r"),
                F.lit(reset).alias("delta"),
            )
            state = rounds.cut(state)
            for _ in range(max_rounds):
                active = state.where(F.col("sends") & (F.col("delta") > F.lit(tol)))
                if active.isEmpty():
                    break
                out = _to_salts(active.select(F.col("id").alias("src"), "hot", "delta"), parts)
                sent = w.join(out, ["src", "salt"]).select(F.explode("dsts").alias("dst"), (F.col("delta") * F.col("w")).alias("c"))
                got = sent.groupBy("dst").agg(F.sum("c").alias("s")).withColumnRenamed("dst", "id")
                new_delta = F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))
                state = rounds.cut(state.join(got, "id", "left").select(
                    "id", "hot", "sends", (F.col("r") + new_delta).alias("r"), new_delta.alias("delta")
                ))
            else:
                raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
            return _scale_to_vertex_count(state, "r")
        finally:
            w.unpersist()


def component_sizes(labels: DataFrame) -> DataFrame:
    """``component, size`` of every component."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def component_count(labels: DataFrame) -> DataFrame:
    """One row: exact number of components and of vertices."""
    return labels.agg(F.count_distinct("component").alias("components"), F.count(F.lit(1)).alias("vertices"))


def top_components(labels: DataFrame, k: int = 10) -> DataFrame:
    """The k largest components (ties by smallest label) with a running total of their sizes."""
    order = [F.desc("size"), F.asc("component")]
    top = component_sizes(labels).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "component", "size",
        F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
    )


def component_members(labels: DataFrame, size: int) -> DataFrame:
    """``id`` of every vertex in a component of exactly ``size`` vertices (all such merged)."""
    sizes = component_sizes(labels).where(F.col("size") == size)
    return labels.join(sizes.select("component"), "component", "left_semi").select("id")


def relabel_edges(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Replace both ends of ``src, dst`` edges by their positions from ``index`` (``id, idx``)
    as ``source, target``; edges with an end outside the index are dropped."""
    src = index.select(F.col("id").alias("src"), F.col("idx").alias("source"))
    dst = index.select(F.col("id").alias("dst"), F.col("idx").alias("target"))
    return edges.join(src, "src").join(dst, "dst").select("source", "target")


def top_ranked(ranks: DataFrame, k: int = 10) -> DataFrame:
    """``rank, id, pagerank`` of the k highest ranks (compared at six decimals, ties by id)."""
    order = [F.desc(F.round("pagerank", 6)), F.asc("id")]
    top = ranks.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "pagerank")


def induced_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Edges whose two ends are both in ``members`` (column ``id``)."""
    ids = members.select("id")
    inner = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return inner.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")
