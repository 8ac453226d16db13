"""Friend-graph jobs over ``friend_lists`` (adjacency lines) and the message feed's authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph as G
from skein.operators.ordering import dense_index
from skein.operators.recommend import hit_rate, list_sets, mutual_counts, nest_recommendations, top_candidates
from skein.session import cut_lineage, run_dir, table
from skein.sources.writers import write_csv, write_table


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "friend_lists", ["user_id", "friends"])


def _users(lists: DataFrame) -> DataFrame:
    return lists.select("user_id")


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per list entry: ``src, dst``."""
    return G.friend_edges(_lists(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual-friend count of every user with every id outside its own list."""
    lists = _lists(spark, data_dir)
    return mutual_counts(G.friend_edges(lists), _users(lists))


def friend_recommendations(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Up to k non-friends per user ranked by mutual friends; written as a table and read back."""
    lists = _lists(spark, data_dir)
    top = top_candidates(mutual_counts(G.friend_edges(lists), _users(lists), most=k), k)
    out = out_dir or run_dir(spark, "friend_recommendations")
    write_table(top, out)
    return spark.read.parquet(out)


def friend_recommendations_nested(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One row per user with its ordered recommendation list (empty when none)."""
    lists = _lists(spark, data_dir)
    users = _users(lists)
    return nest_recommendations(users, top_candidates(mutual_counts(G.friend_edges(lists), users, most=k), k))


def recommendations_for_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommendations only for users who posted in the message feed.

    The author filter is applied to the users side before the pair counts are ranked; mutual
    counts still use every list. Author ids are de-duplicated map-side first, so an account that
    posts a large share of the feed does not become one oversized join key.
    """
    lists = _lists(spark, data_dir)
    authors = table(spark, data_dir, "messages", ["author_id"]).where(F.col("author_id").isNotNull()).distinct()
    wanted = _users(lists).join(authors.select(F.col("author_id").alias("user_id")), "user_id", "left_semi")
    return top_candidates(mutual_counts(G.friend_edges(lists), wanted, most=k), k)


def recommendation_hit_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Hide about a tenth of all list entries, recommend friends from the rest, and count the hidden ones found.

    An entry is hidden when the last digits of its two ids add up to 0 or 10, so a mutual friendship is hidden on
    both sides."""
    lists = _lists(spark, data_dir)
    entries = list_sets(G.friend_edges(lists))
    hidden = F.pmod(F.abs("src") % 10 + F.abs("dst") % 10, F.lit(10)) == 0
    top = cut_lineage(top_candidates(mutual_counts(entries.where(~hidden), _users(lists), most=k), k))
    return hit_rate(top, entries.where(hidden), k)


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lists = _lists(spark, data_dir)
    edges = G.friend_edges(lists)
    return G.graph_vertices(lists, edges), edges


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label (smallest member id) of every vertex of the friend graph."""
    vertices, edges = _graph(spark, data_dir)
    return G.connected_components(vertices, edges)


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each user's friends know one another: links, triangles and clustering coefficient."""
    return G.triangles(*_graph(spark, data_dir))


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: number of components and of vertices."""
    return G.component_count(connected_components(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices in each component of the friend graph."""
    return G.component_sizes(connected_components(spark, data_dir))


def top_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest components with a running total of their sizes."""
    return G.top_components(connected_components(spark, data_dir), k)


def _component_nodes(labels: DataFrame, size: int) -> DataFrame:
    return dense_index(G.component_members(labels, size), "id").select(F.col("id").alias("node"), "idx")


def component_nodes(spark: SparkSession, data_dir: str, size: int = 25, out_dir: str | None = None) -> DataFrame:
    """Members of all components of exactly ``size`` vertices with their position in id order;
    written as CSV with header ``node`` and returned with positions."""
    nodes = _component_nodes(connected_components(spark, data_dir), size)
    out = out_dir or run_dir(spark, "component_nodes")
    write_table(nodes, f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_csv(stored.select("node"), f"{out}/nodes_csv")
    return stored


def _export(vertices: DataFrame, edges: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    labels = G.connected_components(vertices, edges)
    nodes = _component_nodes(labels, size)
    idx = nodes.select(F.col("node").alias("id"), "idx")
    return nodes, G.relabel_edges(G.induced_edges(edges, idx), idx)


def component_export(spark: SparkSession, data_dir: str, size: int = 25, out_dir: str | None = None) -> DataFrame:
    """Subgraph of the ``size``-member components: node CSV (``node``) and edge CSV
    (``source,target`` as node positions); returns the edges."""
    vertices, edges = _graph(spark, data_dir)
    nodes, links = _export(vertices, edges, size)
    out = out_dir or run_dir(spark, "component_export")
    write_table(nodes, f"{out}/nodes")
    write_csv(spark.read.parquet(f"{out}/nodes").select("node"), f"{out}/nodes_csv")
    write_csv(links, f"{out}/edges_csv")
    return spark.read.schema("source BIGINT, target BIGINT").option("header", True).csv(f"{out}/edges_csv")


def node_link_records(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Compact JSON records of the exported subgraph: kind 'n' per node, 'e' per edge."""
    vertices, edges = _graph(spark, data_dir)
    nodes, links = _export(vertices, edges, size)
    n = nodes.select(F.lit("n").alias("kind"), F.to_json(F.struct("node")).alias("record"))
    e = links.select(F.lit("e").alias("kind"), F.to_json(F.struct("source", "target")).alias("record"))
    return n.unionByName(e)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank with reset 0.15, run until no vertex's change exceeds 0.01."""
    vertices, edges = _graph(spark, data_dir)
    return G.pagerank_converged(vertices, edges, reset=0.15, tol=0.01)


def pagerank_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank with reset 0.1 for exactly 20 rounds."""
    vertices, edges = _graph(spark, data_dir)
    return G.pagerank_fixed(vertices, edges, reset=0.1, iterations=20)


def _top_ranked(ranks: DataFrame, mode: str, k: int) -> DataFrame:
    return G.top_ranked(ranks, k).select(F.lit(mode).alias("mode"), "rank", "id", "pagerank")


def top_pagerank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most important vertices under the converged and the fixed-round PageRank."""
    vertices, edges = _graph(spark, data_dir)
    conv = _top_ranked(G.pagerank_converged(vertices, edges, 0.15, 0.01), "converged", k)
    fixed = _top_ranked(G.pagerank_fixed(vertices, edges, 0.1, 20), "fixed", k)
    return conv.unionByName(fixed)


def graph_summary_report(spark: SparkSession, data_dir: str, size: int = 25, k: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """Whole graph job: component count, the k largest components, members of ``size``-vertex
    components and the top PageRank vertices, as one report table written and read back."""
    vertices, edges = _graph(spark, data_dir)
    labels = cut_lineage(G.connected_components(vertices, edges))
    count = labels.agg(F.count_distinct("component").cast("double").alias("value")).select(
        F.lit("components").alias("section"), F.lit(1).alias("position"), F.lit(None).cast("bigint").alias("id"), "value"
    )
    top = G.top_components(labels, k).select(
        F.lit("top_component").alias("section"), F.col("rank").alias("position"), F.col("component").alias("id"),
        F.col("size").cast("double").alias("value"),
    )
    members = _component_nodes(labels, size).select(
        F.lit("size_25_member" if size == 25 else f"size_{size}_member").alias("section"),
        (F.col("idx") + 1).cast("int").alias("position"), F.col("node").alias("id"), F.lit(None).cast("double").alias("value"),
    )
    ranks = []
    for mode, pr in (("converged", G.pagerank_converged(vertices, edges, 0.15, 0.01)),
                     ("fixed", G.pagerank_fixed(vertices, edges, 0.1, 20))):
        ranks.append(_top_ranked(pr, mode, k).select(
            F.lit(f"pagerank_{mode}").alias("section"), F.col("rank").alias("position"), "id", F.col("pagerank").alias("value")
        ))
    report = count.unionByName(top).unionByName(members).unionByName(ranks[0]).unionByName(ranks[1])
    out = out_dir or run_dir(spark, "graph_summary_report")
    write_table(report, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

# Directed list entries, list sets and vertices of the friend graph.
_GRAPH_CTES = """
e0 AS (SELECT user_id AS src, CAST(x AS BIGINT) AS dst
       FROM (SELECT user_id, unnest(string_split(friends, ',')) AS x FROM friend_lists) WHERE x <> ''),
s AS (SELECT DISTINCT src, dst FROM e0 WHERE src <> dst),
v AS (SELECT user_id AS id FROM friend_lists UNION SELECT dst FROM e0),
ue AS (SELECT src AS a, dst AS b FROM e0 UNION SELECT dst, src FROM e0)
"""

# Smallest-id label spreading over undirected edges; rows are only updated when the label drops.
_COMPONENT_CTE = """
cc(id, comp) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  (SELECT ue.b, min(cc.comp) FROM cc JOIN ue ON cc.id = ue.a JOIN recurring.cc AS cur ON cur.id = ue.b
   GROUP BY ue.b HAVING min(cc.comp) < min(cur.comp))
),
labels AS (SELECT id, comp AS component FROM cc),
sizes AS (SELECT component, count(*)::BIGINT AS size FROM labels GROUP BY component),
members AS (SELECT id AS node, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS idx
            FROM labels WHERE component IN (SELECT component FROM sizes WHERE size = 25)),
links AS (SELECT a.idx AS source, b.idx AS target FROM e0 JOIN members a ON e0.src = a.node
          JOIN members b ON e0.dst = b.node),
top10 AS (SELECT CAST(row_number() OVER (ORDER BY size DESC, component) AS INTEGER) AS rank, component, size
          FROM sizes ORDER BY size DESC, component LIMIT 10)
"""

FRIEND_EDGES_SQL = f"WITH {_GRAPH_CTES} SELECT src, dst FROM e0"

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {_GRAPH_CTES},
pairs AS (SELECT l.dst AS user_id, r.dst AS candidate_id, count(*)::BIGINT AS mutual_count
          FROM s l JOIN s r ON l.src = r.src AND l.dst <> r.dst
          WHERE l.dst IN (SELECT user_id FROM friend_lists) GROUP BY 1, 2)
SELECT * FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.src = p.user_id AND s.dst = p.candidate_id)
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
SELECT user_id, rank, candidate_id, mutual_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS INTEGER) AS rank
  FROM ({MUTUAL_FRIEND_COUNTS_SQL})) WHERE rank <= 10
"""

FRIEND_RECOMMENDATIONS_NESTED_SQL = f"""
SELECT f.user_id,
       coalesce(list({{'candidate_id': r.candidate_id, 'mutual_count': r.mutual_count}} ORDER BY r.rank)
                FILTER (WHERE r.candidate_id IS NOT NULL), []) AS recommendations
FROM friend_lists f LEFT JOIN ({FRIEND_RECOMMENDATIONS_SQL}) r USING (user_id)
GROUP BY f.user_id
"""

RECOMMENDATIONS_FOR_AUTHORS_SQL = f"""
SELECT * FROM ({FRIEND_RECOMMENDATIONS_SQL})
WHERE user_id IN (SELECT author_id FROM messages WHERE author_id IS NOT NULL)
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH {_GRAPH_CTES},
hidden AS (SELECT src, dst FROM s WHERE (src % 10 + dst % 10) IN (0, 10)),
shown AS (SELECT src, dst FROM s EXCEPT SELECT src, dst FROM hidden),
pairs AS (SELECT l.dst AS user_id, r.dst AS candidate_id, count(*) AS n FROM shown l JOIN shown r ON l.src = r.src AND l.dst <> r.dst
          WHERE l.dst IN (SELECT user_id FROM friend_lists) GROUP BY 1, 2),
top AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, candidate_id) AS rank,
        FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM shown WHERE src = user_id AND dst = candidate_id) QUALIFY rank <= 10),
judged AS (SELECT rank, h.src IS NOT NULL AS hit FROM top LEFT JOIN hidden h ON h.src = user_id AND h.dst = candidate_id),
totals AS (SELECT k, count(rank)::BIGINT AS recommended, count(*) FILTER (WHERE hit)::BIGINT AS hits
           FROM range(1, 11) t(k) LEFT JOIN judged ON rank <= k GROUP BY k)
SELECT k::INTEGER AS k, recommended, hits, hits / nullif(recommended, 0) AS precision,
       hits / nullif((SELECT count(*) FROM hidden), 0) AS recall FROM totals
"""

FRIEND_TRIANGLES_SQL = f"""
WITH {_GRAPH_CTES},
near AS (SELECT a, b FROM ue WHERE a <> b),
degree AS (SELECT a AS id, count(*)::BIGINT AS links FROM near GROUP BY a),
closed AS (SELECT x.a AS id, count(*)::BIGINT AS triangles
           FROM near x JOIN near y ON x.a = y.a AND x.b < y.b JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(links, 0)::BIGINT AS links, coalesce(triangles, 0)::BIGINT AS triangles,
       CASE WHEN links > 1 THEN coalesce(triangles, 0) / (links * (links - 1) / 2) END AS clustering
FROM v LEFT JOIN degree USING (id) LEFT JOIN closed USING (id)
"""

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTE} SELECT id, component FROM labels"

COMPONENT_COUNT_SQL = f"""WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTE}
SELECT count(DISTINCT component)::BIGINT AS components, count(*)::BIGINT AS vertices FROM labels"""

COMPONENT_SIZES_SQL = f"WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTE} SELECT component, size FROM sizes"

TOP_COMPONENTS_SQL = f"""WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTE}
SELECT rank, component, size, sum(size) OVER (ORDER BY rank)::BIGINT AS running_total FROM top10"""

COMPONENT_NODES_SQL = f"WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTE} SELECT node, idx FROM members"

COMPONENT_EXPORT_SQL = f"WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTE} SELECT source, target FROM links"

NODE_LINK_RECORDS_SQL = f"""WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTE}
SELECT 'n' AS kind, json_object('node', node)::VARCHAR AS record FROM members
UNION ALL
SELECT 'e', json_object('source', source, 'target', target)::VARCHAR FROM links"""


def _pagerank_fixed_ctes(reset: float = 0.1, rounds: int = 20) -> str:
    steps = [
        "od AS (SELECT src, count(*) AS outdeg FROM e0 GROUP BY src)",
        "w AS (SELECT e0.src, e0.dst, 1.0 / od.outdeg AS w FROM e0 JOIN od USING (src))",
        "r0 AS (SELECT id, 1.0::DOUBLE AS r FROM v)",
    ]
    for i in range(1, rounds + 1):
        steps.append(
            f"r{i} AS MATERIALIZED (SELECT v.id, {reset} + {1 - reset} * coalesce(m.s, 0) AS r FROM v LEFT JOIN "
            f"(SELECT w.dst, sum(p.r * w.w) AS s FROM w JOIN r{i - 1} p ON p.id = w.src GROUP BY w.dst) m ON m.dst = v.id)"
        )
    steps.append(
        f"pr AS (SELECT id, r * (SELECT count(*) FROM r{rounds}) / (SELECT sum(r) FROM r{rounds}) AS pagerank FROM r{rounds})"
    )
    return ",\n".join(steps)


def _pagerank_converged_ctes(reset: float = 0.15, tol: float = 0.01, rounds: int = 120) -> str:
    # Rounds after the last sender change nothing, so unrolling past convergence is exact.
    steps = [
        "od AS (SELECT src, count(*) AS outdeg FROM e0 GROUP BY src)",
        "w AS (SELECT e0.src, e0.dst, 1.0 / od.outdeg AS w FROM e0 JOIN od USING (src))",
        f"c0 AS (SELECT id, {reset}::DOUBLE AS r, {reset}::DOUBLE AS d FROM v)",
    ]
    for i in range(1, rounds + 1):
        steps.append(
            f"c{i} AS MATERIALIZED (SELECT c.id, c.r + {1 - reset} * coalesce(m.s, 0) AS r, {1 - reset} * coalesce(m.s, 0) AS d "
            f"FROM c{i - 1} c LEFT JOIN (SELECT w.dst, sum(p.d * w.w) AS s FROM w JOIN c{i - 1} p ON p.id = w.src "
            f"WHERE p.d > {tol} GROUP BY w.dst) m ON m.dst = c.id)"
        )
    steps.append(
        f"pr AS (SELECT id, r * (SELECT count(*) FROM c{rounds}) / (SELECT sum(r) FROM c{rounds}) AS pagerank FROM c{rounds})"
    )
    return ",\n".join(steps)


PAGERANK_FIXED_SQL = f"WITH {_GRAPH_CTES}, {_pagerank_fixed_ctes()} SELECT id, pagerank FROM pr"
PAGERANK_CONVERGED_SQL = f"WITH {_GRAPH_CTES}, {_pagerank_converged_ctes()} SELECT id, pagerank FROM pr"


def _top_ranked_sql(ranks_sql: str, mode: str) -> str:
    return f"""SELECT '{mode}' AS mode, CAST(row_number() OVER (ORDER BY round(pagerank, 6) DESC, id) AS INTEGER) AS rank,
       id, pagerank FROM ({ranks_sql}) ORDER BY round(pagerank, 6) DESC, id LIMIT 10"""


TOP_PAGERANK_SQL = (
    f"SELECT * FROM ({_top_ranked_sql(PAGERANK_CONVERGED_SQL, 'converged')}) "
    f"UNION ALL SELECT * FROM ({_top_ranked_sql(PAGERANK_FIXED_SQL, 'fixed')})"
)

GRAPH_SUMMARY_REPORT_SQL = f"""
SELECT 'components' AS section, 1 AS position, NULL::BIGINT AS id, count(DISTINCT component)::DOUBLE AS value
FROM ({CONNECTED_COMPONENTS_SQL})
UNION ALL SELECT 'top_component', rank, component, size::DOUBLE FROM ({TOP_COMPONENTS_SQL})
UNION ALL SELECT 'size_25_member', CAST(idx + 1 AS INTEGER), node, NULL::DOUBLE FROM ({COMPONENT_NODES_SQL})
UNION ALL SELECT 'pagerank_' || mode, rank, id, pagerank FROM ({TOP_PAGERANK_SQL})
"""
