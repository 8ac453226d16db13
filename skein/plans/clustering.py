"""Clustering jobs over ``points`` (feature lines) and ``initial_centroids`` (named seed sets)."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import clustering as K
from skein.session import run_dir, table
from skein.sources.readers import read_numbered_lines, read_vectors
from skein.sources.writers import write_table

DIMS = 58


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return K.parse_points(table(spark, data_dir, "points", ["point_id", "coords"]), "point_id", "coords", DIMS)


def _spread(points: DataFrame) -> DataFrame:
    """The points over at least as many partitions as there are cores, for the many passes to come."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    return points if points.rdd.getNumPartitions() >= cores else points.repartition(cores)


@contextmanager
def _cached_points(spark: SparkSession, data_dir: str):
    valid, _ = _parsed(spark, data_dir)
    points = _spread(valid).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield points
    finally:
        points.unpersist()


def _seeds(spark: SparkSession, data_dir: str, centroid_set: str) -> list[tuple[int, list[float]]]:
    rows = table(spark, data_dir, "initial_centroids", ["centroid_set", "position", "coords"])
    rows = rows.where(F.col("centroid_set") == centroid_set).dropDuplicates(["centroid_set", "position"])
    valid, _ = K.parse_points(rows, "position", "coords", DIMS)
    return K.collect_seeds(valid)


def point_parse_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse point lines into 58-value vectors; invalid lines go to a quarantine table with the
    raw line and a reason. Returns the parsed points as written."""
    valid, quarantine = _parsed(spark, data_dir)
    out = out_dir or run_dir(spark, "point_parse_validation")
    write_table(quarantine, f"{out}/quarantine")
    write_table(valid, f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def _final_table(spark: SparkSession, data_dir: str, norm: int) -> DataFrame:
    with _cached_points(spark, data_dir) as points:
        result = K.kmeans(points, _seeds(spark, data_dir, "c1"), norm=norm, iterations=20)
        out = run_dir(spark, f"kmeans_l{norm}")
        write_table(K.centroid_table(spark, result, points), out)
    return spark.read.parquet(out)


def kmeans_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centroids and sizes after 20 squared-Euclidean Lloyd updates from seed set c1."""
    return _final_table(spark, data_dir, 2)


def kmeans_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centroids and sizes after 20 Manhattan-distance Lloyd updates (mean update) from c1."""
    return _final_table(spark, data_dir, 1)


def _assignments(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    with _cached_points(spark, data_dir) as points:
        result = K.kmeans(points, _seeds(spark, data_dir, "c1"), norm=2, iterations=20)
        assigned = K.assign_clusters(points, result.centroids, 2).select("point_id", "cluster", "distance")
        write_table(assigned, out)
    return spark.read.parquet(out)


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cluster and squared distance of every valid point after the c1, norm-2 run."""
    return _assignments(spark, data_dir, run_dir(spark, "kmeans_assignments"))


def _given_seed_runs(spark: SparkSession, data_dir: str, points: DataFrame) -> dict[str, K.KMeansResult]:
    """Both seed sets under both norms, named ``<set>_l<norm>``, sharing every pass over the points."""
    seeds = {centroid_set: _seeds(spark, data_dir, centroid_set) for centroid_set in ("c1", "c2")}
    return K.kmeans_runs(points, {f"{s}_l{norm}": (seeds[s], norm) for s in seeds for norm in (1, 2)}, iterations=20)


def kmeans_seeding_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole clustering job: quarantine bad point lines, run both seed sets under both norms and
    report the cost at every iteration; final centroids and assignments of each run are written.
    The four runs share one pass over the points per round."""
    out = out_dir or run_dir(spark, "kmeans_seeding_comparison")
    valid, quarantine = _parsed(spark, data_dir)
    write_table(quarantine, f"{out}/quarantine")
    write_table(valid, f"{out}/points")
    points = _spread(spark.read.parquet(f"{out}/points")).persist(StorageLevel.MEMORY_AND_DISK)
    costs = []
    try:
        results = _given_seed_runs(spark, data_dir, points)
        finals = {name: (result.centroids, result.norm) for name, result in results.items()}
        for name, result in results.items():
            costs.extend((name[:2], result.norm, i, c) for i, c in enumerate(result.costs))
        assigned = K.assign_runs(points, finals).select("run", "point_id", "cluster", "distance")
        assigned.write.mode("overwrite").partitionBy("run").parquet(f"{out}/assignments")
    finally:
        points.unpersist()
    sizes = spark.read.parquet(f"{out}/assignments").groupBy("run", "cluster").agg(F.count(F.lit(1)).alias("n"))
    cents = spark.createDataFrame([(name, c, v) for name, (cs, _) in finals.items() for c, v in cs],
                                  "run STRING, cluster INT, centroid ARRAY<DOUBLE>")
    write_table(cents.join(sizes, ["run", "cluster"], "left").select(
        "run", "cluster", "centroid", F.coalesce("n", F.lit(0)).cast("bigint").alias("size")), f"{out}/centroids")
    cost_df = spark.createDataFrame(costs, "centroid_set STRING, norm INT, iteration INT, cost DOUBLE")
    write_table(cost_df, f"{out}/costs")
    return spark.read.parquet(f"{out}/costs")


def cluster_files(spark: SparkSession, points_path: str, seed_paths: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Cluster the point lines of text files from the seeds of every file in ``seed_paths``, named by its key.

    Returns ``line`` and a column for each name: the line's place among all point lines and its cluster after 20
    squared-Euclidean updates. A seed's line number is its cluster's id. Invalid point lines go to
    ``rejected_points`` with their number and a reason, the final centroids to ``centroids``."""
    out = out_dir or run_dir(spark, "cluster_files")
    lines = read_numbered_lines(spark, points_path).withColumnRenamed("line", "number")
    valid, rejected = K.parse_points(lines, "number", "text", DIMS)
    write_table(rejected, f"{out}/rejected_points")
    write_table(valid, f"{out}/points")
    points = _spread(spark.read.parquet(f"{out}/points")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = {name: K.collect_seeds(read_vectors(spark, path, DIMS)) for name, path in seed_paths.items()}
        results = K.kmeans_runs(points, {name: (s, 2) for name, s in seeds.items()}, iterations=20)
        centroids = [(name, c, v) for name, result in results.items() for c, v in result.centroids]
        write_table(spark.createDataFrame(centroids, "seeds STRING, cluster INT, centroid ARRAY<DOUBLE>"), f"{out}/centroids")
        clusters = points
        for name, result in results.items():
            assigned = K.assign_clusters(clusters, result.centroids, 2, keep_features=True)
            clusters = assigned.withColumnRenamed("cluster", name).drop("distance")
        write_table(clusters.drop("features").withColumnRenamed("number", "line"), f"{out}/clusters")
    finally:
        points.unpersist()
    return spark.read.parquet(f"{out}/clusters").select("line", *seed_paths)


def cluster_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal-component coordinates of every valid point (centred on the mean) with
    its final c1, norm-2 cluster. The 58 x 58 covariance and its eigenvectors are model-sized."""
    out = run_dir(spark, "cluster_projection_2d")
    assigned = _assignments(spark, data_dir, f"{out}/assignments")
    valid, _ = _parsed(spark, data_dir)
    proj = K.project_2d(valid)
    result = proj.join(assigned.select("point_id", "cluster"), "point_id")
    write_table(result, f"{out}/projection")
    return spark.read.parquet(f"{out}/projection")


def cluster_projection_2d_seed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal-component coordinates of every valid point with its final cluster in each of the four
    runs (seed set and norm), to compare seedings in one picture."""
    out = run_dir(spark, "cluster_projection_2d_seed_sets")
    with _cached_points(spark, data_dir) as points:
        finals = {name: (r.centroids, r.norm) for name, r in _given_seed_runs(spark, data_dir, points).items()}
        placed = K.assign_runs(K.project_2d(points, keep_features=True), finals)
        write_table(placed.select(
            F.substring_index("run", "_l", 1).alias("centroid_set"), F.substring_index("run", "_l", -1).cast("int").alias("norm"),
            "point_id", "x", "y", "cluster"), out)
    return spark.read.parquet(out)


#: Seedings that are tried; the one with the lowest final cost is kept.
SEEDINGS = 6


def kmeans_new_seeds(spark: SparkSession, data_dir: str, k: int = 10, seedings: int = SEEDINGS) -> DataFrame:
    """Clustering without given seeds: draw spread-out points as seeds several times, make 20 updates
    from each draw and keep the draw that ends with the lowest squared-distance cost. The chosen seeds
    and every point's final cluster are written; a cluster that lost all its points has no centroid."""
    out, schema = run_dir(spark, "kmeans_new_seeds"), "cluster INT, seed_point BIGINT, seed ARRAY<DOUBLE>, centroid ARRAY<DOUBLE>"
    with _cached_points(spark, data_dir) as points:
        drawn = {str(i): s for i, s in enumerate(K.spread_seeds(points, "point_id", k, seedings)) if s}
        if not drawn:
            return spark.createDataFrame([], "cluster INT, seed_point BIGINT, centroid ARRAY<DOUBLE>, size BIGINT")
        results = K.kmeans_runs(points, {n: ([(i, v) for i, (_, v) in enumerate(s)], 2) for n, s in drawn.items()}, iterations=20)
        best = min(results, key=lambda n: results[n].costs[-1])
        centroids = dict(results[best].centroids)
        seeds = spark.createDataFrame([(i, p, v, centroids.get(i)) for i, (p, v) in enumerate(drawn[best])], schema)
        write_table(seeds, f"{out}/seeds")
        write_table(K.assign_clusters(points, results[best].centroids, 2), f"{out}/assignments")
    sizes = spark.read.parquet(f"{out}/assignments").groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return spark.read.parquet(f"{out}/seeds").join(sizes, "cluster", "left").select(
        "cluster", "seed_point", "centroid", F.coalesce("n", F.lit(0)).cast("bigint").alias("size"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

# Valid point lines: 58 plain finite decimal numbers separated by spaces or tabs.
_PARSE_CTES = r"""
toks AS (SELECT point_id, regexp_split_to_array(regexp_replace(coords, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS t
         FROM points),
ok AS (SELECT point_id, t FROM toks
       WHERE len(t) = 58
         AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
         AND list_bool_and(list_transform(t, lambda x: isfinite(TRY_CAST(x AS DOUBLE))))),
pts AS (SELECT point_id, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS features FROM ok)
"""

POINT_PARSE_VALIDATION_SQL = f"WITH {_PARSE_CTES} SELECT point_id, features FROM pts"


def _kmeans_ctes(centroid_set: str, norm: int, rounds: int = 20) -> str:
    dist = "abs(p.x - c.x)" if norm == 1 else "(p.x - c.x) * (p.x - c.x)"
    steps = [
        _PARSE_CTES.strip(),
        "px AS (SELECT point_id, unnest(features) AS x, unnest(range(58)) AS i FROM pts)",
        f"""c0 AS (SELECT position AS cluster, unnest(list_transform(regexp_split_to_array(coords, '[ \t]+'),
                    lambda x: CAST(x AS DOUBLE))) AS x, unnest(range(58)) AS i
               FROM (SELECT DISTINCT centroid_set, position, coords FROM initial_centroids)
               WHERE centroid_set = '{centroid_set}')""",
    ]
    for r in range(rounds + 1):
        steps.append(
            f"d{r} AS MATERIALIZED (SELECT p.point_id, c.cluster, sum({dist}) AS dist FROM px p JOIN c{r} c ON p.i = c.i "
            f"GROUP BY p.point_id, c.cluster)"
        )
        steps.append(
            f"a{r} AS MATERIALIZED (SELECT point_id, arg_min(cluster, (dist, cluster)) AS cluster, min(dist) AS dist "
            f"FROM d{r} GROUP BY point_id)"
        )
        if r < rounds:
            steps.append(
                f"c{r + 1} AS MATERIALIZED (SELECT a.cluster, p.i, avg(p.x) AS x FROM a{r} a JOIN px p USING (point_id) "
                f"GROUP BY a.cluster, p.i)"
            )
    return ",\n".join(steps)


def _kmeans_final_sql(norm: int) -> str:
    return f"""WITH {_kmeans_ctes('c1', norm)}
SELECT c.cluster, list(c.x ORDER BY c.i) AS centroid,
       (SELECT count(*) FROM a20 WHERE a20.cluster = c.cluster)::BIGINT AS size
FROM c20 c GROUP BY c.cluster"""


KMEANS_L2_SQL = _kmeans_final_sql(2)
KMEANS_L1_SQL = _kmeans_final_sql(1)
KMEANS_ASSIGNMENTS_SQL = f"WITH {_kmeans_ctes('c1', 2)} SELECT point_id, cluster, dist AS distance FROM a20"
KMEANS_SEEDING_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH {_kmeans_ctes(cs, norm)} "
    + " UNION ALL ".join(f"SELECT '{cs}' AS centroid_set, {norm} AS norm, {r} AS iteration, sum(dist) AS cost FROM a{r}"
                         for r in range(21))
    + ")"
    for cs in ("c1", "c2") for norm in (1, 2)
)
