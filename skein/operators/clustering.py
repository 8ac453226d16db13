"""Lloyd's k-means from given seeds under Manhattan (norm 1) or squared Euclidean (norm 2) distance.

Each round is one distributed pass over the cached points: every task finds the nearest centroid
of its points with NumPy, batch by batch (ties to the lowest cluster id), and folds them into
per-cluster counts, costs and coordinate sums; Spark merges those partials with a grouped sum.
Several runs (seed sets, norms) can share the pass. Only k x d centroid values per run travel to
the driver and back out with the next round's function; the bound is the seed count, which the
caller fixes.

The update is the arithmetic mean under both norms (so norm 1 is not k-medians and its cost may
rise). A cluster that receives no point disappears for all later rounds; cluster ids are the
seed positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.vectors import parse_vector


def parse_points(lines: DataFrame, id_col: str, line_col: str, dims: int) -> tuple[DataFrame, DataFrame]:
    """Split point lines into ``(valid, quarantine)``.

    valid: ``<id_col>, features ARRAY<DOUBLE>``; quarantine: ``<id_col>, line, reason``.
    """
    values, reason = parse_vector(line_col, dims)
    tagged = lines.select(F.col(id_col), F.col(line_col).alias("line"), values.alias("features"), reason.alias("reason"))
    valid = tagged.where(F.col("reason").isNull()).select(id_col, "features")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(id_col, "line", "reason")
    return valid, quarantine


def _nearest_fn(m: np.ndarray, norm: int):
    """A closure mapping points (n x d) to the index of the nearest row of ``m`` (first, i.e.
    lowest id, on ties) and its distance. It refers only to NumPy, so it ships to Python workers
    by value without this package installed there."""
    if norm not in (1, 2):
        raise ValueError(f"norm must be 1 or 2, got {norm}")

    def nearest(x):
        import numpy

        diff = x[:, None, :] - m[None, :, :]
        d = numpy.abs(diff).sum(axis=2) if norm == 1 else (diff * diff).sum(axis=2)
        best = d.argmin(axis=1)
        return best, d[numpy.arange(len(x)), best]

    return nearest


def _features_fn(dims: int):
    def features(pdf):
        import numpy

        if len(pdf) == 0:
            return numpy.zeros((0, dims))
        return numpy.stack(pdf["features"].to_numpy()).astype(numpy.float64, copy=False)

    return features


def _matrix(centroids: Sequence[tuple[int, Sequence[float]]]) -> tuple[np.ndarray, np.ndarray]:
    ordered = sorted(centroids, key=lambda c: c[0])
    return np.array([c for c, _ in ordered], dtype=np.int32), np.array([v for _, v in ordered], dtype=np.float64)


def assign_clusters(points: DataFrame, centroids: Sequence[tuple[int, Sequence[float]]], norm: int = 2,
                    keep_features: bool = False) -> DataFrame:
    """Points (key columns plus ``features``) with their nearest ``cluster`` and ``distance``.

    Distances are computed per Arrow batch with NumPy; the centroid matrix (k x d) ships with the
    function. ``features`` is passed through only when asked for, since it is the bulk of a row.
    """
    ids, m = _matrix(centroids)
    keys = [c for c in points.columns if keep_features or c != "features"]
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema.fields if f.name in keys)
    schema = (key_schema + ", " if key_schema else "") + "cluster INT, distance DOUBLE"

    nearest, features = _nearest_fn(m, norm), _features_fn(m.shape[1])

    def run(batches):
        for pdf in batches:
            best, dist = nearest(features(pdf))
            out = pdf[keys].copy()
            out["cluster"] = ids[best]
            out["distance"] = dist
            yield out

    return points.mapInPandas(run, schema)


def assign_runs(points: DataFrame, runs: dict[str, tuple[Sequence[tuple[int, Sequence[float]]], int]]) -> DataFrame:
    """``<keys>, run, cluster, distance``: each point's nearest centroid under every named run
    (name -> (centroids, norm)), all runs in one pass over the points."""
    names = sorted(runs)
    kernels = []
    for name in names:
        centroids, norm = runs[name]
        ids, m = _matrix(centroids)
        kernels.append((name, ids, _nearest_fn(m, norm)))
    dims = len(next(iter(runs.values()))[0][0][1])
    keys = [c for c in points.columns if c != "features"]
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema.fields if f.name in keys)
    schema = (key_schema + ", " if key_schema else "") + "run STRING, cluster INT, distance DOUBLE"
    features = _features_fn(dims)

    def run(batches):
        for pdf in batches:
            x = features(pdf)
            for name, ids, nearest in kernels:
                best, dist = nearest(x) if len(x) else (np.zeros(0, dtype=int), np.zeros(0))
                out = pdf[keys].copy()
                out["run"] = name
                out["cluster"] = ids[best] if len(x) else np.zeros(0, dtype=np.int32)
                out["distance"] = dist
                yield out

    return points.mapInPandas(run, schema)


def _round(points: DataFrame, runs: dict[str, tuple[list[tuple[int, list[float]]], int]], dims: int):
    """One pass over the points for several independent runs at once.

    ``runs`` maps a run name to its current centroids and norm. Returns, per run, the cost under
    those centroids and the mean of every non-empty cluster. Each task folds all its Arrow
    batches into partial cells per run and cluster (count, cost and coordinate sums, one
    ``(run, cluster, dim, value)`` row each) before Spark's grouped sum merges them, so the
    shuffle grows with the number of tasks, not points, and a cluster holding most points costs
    no more than any other.
    """
    names = sorted(runs)
    kernels = []
    for name in names:
        centroids, norm = runs[name]
        ids, m = _matrix(centroids)
        kernels.append((ids, _nearest_fn(m, norm)))
    features = _features_fn(dims)

    def partials(batches):
        import numpy as np
        import pandas as pd

        # One table per run: column 0 holds the count, 1 the cost, 2.. the coordinate sums.
        tables = [np.zeros((len(ids), dims + 2)) for ids, _ in kernels]
        for pdf in batches:
            x = features(pdf)
            if len(x) == 0:
                continue
            for (ids, nearest), table in zip(kernels, tables):
                best, dist = nearest(x)
                onehot = np.zeros((len(x), len(ids)))
                onehot[np.arange(len(x)), best] = 1.0
                table[:, 0] += onehot.sum(axis=0)
                table[:, 1] += onehot.T @ dist
                table[:, 2:] += onehot.T @ x
        cols = np.arange(-2, dims)
        for r, ((ids, _), table) in enumerate(zip(kernels, tables)):
            used = np.flatnonzero(table[:, 0] > 0)
            yield pd.DataFrame({
                "run": np.full(len(used) * len(cols), r, dtype=np.int32),
                "cluster": np.repeat(ids[used], len(cols)), "dim": np.tile(cols, len(used)).astype(np.int32),
                "value": table[used].ravel(),
            })

    parts = points.select("features").mapInPandas(partials, "run INT, cluster INT, dim INT, value DOUBLE")
    merged = parts.groupBy("run", "cluster", "dim").agg(F.sum("value").alias("value"))
    cells = {}
    for row in merged.collect():  # runs x k x (d + 2) cells
        cells.setdefault(names[row["run"]], {})[(int(row["cluster"]), int(row["dim"]))] = row["value"]
    out = {}
    for name in names:
        c = cells.get(name, {})
        clusters = sorted({k for k, _ in c})
        cost = float(sum(c[(k, -1)] for k in clusters))
        out[name] = (cost, [(k, [c[(k, i)] / c[(k, -2)] for i in range(dims)]) for k in clusters])
    return out


@dataclass
class KMeansResult:
    centroids: list[tuple[int, list[float]]]
    costs: list[float]
    norm: int


def kmeans_runs(points: DataFrame, runs: dict[str, tuple[Sequence[tuple[int, Sequence[float]]], int]],
                iterations: int = 20) -> dict[str, KMeansResult]:
    """Several independent Lloyd runs (name -> (seeds, norm)) sharing one pass over the points
    per round. Each run makes exactly ``iterations`` updates; ``costs[i]`` is the cost after
    update i (``costs[0]`` the cost of the seeds), ``iterations + 1`` values in all."""
    state = {name: sorted((int(c), [float(x) for x in v]) for c, v in seeds) for name, (seeds, _) in runs.items()}
    norms = {name: norm for name, (_, norm) in runs.items()}
    dims = len(next(iter(state.values()))[0][1])
    costs = {name: [] for name in runs}
    for it in range(iterations + 1):
        step = _round(points, {name: (state[name], norms[name]) for name in runs}, dims)
        for name, (cost, moved) in step.items():
            costs[name].append(cost)
            if it < iterations:
                state[name] = moved
    return {name: KMeansResult(state[name], costs[name], norms[name]) for name in runs}


def kmeans(points: DataFrame, seeds: Sequence[tuple[int, Sequence[float]]], norm: int = 2, iterations: int = 20) -> KMeansResult:
    """One Lloyd run of exactly ``iterations`` updates; see :func:`kmeans_runs`."""
    return kmeans_runs(points, {"run": (seeds, norm)}, iterations)["run"]


def clustering_cost(points: DataFrame, centroids: Sequence[tuple[int, Sequence[float]]], norm: int = 2) -> DataFrame:
    """One row, ``cost``: the sum over points of the distance to the nearest centroid."""
    return assign_clusters(points.select("features"), centroids, norm).agg(F.sum("distance").alias("cost"))


def update_centroids(assigned: DataFrame, dims: int) -> DataFrame:
    """``cluster, centroid``: the coordinate-wise mean of the points of every non-empty cluster.

    ``assigned`` holds ``features`` and ``cluster`` (see ``assign_clusters(..., keep_features=True)``).
    """
    means = assigned.groupBy("cluster").agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dims)])
    return means.select("cluster", F.array(*[F.col(f"m{i}") for i in range(dims)]).alias("centroid"))


def collect_seeds(seeds: DataFrame) -> list[tuple[int, list[float]]]:
    """Seed rows ``position, features`` to the driver; seeds are a handful of centroids."""
    return sorted((int(r["position"]), list(r["features"])) for r in seeds.select("position", "features").collect())


def spread_seeds(points: DataFrame, key: str, k: int, runs: int) -> list[list[tuple[int, list[float]]]]:
    """For each of ``runs`` runs, up to ``k`` points with different coordinates as ``(id, features)``.

    Seeds are drawn one after another with a chance that grows with the squared distance to the
    nearest seed so far (k-means++). Each draw is one pass: every point gets a random arrival time at
    a rate of that distance, from a hash of its id, and the first to arrive is the seed, so each batch
    sends one candidate a run. A run has fewer seeds if there are fewer different points.
    """
    dims = len((points.select("features").first() or [[]])[0])
    features, chosen = _features_fn(dims), [[] for _ in range(runs)]
    of_key = points.schema[key].dataType.simpleString()
    for draw in range(k):
        kernels = [_nearest_fn(np.array([v for _, v in seeds]), 2) if seeds else None for seeds in chosen]

        def first_to_arrive(batches):
            import numpy as np
            import pandas as pd

            for pdf in batches:
                x, hashed = features(pdf), pdf["hashed"].to_numpy().astype(np.uint64)
                for run, nearest in enumerate(kernels):
                    rate = nearest(x)[1] if nearest else np.ones(len(x))
                    uniform = ((hashed * np.uint64(2 * run + 1) >> np.uint64(11)) + 0.5) / 2.0**53
                    time = np.where(rate > 0, -np.log(uniform) / np.where(rate > 0, rate, 1), np.inf)
                    if np.isfinite(time).any():
                        at = time.argmin()
                        yield pd.DataFrame({"run": [run], "time": [time[at]], "id": [pdf[key].iloc[at]], "features": [x[at]]})

        hashed = points.select(key, "features", F.xxhash64(F.lit(draw), key).alias("hashed"))
        arrived = hashed.mapInPandas(first_to_arrive, f"run INT, time DOUBLE, id {of_key}, features ARRAY<DOUBLE>")
        for row in arrived.groupBy("run").agg(F.min_by(F.struct("id", "features"), F.struct("time", "id")).alias("s")).collect():
            chosen[row["run"]].append((row["s"]["id"], row["s"]["features"]))
    return chosen


def centroid_table(spark, result: KMeansResult, points: DataFrame) -> DataFrame:
    """``cluster, centroid, size``: final centroids with the number of points nearest to each."""
    sizes = assign_clusters(points.select("features"), result.centroids, result.norm).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n")
    )
    cents = spark.createDataFrame(result.centroids, "cluster INT, centroid ARRAY<DOUBLE>")
    joined = cents.join(sizes, "cluster", "left")
    return joined.select("cluster", "centroid", F.coalesce("n", F.lit(0)).cast("bigint").alias("size"))


def project_2d(points: DataFrame, keep_features: bool = False) -> DataFrame:
    """``<keys>, x, y``: coordinates on the first two principal axes of the points, centred on their
    mean. The d x d covariance and its eigenvectors are computed by Spark ML and are model-sized;
    an axis's sign is arbitrary."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    from skein.functions.vectors import dot

    keys = [c for c in points.columns if keep_features or c != "features"]
    vectors = points.select(array_to_vector("features").alias("v"))
    pc = PCA(k=2, inputCol="v", outputCol="pc").fit(vectors).pc.toArray()
    mean = vectors.select(vector_to_array(Summarizer.mean(F.col("v"))).alias("m")).first()["m"]
    axes = [[float(pc[i, j]) for i in range(pc.shape[0])] for j in range(2)]
    offsets = [sum(m * a for m, a in zip(mean, axis)) for axis in axes]
    feats = F.col("features")
    return points.select(
        *keys,
        (dot(feats, F.array(*[F.lit(a) for a in axes[0]])) - F.lit(offsets[0])).alias("x"),
        (dot(feats, F.array(*[F.lit(a) for a in axes[1]])) - F.lit(offsets[1])).alias("y"),
    )
