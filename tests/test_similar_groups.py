"""Groups are compared block by block: the same result for any block size, and only the best leave a comparison."""

import math

import pandas as pd

from skein.operators.text import _most_alike, similar_groups
from tests.conftest import rows

SCORES = [(f"g{i:02d}", f"w{i * j % 11}", 1.0 + (i + j) % 3) for i in range(12) for j in (1, 2, 3)]


def _expected(k):
    vectors = {}
    for g, w, s in SCORES:
        vectors.setdefault(g, {})[w] = s
    norm = {g: math.sqrt(sum(s * s for s in v.values())) for g, v in vectors.items()}
    for g, v in sorted(vectors.items()):
        others = [(o, len(v.keys() & u.keys()), sum(v[w] * u[w] for w in v.keys() & u.keys()) / norm[g] / norm[o])
                  for o, u in vectors.items() if o != g and v.keys() & u.keys()]
        for rank, (o, shared, s) in enumerate(sorted(others, key=lambda x: (-round(x[2], 6), x[0]))[:k], 1):
            yield g, rank, o, shared, round(s, 9)


def test_blocks_of_any_size_find_the_same_groups(spark):
    scores = spark.createDataFrame(sorted({(g, w): (g, w, s) for g, w, s in SCORES}.values()), "doc string, word string, score double")
    SCORES[:] = [tuple(r) for r in scores.collect()]
    for block in (2, 5, 1000):
        assert [(*r[:4], round(r[4], 9)) for r in rows(similar_groups(scores, "doc", 4, block))] == list(_expected(4))


def test_a_comparison_hands_on_the_best_only():
    names = [f"g{i}" for i in range(9)]
    tile = pd.DataFrame({"name": names, "words": [[1, 2]] * 9, "scores": [[1.0, 2.0]] * 9, "own": 0, "other": 0})
    best = _most_alike(tile, 2)
    assert len(best) == 18 and set(best[best["name"] == "g5"]["other"]) == {"g0", "g1"}
