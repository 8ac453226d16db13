"""Jobs that start from text files: numbered lines over any splits, clustering, and the feed's JSON lines."""

import json
import os

import pytest

from skein.plans.clustering import cluster_files
from skein.plans.feed_lines import import_feed_lines
from skein.plans.keyword_reports import keyword_series
from skein.sources.readers import read_numbered_lines
from skein.sources.writers import create_stored_view_if_absent
from skein.streaming.sinks import write_batch
from tests.conftest import rows


@pytest.fixture
def small_splits(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_line_numbers_over_many_splits_and_files(spark, tmp_path, small_splits):
    texts = [f"line {i} " + "x" * (i % 90) for i in range(200)] + ["", "", "last"]
    for i, part in enumerate((texts[:70], texts[70:71], texts[71:])):
        (tmp_path / f"part-{i}").write_text("\n".join(part) + "\n")
    lines = read_numbered_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 1
    assert rows(lines) == sorted(enumerate(texts))


def test_clusters_from_files_keep_line_numbers(spark, tmp_path, small_splits):
    # Two clear groups of made-up points around 0 and 9; every fifth line is broken.
    points = ["?" if i % 5 == 4 else " ".join([str(9 * (i % 2) + i / 1000)] * 58) for i in range(60)]
    (tmp_path / "points").write_text("\n".join(points) + "\n")
    low, high = " ".join(["1"] * 58), " ".join(["8"] * 58)
    (tmp_path / "a").write_text(f"{low}\n{high}\n")
    (tmp_path / "b").write_text(f"{high}\nbroken\n{low}\n")
    seeds = {name: str(tmp_path / name) for name in "ab"}
    found = cluster_files(spark, str(tmp_path / "points"), seeds, str(tmp_path / "out"))
    assert rows(found) == [(i, i % 2, 2 - 2 * (i % 2)) for i in range(60) if i % 5 != 4]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_points"))
    assert rows(rejected, "number", "reason") == [(i, "wrong_field_count") for i in range(4, 60, 5)]


def test_feed_lines_survive_a_restart(spark, tmp_path):
    record = {"id": 1, "lang": "en", "text": "made up", "user": {"id": 7, "handle": "x"}, "source": 3}
    good, other = json.dumps(record), json.dumps(record | {"lang": None, "user": "no object"})
    bad = ['{"id": 1.5, "text": "x"}', '{"id": 1}', "[1]", "", good + "]", good[:-3]]
    src, out = tmp_path / "feed", str(tmp_path / "out")
    src.mkdir()
    (src / "1.txt").write_text("\n".join([good, good, *bad]) + "\n")
    first = ((1, 7, "x", "en", None, "made up"), (1, None, None, None, None, "made up"))
    assert rows(import_feed_lines(spark, str(src), out)) == [(*first[0], 2)]
    (src / "2.txt").write_text(f"{other}\n{good}\n")
    again = {tuple(r)[:-1]: r["lines"] for r in import_feed_lines(spark, str(src), out).collect()}
    assert again == {first[0]: 3, first[1]: 1}
    reasons = rows(spark.read.parquet(f"{out}/rejected"), "line", "reason")
    assert sorted(line for line, _ in reasons) == sorted(bad)
    assert dict(reasons)["[1]"] == "not_an_object" and dict(reasons)[bad[0]] == "id_not_an_integer"


def test_feed_lines_land_one_by_one(spark, tmp_path):
    """Lines are counted once, after landing, and counts that earlier versions landed still add up."""
    src, out = tmp_path / "feed", str(tmp_path / "out")
    src.mkdir()
    (src / "1.txt").write_text('{"id": 1, "text": "made up"}\n' * 3 + '{"id": null, "text": "kept"}\n')
    earlier = spark.sql("SELECT 1L id, 2L user_id, 'h' handle, 'en' lang, 's' source, 'made up' text, 5L lines")
    write_batch(earlier.union(earlier.selectExpr("id", "NULL", "NULL", "NULL", "NULL", "text", "lines")), f"{out}/landed", 7)
    assert {r["user_id"]: r["lines"] for r in import_feed_lines(spark, str(src), out).collect()} == {2: 5, None: 8}
    assert rows(spark.read.parquet(f"{out}/rejected"), "line", "reason") == [('{"id": null, "text": "kept"}', "id_not_an_integer")]
    folder = f"{out}/landed/batch_id=0"
    assert rows(spark.read.parquet(f"{folder}/valid=true"), "text", "lines") == [("made up", 1)] * 3
    assert rows(spark.read.parquet(f"{folder}/valid=false"), "line") == [('{"id": null, "text": "kept"}',)]


def test_stored_view_is_made_once(spark, small_dir, tmp_path):
    name, path = f"series_{os.getpid()}", str(tmp_path / "series")
    assert create_stored_view_if_absent(spark, name, lambda: keyword_series(spark, small_dir), path)
    assert not create_stored_view_if_absent(spark, name, lambda: pytest.fail("made twice"), path)
    assert rows(spark.newSession().table(name)) == rows(keyword_series(spark, small_dir))
    spark.sql(f"DROP VIEW {name}")
