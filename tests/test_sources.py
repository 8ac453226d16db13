import os

import pytest
from pyspark.sql import functions as F

from skein.sources import readers as RD
from skein.sources import writers as WR
from skein.streaming.sinks import run_stream
from skein.streaming.sources import read_line_stream
from tests.conftest import rows


def test_lines_and_counts_text_round_trip(spark, tmp_path):
    src = tmp_path / "lines.txt"
    src.write_text("a b\n\nc\tb\n", encoding="utf-8")
    lines = RD.read_lines(spark, str(src))
    assert rows(lines) == [("",), ("a b",), ("c\tb",)]
    counts = spark.createDataFrame([("don't", 3), ("Café", 1), ("#ai,", 2)], "word STRING, count BIGINT")
    out = str(tmp_path / "counts")
    WR.write_counts_text(counts, out)
    assert rows(WR.read_counts_text(spark, out)) == rows(counts)


def test_vectors_keep_line_positions_and_drop_bad_lines(spark, tmp_path):
    src = tmp_path / "seeds.txt"
    src.write_text("0 1 2\n3  4\t5 \n6 ? 8\n9 10 11\n", encoding="utf-8")
    got = rows(RD.read_vectors(spark, str(src), dims=3))
    assert got == [(0, [0.0, 1.0, 2.0]), (1, [3.0, 4.0, 5.0]), (3, [9.0, 10.0, 11.0])]


def test_csv_round_trip_with_positional_names(spark, tmp_path):
    df = spark.createDataFrame([(1, " x", 2.5), (2, " ?", None)], "a INT, b STRING, c DOUBLE")
    out = str(tmp_path / "csv")
    df.write.option("header", False).option("ignoreLeadingWhiteSpace", False).csv(out)
    back = RD.read_csv(spark, out, ["a", "b", "c"], schema="a INT, b STRING, c DOUBLE")
    assert rows(back) == rows(df)
    WR.write_csv(df, str(tmp_path / "with_header"))
    back = spark.read.option("header", True).schema("a INT, b STRING, c DOUBLE").csv(str(tmp_path / "with_header"))
    assert rows(back) == rows(df)


def test_adjacency_lines_with_and_without_tab(spark, tmp_path):
    src = tmp_path / "adj.txt"
    src.write_text("1\t2,3\n2\t\n3\n", encoding="utf-8")
    assert rows(RD.read_adjacency(spark, str(src))) == [(1, "2,3"), (2, ""), (3, "")]


def test_json_writes_skip_empty_input(spark, tmp_path):
    out = str(tmp_path / "json")
    df = spark.createDataFrame([("ai", 2)], "word STRING, count BIGINT")
    assert WR.write_json(df, out, "overwrite")
    assert not WR.write_json(df.where("count > 5"), out, "overwrite")
    assert rows(spark.read.json(out).select("word", "count")) == [("ai", 2)]


def test_create_if_absent_keeps_the_first_table(spark, tmp_path):
    out = str(tmp_path / "table")
    first = spark.createDataFrame([(1,)], "x INT")
    assert WR.create_if_absent(first, out)
    assert not WR.create_if_absent(spark.createDataFrame([(2,)], "x INT"), out)
    assert rows(spark.read.parquet(out)) == [(1,)]


def test_load_json_table_replaces_contents(spark, tmp_path):
    staged, target = str(tmp_path / "staged"), str(tmp_path / "target")
    spark.createDataFrame([("#ai", 1)], "hashtag STRING, count BIGINT").write.json(staged)
    WR.write_version(spark.createDataFrame([("#old", 9)], "hashtag STRING, count BIGINT"), target)
    loaded = WR.load_json_table(spark, staged, target, "hashtag STRING, count BIGINT")
    assert rows(loaded) == [("#ai", 1)]
    assert os.path.isdir(staged)


def test_an_interrupted_load_leaves_the_old_table_readable(spark, tmp_path):
    target = str(tmp_path / "table")
    assert WR.current_version(spark, target) is None
    old = WR.write_version(spark.range(3), target)
    reader = spark.read.parquet(WR.current_version(spark, target))
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id"))
    with pytest.raises(Exception, match="lost"):
        WR.write_version(broken, target)
    assert len(os.listdir(target)) == 2 and WR.current_version(spark, target) == old
    new = WR.write_version(reader.where("id > 0"), target)  # made from the version that it replaces
    assert WR.current_version(spark, target) == new
    assert rows(spark.read.parquet(new)) == [(1,), (2,)] and rows(reader) == [(0,), (1,), (2,)]


def test_line_stream_reads_new_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("x y\nz\n", encoding="utf-8")
    stream = read_line_stream(spark, str(src)).select(F.length("text").alias("n"))
    out = str(tmp_path / "out")
    run_stream(stream.writeStream.format("parquet").option("path", out), str(tmp_path / "ckpt"))
    assert rows(spark.read.parquet(out)) == [(1,), (3,)]
