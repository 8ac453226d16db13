"""Jobs that are interrupted, resumed or given unusual input keep whole results."""

import os

import pytest
from pyspark.sql import functions as F

from skein.operators.messages import decode
from skein.operators.metrics import roc_curve
from skein.operators.ordering import dense_index
from skein.plans import corpus, feed_streams
from tests.conftest import rows
from tests.test_streaming import _message, _write_batches


def test_deleting_staged_files_loses_no_window(spark, tmp_path):
    first, second = [_message(1, 10), _message(2, 70)], [_message(3, 80), _message(4, 300)]
    src, out, whole = (str(tmp_path / n) for n in ("feed", "job", "whole"))
    _write_batches(src, [first])
    feed_streams.message_stream_job(spark, "", out_dir=out, source=src, delete_staged=True)
    _write_batches(src, [first, second])
    os.utime(os.path.join(src, "part-000.parquet"), (1_700_000_000, 1_700_000_000))
    resumed = rows(feed_streams.message_stream_job(spark, "", out_dir=out, source=src, delete_staged=True))
    assert resumed == rows(feed_streams.message_stream_job(spark, "", out_dir=whole, source=src))
    assert [(r[0], r[1]) for r in resumed] == [("ai", 1), ("ai", 1), ("ai", 2)]
    again = feed_streams.message_stream_job(spark, "", out_dir=out, source=src, delete_staged=True)
    assert rows(again) == resumed


def test_feed_without_hashtags_has_no_totals(spark, tmp_path):
    src = str(tmp_path / "feed")
    _write_batches(src, [[_message(1, 10, text="no tags")]])
    assert feed_streams.running_hashtag_counts(spark, "", out_dir=str(tmp_path / "out"), source=src).count() == 0


def test_positions_and_curves_at_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    df = spark.range(20_000).select((F.col("id") * 3).alias("id"))
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        wrong = dense_index(df).where("idx * 3 != id").count()
        scored = df.select((F.col("id") / 60_000).alias("probability"), (F.col("id") % 2).cast("double").alias("label"))
        top = roc_curve(scored).agg(F.count("*"), F.max("tpr"), F.max("fpr")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert wrong == 0 and tuple(top) == (20_001, 1.0, 1.0)


@pytest.mark.parametrize("payload, valid", [
    ('{"text":"x"}', True), ('{"text":"x"} trailing', False), ('{"text":"x"}{"text":"y"}', False),
    ('{"text":"x"},{"text":"y"}', False), ('{"text":"x"', False), ("", False), (None, False),
])
def test_payload_is_exactly_one_value(spark, payload, valid):
    df = spark.createDataFrame([(payload,)], "payload string")
    assert (decode(df).first()["reason"] is None) is valid


def test_byte_order_mark_survives_the_word_count(spark, tmp_path):
    spark.createDataFrame([("﻿The end",)], "text string").write.parquet(str(tmp_path / "corpus_lines.parquet"))
    counts = corpus.word_count_export(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(counts) == [("end", 1), ("﻿The", 1)]
