import datetime as dt
import json
import os
import threading
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skein.operators import messages as MSG
from skein.plans import feed_streams
from skein.session import table
from skein.sources.writers import current_version
from skein.streaming import feed as S
from tests.conftest import rows

SCHEMA = pa.schema([
    ("msg_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("created_at", pa.timestamp("us", tz="UTC")),
    ("author_id", pa.int64()), ("payload", pa.string()),
])


def _write_batches(folder, batches):
    """Write each batch as its own Parquet file, oldest file first."""
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(batch, schema=SCHEMA), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _message(msg_id, created, text="ai", received=None):
    # A made-up feed message for the test.
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    at = base + dt.timedelta(seconds=created)
    return {
        "msg_id": msg_id, "received_at": received or at, "created_at": at, "author_id": 1,
        "payload": json.dumps({"id": msg_id, "lang": "en", "text": text}),
    }


H5 = [[_message(1, 10), _message(2, 59)], [_message(3, 60), _message(4, 300)], [_message(5, 360)],
      [_message(6, 30, received=dt.datetime(2026, 3, 2, 0, 8, tzinfo=dt.timezone.utc)), _message(7, 420)]]


def _minute(m):
    return dt.datetime(2026, 3, 2, 0, m)


def test_windowed_counts_complete_and_append(spark, tmp_path):
    src = str(tmp_path / "feed")
    _write_batches(src, H5)
    full = feed_streams.windowed_keyword_counts(spark, "", out_dir=str(tmp_path / "full"), source=src,
                                                max_files_per_trigger=1)
    assert rows(full, "time", "count") == [(_minute(1), 3), (_minute(2), 1), (_minute(6), 1), (_minute(7), 1), (_minute(8), 1)]
    closed = feed_streams.windowed_keyword_counts_append(spark, "", out_dir=str(tmp_path / "append"), source=src,
                                                         max_files_per_trigger=1, delay="0 seconds")
    got = rows(closed, "time", "count")
    assert (_minute(1), 2) in got and (_minute(8), 1) not in got


def _split_by_arrival(spark, small_dir, parts):
    pdf = table(spark, small_dir, "messages").toPandas().sort_values("received_at", kind="stable")
    recs = pdf.to_dict("records")
    for r in recs:
        for k in ("received_at", "created_at"):
            r[k] = None if r[k] is None or str(r[k]) == "NaT" else r[k].to_pydatetime().replace(tzinfo=dt.timezone.utc)
        r["author_id"] = None if r["author_id"] != r["author_id"] else int(r["author_id"])
    size = (len(recs) + parts - 1) // parts
    return [recs[i:i + size] for i in range(0, len(recs), size)]


def test_ingest_survives_restart_and_equals_batch(spark, small_dir, tmp_path):
    batches = _split_by_arrival(spark, small_dir, 4)
    src, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_batches(src, batches[:2])
    feed_streams.message_ingest(spark, "", out_dir=out, source=src, max_files_per_trigger=1)
    _write_batches(src, batches)  # the first two files are rewritten unchanged; two new files arrive
    for i in range(2):
        os.utime(os.path.join(src, f"part-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    streamed = feed_streams.message_ingest(spark, "", out_dir=out, source=src, max_files_per_trigger=1)
    clean, _ = MSG.clean_messages(table(spark, small_dir, "messages"))
    assert rows(streamed) == rows(clean)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == quarantine.select("msg_id", "received_at").distinct().count() > 0


def test_running_hashtags_restart_counts_nothing_twice(spark, small_dir, tmp_path):
    batches = _split_by_arrival(spark, small_dir, 3)
    src, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_batches(src, batches[:1])
    feed_streams.running_hashtag_counts(spark, "", out_dir=out, source=src)
    _write_batches(src, batches)
    for i in range(1):
        os.utime(os.path.join(src, f"part-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    resumed = feed_streams.running_hashtag_counts(spark, "", out_dir=out, source=src)
    once = feed_streams.running_hashtag_counts(spark, small_dir)
    assert rows(resumed) == rows(once)
    ordered = [(r["count"], r["hashtag"]) for r in resumed.collect()]
    assert ordered == sorted(ordered, key=lambda t: (-t[0], t[1]))


def test_sliding_counts_sum_one_minute_counts(spark, small_dir):
    minute = {(r["word"], r["time"]): r["count"] for r in feed_streams.windowed_keyword_counts(spark, small_dir).collect()}
    sliding = feed_streams.sliding_keyword_counts(spark, small_dir).collect()
    for r in sliding[:200]:
        want = sum(minute.get((r["word"], r["time"] - dt.timedelta(minutes=k)), 0) for k in range(10))
        assert r["count"] == want


@pytest.mark.parametrize("delete", [False, True])
def test_stream_job_loads_tables_and_deletes_staging_only_on_request(spark, small_dir, tmp_path, delete):
    out = str(tmp_path / "job")
    result = feed_streams.message_stream_job(spark, small_dir, out_dir=out, delete_staged=delete)
    assert result.count() > 0
    assert os.path.isdir(os.path.join(out, "tables", "hashtag_totals"))
    assert os.path.isdir(os.path.join(out, "staged")) is (not delete)


def test_stream_job_resumes_without_double_counting(spark, small_dir, tmp_path):
    batches = _split_by_arrival(spark, small_dir, 3)
    src, out = str(tmp_path / "feed"), str(tmp_path / "job")
    _write_batches(src, batches[:1])
    feed_streams.message_stream_job(spark, "", out_dir=out, source=src)
    _write_batches(src, batches)
    os.utime(os.path.join(src, "part-000.parquet"), (1_700_000_000, 1_700_000_000))
    resumed = feed_streams.message_stream_job(spark, "", out_dir=out, source=src)
    once = feed_streams.message_stream_job(spark, small_dir)
    assert rows(resumed) == rows(once)
    hashtags = spark.read.parquet(current_version(spark, os.path.join(out, "tables", "hashtag_totals")))
    assert hashtags.count() == hashtags.select("hashtag").distinct().count() > 0


def test_payload_with_text_behind_a_closing_bracket_is_set_apart(spark):
    payloads = ['{"text":"spark","lang":"en"}] junk', '{"text":"a [list] of }] marks"}', '{"text":"x","n":[{"a":[1]}]}', '{"text":"x"}}', '{"text":"x"}]', '{"text":"x"},1] junk', ""]
    decoded = MSG.decode(spark.createDataFrame([(p,) for p in payloads], "payload string"))
    assert [r["reason"] for r in decoded.collect()] == ["invalid_json", None, None, "invalid_json", "invalid_json", "invalid_json", "invalid_json"]


@pytest.mark.parametrize("order", [[3, 2, 1, 0], [2, 0, 3, 1]])
def test_files_in_any_order_give_the_batch_result(spark, tmp_path, order):
    at = lambda seconds: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    # Copies of message 1 disagree; the earliest one, without a tracked word, is the one that counts.
    files = [[_message(1, 10, "#old plain", at(20))], [_message(1, 10, "#new ai", at(700)), _message(2, 70, "ai")],
             [_message(1, 10, "#newer ai ai", at(1300)), _message(3, 5, "#old movie", at(900))], [_message(1, 10, "#new ai", at(700))]]
    src, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for i in range(len(order)):  # one file arrives at a time
        _write_batches(src, [files[f] for f in order[: i + 1]])
        feed_streams.land_feed(spark, "", out, src, 1)
    batch, _ = MSG.clean_messages(spark.read.schema(spark.read.parquet(src).schema).parquet(src))
    assert rows(feed_streams.S.landed_messages(spark, f"{out}/landing")) == rows(batch)
    tags = feed_streams.running_hashtag_counts(spark, "", out, src, 1)
    assert rows(tags) == [("#old", 2)]
    counts = feed_streams.windowed_keyword_counts(spark, "", out, src, 1)
    assert rows(counts) == [("ai", 1, _minute(2)), ("movie", 1, _minute(1))]
    runs = {r["run_start"].minute: r for r in feed_streams.timed_feed_runs(spark, "", out, src).collect()}
    assert [(runs[m]["rows_read"], runs[m]["clean"], runs[m]["repeated"]) for m in (0, 10, 20)] == [(2, 2, 0), (3, 1, 2), (1, 0, 1)]


def test_counting_jobs_share_one_landed_feed(spark, tmp_path):
    src = str(tmp_path / "feed")
    _write_batches(src, H5)
    jobs = [feed_streams.running_hashtag_counts, feed_streams.windowed_keyword_counts, feed_streams.sliding_keyword_counts,
            feed_streams.windowed_hashtag_counts, feed_streams.windowed_keyword_counts_append, feed_streams.message_stream_job]
    for job in jobs:
        job(spark, "", source=src)
    landing = feed_streams.land_feed(spark, "", source=src)
    assert len([f for f in os.listdir(f"{landing}/clean") if f.startswith("batch_id=")]) == 1


def test_window_state_stays_small_and_late_rows_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_streams.S, "PERIOD", "2 seconds")
    monkeypatch.setattr(feed_streams.S, "KEPT", "1 second")
    src, out = str(tmp_path / "feed"), str(tmp_path / "out")
    late = _message(100, 30, received=dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc))
    _write_batches(src, [[_message(i, 60 * i)] for i in range(12)] + [[late]])
    landing = feed_streams.land_feed(spark, "", out, src, 1)
    counts = feed_streams.S.keyword_windows(feed_streams.S.landed_stream(spark, landing, 1))
    query = feed_streams.run_stream(feed_streams.update_log_sink(counts, f"{out}/log"), f"{out}/ckpt")
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) < 8
    merged = {r["time"]: r["count"] for r in feed_streams.S.merged_windows(spark.read.parquet(f"{out}/log"), "word").collect()}
    assert len(merged) == 12 and merged[_minute(1)] == 2


def test_timed_run_ends_although_input_never_pauses(spark, tmp_path):
    src, out, stop = str(tmp_path / "feed"), str(tmp_path / "out"), threading.Event()
    _write_batches(src, [[_message(0, 0)]])

    def feed():
        for i in range(1, 10_000):
            if stop.wait(0.1):
                return
            pq.write_table(pa.Table.from_pylist([_message(i, i)], schema=SCHEMA), f"{src}/.next")
            os.rename(f"{src}/.next", f"{src}/part-{i:05d}.parquet")

    writer = threading.Thread(target=feed)
    writer.start()
    try:
        began = time.monotonic()
        feed_streams.land_feed(spark, "", out, src, None, 3)
        assert time.monotonic() - began < 40 and writer.is_alive()
    finally:
        stop.set()
        writer.join()
    first = feed_streams.S.landed_messages(spark, f"{out}/landing").count()
    feed_streams.land_feed(spark, "", out, src)
    landed = feed_streams.S.landed_messages(spark, f"{out}/landing")
    assert 0 < first <= landed.count() == spark.read.parquet(src).count() == landed.select("msg_id").distinct().count()


def test_landing_keeps_no_batch_in_memory(spark, small_dir, tmp_path, monkeypatch):
    """One task would read its whole part of the batch back, many times the size of its files."""
    def refuse(self, *level):
        raise AssertionError("the batch was cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    out = feed_streams.land_feed(spark, small_dir, str(tmp_path))
    assert S.landed_messages(spark, out).count() > 0
