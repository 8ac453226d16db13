import datetime as dt

import pytest

from skein.operators import reports as R
from tests.conftest import rows

KW = ["a", "b"]


def staged(spark):
    # Staged rows: a re-appended copy of one row, two feeds for one time, and an untracked word.
    data = [
        ("f1", "a", 2, "2026-03-02 10:01:00"), ("f1", "a", 2, "2026-03-02 10:01:00"),
        ("f1", "a", 1, "2026-03-02 10:02:00"), ("f2", "b", 3, "2026-03-02 10:02:00"),
        ("f1", "z", 9, "2026-03-02 10:03:00"),
    ]
    return spark.createDataFrame(data, "feed STRING, word STRING, count BIGINT, time STRING")


T1, T2 = dt.datetime(2026, 3, 2, 10, 1), dt.datetime(2026, 3, 2, 10, 2)


def test_load_removes_copies_and_types_time(spark):
    loaded = R.load_staged_counts(staged(spark))
    assert loaded.count() == 4
    assert loaded.schema["time"].dataType.simpleString() == "timestamp"


def test_pivot_and_reports(spark):
    wide = R.pivot_counts(R.load_staged_counts(staged(spark)), KW)
    assert rows(wide) == [(T1, 2, 0), (T2, 1, 3)]
    assert rows(R.period_totals(wide, KW)) == [(T1, 2), (T2, 4)]
    assert rows(R.keyword_totals(wide, KW)) == [("a", 3), ("b", 3)]
    assert rows(R.series_peaks(wide, KW)) == [("a", 2), ("b", 3), ("total", 4)]
    shares = {(r["time"], r["word"]): r["share"] for r in R.keyword_shares_by_period(wide, KW).collect()}
    assert shares[(T2, "a")] == pytest.approx(0.25) and shares[(T2, "b")] == pytest.approx(0.75)
    assert rows(R.keyword_shares(wide, KW)) == [("a", 3, 0.5), ("b", 3, 0.5)]
    assert len(rows(R.period_breakdown(wide, KW))) == 4


def test_totals_and_shares_of_an_empty_report(spark):
    wide = R.pivot_counts(R.load_staged_counts(staged(spark).where("word = 'z'")), KW)
    assert rows(R.keyword_totals(wide, KW)) == [("a", 0), ("b", 0)]
    assert rows(R.keyword_shares(wide, KW)) == [("a", 0, None), ("b", 0, None)]
    assert rows(R.series_peaks(wide, KW)) == [("a", 0), ("b", 0), ("total", 0)]


def test_dashboard_records_are_compact_json_in_key_order(spark):
    wide = R.pivot_counts(R.load_staged_counts(staged(spark)), ["b", "a"])
    recs = {r["minute_label"]: r["record"] for r in R.dashboard_records(wide, ["b", "a"]).collect()}
    assert recs["10:02"] == '{"Time":"10:02","count":{"a":1,"b":3}}'


def test_times_are_read_as_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        wide = R.pivot_counts(R.load_staged_counts(staged(spark)), KW)
        labels = sorted(r["minute_label"] for r in R.dashboard_records(wide, KW).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert labels == ["10:01", "10:02"]
