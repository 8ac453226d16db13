"""Keyword report jobs over the staged per-minute counts (``keyword_minutes``)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skein.functions.text import REPORT_KEYWORDS
from skein.operators import reports as R
from skein.operators.relational import align_series
from skein.plans.feed import ARRIVAL_KEYWORD_COUNTS_SQL, arrival_keyword_counts
from skein.plans.feed_streams import WINDOWED_KEYWORD_COUNTS_SQL, windowed_keyword_counts
from skein.session import run_dir, table
from skein.sources.writers import create_if_absent, create_stored_view_if_absent, write_json, write_table

KEYWORDS = list(REPORT_KEYWORDS)


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load_staged_counts(table(spark, data_dir, "keyword_minutes", ["feed", "word", "count", "time"]))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pivot_counts(_loaded(spark, data_dir), KEYWORDS)


def staged_counts_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the loaded-counts table with the staged rows: copies once, time typed as UTC.

    The staged input belongs to the caller and is never deleted here.
    """
    out = out_dir or run_dir(spark, "staged_counts_load")
    write_table(_loaded(spark, data_dir), f"{out}/keyword_counts")
    return spark.read.parquet(f"{out}/keyword_counts")


def keyword_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked keyword's count per time, summed over stream runs; no zero rows."""
    return R.keyword_series(_loaded(spark, data_dir), KEYWORDS)


def keyword_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the keyword counts by event time, by arrival and as staged differ: ``word, time, by_event, by_arrival, staged``.

    Each series is a stored view of its own for this folder of tables, made only if it does not exist; drop the view to
    have it counted anew."""
    series = {"by_event": windowed_keyword_counts, "by_arrival": arrival_keyword_counts, "staged": keyword_series}
    out, folder = run_dir(spark, "keyword_count_reconciliation"), hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    frames = []
    for name, job in series.items():
        view = f"keyword_counts_{name}_{folder}"
        create_stored_view_if_absent(spark, view, lambda job=job: job(spark, data_dir).select("word", "time", "count"), f"{out}/{name}")
        frames.append(spark.table(view).withColumnRenamed("count", name))
    return align_series(frames, ["word", "time"])


def keyword_pivot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the staged counts, then create the wide report table unless it already exists."""
    out = out_dir or run_dir(spark, "keyword_pivot")
    write_table(_loaded(spark, data_dir), f"{out}/keyword_counts")
    loaded = spark.read.parquet(f"{out}/keyword_counts")
    create_if_absent(R.pivot_counts(loaded, KEYWORDS), f"{out}/keyword_wide")
    return spark.read.parquet(f"{out}/keyword_wide")


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count of the five keywords in every report period."""
    return R.period_totals(_wide(spark, data_dir), KEYWORDS)


def keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count of each keyword over all report periods (0 when it never occurs)."""
    return R.keyword_totals(_wide(spark, data_dir), KEYWORDS)


def period_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide report rows back to one row per period and keyword, zeros included."""
    return R.period_breakdown(_wide(spark, data_dir), KEYWORDS)


def series_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest per-period value of the keyword total and of each keyword."""
    return R.series_peaks(_wide(spark, data_dir), KEYWORDS)


def keyword_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's share of all keyword occurrences over the whole report."""
    return R.keyword_shares(_wide(spark, data_dir), KEYWORDS)


def keyword_shares_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's share of its period's keyword total."""
    return R.keyword_shares_by_period(_wide(spark, data_dir), KEYWORDS)


def first_periods(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The n earliest periods of the wide report, as the dashboard shows them."""
    return R.first_periods(_wide(spark, data_dir), n)


def dashboard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard record per period: hour-minute label, keyword count map and JSON text."""
    return R.dashboard_records(_wide(spark, data_dir), KEYWORDS)


def dashboard_report_job(spark: SparkSession, data_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """Whole report job: replace the loaded counts, create the wide table when absent, then write
    the dashboard records and period totals of the n earliest periods and return each keyword's
    total and share over those periods."""
    out = out_dir or run_dir(spark, "dashboard_report_job")
    write_table(_loaded(spark, data_dir), f"{out}/keyword_counts")
    create_if_absent(R.pivot_counts(spark.read.parquet(f"{out}/keyword_counts"), KEYWORDS), f"{out}/keyword_wide")
    first = R.first_periods(spark.read.parquet(f"{out}/keyword_wide"), n)
    write_table(first, f"{out}/first_periods")
    shown = spark.read.parquet(f"{out}/first_periods")
    write_json(R.dashboard_records(shown, KEYWORDS).select("record"), f"{out}/dashboard_records", "overwrite")
    write_json(R.period_totals(shown, KEYWORDS), f"{out}/period_totals", "overwrite")
    write_table(R.keyword_shares(shown, KEYWORDS), f"{out}/keyword_shares")
    return spark.read.parquet(f"{out}/keyword_shares")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

STAGED_COUNTS_LOAD_SQL = """
SELECT feed, word, max(count)::BIGINT AS count, CAST(strptime(time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time
FROM keyword_minutes GROUP BY feed, word, time
"""

KEYWORD_SERIES_SQL = f"""
SELECT word, time, sum(count)::BIGINT AS count FROM ({STAGED_COUNTS_LOAD_SQL})
WHERE word IN ('data', 'ai', 'good', 'movie', 'spark') GROUP BY word, time
"""

KEYWORD_COUNT_RECONCILIATION_SQL = f"""
SELECT word, time, max(by_event) AS by_event, max(by_arrival) AS by_arrival, max(staged) AS staged FROM (
  SELECT word, time, count AS by_event, 0 AS by_arrival, 0 AS staged FROM ({WINDOWED_KEYWORD_COUNTS_SQL})
  UNION ALL SELECT word, time, 0, count, 0 FROM ({ARRIVAL_KEYWORD_COUNTS_SQL})
  UNION ALL SELECT word, time, 0, 0, count FROM ({KEYWORD_SERIES_SQL})) GROUP BY word, time
"""

KEYWORD_PIVOT_SQL = f"""
SELECT time,
  coalesce(sum(count) FILTER (WHERE word = 'data'), 0)::BIGINT AS data,
  coalesce(sum(count) FILTER (WHERE word = 'ai'), 0)::BIGINT AS ai,
  coalesce(sum(count) FILTER (WHERE word = 'good'), 0)::BIGINT AS good,
  coalesce(sum(count) FILTER (WHERE word = 'movie'), 0)::BIGINT AS movie,
  coalesce(sum(count) FILTER (WHERE word = 'spark'), 0)::BIGINT AS spark
FROM ({KEYWORD_SERIES_SQL}) GROUP BY time
"""

PERIOD_TOTALS_SQL = f"SELECT time, (data + ai + good + movie + spark)::BIGINT AS total FROM ({KEYWORD_PIVOT_SQL})"


def _totals_sql(wide_sql: str) -> str:
    return f"""
SELECT w.word, coalesce(t.total, 0)::BIGINT AS total
FROM (VALUES ('data'), ('ai'), ('good'), ('movie'), ('spark')) w(word)
LEFT JOIN (SELECT word, sum(count) AS total FROM (UNPIVOT ({wide_sql}) ON data, ai, good, movie, spark
           INTO NAME word VALUE count) GROUP BY word) t USING (word)"""


KEYWORD_TOTALS_SQL = _totals_sql(KEYWORD_PIVOT_SQL)

PERIOD_BREAKDOWN_SQL = f"""
SELECT time, word, count::BIGINT AS count FROM (UNPIVOT ({KEYWORD_PIVOT_SQL}) ON data, ai, good, movie, spark
INTO NAME word VALUE count)"""

SERIES_PEAKS_SQL = f"""
SELECT 'total' AS series, coalesce(max(total), 0)::BIGINT AS peak FROM ({PERIOD_TOTALS_SQL})
UNION ALL
SELECT w.word, coalesce(p.peak, 0)::BIGINT FROM (VALUES ('data'), ('ai'), ('good'), ('movie'), ('spark')) w(word)
LEFT JOIN (SELECT word, max(count) AS peak FROM ({PERIOD_BREAKDOWN_SQL}) GROUP BY word) p USING (word)"""


def _shares_sql(totals_sql: str) -> str:
    return f"""SELECT word, total, CASE WHEN sum(total) OVER () = 0 THEN NULL
       ELSE total::DOUBLE / sum(total) OVER () END AS share FROM ({totals_sql})"""


KEYWORD_SHARES_SQL = _shares_sql(KEYWORD_TOTALS_SQL)

KEYWORD_SHARES_BY_PERIOD_SQL = f"""
SELECT time, word, CASE WHEN sum(count) OVER (PARTITION BY time) = 0 THEN NULL
       ELSE count::DOUBLE / sum(count) OVER (PARTITION BY time) END AS share
FROM ({PERIOD_BREAKDOWN_SQL})"""

FIRST_PERIODS_SQL = f"SELECT * FROM ({KEYWORD_PIVOT_SQL}) ORDER BY time LIMIT 8"

DASHBOARD_RECORDS_SQL = f"""
SELECT time, strftime(time, '%H:%M') AS minute_label,
  MAP {{'ai': ai, 'data': data, 'good': good, 'movie': movie, 'spark': spark}} AS count,
  '{{"Time":"' || strftime(time, '%H:%M') || '","count":{{"ai":' || ai || ',"data":' || data || ',"good":' || good ||
  ',"movie":' || movie || ',"spark":' || spark || '}}}}' AS record
FROM ({KEYWORD_PIVOT_SQL})"""

DASHBOARD_REPORT_JOB_SQL = _shares_sql(_totals_sql(FIRST_PERIODS_SQL))
