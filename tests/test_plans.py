"""Physical-plan properties: no Python evaluation where built-ins suffice, no cartesian products,
and scans that read only the needed columns."""

import pytest
from skein.operators import messages as MSG
from skein.operators.text import clean_word_count, top_counts, word_count
from skein.plans import keyword_reports
from skein.session import table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _assert_clean(plan):
    for node in FORBIDDEN:
        assert node not in plan, node


def test_text_counts_stay_in_the_jvm(spark, small_dir):
    lines = table(spark, small_dir, "corpus_lines", ["text"])
    for df in (word_count(lines), top_counts(clean_word_count(lines))):
        plan = _plan(df)
        _assert_clean(plan)
        assert "ReadSchema: struct<text:string>" in plan


@pytest.mark.parametrize("job", [keyword_reports.keyword_pivot, keyword_reports.series_peaks,
                                 keyword_reports.dashboard_records
                                 ])
def test_report_and_feed_jobs_stay_in_the_jvm(spark, small_dir, job):
    _assert_clean(_plan(job(spark, small_dir)))


def test_author_filter_reaches_the_scan(spark, small_dir):
    from skein.plans import friends

    plan = _plan(friends.recommendations_for_authors(spark, small_dir))
    assert "PushedFilters: [IsNotNull(author_id)]" in plan
    assert "ReadSchema: struct<author_id:bigint>" in plan


def test_message_cleaning_parses_each_payload_once(spark, small_dir):
    clean, _ = MSG.clean_messages(table(spark, small_dir, "messages"))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
