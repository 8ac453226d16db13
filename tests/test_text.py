from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.functions.text import is_hashtag, line_tokens, whitespace_tokens, word_tokens
from skein.functions.stopwords import NLTK_ENGLISH_STOP_WORDS
from skein.operators.text import clean_word_count, distinct_estimate, top_counts, word_count, words
from tests.conftest import rows

LINES = ["The cat, the hat.", "the  cat\tsat", "", "Café café don't"]


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([(t,) for t in lines], "text STRING")


def test_whitespace_word_count_keeps_case_and_punctuation(spark):
    got = dict(rows(word_count(lines_df(spark))))
    assert got == {"the": 2, "The": 1, "cat,": 1, "hat.": 1, "cat": 1, "sat": 1, "Café": 1, "café": 1, "don't": 1}


def test_clean_word_count_lowercases_and_drops_stop_words(spark):
    got = dict(rows(clean_word_count(lines_df(spark))))
    assert got == {"café": 2, "cat": 2, "hat": 1, "sat": 1}


def test_stop_word_list_is_the_179_word_list():
    assert len(NLTK_ENGLISH_STOP_WORDS) == 179 == len(set(NLTK_ENGLISH_STOP_WORDS))
    for fragment in ("s", "t", "d", "ll", "m", "o", "re", "ve", "y"):
        assert fragment in NLTK_ENGLISH_STOP_WORDS


def test_line_tokens_split_on_space_only_and_drop_empty(spark):
    df = spark.createDataFrame([("the  cat\tsat",), ("a\r\nb",)], "text STRING")
    got = [r[0] for r in df.select(line_tokens("text")).collect()]
    assert got == [["the", "cat\tsat"], ["a", "b"]]


def test_hashtag_rule(spark):
    df = spark.createDataFrame([("#AI #ai #a #ai, ### x#ai",)], "text STRING")
    toks = df.select(F.explode(line_tokens("text")).alias("t")).select(F.lower("t").alias("t"))
    got = sorted(r[0] for r in toks.where(is_hashtag("t")).collect())
    assert got == ["###", "#ai", "#ai", "#ai,"]


def test_top_counts_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word STRING, count BIGINT")
    got = [tuple(r) for r in top_counts(counts, 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_top_counts_with_fewer_rows_than_k(spark):
    counts = spark.createDataFrame([("x", 1)], "word STRING, count BIGINT")
    assert [tuple(r) for r in top_counts(counts, 5).collect()] == [(1, "x", 1)]


# Text drawn from whitespace of every kind, letters, digits, punctuation, marks and emoji.
_TEXT = st.text(
    alphabet=st.sampled_from(list(" \t\n\x0b\x0c\r\x1c\x1f\x85\xa0 　 abcXYZ09_'-.,!éİßΣς́🙂#@")),
    max_size=40,
)


@settings(max_examples=40, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=6))
def test_whitespace_tokens_equal_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    got = {r["i"]: list(r["t"]) for r in df.select("i", whitespace_tokens("text").alias("t")).collect()}
    assert got == {i: t.split() for i, t in enumerate(texts)}


@settings(max_examples=40, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=6))
def test_word_tokens_equal_unicode_word_runs(spark, texts):
    import regex

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    got = {r["i"]: list(r["t"]) for r in df.select("i", word_tokens("text").alias("t")).collect()}
    want = {i: [w.lower() for w in regex.findall(r"[\p{L}\p{N}_]+", t)] for i, t in enumerate(texts)}
    assert got == want


def test_distinct_estimate_within_five_percent(spark):
    df = spark.createDataFrame([(f"w{i % 5000} W{i % 5000}",) for i in range(20000)], "text STRING")
    est = distinct_estimate(words(df)).first()["distinct_words"]
    assert abs(est - 5000) / 5000 < 0.05


def test_every_python_whitespace_character_separates_tokens(spark):
    # Characters Python's str.split() treats as whitespace, taken from the interpreter itself.
    ws = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    text = "a" + "a".join(ws) + "a"
    df = spark.createDataFrame([(text,)], "text STRING")
    assert df.select(whitespace_tokens("text")).first()[0] == ["a"] * (len(ws) + 1)
