"""Word statistics of the book corpus (``corpus_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.functions.stopwords import NLTK_ENGLISH_STOP_WORDS
from skein.operators.text import (
    clean_word_count, distinct_estimate, distinctive_words, similar_groups, top_counts, word_count, word_scores, words,
)
from skein.session import cut_lineage, run_dir, table
from skein.sources.writers import write_counts_text


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "corpus_lines", ["text"])


def word_count_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count whitespace tokens of every corpus line (case and punctuation kept) and write them
    as ``word<TAB>count`` text files below ``text``; returns the same counts from the table beside them,
    because readers of text drop a byte-order mark at the start of a file."""
    out = out_dir or run_dir(spark, "word_count_export")
    word_count(_lines(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/table")
    counts = spark.read.parquet(f"{out}/table")
    write_counts_text(counts, f"{out}/text")
    return counts


def top_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent raw whitespace tokens: ``rank, word, count``."""
    return top_counts(word_count(_lines(spark, data_dir)), k)


def clean_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased Unicode words without English stop words: ``word, count``."""
    return clean_word_count(_lines(spark, data_dir))


def top_clean_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent non-stop words: ``rank, word, count``."""
    return top_counts(clean_word_count(_lines(spark, data_dir)), k)


def distinct_word_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct lower-cased words (stop words kept)."""
    return distinct_estimate(words(_lines(spark, data_dir)), "word")


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words of every book that are frequent in it and rare in the others."""
    lines = table(spark, data_dir, "corpus_lines", ["doc", "text"])
    return distinctive_words(lines, "doc", k).withColumnRenamed("groups", "books")


def similar_books(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k other books whose distinctive words are most like those of each book."""
    scores = cut_lineage(word_scores(table(spark, data_dir, "corpus_lines", ["doc", "text"]), "doc"))
    return similar_groups(scores, "doc", k)


STOP_WORDS_SQL_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in NLTK_ENGLISH_STOP_WORDS)

# Whitespace-token counts of the corpus, as DuckDB SQL.
CORPUS_WORD_COUNTS_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM corpus_lines)
GROUP BY word
"""

# The five most frequent whitespace tokens, as DuckDB SQL.
CORPUS_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({CORPUS_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 5
"""

# Lower-cased word counts without stop words, as DuckDB SQL.
CORPUS_CLEAN_WORD_COUNTS_SQL = rf"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT lower(unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]+'))) AS word FROM corpus_lines)
WHERE word NOT IN ({STOP_WORDS_SQL_LIST})
GROUP BY word
"""

# The five most frequent non-stop words, as DuckDB SQL.
CORPUS_TOP_CLEAN_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({CORPUS_CLEAN_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 5
"""

# Words that some books have and others lack, with their score in each book.
_SCORED_WORDS_CTES = rf"""
counts AS (
  SELECT doc, word, count(*)::BIGINT AS count
  FROM (SELECT doc, lower(unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]+'))) AS word FROM corpus_lines)
  WHERE word NOT IN ({STOP_WORDS_SQL_LIST}) GROUP BY doc, word),
spread AS (SELECT word, count(*)::BIGINT AS books FROM counts GROUP BY word),
scored AS (SELECT *, count * ln((SELECT count(DISTINCT doc) FROM corpus_lines) / books) AS score
           FROM counts JOIN spread USING (word) WHERE books < (SELECT count(DISTINCT doc) FROM corpus_lines))
"""

# The ten most distinctive words of every book, as DuckDB SQL.
BOOK_KEYWORDS_SQL = f"""
WITH {_SCORED_WORDS_CTES}
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
       word, count, books, score
FROM scored QUALIFY rank <= 10
"""

# The five books most like each book, as DuckDB SQL.
SIMILAR_BOOKS_SQL = f"""
WITH {_SCORED_WORDS_CTES},
norms AS (SELECT doc, sqrt(sum(score * score)) AS norm FROM scored GROUP BY doc),
pairs AS (SELECT a.doc, b.doc AS similar_doc, count(*)::BIGINT AS shared, sum(a.score * b.score) AS product
          FROM scored a JOIN scored b ON a.word = b.word AND a.doc <> b.doc GROUP BY 1, 2),
alike AS (SELECT p.doc, similar_doc, shared, product / (x.norm * y.norm) AS similarity
          FROM pairs p JOIN norms x ON x.doc = p.doc JOIN norms y ON y.doc = similar_doc)
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY round(similarity, 6) DESC, similar_doc) AS INTEGER) AS rank,
       similar_doc, shared, similarity
FROM alike QUALIFY rank <= 5
"""
