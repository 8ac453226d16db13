"""Tokenizers and token predicates as Spark column expressions (JVM-side, no Python UDFs).

Three tokenizers are kept apart on purpose:

* ``whitespace_tokens`` - maximal runs of non-whitespace, where whitespace is every character
  Python's ``str.split()`` splits on (tab to carriage return, U+001C-U+001F, U+0085 and all Unicode
  separators). Case and punctuation stay.
* ``word_tokens`` - maximal runs of Unicode letters, Unicode numbers and underscore, lower-cased
  after matching, so ``don't`` gives ``don`` and ``t``.
* ``line_tokens`` - pieces between single spaces, carriage returns and line feeds; tabs stay inside
  tokens and empty pieces are dropped. This is how the message stream cuts text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.stopwords import NLTK_ENGLISH_STOP_WORDS

# Characters that separate whitespace tokens (the set Python's str.split() uses).
WHITESPACE_TOKEN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
# A word: a run of Unicode letters, Unicode number characters and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Separators of the stream tokenizer: single space, carriage return, line feed.
LINE_TOKEN_SPLIT = "[ \r\n]"

# Words the keyword reports and stream counts track.
REPORT_KEYWORDS = ("data", "ai", "good", "movie", "spark")
# Terms of the feed's filter; "#" stands for any hashtag.
TRACKED_TERMS = ("#", "bigdata", "spark", "ai", "movie")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of whitespace-separated tokens; no empty tokens."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def word_runs(text: Column | str) -> Column:
    """Array of word runs with their original case."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def word_tokens(text: Column | str) -> Column:
    """Array of word runs, each lower-cased after matching."""
    return F.transform(word_runs(text), F.lower)


def line_tokens(text: Column | str) -> Column:
    """Array of the non-empty pieces between spaces, carriage returns and line feeds."""
    return F.filter(F.split(_col(text), LINE_TOKEN_SPLIT), lambda t: t != F.lit(""))


def is_stop_word(word: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    words = list(NLTK_ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    return _col(word).isin(words)


def remove_stop_words(tokens: Column, stop_words: Iterable[str] | None = None) -> Column:
    """The token array without stop words; repeats of other tokens are kept (unlike array_except)."""
    words = list(NLTK_ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    return F.filter(tokens, lambda t: ~t.isin(words))


def is_hashtag(token: Column | str, min_length: int = 3) -> Column:
    """A token that starts with ``#`` and has at least ``min_length`` characters."""
    t = _col(token)
    return t.startswith("#") & (F.char_length(t) >= min_length)


def mentions_tracked_term(tokens: Column, terms: Iterable[str] = TRACKED_TERMS) -> Column:
    """True when a lower-cased token equals a plain term, or is a hashtag and ``#`` is a term."""
    terms = list(terms)
    plain = [t for t in terms if t != "#"]
    lowered = F.transform(tokens, F.lower)
    hit = F.arrays_overlap(lowered, F.array(*[F.lit(t) for t in plain])) if plain else F.lit(False)
    if "#" in terms:
        hit = hit | F.exists(lowered, lambda t: t.startswith("#") & (F.char_length(t) > 1))
    return F.coalesce(hit, F.lit(False))
