"""The picks per group: words of a book, hashtags of a user's friends."""

import math
from skein.operators.text import distinctive_words


def test_distinctive_words_are_rare_elsewhere(spark):
    lines = [("a", "Whale whale ship"), ("a", "the WHALE sea"), ("b", "ship garden"), ("c", "sea ship"), ("d", "")]
    found = distinctive_words(spark.createDataFrame(lines, "doc STRING, text STRING"), "doc", k=2).collect()
    rows = {(r["doc"], r["rank"]): (r["word"], r["count"], r["groups"], round(r["score"], 9)) for r in found}
    ln = lambda x: round(math.log(x), 9)
    assert rows == {
        ("a", 1): ("whale", 3, 1, round(3 * math.log(4), 9)), ("a", 2): ("sea", 1, 2, ln(2)),
        ("b", 1): ("garden", 1, 1, ln(4)), ("b", 2): ("ship", 1, 3, ln(4 / 3)),
        ("c", 1): ("sea", 1, 2, ln(2)), ("c", 2): ("ship", 1, 3, ln(4 / 3)),
    }


def test_a_single_group_has_no_distinctive_words(spark):
    assert distinctive_words(spark.createDataFrame([("a", "whale")], "doc STRING, text STRING"), "doc").count() == 0
