import hashlib
import random
import re

import pytest

from skein.llm import archive, decontaminate, licenses


def _notices(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licenses.find_notices(docs).collect()}


def test_phrases_count_word_for_word_and_notices_with_slips(spark, odd):
    found = _notices(
        spark, "It is CC-BY, so CC\n by. accby not", "x General Public License; all rights reserved", "Relaesed under the MIT Licence",
        "licensed under the GNU Genral Public License", "rights all reserved",
    )
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (9, 2, 2, 5, "cc-by")
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels, found[1].score) == (2, 1, 4, "gpl,reserved", 1.0)
    assert (found[2].n_base, found[2].first_word, found[2].labels) == (0, None, "mit") and 0.8 < found[2].score < 1
    assert (found[2].spans[0].start, found[2].spans[0].end, found[2].spans[0].edits) == (0, 5, 3)
    assert (found[3].base_labels, found[3].labels) == ("", "gpl")
    assert (found[4].n_base, found[4].labels, found[4].score) == (0, "", 0.0)
    rows = licenses.find_notices(odd).collect()
    assert len(rows) == odd.count() and all(r.n_words == 0 for r in rows if r.doc_id in (1, 2, 5))
    assert licenses.find_notices(odd.limit(0)).count() == 0


def _page(html):
    return html.encode() if html else b""


def test_archive_gives_back_every_page(spark, tmp_path):
    long, short = "é" * 60, "s" * 99
    pages = [(3, "u3", long), (1, "u1", long), (2, None, short), (4, "u4", short), (5, "u5", None), (None, "u", long), (6, "u6", long), (7, "u7", "z" * 200)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    rows = archive.read_archive(spark, str(tmp_path / "a")).collect()
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, bytes(r.payload)) for r in rows}
    kinds = {1: ("response", None), 3: ("revisit", 1), 6: ("revisit", 1)}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        body = _page(html)
        kind = kinds.get(page_id, ("response", None))
        assert got[page_id] == (*kind, hashlib.sha256(body).hexdigest(), len(body), body)
    record = next(bytes(r.record) for r in rows if r.page_id == 7)
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\n" + b"z" * 200 + b"\r\n\r\n")
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    needed = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Target-URI"}
    for r in rows:
        version, *lines = bytes(r.record).split(b"\r\n\r\n")[0].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and needed <= fields.keys() and all(fields.values())
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (r.record_type == "revisit")
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert archive.read_archive(spark, str(tmp_path / "b")).count() == 0


def test_damaged_payload_is_an_error(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([(1, "u", "x" * 300)], "page_id long, url string, html string"), str(tmp_path / "a"))
    stored = spark.read.parquet(str(tmp_path / "a/payloads")).collect()
    (tmp_path / "c").mkdir()
    spark.createDataFrame([(stored[0].digest, b"y")], "digest string, payload binary").write.parquet(str(tmp_path / "c/payloads"))
    spark.read.parquet(str(tmp_path / "a/records")).write.parquet(str(tmp_path / "c/records"))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, str(tmp_path / "c")).collect()


# Made-up question for the tests.
QUESTION = "On Monday Alice walks 12 km to the market and Bob walks 7 km home. Then Alice buys 12 apples for 3 dollars each."


def test_leaks_are_found_with_other_values_if_they_are_consistent(spark, odd):
    random.seed(1)
    noise = " ".join(random.choice("the of market home and walks to each for".split()) + str(i) * (i % 3 == 0) for i in range(200))
    again = QUESTION.replace("Alice", "Carol").replace("Bob", "Dan").replace("12", "15").replace("7", "9")
    mixed = "On Monday Carol walks 15 km to the market and Carol walks 15 km home. Then Dan buys 4 apples for 3 dollars each."
    docs = [(1, f"{noise} {QUESTION} {noise}"), (2, f"{noise} {again}"), (3, noise), (4, mixed), (5, QUESTION.upper()[:30])]
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (10, "what is the tallest mountain")], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {1: [7], 2: [7], 3: [], 4: [], 5: []}
    blocks = decontaminate.find_leaks(docs, items, block_chars=40)
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in blocks.collect()} == found
    clash = decontaminate.find_leaks(odd.withColumnRenamed("score", "leaks"), items.limit(0))
    assert clash.where("size(leaks) = 0").count() == odd.count()


def _found(item, *texts):
    return [bool(leaks) for leaks in decontaminate.Index([(1, item)]).leaks(list(texts))]


def test_items_of_marks_numbers_or_few_words_are_found_word_for_word():
    """Made-up items without eight plain words in a row."""
    items = ["What is 12 + 7 - 5 = ?", "Name the river - the longest one - of France - or Spain - by length", "Quelle est la capitale de la France ?"]
    items += ["12 7 Alice 5 Bob 9 1 Carol 44 Dan 3 8 Eve 6 2 10", "Define entropy.", "Why?", "+ = ?"]
    for item in items:
        assert _found(item, f"so {item} and on", f"1) {item}", item, "other text of 3 words") == [True, True, True, False]
    assert _found(items[0], "What is 13 + 7 - 5 = ?") == [False]


def test_a_copy_is_found_whatever_stands_before_it():
    item = "What did Alice buy for Bob at the market in Rome?"
    again = item.replace("Alice", "Carol").replace("Bob", "Mark")
    texts = [f"{before} {text}" for before in ("Heading", "1)", "he asked", "End.") for text in (item, item.lower(), again, "w" + again[1:])]
    assert all(_found(item, *texts))
    assert _found(item, again.replace("What", "Why"), again.replace("Mark", "Carol")) == [False, False]
    assert _found("Minutes after the start he left the old house", "at 5 Minutes after the start he left the old house") == [True]


def test_numbers_may_coincide_by_chance():
    item = "Alice has 3 apples and 5 pears and walks 12 km with 12 plums to Bob"
    assert _found(item, item.replace("3", "4").replace("5", "4"), item.replace("12 km", "15 miles").replace("12 plums", "9 plums")) == [True, True]
