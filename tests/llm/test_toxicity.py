"""Toxicity by a learnt lexicon. All texts, insults included, are made up for the tests."""

import zlib

import pandas as pd
import pytest

from skein.llm import toxicity as T


@pytest.fixture(scope="module")
def lexicon(spark):
    toxic = [(f"the {w} reads page {i}", True) for i in range(12) for w in ("grobian", "snotling")]
    clean = [(f"the reader reads page {i} of tale {i % 7}", False) for i in range(60)]
    clean += [(f"a grobian moth sat on leaf {i}", False) for i in range(5)]
    return T.learn(spark.createDataFrame(toxic + clean, "text string, toxic boolean"))


def test_folding():
    assert T.fold("Уоu  1D10T!").split() == ["you", "idiot"]  # the first letters are Cyrillic
    assert T.fold("M0R0N$$$ $tupid ｆｏｏｌ").split() == ["moron", "stupid", "fool"]
    assert T.fold("") == ""


def test_lexicon_finds_disguised_words_but_not_harmless_phrases(lexicon):
    found = T.toxic_weight(lexicon.automaton(), "You GR0BIAN, you ѕnotling!")
    assert found[1:] == (2, 4) and found[0] > 0
    assert "grobian moth" in lexicon.harmless
    assert T.toxic_weight(lexicon.automaton(), "a grobian moth")[:2] == (0, 0)
    assert T.toxic_weight(lexicon.automaton(), "a grobian moth bit the grobian")[1] == 1
    assert "the" not in lexicon.weights and "reads" not in lexicon.weights


def test_one_insult_weighs_less_in_a_long_text(lexicon):
    automaton = lexicon.automaton()
    short, long = (T.toxic_weight(automaton, "grobian " + "word " * n)[0] for n in (5, 500_000))
    assert short > long > 0


def test_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    rows = T.score_toxicity(odd, labels).collect()
    assert len(rows) == odd.count() and all(0 <= r["score"] < T.TOXIC_SCORE for r in rows)
    assert T.score_toxicity(odd.limit(0), labels).count() == T.score_toxicity(odd, labels.limit(0)).where("predicted = 1").count() == 0


def test_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = T.score_toxicity(docs.join(labels.select("doc_id"), "doc_id"), labels).toPandas()
    truth = pd.read_parquet(f"{folder}/labels.parquet").set_index("doc_id")["toxic"]
    held_out = scored[scored["held_out"]]
    assert {zlib.crc32(str(i).encode()) % 4 for i in held_out["doc_id"]} == {2}
    toxic = held_out["doc_id"].map(truth) == 1
    assert held_out["predicted"][toxic].mean() > 0.9 and held_out["predicted"][~toxic].mean() < 0.01
