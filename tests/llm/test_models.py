import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from skein.llm import mixing
from skein.session import checkpoint_root


def _sentence(rng, words):
    return " ".join(rng.choice(words) + rng.choice(["", "", ","]) for _ in range(rng.randint(5, 60))) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up good text in two languages, and junk."""
    rng = random.Random(4)
    words = {"en": ["the", "of", "river", "stone", "walks", "under"], "de": ["der", "und", "fluss", "stein", "geht", "unter"]}
    good = [(i, _sentence(rng, words[l]), l) for i, l in enumerate(["en", "de"] * 150)]
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in _sentence(rng, words["en"]).split()), "en") for i in range(20)]
    junk += [(2000 + i, "river " * 50, "en") for i in range(5)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)] + [(i, 1, 0) for i in range(1, 200, 2)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_token_scores_equal_their_definition(spark, corpus, odd):
    docs, _ = corpus
    rows = docs.select("doc_id", "text").collect() + [(3000, None)]
    tokens = lambda text: (text or "").encode().lower().split() + [b""]
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens(text))
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held(i), len(tokens(text)), total)
        assert got[i].n_known == sum(counts[t] > 0 for t in tokens(text)) and got[i].score < 0
    # Eight bits a byte would be no model at all; text of six words needs far less.
    assert np.mean([r.bits_per_byte for r in got.values() if r.held_out and r.n_tokens > 5]) < 2.5
    assert mixing.score_texts(odd).count() == odd.count()
    assert mixing.score_texts(odd.limit(0)).count() == 0


def test_scores_leave_no_copy_of_the_texts_and_no_setting(spark):
    key, root = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", Path(checkpoint_root(spark).removeprefix("file:")) / "skein-rounds"
    before, setting = set(root.glob("text-scores-*")), spark.conf.get(key)
    scores = mixing.score_texts(spark.createDataFrame([(i, f"word {i % 3}") for i in range(20)], "doc_id long, text string"))
    (run,) = set(root.glob("text-scores-*")) - before
    assert all("text" not in spark.read.parquet(str(t)).columns for t in run.glob("round-*"))
    assert spark.conf.get(key) == setting and scores.count() == 20


def test_each_different_token_of_a_batch_is_hashed_once():
    """Tokens are cut at ASCII white space alone and only A-Z is lowered; each text, a null one too, has one end."""
    odd = "".join(map(chr, [*range(0x250), 0x2003, 0x2028, 0x3000, 0x1F600]))
    texts = ["a B  a", None, "", " \t", "\nÉé\x0bb\x0c", "b\u00a0b", odd, " ".join(odd), "a " * 500]
    plain = [[*mixing._tokens(t), b""] for t in texts]
    different = {w for t in plain for w in t}
    for kind in (pa.string(), pa.large_string()):
        keys, at, n = mixing._keys(pa.array(texts, kind))
        assert n.tolist() == [len(t) for t in plain] and len(keys) == len(different)
        assert keys[at].view(np.uint64).tolist() == [xxhash.xxh64_intdigest(w) for t in plain for w in t]


def test_bits_are_a_probability():
    """After any context the probabilities of all symbols sum to one, whatever has been learnt."""
    rng = np.random.default_rng(1)
    code = mixing.Code(rng.integers(1, 100, 50).tolist())
    symbols, contexts = rng.integers(0, 50, 3000), rng.integers(0, 20, (3, 3000)).astype(np.uint32)
    mixer = mixing.Mixer(code)
    mixer.count(symbols, contexts, np.ones(3000))
    mixer.bits(symbols, contexts, np.ones(3000, bool))
    for context in (3, 999):
        bits = mixer.bits(np.arange(50), np.full((3, 50), context, np.uint32), np.zeros(50, bool))
        assert (2**-bits).sum() == pytest.approx(1)


def test_code_is_as_short_as_can_be():
    code = mixing.Code([8, 4, 2, 1, 1])
    assert code.size.tolist() == [1, 2, 3, 4, 4]
    assert mixing.Code([1, 1]).size.tolist() == [1, 1]


@pytest.mark.parametrize("shard_tokens", [400_000, 700])
def test_model_beats_single_tokens_whatever_the_shards_and_partitions(spark, monkeypatch, shard_tokens):
    """Texts in which every word announces the next; a third of them is one word over and over."""
    monkeypatch.setattr(mixing, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(2)
    chain = {i: [f"{rng.randrange(90)}" for _ in range(3)] for i in range(90)}
    rows = []
    for i in range(300):
        words = ["5"]
        while len(words) < 60:
            words.append("5" if i % 3 == 0 else rng.choice(chain[int(words[-1])]))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, other = ({r.doc_id: r for r in mixing.score_texts(d).collect()} for d in (docs.coalesce(1), docs.repartition(5)))
    if shard_tokens > 1000:
        assert all(one[i].score == pytest.approx(other[i].score) for i in one)
    held_out = [r for r in one.values() if r.held_out]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_bits_of_a_text_come_in_one_row_however_many_shards_it_meets(spark):
    """What the shards return grows with the texts alone; the sum does not depend on how texts are batched."""
    rows = [(i, i % 5 == 1, " ".join(f"{i * j % 37}" for j in range(1, 40 + i))) for i in range(60)]
    docs = spark.createDataFrame(rows, "row long, held_out boolean, text string")
    keys = [xxhash.xxh64_intdigest(w) for w in [b"", *(b"%d" % i for i in range(37))]]
    words = mixing.Vocabulary({int(np.uint64(k).astype(np.int64)): 60 for k in keys}, {}, 60 * 38)
    got = [mixing._model_bits(d, spark.sparkContext.broadcast(words), 20).collect() for d in (docs.coalesce(1), docs.repartition(4))]
    assert all(sorted(r["row"] for r in bits) == list(range(60)) for bits in got)
    one, other = ({r["row"]: r["bits"] for r in bits} for bits in got)
    assert all(one[i] == pytest.approx(other[i]) and one[i] > 0 for i in one)


def test_no_context_fills_a_shard():
    words = mixing.Vocabulary({1: 900, 2: 50, 3: 50}, {}, 1000)
    symbols, starts = words.find(np.full(40_000, 1)), np.zeros(40_000, np.int64)
    shard, *_ = mixing._events(symbols, starts, np.arange(40_000) >> 7, words, 20)
    assert np.bincount(shard).max() < 10_000


def test_whole_corpus_job(spark, small_dir):
    """Every stage keeps some of what it gets, and the last one's sequences are powers of two."""
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0 and packed.where("length != shiftleft(1, bucket) OR offset != 0").count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"


def test_stages_take_odd_rows(spark, odd, small_dir):
    odd = odd.withColumnRenamed("score", "source")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, small_dir)
        assert kept.columns == odd.columns and kept.count() > 0
        assert stage(spark, odd.limit(0), small_dir).count() == 0


def test_columns_of_any_name_pass_through_all_stages(spark, small_dir):
    names = ["mean", "spread", "of", "missed", "row", "open", "done", "check", "leaks", "keep", "others", "n_bytes", "a.b"]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", *[f"{n}{i}" for n in names]) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert {tuple(r)[3:] for r in kept.collect()} <= {r[3:] for r in rows} and kept.count() > 0


def test_one_of_several_equal_rows_keeps_its_text(spark, small_dir):
    """Long rows that repeat with the same id, without one, or both lose their copies and no text."""
    text = {k: " ".join(f"{k}{i}" for i in range(100)) for k in "abc"}
    rows = [(1, text["a"]), (1, text["a"]), (None, text["b"]), (None, text["b"]), (None, text["c"]), (7, text["c"]), (5, text["c"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.own_text(spark, corpus_pipeline.one_of_each(spark, docs, small_dir), small_dir).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, text["a"]), (None, text["b"]), (5, text["c"])} and len(kept) == 3
