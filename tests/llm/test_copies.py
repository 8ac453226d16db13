import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from skein.llm import repeats, simhash, vectors


def _components(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat  sat\ton THE mat é"
    words = "the cat sat on the mat é".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("shard_size", [20_000, 5])
def test_links_connect_what_brute_force_connects(spark, shard_size):
    rng = random.Random(5)
    fps = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        x = rng.choice(fps)
        for _ in range(rng.randint(1, 4)):
            x ^= 1 << rng.randrange(64)
        fps.append(x)
    fps = sorted(set(fps))
    want = _components(len(fps), lambda i, j: (fps[i] ^ fps[j]).bit_count() <= 3)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(f,) for f in signed], "fp long"), 3, shard_size).collect()
    at = {f: i for i, f in enumerate(signed)}
    edges = {(at[r.src], at[r.dst]) for r in found}
    assert all(want[i] == want[j] for i, j in edges)
    assert _components(len(fps), lambda i, j: (i, j) in edges or (j, i) in edges) == want


def test_groups_take_the_smallest_id(spark, odd):
    base = " ".join(f"w{i}" for i in range(400))
    docs = [(9, base), (4, base), (7, base + " end"), (2, "something else altogether"), (8, ""), (6, None)]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 2: 2, 8: 6, 6: 6}
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def _without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [12, 40])
def test_repeats_equal_brute_force(spark, length):
    rng = random.Random(3)
    phrases = ["".join(rng.choice("abé ") for _ in range(70)) for _ in range(6)]
    texts = [None, "", "a" * 90, "a" * 90, "ab" * 40]
    texts += ["".join(rng.choice((rng.choice(phrases)[rng.randrange(30) :], str(rng.random()))) for _ in range(4)) for _ in range(120)]
    rows = [(i if i % 7 else None, t) for i, t in enumerate(texts)]
    rows += rows[5:8]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    got = repeats.remove_repeats(docs, length, whole_letters=False).select(columns).collect()
    want = [(r[0], *w) for r, w in zip(rows, _without_repeats([t for _, t in rows], length))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_cut_text_keeps_whole_letters_and_other_columns(spark, odd):
    shared = "é" * 30
    docs = spark.createDataFrame([(1, f"own {shared} end", 5), (2, f"{shared}!", 6)], "doc_id long, text string, n_spans int")
    got = {r.doc_id: r.text for r in repeats.remove_repeats(docs, 21).collect()}
    assert got == {1: "own  end", 2: "!"}
    assert repeats.remove_repeats(odd, 50).count() == odd.count()
    assert repeats.remove_repeats(odd.limit(0)).count() == 0


def test_kept_characters_are_those_of_the_remaining_text(spark, tmp_path):
    # Made up for the test: short texts, of which nothing repeats, with letters of several bytes.
    rows = [(1, "Über große Straßen"), (2, "plain"), (3, None), (4, "né à l’été " + "ä" * 700)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeats.repeated_text(spark, str(tmp_path)).collect()}
    assert [got[i].n_kept for i in (1, 2, 3)] == [18, 5, 0]
    assert got[4].n_removed > 0 and got[4].n_kept == len(got[4].text)


def test_rows_without_ids_that_share_a_checksum_keep_their_own_text(spark):
    passage, shared = "".join(random.Random(1).choices("abcdefgh ", k=600)), "x"
    texts = {}
    while True:  # two different texts with the same CRC-32; only one holds the passage
        shared = hashlib.sha256(shared.encode()).hexdigest()
        own = [f"{passage} {shared}", f"{shared} {passage[::-1]}"]
        for i, text in enumerate(own):
            texts.setdefault(zlib.crc32(text.encode()), {})[i] = text
        pair = texts[zlib.crc32(own[0].encode())], texts[zlib.crc32(own[1].encode())]
        if found := next((p for p in pair if len(p) == 2), None):
            break
    docs = spark.createDataFrame([(None, found[0]), (None, found[1]), (1, f"start {passage} end")], "doc_id long, text string")
    removed = {r.text: r.n_removed for r in repeats.remove_repeats(docs, 400).collect()}
    assert removed[found[1]] == 0 and sorted(removed.values())[1:] == [601, 601]


@pytest.mark.parametrize("tile", [4096, 40])
def test_embedding_groups_equal_brute_force(spark, tile):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 8))
    x = np.concatenate([x, x[:20] + rng.normal(size=(20, 8)) * 0.35, x[:10] * 3, x[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, []), (102, [0.0] * 8), (103, [None] + [1.0] * 7), (104, [float("nan")] * 8), (105, [1.0, 2.0]), (None, x[0].tolist())]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), tile=tile).collect()}
    assert [got[i].component_id for i in range(len(x))] == _components(len(x), lambda i, j: near[i, j])
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
