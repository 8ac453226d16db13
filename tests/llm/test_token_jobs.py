import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skein.llm import matrices, packing
from skein.llm.tokens import word_ids

TEXTS = [(1, "The quick brown fox, it's 12 o'clock! " * 300), (2, "é ÀÉ ß straße 日本語 <|endoftext|> x"), (3, "")]


@given(st.text(max_size=60))
@settings(max_examples=150, deadline=None)
def test_word_by_word_ids_are_those_of_the_whole_text(text):
    words = word_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert np.frombuffer(words.text(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


@given(st.integers(1, 10**6), st.integers(0, 13))
def test_binary_lengths_are_powers_of_two_with_the_right_sum(n, power):
    lengths = packing.binary_lengths(n, 1 << power)
    assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 1 << power for x in lengths)


def test_pieces_give_back_every_document(spark, odd, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = packing.pack(docs, path, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text in TEXTS:
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [i for r in mine for i in r.ids]
        assert ids == word_ids(path).tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert all(r.length == len(r.ids) == 1 << r.bucket and r.doc_tokens == len(ids) for r in mine)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in mine)
    assert packing.pack(odd, path).where("doc_id IN (1, 2, 5)").select("doc_tokens").distinct().collect() == [(1,)]
    assert packing.pack(odd.limit(0), path).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, path, longest=100)


@given(st.lists(st.integers(1, 50), max_size=60))
def test_best_fit_places_pieces_side_by_side(lengths):
    used = defaultdict(list)
    for n, (row, offset) in zip(lengths, matrices.best_fit(lengths, 50)):
        used[row].append((offset, offset + n))
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 50
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    # No two rows could be one: best fit would have filled the first before opening another.
    free = sorted(50 - spans[-1][1] for spans in used.values())
    assert sum(f >= 25 for f in free) <= 1


def test_matrices_hold_every_text(spark, odd, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    parts = defaultdict(dict)
    for m in matrices.id_matrices(docs, path, width=128, rows=3).collect():
        ids, positions = matrices.unpack(m.ids, m.resets, m.width)
        assert ids.shape == (m.n_rows, 128) and m.cu_seqlens[-1] == ids.size
        for doc_id, start, low, high in zip(m.doc_ids, m.doc_starts, m.cu_seqlens, m.cu_seqlens[1:]):
            assert positions.ravel()[low:high].tolist() == list(range(high - low))
            if start is not None:
                parts[doc_id][start] = ids.ravel()[low:high].tolist()
    decode = matrices.encoding(path).decode
    for doc_id, text in TEXTS:
        ids = [i for _, part in sorted(parts[doc_id].items()) for i in part]
        assert ids[-1] == 50256 and decode(ids[:-1]) == text
    assert matrices.id_matrices(odd, path).selectExpr("sum(size(filter(doc_starts, x -> x is not null)))").first()[0] == odd.count()
    assert matrices.id_matrices(odd.limit(0), path).count() == 0
