"""Alignment of two tokenizers against a plain count over all tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from skein.llm import alignment

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def _cuts(text, tokenizer, pieces):
    """(ids, byte ends) of a text under both tokenizers, or None if bytes are lost; byte ends come from decoding."""
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    first, second = [], []
    letters = {chr(v): k for k, v in alignment.byte_letters().items()}
    for i in a:
        first.append(bytes(letters[c] if c in letters else ord(c) for c in tokenizer.id_to_token(i)))
    for i in b:
        piece = pieces.id_to_piece(i)
        second.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    whole = (" " + text).encode()
    return (a, first, b, second) if b"".join(first) == whole == b"".join(second) else None


def _expected(rows, paths):
    tokenizer, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    counts, found = Counter(), []
    for doc_id, text in rows:
        cut = _cuts(text, tokenizer, pieces) if text else None
        groups = []
        if cut:
            a, first, b, second = cut
            i = j = at_a = at_b = 0
            group = ([], [])
            while i < len(a) or j < len(b):
                if at_a <= at_b and i < len(a):
                    group[0].append(a[i])
                    at_a += len(first[i])
                    i += 1
                else:
                    group[1].append(b[j])
                    at_b += len(second[j])
                    j += 1
                if at_a == at_b and group[1]:
                    groups.append(group)
                    group = ([], [])
            counts.update({(x, y) for g in groups for x in g[0] for y in g[1]})
        found.append((doc_id, groups))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for doc_id, groups in found:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        yield (
            doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


def _compare(spark, rows, paths):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, pairs string")
    got = alignment.align(docs, *paths).select(COLUMNS).collect()
    key = lambda r: tuple((v is None, v or 0) if i == 0 else v for i, v in enumerate(r))
    assert sorted(map(tuple, got), key=key) == sorted(_expected(rows, paths), key=key)


def test_odd_texts(spark, paths):
    texts = ["a plain text, twice", "a plain text, twice", "", None, "  two  spaces\n\tand tabs ", "<|endoftext|> and </s> stay text",
             "▁ is no space", "été 中文 \U0001f600\U0001f600 ﬁn", "aaaaaaaaaaaaaaaaaaaaaaaaaaaab" * 90, " ", "हिन्दी" * 40]
    rows = [(None if i == 4 else i // 2, t) for i, t in enumerate(texts)]
    _compare(spark, rows, paths)


def test_documents_without_and_with_rare_pairs(spark, paths, small_dir, monkeypatch):
    documents = pd.read_parquet(f"{small_dir}/documents.parquet")[["doc_id", "text"]]
    rows = list(documents.itertuples(index=False, name=None))
    _compare(spark, rows, paths)
    monkeypatch.setattr(alignment, "FREQUENT", 200)  # most pairs now take the way for rare ones
    _compare(spark, rows, paths)


def test_wide_groups_count_equal_ids_together(spark, paths, monkeypatch):
    monkeypatch.setattr(alignment, "_WIDE", 1)
    _, pieces = alignment._tokenizers(paths)
    texts = ["unbelievable misalignments happen here", "unbelievable misalignments happen here"]
    narrow = alignment._align(texts, *alignment._tokenizers(paths))
    monkeypatch.setattr(alignment, "_WIDE", 1 << 12)
    usual = alignment._align(texts, *alignment._tokenizers(paths))
    assert [(r[3], list(r[5]), list(r[6])) for r in narrow] == [(r[3], list(r[5]), list(r[6])) for r in usual]


def test_no_rows(spark, paths):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
