"""Token ids of whole texts, computed once per distinct word."""

from __future__ import annotations

import gc
import re

from tokenizers import Tokenizer

#: Words whose ids a task keeps at a time; at about 200 bytes each this bounds the memory used.
KEPT_WORDS = 300_000

# Printable ASCII and the Latin letters that normalisation leaves as they are.
_PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017e]+")
# How the tokenizer cuts such a word, once lower-cased, into pieces.
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u017e]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u017e]+")


def byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write bytes with: printable bytes stand for
    themselves, the others for the code points from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


_LETTERS = byte_letters()


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit bytes.

    For BPE tokenizers that lower-case, drop white space and never merge across it: the ids of a
    text are then those of its words in a row. Words of ASCII and plain Latin letters go straight to the
    tokenizer's BPE model; any other word, and any that may hold a special token, takes the
    tokenizer's whole path.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
            self[""] = b""
        lower = word.lower()
        if word == lower and word.isascii() and word.isalpha():
            out = b"".join([self.packed[t.id] for t in self.model.tokenize(word)])
        elif "<|" in word or not _PLAIN.fullmatch(word):
            out = b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        elif (pieces := _PIECES.findall(lower)) == [word]:
            letters = word.encode().decode("latin-1").translate(_LETTERS)
            out = b"".join([self.packed[t.id] for t in self.model.tokenize(letters)])
        else:
            out = b"".join([self[p] for p in pieces])
        self[word] = out
        return out

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer at ``path``, loaded once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
        gc.freeze()  # else every full collection walks through all the words kept
    return _LOADED[path]
