"""Search for short license notices, spelling slips included.

A notice may differ from its reference wording by a few edits. Cut into one piece more than the
edits allowed, at least one piece of it is intact (pigeonhole), so exact search for the pieces finds
every candidate. Only there does the ``regex`` library match the whole notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import table

#: Phrases that count only word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices searched for with edits, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}

#: One edit is allowed for so many letters of a notice.
LETTERS_PER_EDIT = 10

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space. Bytes
# from 128 on belong to other scripts' characters, which count as letters.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32()), ("text", pa.string())])
_FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label:string,start:long,end:long,edits:int,text:string>>"
)


class Notice:
    """One notice with its exact pieces and its error-bounded pattern."""

    def __init__(self, wording: str, label: str):
        self.label, self.wording = label, wording.encode()
        self.edits = len(wording) // LETTERS_PER_EDIT
        cuts = [len(wording) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.seeds = [(a, self.wording[a:b]) for a, b in zip(cuts, cuts[1:])]
        # \b would split characters of other scripts; words here end at spaces alone.
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (self.wording, self.edits))

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, edits)`` of every place in ``text``, which has single spaces between and
        around its words. Places do not overlap."""
        found: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                low = max(0, at - offset - self.edits - 1)
                if low not in tried:
                    tried.add(low)
                    m = self.pattern.search(text, low, at - offset + len(self.wording) + self.edits + 1)
                    if m:
                        found[m.start()] = (m.start(), m.end(), sum(m.fuzzy_counts))
                at = text.find(seed, at + 1)
        out: list[tuple[int, int, int]] = []
        for s in sorted(found.values()):
            if not out or s[0] >= out[-1][1]:
                out.append(s)
            elif s[2] < out[-1][2]:
                out[-1] = s
        return out


def _exact(text: bytes) -> list[tuple[int, int, str]]:
    """``(start, end, label)`` of every phrase that stands word for word."""
    out = []
    for phrase, label in PHRASES.items():
        padded = f" {phrase} ".encode()
        at = text.find(padded)
        while at >= 0:
            out.append((at + 1, at + len(padded) - 1, label))
            at = text.find(padded, at + 1)
    return sorted(out)


def _scan(text: str, notices: list[Notice]) -> tuple:
    words = text.encode().translate(_CLEAN).split()
    clean = b" %b " % b" ".join(words)
    base = _exact(clean)
    word = lambda at: clean.count(b" ", 0, at) - 1
    spans = [(n.label, word(a), word(b - 1) + 1, edits, clean[a:b].decode(errors="replace"), 1 - edits / len(n.wording))
             for n in notices for a, b, edits in n.spans(clean)]
    # Notices resemble each other: where places overlap, those with the fewest edits count.
    spans = [s for s in spans if not any(o[1] < s[2] and s[1] < o[2] and o[3] < s[3] for o in spans)]
    starts = [word(a) for a, _, _ in base]
    labels = {label for *_, label in base}
    score = 1.0 if base else max([s[-1] for s in spans], default=0.0)
    return (
        len(words), len(base), starts[0] if base else None, starts[-1] if base else None,
        ",".join(sorted(labels)), ",".join(sorted(labels | {s[0] for s in spans})), score,
        [dict(zip(("label", "start", "end", "edits", "text"), s)) for s in sorted(spans, key=lambda s: s[1:3])],
    )


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id`` with the license notices of its whole text.

    ``n_words`` counts words; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of
    the phrases that stand word for word; ``labels`` adds those of notices found with edits, whose
    places (from word ``start`` up to ``end``) are in ``spans``. ``score`` is 1 for a phrase word for
    word, less by the share of edited letters for the best other notice, 0 without any.

    A null or empty text has no words and no notice. Null and repeated ids are kept row by row;
    further columns are ignored; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(*item) for item in notices.items()]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(_SPAN)]
        names = [c.split()[0] for c in _FOUND.split("<")[0].split(", ")]
        for batch in batches:
            found = [_scan(t.as_py() or "", known) for t in batch.column(1)]
            columns = zip(*found) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", *names]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, " + _FOUND)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and near-miss notices of all documents."""
    return find_notices(table(spark, data_dir, "documents"))
