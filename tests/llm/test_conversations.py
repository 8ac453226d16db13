"""Repair of conversations; all chat turns here are made up for the tests."""

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from skein.llm import conversations as C

TURNS = st.lists(st.tuples(st.sampled_from(["s", "u", "a", "t", " "]), st.sampled_from(["", "", "", "b", "d", "t"])), max_size=4)


def _every_repair(turns):
    """(cost, audit) of every sequence of edits with at most two insertions at a place."""
    places = [["", "I", "II"]] * (len(turns) + 1)
    for inserted in product(*places):
        for edits in product("DKR", repeat=len(turns)):
            cost, roles, audit = 0, "", ""
            for i, before in enumerate(inserted):
                for _ in before:
                    roles += "a" if roles[-1:] == "u" else "u"
                    cost, audit = cost + 3, audit + "I"
                if i == len(turns):
                    break
                (initial, fault), edit = turns[i], edits[i]
                audit += edit
                if edit == "D":
                    cost += 4
                    continue
                if fault in ("b", "d"):
                    cost = 1 << 60
                roles += initial if edit == "K" else "a" if roles[-1:] == "u" else "u"
                cost += 3 * (edit == "R") + 3 * (fault == "t")
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit


@settings(max_examples=40, deadline=None)
@given(TURNS)
def test_edits_are_the_cheapest_of_all(turns):
    assert C.cheapest_edits(tuple(turns)) == min(_every_repair(turns))


def test_long_conversation():
    turns = (("u", ""), ("a", "t"), ("u", "d"), ("u", ""), ("u", "")) * 4000
    cost, audit = C.cheapest_edits(turns)
    repaired = C.apply_edits([({"u": "user", "a": "assistant"}[i], "x") for i, _ in turns], audit)
    assert re.fullmatch("(ua)+", "".join(role[0] for role, _ in repaired))
    assert cost == sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for e in audit) + 3 * sum(
        e != "D" and f == "t" for e, (_, f) in zip(audit.replace("I", ""), turns)
    )


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there"), (1, 1, "user", "Hello there"), (1, 4, "assistant", "Hi."),
        (2, None, None, None), (None, 1, "assistant", "No one asked."), (3, 5, "user", "One. "), (3, 5, "user", "Two!"), (3, 5, "user", "Two!"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    found = {r["conv_id"]: r for r in C.repair(table).collect()}
    first = found[1]
    assert (first["gaps"], first["duplicate"], first["truncated"], first["illegal"]) == (2, 1, 1, 1)
    assert (first["cost"], first["audit"]) == (7, "KKDK")
    assert [t["role"] for t in first["turns"]] == ["system", "user", "assistant"]
    assert (found[2]["blank"], found[2]["audit"], found[2]["turns"], found[2]["gaps"]) == (1, "D", [], 0)
    assert (found[None]["cost"], found[None]["audit"]) == (3, "IK")
    assert (found[3]["duplicate"], found[3]["audit"], found[3]["gaps"]) == (1, "KRD", 0)
    assert C.repair(table.limit(0)).count() == 0
