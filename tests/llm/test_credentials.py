"""The automaton finds what the expressions find; places are those of a plain reading.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from bondmart.llm.automaton import compile_scanner
from bondmart.llm.credentials import RULES, find_secrets, rule_spans
from tests.llm.conftest import SCHEMA

EXPRESSIONS = ["ab*c", "[a-c]{3,}d", "(?:ab|ba)?c{2}", "bd?b"]
ARRAYS, ENDS = compile_scanner(EXPRESSIONS)


@settings(max_examples=300, deadline=None)
@given(st.text("abcd", max_size=12))
def test_automaton_equals_expressions(text):
    state, found = 0, set()
    for byte in text.encode():
        state = ARRAYS[state][byte]
        found |= ENDS[state]
    assert found == {i for i, e in enumerate(EXPRESSIONS) if re.search(e, text)}


def test_places(spark, odd, empty):
    hexadecimal = "0123456789abcdef" * 2
    texts = {
        1: 'x Token = "abcdefgh1" y',
        2: f"é\U0001f600 {hexadecimal} AKIAABCDEFGH1234 AKIA123",
        3: "secret: token: abcdefgh1",
        4: f"PASSWD={hexadecimal}",
        5: "-----BEGIN RSA PRIVATE KEY-----",
        6: "tokens of the secret: none",
    }
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert found == {
        1: [("assign", 2, 20, False)],
        2: [("hex", 3, 35, False), ("access", 36, 52, False)],
        3: [("assign", 8, 24, True)],
        4: [("assign", 0, 39, False), ("hex", 7, 39, False)],
        5: [("private_key", 0, 31, False)],
        6: [],
    }
    assert find_secrets(odd).where("size(spans) = 0").count() == odd.count()
    assert find_secrets(empty).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "secret", ":", "=", " ", "abcdefgh", "x1", '"', "é"]), max_size=30).map("".join))
def test_hidden_places_overlap_no_plain_one(text):
    rule = RULES[0]
    plain = [m.span() for m in re.finditer(rule.expression(1), text) if len(m["body"]) >= rule.least]
    hidden = [
        m.span() for m in re.finditer(rule.expression(rule.least), text)
        if all(m.end() <= start or m.start() >= end for start, end in plain)
    ]
    assert rule_spans(text, rule) == [("assign", *s, False) for s in plain] + [("assign", *s, True) for s in hidden]


def test_many_places_take_linear_time():
    text = "0123456789abcdef0123456789abcdef\n" * 200_000
    started = time.process_time()
    assert len(rule_spans(text, RULES[2])) == 200_000
    assert time.process_time() - started < 20
