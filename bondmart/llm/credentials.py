"""Finding credentials in text.

All rules run as a single automaton, in one pass over the bytes. It says which rules a text can satisfy, and only
those are then matched as ordinary expressions, which gives the exact places.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from bondmart.llm.automaton import compile_scanner


class SecretRule(NamedTuple):
    """``start``, then a run of at least ``least`` characters of ``body``."""

    kind: str
    start: str
    body: str
    least: int

    def expression(self, least: int) -> str:
        return f"{self.start}(?P<body>{self.body}{{{least},}})"


KEYWORDS = re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", "password|passwd|secret|token|api_?key")

#: Assigned passwords, cloud access keys, long hexadecimal keys, private keys.
RULES = (
    SecretRule("assign", rf"""(?:{KEYWORDS})["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8),
    SecretRule("access", "AKIA", "[A-Z0-9]", 12),
    SecretRule("hex", "", "[0-9a-f]", 32),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5),
)
SPANS = "array<struct<kind: string, start: long, end: long, hidden: boolean>>"
Span = tuple[str, int, int, bool]


def rule_spans(text: str, rule: SecretRule) -> list[Span]:
    """The places of one rule in ``text``, in characters.

    The plain reading takes matches from left to right and drops those with a short body. A
    dropped match can hide a good one that begins inside it; those are added as hidden.
    """
    plain = re.finditer(rule.expression(1), text)
    kept = [m.span() for m in plain if len(m["body"]) >= rule.least]
    full = [m.span() for m in re.finditer(rule.expression(rule.least), text)]
    # Kept places are in order and apart, so only the first that ends behind ``a`` can overlap.
    closing = [end for _, end in kept]
    hidden = [(a, b) for a, b in full if (i := bisect_right(closing, a)) == len(kept) or b <= kept[i][0]]
    return [(rule.kind, *s, False) for s in kept] + [(rule.kind, *s, True) for s in hidden]


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``, which needs ``doc_id`` and ``text``.

    Spans are ordered by start, then by the order of ``rules``; the end is exclusive. They
    are found in whole texts of any length; a null or empty text has none. Repeated rows are
    scanned alike, null ids stay null, and an empty table gives no rows.
    """
    arrays, ends = compile_scanner([rule.expression(rule.least) for rule in rules])
    order = {rule.kind: place for place, rule in enumerate(rules)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: list[list] = [[] for _ in arrays]
        for state, array, found in zip(states, arrays, ends, strict=True):
            state.extend([states[to] for to in array])
            state.append(found)

        def satisfied(text: str) -> set[int]:
            found: set[int] = set()
            state = states[0]
            for byte in text.encode():
                state = state[byte]
                if state[256]:
                    found |= state[256]
            return found

        for batch in batches:
            spans = []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = [s for number in satisfied(text) for s in rule_spans(text, rules[number])]
                found.sort(key=lambda s: (s[1], order[s[0]]))
                spans.append([dict(zip(("kind", "start", "end", "hidden"), s, strict=True)) for s in found])
            kind = pa.list_(
                pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hidden", pa.bool_())])
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        scan, f"doc_id long, spans {SPANS}"
    )
